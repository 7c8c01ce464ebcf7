"""The command-line runner: every job is listed, and a run writes the job's rows."""

from __future__ import annotations

import os
import tempfile

from compare import rows_of
from landing_helpers import tables_dir
from courtflow.__main__ import JOBS, main, run
from courtflow.plans import reports


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_job_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    run(spark, "season_label", tables_dir("sf0.01"), out)
    written = sorted(rows_of(spark.read.parquet(out).toPandas()), key=repr)
    direct = sorted(rows_of(reports.season_label(spark, tables_dir("sf0.01")).toPandas()), key=repr)
    assert written == direct and written
