"""Streamed player totals and the audit of box scores against SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from courtflow.plans import box_audit
from courtflow.sources import landed, schemas
from courtflow.streaming import player_totals
from landing_helpers import duck_views, tables_dir
from test_store_history import directory  # games with up to three fetches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_box_audit(spark, scale):
    found = box_audit.audit_boxscores(spark, tables_dir(scale))
    assert_same_rows(found, duck_views(tables_dir(scale)), box_audit.AUDIT_BOXSCORES_SQL)


def test_box_audit_with_ties_and_early_box_scores(spark, tmp_path):
    """Box scores before, at and after the times of two fetches of events."""
    source, path = duck_views(tables_dir("sf0.01")), str(tmp_path)
    source.execute(f"""
        COPY (SELECT * FROM nba_pbp UNION ALL
              SELECT * REPLACE (fetched_at + INTERVAL 1 DAY AS fetched_at) FROM nba_pbp WHERE event_num % 3 > 0)
        TO '{path}/nba_pbp.parquet'""")
    source.execute(f"""
        COPY (SELECT b.* REPLACE (e.fetched_at + to_hours(step) AS fetched_at)
              FROM nba_boxscores b JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_pbp GROUP BY game_id) e USING (game_id),
                (SELECT unnest([-1, 0, 23, 24, 30, 30]) AS step))
        TO '{path}/nba_boxscores.parquet'""")
    assert_same_rows(box_audit.audit_boxscores(spark, path), duck_views(path), box_audit.AUDIT_BOXSCORES_SQL)


def test_totals_take_back_what_later_fetches_replace(spark, directory, tmp_path):
    """The fetches arrive in parts, the latest first for some games, with a restart in between."""
    pbp = landed.read_nba_pbp(spark, directory).select(schemas.NBA_PBP.fieldNames()).cache()
    schedule = landed.read_landed(spark, directory, "schedule")
    source, root = str(tmp_path / "landed"), str(tmp_path / "totals")
    for part in (2, 0, 1):
        rows = pbp.where(f"pmod(hash(game_id, fetched_at, event_num % 2), 3) = {part}")
        rows.coalesce(1).write.mode("append").parquet(source)
        player_totals.start_totals_stream(spark, schedule, source, root, max_files_per_trigger=1).awaitTermination()
    found = player_totals.read_totals(spark, root)
    assert_same_rows(found, duck_views(directory), player_totals.STREAM_PLAYER_TOTALS_SQL)
