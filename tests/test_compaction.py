"""Compaction of an events store: the same rows in fewer files, also after an interruption."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtflow.plans import ingest
from courtflow.sources import store


def fetch(spark, game: str, day: int, events: int):
    """A made-up fetch of one game."""
    row = {f.name: None for f in ingest.PBP_STORE_SCHEMA}
    row |= {"game_id": game, "season": 2020, "fetched_at": dt.datetime(2021, 1, day)}
    return spark.createDataFrame([row | {"event_num": n} for n in range(events)], ingest.PBP_STORE_SCHEMA)


def visible(spark, path: str) -> list:
    rows = ingest.read_pbp_store(spark, path).select("game_id", "event_num", "fetched_at").collect()
    return sorted(map(tuple, rows))


def files(path: str) -> set[Path]:
    return set(Path(path, "data").rglob("*.parquet"))


def stop() -> None:
    raise ingest.LoadInterrupted("stopped before the commit")


def test_compaction(spark, tmp_path):
    path = str(tmp_path / "store")
    for game, day, events in [("a", 1, 3), ("b", 1, 2), ("c", 1, 4), ("a", 2, 5)]:
        ingest.merge_latest_fetches(spark, fetch(spark, game, day, events), path)
    store.write_rows(fetch(spark, "d", 1, 9), path, F.lit(store.new_batch_id()))
    before, many = visible(spark, path), files(path)
    assert len(before) == 11

    with pytest.raises(ingest.LoadInterrupted):
        store.merge_batches(spark, path, ingest.PBP_STORE_SCHEMA, before_commit=stop)
    assert visible(spark, path) == before

    assert store.merge_batches(spark, path, ingest.PBP_STORE_SCHEMA) == 3
    assert visible(spark, path) == before and many < files(path)

    assert ingest.compact_pbp(spark, path) == []
    few = files(path)
    assert visible(spark, path) == before and len(few) < len(many)
    on_disk = spark.read.parquet(f"{path}/data")
    assert on_disk.count() == 11

    ingest.compact_pbp(spark, path)
    assert files(path) == few

    ingest.merge_latest_fetches(spark, fetch(spark, "a", 1, 9), path)
    assert visible(spark, path) == before
    ingest.merge_latest_fetches(spark, fetch(spark, "b", 3, 6), path)
    assert len(visible(spark, path)) == 15


def test_batches_of_other_runs_stay_on_disk(spark, tmp_path):
    path = str(tmp_path / "store")
    store.write_rows(fetch(spark, "a", 1, 3), path, F.lit("written-elsewhere"))
    ingest.merge_latest_fetches(spark, fetch(spark, "b", 1, 2), path)
    assert ingest.compact_pbp(spark, path) == ["written-elsewhere"]
    assert spark.read.parquet(f"{path}/data").count() == 5


def test_full_batches_stay_as_they_are(spark, tmp_path):
    path = str(tmp_path / "store")
    for game in "abc":
        ingest.merge_latest_fetches(spark, fetch(spark, game, 1, 2), path)
    assert store.merge_batches(spark, path, ingest.PBP_STORE_SCHEMA, full_games=1) == 0


def test_reading_a_store_shuffles_no_events(spark, tmp_path, capsys):
    """However large the feed is: its events meet the list of games where they are read."""
    path = str(tmp_path / "store")
    ingest.merge_latest_fetches(spark, fetch(spark, "a", 1, 3), path)
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name in limits:
            spark.conf.set(name, "-1")
        capsys.readouterr()
        ingest.read_pbp_store(spark, path).explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]
