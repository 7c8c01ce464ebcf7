"""What the live stream holds per game, in any order of arrival, and the timer that frees it."""

from __future__ import annotations

import random
import time

import pandas as pd

from courtflow.sources import schemas
from courtflow.streaming import live_state


def rows(fetch: int, events: list[int]) -> pd.DataFrame:
    when = pd.Timestamp("2024-01-01") + pd.Timedelta(hours=fetch)
    return pd.DataFrame({"event_num": events, "fetched_at": when, "text": [f"{fetch}:{n}" for n in events]})


def test_any_arrival_ends_with_the_latest_fetch():
    rng = random.Random(3)
    for _ in range(200):
        parts = [rows(fetch, rng.sample(range(9), 3)) for fetch in (1, 2, 2, 3, 3, 3) if rng.random() < 0.8]
        rng.shuffle(parts)
        held = fetched_at = None
        for part in parts:
            merged = live_state.merge_fetch(held, fetched_at, part)
            if merged is not None:
                held, fetched_at = live_state.unpack(live_state.pack(merged)), merged["fetched_at"].iloc[0]
                assert live_state.merge_fetch(held, fetched_at, part) is None
        if parts:
            everything = pd.concat(parts)
            latest = everything[everything["fetched_at"] == everything["fetched_at"].max()]
            assert sorted(held["text"]) == sorted(set(latest["text"]))


def test_quiet_games_give_up_their_rows(spark, tmp_path):
    """After the timer, late parts of a fetch change nothing, while a later fetch starts the game again."""
    live_state.use_state_store(spark)
    schema = schemas.LANDED["nba_live_pbp"]
    source, seen = str(tmp_path / "landed"), []

    def land(fetch: int, events: list[int]) -> None:
        frame = rows(fetch, events).drop(columns="text").assign(game_id="1")
        columns = [f"cast({f.name if f.name in frame else 'null'} as {f.dataType.simpleString()}) {f.name}" for f in schema]
        spark.createDataFrame(frame).selectExpr(*columns).coalesce(1).write.mode("append").parquet(source)

    def wait(check) -> None:
        until = time.monotonic() + 60
        while not check() and time.monotonic() < until:
            time.sleep(0.2)
        assert check()

    land(1, [1, 2])
    stream = live_state.changed_games(spark.readStream.schema(schema).parquet(source), idle_hours=2 / 3600)
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .foreachBatch(lambda batch, _: seen.append(sorted(r.event_num for r in batch.select("event_num").collect())))
        .start()
    )
    try:
        wait(lambda: [1, 2] in seen)
        batches = len(seen)
        wait(lambda: len(seen) > batches + 3)
        time.sleep(3)
        land(1, [3])
        time.sleep(5)
        land(2, [7, 8])
        wait(lambda: [7, 8] in seen)
    finally:
        query.stop()
    assert [found for found in seen if found] == [[1, 2], [7, 8]]
