"""Stores read as of a commit, the changes between commits, and reads that open only their games' files."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from courtflow.plans import ingest, store_history
from courtflow.sources import landed, store
from landing_helpers import duck_views, tables_dir


@pytest.fixture(scope="module")
def directory(tmp_path_factory):
    """Landed tables whose games are fetched up to three times, with events missing, new or changed."""
    path, source = str(tmp_path_factory.mktemp("landed")), duck_views(tables_dir("sf0.01"))
    source.execute(f"COPY schedule TO '{path}/schedule.parquet'")
    source.execute(f"""
        COPY (
          SELECT * FROM nba_pbp WHERE event_num % 11 > 0
          UNION ALL
          SELECT * REPLACE (fetched_at + INTERVAL 1 DAY AS fetched_at, CASE WHEN event_num % 7 = 0 THEN home_score + 1 ELSE home_score END AS home_score)
          FROM nba_pbp WHERE hash(game_id) % 2 = 0 AND event_num % 5 > 0
          UNION ALL
          SELECT * REPLACE (fetched_at + INTERVAL 2 DAY AS fetched_at) FROM nba_pbp WHERE hash(game_id) % 4 = 0
        ) TO '{path}/nba_pbp.parquet'""")
    return path


def test_changes_match_sql(spark, directory):
    found = store_history.store_changes(spark, directory)
    assert {tuple(row) for row in found.select("commit_no", "change").distinct().collect()} == {
        (1, "added"), (2, "added"), (2, "changed"), (2, "removed"), (3, "added"), (3, "changed"),
    }
    assert_same_rows(found, duck_views(directory), store_history.STORE_CHANGES_SQL)


@pytest.fixture(scope="module")
def filled(spark, directory, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("history") / "store")
    schedule, pbp = landed.read_landed(spark, directory, "schedule"), landed.read_nba_pbp(spark, directory)
    store_history.load_fetch_by_fetch(spark, schedule, pbp, path)
    return path


def content(rows) -> dict:
    names = [name for name in ingest.PBP_STORE_SCHEMA.fieldNames() if name != "fetched_at"]
    return {(row["game_id"], row["event_num"]): tuple(row[name] for name in names) for row in rows.collect()}


def test_changes_after_any_commit_lead_to_the_present(spark, filled):
    schema, times = ingest.PBP_STORE_SCHEMA, store.commit_times(spark, filled)
    assert len(times) == 3
    present = content(ingest.read_pbp_store(spark, filled))
    for time in times:
        copy = content(store.read_current(spark, filled, schema, as_of=time))
        changes = store.row_changes(spark, filled, schema, "event_num", time)
        for key in content(changes.where("change = 'removed'")):
            del copy[key]
        assert copy | content(changes.where("change <> 'removed'")) == present


def test_a_game_is_read_from_its_own_files(spark, filled):
    current = ingest.read_pbp_store(spark, filled)
    games = [row["game_id"] for row in current.select("game_id").distinct().orderBy("game_id").collect()]
    for chosen in ([games[0]], games[3:5], ["no such game"]):
        found = store.read_games(spark, filled, ingest.PBP_STORE_SCHEMA, chosen)
        assert content(found) == content(current.where(current["game_id"].isin(chosen)))
        assert len(found.inputFiles()) <= 2 * len(chosen) < len(current.inputFiles())
