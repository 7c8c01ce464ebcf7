"""Lineups and game states of the live feed against row-by-row loops."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtflow.plans import api_feed, live_feed
from courtflow.sources import landed
from courtflow.streaming import live_stream
from landing_helpers import duck_views, tables_dir


def latest_events(directory: str) -> dict[str, list[dict]]:
    """Each game's latest fetch in feed order, copies once."""
    fetches = defaultdict(lambda: defaultdict(dict))
    for row in pq.read_table(os.path.join(directory, "nba_live_pbp.parquet")).to_pylist():
        fetches[row["game_id"]][row["fetched_at"]][row["event_num"]] = row
    return {game: [rows[max(rows)][n] for n in sorted(rows[max(rows)])] for game, rows in fetches.items()}


def lineup_rows(directory: str) -> tuple[dict, dict]:
    """Lineups before every other row, and the lineups after the whole game."""
    con = duck_views(directory)
    starters = {g: (h, a) for g, h, a in con.execute(live_feed.LIVE_STARTERS_SQL).fetchall()}
    teams = {g: (h, a) for g, h, a in con.execute(
        api_feed.ATTACH_GAME_TEAMS_SQL.replace("nba_pbp", "read_parquet('" + directory + "/nba_live_pbp.parquet')")
    ).fetchall()}
    events, final = {}, {}
    for game, rows in latest_events(directory).items():
        lineups = [list(side) for side in starters.get(game, ([], []))]
        for row in rows:
            if row["action_type"] != "Substitution":
                events[game, row["event_num"]] = tuple(map(tuple, lineups))
                continue
            for side in (0, 1):
                if row["player1_team_id"] is not None and row["player1_team_id"] == teams[game][side]:
                    lineups[side] = [
                        row["player1_id"] if p is not None and p == row["player2_id"] else p for p in lineups[side]
                    ]
        last = rows[-1]
        final[game] = (last["event_num"], last["period"], last["home_score"], last["away_score"], *map(tuple, lineups))
    return events, final


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_lineups(spark, scale):
    directory = tables_dir(scale)
    want, final = lineup_rows(directory)
    rows = live_feed.live_lineups(spark, directory).collect()
    got = {(r.game_id, r.event_num): (tuple(r.home_lineup), tuple(r.away_lineup)) for r in rows}
    assert len(rows) == len(got)
    assert got == want
    state = live_feed.latest_game_state(
        landed.read_nba_live_pbp(spark, directory), landed.read_nba_boxscores(spark, directory)
    )
    assert _states(state) == final


def _states(games) -> dict:
    return {
        r.game_id: (
            r.last_event, r.period, r.home_score, r.away_score, tuple(r.home_lineup), tuple(r.away_lineup)
        )
        for r in games.collect()
    }


def test_stream_does_not_depend_on_arrival(spark, tmp_path):
    """Some games arrive as many files, newest rows first, and the stream restarts in between."""
    directory = tables_dir("sf0.01")
    box = landed.read_nba_boxscores(spark, directory)
    pbp = landed.read_nba_live_pbp(spark, directory)
    twice = pbp.groupBy("game_id").agg(F.countDistinct("fetched_at").alias("n")).orderBy(F.desc("n"), "game_id").limit(3)
    pbp = pbp.join(twice.select("game_id"), "game_id").cache()
    source, root = str(tmp_path / "landed"), str(tmp_path / "live")
    for part in (2, 0, 1):
        pbp.where(F.col("event_num") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        if part != 0:
            live_stream.start_live_stream(spark, box, source, root, max_files_per_trigger=1).awaitTermination()
    got = live_stream.read_live_games(spark, root)
    want = live_feed.latest_game_state(pbp, box).select(got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.count() == 3
