"""Win chances: what they may depend on, and how good they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtflow.plans import win_chances
from courtflow.sources import landed
from landing_helpers import tables_dir
from test_live_games import latest_events


@pytest.fixture(scope="module")
def pbp(spark):
    return landed.read_nba_live_pbp(spark, tables_dir("sf0.01"))


def chances(pbp) -> dict:
    found = {(r.game_id, r.event_num): r.home_win_chance for r in win_chances.win_chances(pbp).collect()}
    assert all(0 <= chance <= 1 for chance in found.values())
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_event_has_a_chance(spark, scale):
    found = win_chances.win_probability(spark, tables_dir(scale)).collect()
    want = {(game, row["event_num"]) for game, rows in latest_events(tables_dir(scale)).items() for row in rows}
    assert len(found) == len(want) and {(r.game_id, r.event_num) for r in found} == want


def test_a_game_is_not_judged_by_its_own_end(pbp):
    """The last third of one game is replaced by a clear win of either side."""
    game = pbp.agg(F.min("game_id")).first()[0]
    cut = pbp.where(F.col("game_id") == game).agg(F.percentile("event_num", 0.67)).first()[0]
    late = (F.col("game_id") == game) & (F.col("event_num") > cut)
    before = chances(pbp)
    for side in ("home_score", "away_score"):
        after = chances(pbp.withColumn(side, F.when(late, 400).otherwise(F.col(side))))
        early = [key for key in before if key[0] == game and key[1] <= cut]
        assert early and all(after[key] == before[key] for key in early)


def test_a_single_game_is_even(pbp):
    game = pbp.where(F.col("game_id") == pbp.agg(F.max("game_id")).first()[0])
    assert set(chances(game).values()) == {0.5}


def test_chances_beat_a_coin(spark):
    pbp = landed.read_nba_live_pbp(spark, tables_dir("sf0.1"))
    last = pbp.groupBy("game_id").agg(F.max_by(F.col("home_score") - F.col("away_score"), F.struct("fetched_at", "event_num")).alias("margin"))
    judged = win_chances.win_chances(pbp).join(last.where("margin <> 0"), "game_id")
    error = F.pow(F.col("home_win_chance") - (F.col("margin") > 0).cast("int"), F.lit(2))
    assert judged.select("game_id").distinct().count() >= 200
    assert judged.agg(F.mean(error)).first()[0] <= 0.18
