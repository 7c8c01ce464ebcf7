"""The home team's chance of winning at every event of a live game, learned from other games.

A lead is worth more the less time is left. So each event falls into a cell by the lead
divided by the square root of the minutes left, and the chance is the share of games in
that cell that the home team went on to win. A game counts once per cell and never for
itself: its own part is taken off again, so its result and its later events can't
show in its values.

Only the cells' counts are shared between games, a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.ordered import game_window, whole
from courtflow.plans import api_feed
from courtflow.sources import landed

REGULATION, OVERTIME = 48, 5
CELLS_PER_UNIT = 3
FURTHEST_CELL = 15
# Won and lost games that every cell begins with.
PRIOR = 1


def lead_cell() -> Column:
    """The cell of an event, from its score, period and minutes played."""
    length = REGULATION + OVERTIME * F.greatest(F.col("period") - 4, F.lit(0))
    left = F.greatest(length - F.col("minute_game"), F.lit(0)) + 0.25
    lead = (F.col("home_score") - F.col("away_score")) / F.sqrt(left)
    return F.greatest(F.least(F.round(lead * CELLS_PER_UNIT), F.lit(FURTHEST_CELL)), F.lit(-FURTHEST_CELL)).cast("int")


def win_chances(pbp: DataFrame) -> DataFrame:
    """Every event of the games' latest fetches with ``home_win_chance``."""
    last = F.last(F.col("home_score") - F.col("away_score")).over(whole(game_window("game_id", "event_num")))
    events = api_feed.current_fetch(pbp).select("game_id", "event_num", lead_cell().alias("cell"), last.alias("margin"))
    seen = events.where("margin <> 0").select("game_id", "cell", "margin").distinct()
    cells = seen.groupBy("cell").agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("margin") > 0).alias("won"))
    won = F.col("won") - (F.col("margin") > 0).cast("int")
    games = F.col("games") - (F.col("margin") != 0).cast("int")
    chance = F.coalesce((won + PRIOR) / (games + 2 * PRIOR), F.lit(0.5))
    return events.join(cells, "cell", "left").select("game_id", "event_num", chance.alias("home_win_chance"))


def win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home team's chance of winning at every event of the live feed."""
    return win_chances(landed.read_nba_live_pbp(spark, tables_dir))
