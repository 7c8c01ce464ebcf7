"""Pair the events of the ESPN live feed with the same events in the NBA live feed.

Games are matched first (:mod:`courtflow.plans.feed_match`). Both feeds tell a game in
order, but with missing events, clocks that run behind and neighbours that changed
places. So each pair of games is aligned at the least total cost: pairs never cross, pair
only events of equal period and kind, and cost their difference in seconds, more if
the players differ. Leaving an event alone costs as much as ten seconds.

Spark brings the events of a pair of games together, some hundred rows of each feed,
and the alignment fills one row of its table at a time with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions.rules import ESPN_SUBSTITUTION, cut_game_id
from courtflow.plans import api_feed, feed_match
from courtflow.session import ship_package
from courtflow.sources import landed

UNPAIRED = 10
OTHER_PLAYER = 5
NEVER = 1 << 28
SHOT, FREE_THROW, REBOUND, SUBSTITUTION, OTHER = range(5)


def nba_kind() -> Column:
    action = F.col("action_type")
    return (
        F.when(F.col("is_field_goal") == 1, SHOT)
        .when(action == "Free Throw", FREE_THROW)
        .when(action == "Rebound", REBOUND)
        .when(action == "Substitution", SUBSTITUTION)
        .otherwise(OTHER)
    )


def espn_kind() -> Column:
    kind = F.col("type_id")
    return (
        F.when(F.col("points_attempted") > 1, SHOT)
        .when(F.col("points_attempted") == 1, FREE_THROW)
        .when(kind.isin(155, 156), REBOUND)
        .when(kind == ESPN_SUBSTITUTION, SUBSTITUTION)
        .otherwise(OTHER)
    )


def seconds_left(clock: Column) -> Column:
    """Whole seconds of a clock such as ``PT05M12.30S``."""
    minutes, seconds = (F.regexp_extract(clock, pattern, 1).try_cast("int") for pattern in (r"(\d+)M", r"(\d+)(?:\.\d*)?S"))
    return F.coalesce(minutes, F.lit(0)) * 60 + F.coalesce(seconds, F.lit(0))


def pair_costs(espn: pd.DataFrame, nba: pd.DataFrame) -> np.ndarray:
    """The cost of every possible pair of events, a row per ESPN event."""

    def differ(name: str) -> np.ndarray:
        return espn[name].to_numpy()[:, None] != nba[name].to_numpy()

    seconds = np.abs(espn["seconds"].to_numpy()[:, None] - nba["seconds"].to_numpy())
    costs = seconds + OTHER_PLAYER * differ("player")
    return np.where(differ("period") | differ("kind"), NEVER, costs)


def align(costs: np.ndarray) -> np.ndarray:
    """The column that each row is paired with, or -1, at the least total cost.

    Where several alignments cost the same, the next two events are paired if that is
    among the best, or else the row is left alone, or else the column.
    """
    rows, columns = costs.shape
    fees = UNPAIRED * np.arange(columns + 1)
    table = np.empty((rows + 1, columns + 1), np.int64)
    table[rows] = fees[::-1]
    for row in range(rows - 1, -1, -1):
        best = table[row + 1] + UNPAIRED
        best[:-1] = np.minimum(best[:-1], table[row + 1, 1:] + costs[row])
        table[row] = np.minimum.accumulate((best + fees)[::-1])[::-1] - fees
    partner, row, column = np.full(rows, -1), 0, 0
    while row < rows:
        left = table[row, column]
        if column < columns and left == table[row + 1, column + 1] + costs[row, column]:
            partner[row] = column
            row, column = row + 1, column + 1
        elif left == table[row + 1, column] + UNPAIRED:
            row += 1
        else:
            column += 1
    return partner


def align_games(espn: pd.DataFrame, nba: pd.DataFrame) -> pd.DataFrame:
    """One ESPN game's events with their partners in the NBA game."""
    espn, nba = espn.sort_values("sequence_number"), nba.sort_values("event_num")
    partner = align(pair_costs(espn, nba))
    numbers = nba["event_num"].astype("Int64").array.take(partner, allow_fill=True)
    return espn[["game_id", "sequence_number", "nba_game_id"]].assign(event_num=numbers)


def align_feeds(espn: DataFrame, nba: DataFrame, schedule: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Every ESPN event with its NBA game and event number, NULL where there is none."""
    ship_package(espn.sparkSession)
    c = F.col
    games = feed_match.match_games(espn, schedule, teams).select("game_id", "nba_game_id")
    nobody = F.lit(-1)
    told = espn.select(
        cut_game_id(c("game_id")).alias("game_id"),
        "sequence_number",
        c("period_number").alias("period"),
        espn_kind().alias("kind"),
        c("start_quarter_seconds_remaining").cast("int").alias("seconds"),
        F.coalesce("athlete_id_1", nobody).alias("player"),
    ).join(games, "game_id", "left")
    numbers = players.select(c("player_id").alias("player1_id"), "espn_athlete_id")
    seen = api_feed.current_fetch(nba).join(numbers, "player1_id", "left").select(
        c("game_id").alias("nba_game_id"),
        "event_num",
        "period",
        nba_kind().alias("kind"),
        seconds_left(c("clock")).alias("seconds"),
        F.coalesce("espn_athlete_id", nobody).alias("player"),
    )
    seen = seen.join(games, "nba_game_id")
    return (
        told.groupBy("game_id")
        .cogroup(seen.groupBy("game_id"))
        .applyInPandas(align_games, "game_id string, sequence_number long, nba_game_id string, event_num long")
    )


def align_feed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event of the ESPN live feed with the same event of the NBA live feed."""
    names = ("espn_live_pbp", "nba_live_pbp", "schedule", "teams", "players")
    return align_feeds(*(landed.read_landed(spark, tables_dir, name) for name in names))
