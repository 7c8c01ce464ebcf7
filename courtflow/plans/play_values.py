"""What each kind of play is worth: the points that the team with the ball still scores.

A possession moves from event to event until it ends. The value of an event's state is the
mean, over all such events, of what the next event scores plus the next state's value, and 0
where the possession ends. These equations describe an absorbing Markov chain.

Spark counts the transitions between states, so what is left per season is one small
system of linear equations (a few hundred kinds of plays), which is solved directly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.ordered import game_window, whole
from courtflow.plans import api_feed, possession_tables
from courtflow.session import ship_package
from courtflow.sources import landed

STATE = "struct<action_type: string, sub_type: string, by_holder: boolean>"


def state_events(pbp: DataFrame, box: DataFrame) -> DataFrame:
    """Events of possessions with a known holder: season, possession, state and points."""
    c = F.col
    extra = ("season", "sub_type", "shot_value", "shot_result", "home_team_id", "away_team_id")
    rows = possession_tables.api_possession_rows(api_feed.annotate_api_feed(pbp, box), extra)
    holder = F.when(c("home_has_ball"), c("home_team_id")).otherwise(c("away_team_id"))
    by_holder = c("team_id") == holder
    return (
        rows.withColumn("season", F.first("season").over(whole(game_window("game_id", "seq"))))
        .where("home_has_ball is not null")
        .select(
            "season",
            "game_id",
            "possession_no",
            "seq",
            F.to_json(F.struct(c("action").alias("action_type"), "sub_type", by_holder.alias("by_holder"))).alias("state"),
            F.when((c("shot_result") == "Made") & by_holder, c("shot_value")).otherwise(0).alias("points"),
        )
    )


def transitions(events: DataFrame) -> DataFrame:
    """Per season, how often one state follows another within a possession, and the points scored by it.

    The last event of a possession is followed by NULL.
    """
    w = game_window(["game_id", "possession_no"], "seq")
    following = events.withColumns({"next": F.lead("state").over(w), "gained": F.lead("points", 1, 0).over(w)})
    return following.groupBy("season", "state", "next").agg(
        F.count(F.lit(1)).alias("times"), F.sum("gained").alias("points")
    )


def solve(season: pd.DataFrame) -> pd.DataFrame:
    """The value of every state of one season, from its transitions."""
    states, at = np.unique(season["state"], return_inverse=True)
    counts = np.bincount(at, season["times"])
    gained = np.bincount(at, season["points"])
    inner = season["next"].notna().to_numpy()
    system = np.diag(counts)
    np.subtract.at(system, (at[inner], np.searchsorted(states, season["next"][inner])), season["times"][inner])
    values = np.linalg.solve(system, gained)
    return pd.DataFrame({"season": season["season"].iloc[0], "state": states, "n_events": counts.astype("int64"), "value": values})


def play_values(pbp: DataFrame, box: DataFrame) -> DataFrame:
    """Per season and kind of play, the expected points of the team with the ball."""
    ship_package(pbp.sparkSession)
    steps = transitions(state_events(pbp, box))
    solved = steps.groupBy("season").applyInPandas(solve, "season int, state string, n_events long, value double")
    return solved.withColumn("state", F.from_json("state", STATE)).select(
        "season", "state.*", "n_events", F.round("value", 6).alias("expected_points")
    )


def expected_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected points by kind of play in the NBA live feed."""
    return play_values(landed.read_nba_live_pbp(spark, tables_dir), landed.read_nba_boxscores(spark, tables_dir))
