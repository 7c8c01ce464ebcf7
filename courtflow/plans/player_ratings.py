"""Adjusted plus-minus: each player's effect on the score, given the nine others on court.

A ridge regression per season over its stints. The margin per 100 possessions of a
stint is explained by a home advantage, plus the ratings of the home players, minus
those of the away players; stints weigh by their possessions.

Spark sums the normal equations: a stint adds to the 66 pairs among its ten players and
the home advantage, and the sums are partly made before the shuffle. What is left has
one row per season and pair of players who met, which the size of the league bounds
(some 500 players a season), not the number of events. One small task per season
solves its equations exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.plans import stints

PENALTY = 2000.0

# Stands for the home advantage among the players; below every athlete id.
HOME_ADVANTAGE = -(2**63)


def _five_known(lineup: str) -> Column:
    players = F.col(lineup)
    known = F.array_distinct(F.filter(players, lambda x: x.isNotNull()))
    return (F.size(players) == 5) & (F.size(known) == 5)


def normal_equations(rows: DataFrame) -> DataFrame:
    """Per season and pair of terms (``i`` up to ``j``): summed weights, margins and possessions.

    A term is a player, or the home advantage. Stints with an unknown or repeated
    player on a side, or without possessions, are left out.
    """
    c = F.col
    n = c("home_possessions") + c("away_possessions")

    def sign(player: Column) -> Column:
        at_home = F.array_contains("home_lineup", player).cast("long")
        return at_home - F.array_contains("away_lineup", player).cast("long")

    def term(player: Column, factor: Column) -> Column:
        return F.struct(player.alias("id"), factor.alias("sign"))

    players = F.transform(F.array_union("home_lineup", "away_lineup"), lambda p: term(p, sign(p)))
    advantage = F.array(term(F.lit(HOME_ADVANTAGE).cast("long"), F.lit(1).cast("long")))
    sides = (
        rows.where(_five_known("home_lineup") & _five_known("away_lineup") & (n > 0))
        .select(
            "season",
            n.alias("n"),
            # n times the margin per 100 possessions of one side
            (200 * (c("rated_home_points") - c("rated_away_points"))).alias("margin"),
            F.concat(advantage, players).alias("terms"),
        )
    )
    pairs = (
        sides.select("*", F.explode("terms").alias("a"))
        .select("season", "n", "margin", "a", F.explode("terms").alias("b"))
        .where(c("a.id") <= c("b.id"))
    )
    both = c("a.sign") * c("b.sign")
    return pairs.groupBy("season", c("a.id").alias("i"), c("b.id").alias("j")).agg(
        F.sum(c("n") * both).alias("weight"),
        F.sum(c("margin") * both).alias("margin"),
        F.sum("n").alias("possessions"),
    )


def solve_season(sums: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """The ratings that solve one season's normal equations."""
    ids = np.unique(sums["j"].to_numpy())
    i, j = np.searchsorted(ids, sums["i"]), np.searchsorted(ids, sums["j"])
    matrix = np.zeros((len(ids), len(ids)))
    matrix[i, j] = matrix[j, i] = sums["weight"]
    # The home advantage has the smallest id, so it comes first; it has no penalty.
    matrix[np.arange(1, len(ids)), np.arange(1, len(ids))] += penalty
    right, possessions = np.zeros(len(ids)), np.zeros(len(ids), dtype="int64")
    first = i == 0
    right[j[first]] = sums["margin"][first]
    possessions[j[first]] = sums["possessions"][first]
    ratings = np.linalg.solve(matrix, right)
    return pd.DataFrame(
        {
            "season": sums["season"].iloc[0],
            "athlete_id": ids[1:],
            "possessions": possessions[1:],
            "rating": np.round(ratings[1:], 4) + 0.0,
        }
    )


def rate_players(rows: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Season, player, possessions on court and rating per 100 possessions, from stints."""
    return (
        normal_equations(rows)
        .groupBy("season")
        .applyInPandas(
            lambda sums: solve_season(sums, penalty),
            "season int, athlete_id bigint, possessions bigint, rating double",
        )
    )


def adjusted_plus_minus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's adjusted plus-minus per season of the ESPN feed."""
    return rate_players(stints.stints(spark, tables_dir))
