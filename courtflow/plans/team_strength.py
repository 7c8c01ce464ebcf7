"""Rate teams by their score margins and the strength of the opponents that they met.

A team's rating is the mean, over its games, of the margin plus the opponent's rating, for
all teams at once. Spark sums games and margins per pair of teams. A season then is one
small system of linear equations, bounded by the number of teams. Its least solution has
ratings that sum to 0 within each group of teams linked by games.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.plans import reports
from courtflow.session import ship_package
from courtflow.sources import landed


def pair_margins(schedule: DataFrame, scores: DataFrame) -> DataFrame:
    """Per season, team and opponent: the number of their games and the sum of the team's margins."""
    c = F.col
    sides = ("home_team_id", "away_team_id")
    games = schedule.where(c("season_type_description") == reports.REGULAR_SEASON).select("game_id", "season", *sides).distinct()
    played = games.where("home_team_id <> away_team_id").join(scores.select("game_id", "home_score", "away_score"), "game_id")
    margin = c("home_score") - c("away_score")
    views = F.array(
        F.struct(c("home_team_id").alias("team_id"), c("away_team_id").alias("opponent"), margin.alias("margin")),
        F.struct(c("away_team_id").alias("team_id"), c("home_team_id").alias("opponent"), (-margin).alias("margin")),
    )
    return (
        played.select("season", F.inline(views))
        .groupBy("season", "team_id", "opponent")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))
    )


def rate(season: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season's teams from their pairwise games."""
    teams, team = np.unique(season["team_id"], return_inverse=True)
    games, margins = np.bincount(team, season["games"]), np.bincount(team, season["margin"])
    system = np.diag(games)
    np.subtract.at(system, (team, np.searchsorted(teams, season["opponent"])), season["games"])
    ratings = np.linalg.lstsq(system, margins, rcond=1e-12)[0]
    return pd.DataFrame(
        {
            "season": season["season"].iloc[0],
            "team_id": teams,
            "games": games.astype("int64"),
            "mean_margin": margins / games,
            "rating": ratings,
        }
    )


def rate_teams(schedule: DataFrame, scores: DataFrame) -> DataFrame:
    """Per season and team: games, mean margin and rating."""
    ship_package(schedule.sparkSession)
    rated = (
        pair_margins(schedule, scores)
        .groupBy("season")
        .applyInPandas(rate, "season int, team_id long, games long, mean_margin double, rating double")
    )
    # Adding 0 turns a rounded -0.0 into 0.0.
    return rated.withColumns({name: F.round(name, 6) + 0.0 for name in ("mean_margin", "rating")})


def team_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of all teams in every season with landed games."""
    return rate_teams(landed.read_landed(spark, tables_dir, "schedule"), reports.game_final_scores(spark, tables_dir))
