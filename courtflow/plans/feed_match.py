"""Match the games of the two feeds, which number games differently.

An ESPN game and an NBA game are the same when season, home and away team agree and
they start at about the same time. Teams are compared by their ESPN ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions.rules import cut_game_id
from courtflow.sources import landed

MATCHUP = ["season", "home", "away"]

# Games of one matchup are days apart, while start times differ by some minutes.
MAX_GAP_HOURS = 12


def espn_games(pbp: DataFrame) -> DataFrame:
    """One row per ESPN game: season and teams of its first event, and its earliest clock time."""

    def first(name: str):
        return F.min_by(name, "sequence_number")

    return pbp.groupBy(cut_game_id(F.col("game_id")).alias("game_id")).agg(
        first("season").alias("season"),
        first("home_team_id").alias("home"),
        first("away_team_id").alias("away"),
        F.min("wallclock").alias("start"),
    )


def scheduled_games(schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """Scheduled games with the ESPN ids of both teams, listed once at their earliest time."""
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("espn_team_id").alias("home"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("espn_team_id").alias("away"))
    return (
        schedule.join(home, "home_team_id")
        .join(away, "away_team_id")
        .groupBy(*MATCHUP, F.col("game_id").alias("nba_game_id"))
        .agg(F.min("game_date_time_utc").alias("scheduled"))
    )


def match_games(pbp: DataFrame, schedule: DataFrame, teams: DataFrame) -> DataFrame:
    """Each ESPN game with its NBA game and the number of games that have the same season and teams.

    The nearest game in time wins if it is at most ``MAX_GAP_HOURS`` away. An ESPN
    game without clock times matches only if there is no choice.
    """
    c = F.col
    gap = F.abs(F.unix_micros("start") - F.unix_micros("scheduled"))
    near = F.when(gap <= MAX_GAP_HOURS * 3_600_000_000, F.struct(gap.alias("gap"), "nba_game_id"))
    return (
        espn_games(pbp)
        .join(scheduled_games(schedule, teams), MATCHUP, "left")
        .groupBy("game_id")
        .agg(
            F.min(near)["nba_game_id"].alias("nearest"),
            F.min("nba_game_id").alias("smallest"),
            F.count("nba_game_id").alias("candidates"),
            F.first("start").alias("start"),
        )
        .select(
            "game_id",
            F.when(c("start").isNotNull(), c("nearest"))
            .when(c("candidates") == 1, c("smallest"))
            .alias("nba_game_id"),
            "candidates",
        )
    )


def match_feed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NBA game that each ESPN game shows."""
    return match_games(
        landed.read_espn_pbp(spark, tables_dir),
        landed.read_landed(spark, tables_dir, "schedule"),
        landed.read_landed(spark, tables_dir, "teams"),
    )


MATCH_FEED_GAMES_SQL = """
WITH numbered AS (
  SELECT substring(CAST(game_id AS VARCHAR), 1, 9) AS game, season, home_team_id, away_team_id,
         row_number() OVER (PARTITION BY substring(CAST(game_id AS VARCHAR), 1, 9) ORDER BY sequence_number) AS n,
         min(wallclock) OVER (PARTITION BY substring(CAST(game_id AS VARCHAR), 1, 9)) AS start
  FROM espn_pbp
),
listed AS (
  SELECT s.game_id AS nba_game_id, s.season, h.espn_team_id AS home, a.espn_team_id AS away,
         min(s.game_date_time_utc) AS scheduled
  FROM schedule s JOIN teams h ON h.team_id = s.home_team_id JOIN teams a ON a.team_id = s.away_team_id
  GROUP BY ALL
),
ranked AS (
  SELECT game, start, nba_game_id, scheduled, count(nba_game_id) OVER (PARTITION BY game) AS candidates,
         row_number() OVER (PARTITION BY game ORDER BY abs(epoch_us(start) - epoch_us(scheduled)), nba_game_id) AS place
  FROM numbered LEFT JOIN listed
    ON listed.season = numbered.season AND home = home_team_id AND away = away_team_id
  WHERE n = 1
)
SELECT game AS game_id,
  CASE WHEN start IS NULL AND candidates = 1 THEN nba_game_id
       WHEN scheduled BETWEEN start - INTERVAL 12 HOUR AND start + INTERVAL 12 HOUR THEN nba_game_id END AS nba_game_id,
  candidates
FROM ranked WHERE place = 1"""
