"""Schedule scans, load planning and grouped counts.

All of these are one scan plus a partial (map-side) aggregation, so the
shuffle carries one row per group per task, not the events themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.functions import rules
from courtflow.plans import api_feed
from courtflow.sources import landed

REGULAR_SEASON = "Regular Season"


# ------------------------------------------------------------------ stages


def regular_season_games(schedule: DataFrame) -> DataFrame:
    """Distinct game ids labelled exactly 'Regular Season' (case and blanks count)."""
    return schedule.where(F.col("season_type_description") == REGULAR_SEASON).select("game_id").distinct()


def landed_games(pbp: DataFrame) -> DataFrame:
    """Distinct game ids that have landed events, whatever their type or fetches."""
    return pbp.select("game_id").distinct()


def pending_games(schedule: DataFrame, pbp: DataFrame) -> DataFrame:
    """Regular-season games without landed events (exact text ids)."""
    return regular_season_games(schedule).join(landed_games(pbp), "game_id", "left_anti")


def scheduled_per_season(schedule: DataFrame) -> DataFrame:
    return (
        schedule.where(F.col("season_type_description") == REGULAR_SEASON)
        .groupBy("season")
        .agg(F.count_distinct("game_id").alias("scheduled"))
    )


# ------------------------------------------------------------------ jobs


def scan_schedule(
    spark: SparkSession, tables_dir: str, first_season: int = 1996, last_season: int = 2025
) -> DataFrame:
    """Schedule rows of a season range, repeats kept."""
    return landed.scan_schedule(spark, tables_dir, first_season, last_season).select(
        "game_id", "season", "season_type_description", "game_status"
    )


def filter_regular_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regular_season_games(landed.read_landed(spark, tables_dir, "schedule"))


def distinct_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_games(landed.read_nba_pbp(spark, tables_dir))


def new_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_games(
        landed.read_landed(spark, tables_dir, "schedule"), landed.read_nba_pbp(spark, tables_dir)
    )


def season_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule season with its 'YYYY-YY' name."""
    seasons = landed.read_landed(spark, tables_dir, "schedule").select("season").distinct()
    return seasons.select("season", rules.season_label(F.col("season")).alias("label"))


def running_game_total(
    spark: SparkSession, tables_dir: str, first_season: int = 1996, last_season: int = 2025
) -> DataFrame:
    """Scheduled regular-season games per season and their running total.

    The running sum is a window over the per-season counts (one row per
    season), never over games.
    """
    sched = landed.scan_schedule(spark, tables_dir, first_season, last_season)
    per_season = scheduled_per_season(sched)
    return per_season.withColumn(
        "total_games",
        F.sum("scheduled").over(
            Window.orderBy("season").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season: regular-season games scheduled, landed, pending, and the landed total."""
    schedule = landed.read_landed(spark, tables_dir, "schedule")
    pbp = landed.read_nba_pbp(spark, tables_dir)
    landed_ids = landed_games(pbp)
    scheduled = (
        schedule.where(F.col("season_type_description") == REGULAR_SEASON)
        .select("season", "game_id")
        .distinct()
    )
    per_season = (
        scheduled.join(landed_ids.withColumn("landed", F.lit(True)), "game_id", "left")
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count_if(F.col("landed").isNotNull()).alias("stored"),
        )
    )
    stored_total = landed_ids.select(F.count(F.lit(1))).scalar()
    return per_season.select(
        "season",
        "scheduled",
        "stored",
        (F.col("scheduled") - F.col("stored")).alias("pending"),
        stored_total.alias("stored_total"),
        (F.col("scheduled") == F.col("stored")).alias("complete"),
    )


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For games fetched more than once: fetches, events of the first, events only in later ones."""
    pbp = landed.read_nba_pbp(spark, tables_dir)
    games = (
        pbp.groupBy("game_id")
        .agg(F.count_distinct("fetched_at").alias("n_fetches"), F.min("fetched_at").alias("first_at"))
        .where(F.col("n_fetches") >= 2)
    )
    first_seen = pbp.groupBy("game_id", "event_num").agg(F.min("fetched_at").alias("seen_at"))
    return (
        first_seen.join(games, "game_id")
        .groupBy("game_id", "n_fetches")
        .agg(
            F.count_if(F.col("seen_at") == F.col("first_at")).alias("first_fetch_events"),
            F.count_if(F.col("seen_at") > F.col("first_at")).alias("late_events"),
        )
        .select("game_id", "n_fetches", "first_fetch_events", "late_events")
    )


def game_final_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final score (row with the largest event number), event count and periods per game."""
    cur = api_feed.current_fetch(landed.read_nba_pbp(spark, tables_dir))
    return (
        cur.groupBy("game_id")
        .agg(
            F.max_by(F.struct("home_score", "away_score"), "event_num").alias("s"),
            F.count(F.lit(1)).alias("n_events"),
            F.max("period").alias("periods"),
        )
        .select("game_id", "s.home_score", "s.away_score", "n_events", "periods")
    )


def team_possession_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possession endings per season and team, by kind."""
    clean = api_feed.clean_api_events(landed.read_nba_pbp(spark, tables_dir))
    flags = api_feed.flag_api_events(clean)
    return flags.groupBy("season", F.col("new_team_id").alias("team")).agg(
        F.count_if("is_possession_end").alias("ends"),
        F.count_if("is_turnover").alias("turnovers"),
        F.count_if("is_defensive_rebound").alias("defensive_rebounds"),
        F.count_if("is_made_fg_no_and1").alias("made_fg_no_and1"),
        F.count_if("is_final_ft").alias("final_fts"),
    )


# Counts over stored tables ---------------------------------------------------


def count_by_game(stored: DataFrame) -> DataFrame:
    return stored.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))


def count_by_action_player(stored: DataFrame) -> DataFrame:
    return stored.groupBy("action_type", "sub_type", "player1_id", "player1_name").agg(
        F.count(F.lit(1)).alias("n")
    )


def count_by_comment(stored_box: DataFrame) -> DataFrame:
    return stored_box.groupBy("comment").agg(F.count(F.lit(1)).alias("n"))


def player_season_event_counts(stored: DataFrame) -> DataFrame:
    return (
        stored.where(F.col("player1_id").isNotNull() & F.col("player1_team_id").isNotNull())
        .groupBy("season", "player1_id", "action_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ------------------------------------------------------------------ reference SQL

SCAN_SCHEDULE_SQL = """
SELECT game_id, season, season_type_description, game_status
FROM schedule WHERE season BETWEEN 1996 AND 2025"""

FILTER_REGULAR_SEASON_SQL = """
SELECT DISTINCT game_id FROM schedule WHERE season_type_description = 'Regular Season'"""

DISTINCT_GAMES_SQL = "SELECT DISTINCT game_id FROM nba_pbp"

NEW_GAMES_SQL = """
SELECT DISTINCT game_id FROM schedule WHERE season_type_description = 'Regular Season'
EXCEPT SELECT game_id FROM nba_pbp"""

SEASON_LABEL_SQL = """
SELECT DISTINCT season, printf('%d-%02d', season, (season + 1) % 100) AS label FROM schedule"""

RUNNING_GAME_TOTAL_SQL = """
WITH s AS (
  SELECT season, count(DISTINCT game_id) AS scheduled FROM schedule
  WHERE season_type_description = 'Regular Season' AND season BETWEEN 1996 AND 2025
  GROUP BY season
)
SELECT season, scheduled, CAST(sum(scheduled) OVER (ORDER BY season) AS BIGINT) AS total_games FROM s"""

INGEST_PROGRESS_SQL = """
WITH s AS (
  SELECT DISTINCT season, game_id FROM schedule WHERE season_type_description = 'Regular Season'
),
l AS (SELECT DISTINCT game_id FROM nba_pbp),
per AS (
  SELECT season, count(*) AS scheduled,
         count(*) FILTER (WHERE game_id IN (SELECT game_id FROM l)) AS stored
  FROM s GROUP BY season
)
SELECT season, scheduled, stored, scheduled - stored AS pending,
       (SELECT count(*) FROM l) AS stored_total, scheduled = stored AS complete
FROM per"""

LATE_EVENTS_SQL = """
WITH g AS (
  SELECT game_id, count(DISTINCT fetched_at) AS n_fetches, min(fetched_at) AS first_at
  FROM nba_pbp GROUP BY game_id HAVING count(DISTINCT fetched_at) >= 2
),
e AS (SELECT game_id, event_num, min(fetched_at) AS seen_at FROM nba_pbp GROUP BY game_id, event_num)
SELECT game_id, n_fetches,
       count(*) FILTER (WHERE seen_at = first_at) AS first_fetch_events,
       count(*) FILTER (WHERE seen_at > first_at) AS late_events
FROM e JOIN g USING (game_id) GROUP BY game_id, n_fetches"""

GAME_FINAL_SCORES_SQL = (
    "WITH "
    + api_feed.CURRENT_FETCH_SQL
    + """
SELECT game_id, arg_max(home_score, event_num) AS home_score, arg_max(away_score, event_num) AS away_score,
       count(*) AS n_events, max(period) AS periods
FROM current_fetch GROUP BY game_id"""
)

TEAM_POSSESSION_ENDS_SQL = (
    "WITH "
    + api_feed.FLAGS_SQL
    + """
SELECT season, new_team_id AS team,
       count(*) FILTER (WHERE is_possession_end) AS ends,
       count(*) FILTER (WHERE is_turnover) AS turnovers,
       count(*) FILTER (WHERE is_defensive_rebound) AS defensive_rebounds,
       count(*) FILTER (WHERE is_made_fg_no_and1) AS made_fg_no_and1,
       count(*) FILTER (WHERE is_final_ft) AS final_fts
FROM flags GROUP BY season, new_team_id"""
)
