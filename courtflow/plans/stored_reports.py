"""Counts over what the loads store.

Each job counts exactly the rows a load of the landed tables into an empty
store holds (``ingest.stored_pbp_rows`` / ``stored_comments``),
without writing a store first, so the scan reads only the columns a count
needs. To count what an existing store holds, pass
``ingest.read_pbp_store(spark, path)`` or ``ingest.read_box_store(spark, path)``
to the same functions of :mod:`courtflow.plans.reports`. The counts are
partial aggregations: each task shuffles one row per group it saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.plans import boxscores, ingest, reports
from courtflow.sources import landed


def stored_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events a load of the landed tables stores."""
    return ingest.stored_pbp_rows(
        landed.read_landed(spark, tables_dir, "schedule"), landed.read_nba_pbp(spark, tables_dir)
    )


def stored_comments(schedule: DataFrame, box: DataFrame) -> DataFrame:
    """The comment of every box line that a load of the landed tables stores.

    Each record is cut to its named lines' comments before the latest fetch is
    chosen, so the scan reads two fields of the lists and the shuffle carries one.
    """

    def comments(lines: str) -> Column:
        slugs = F.col(lines)["player_slug"]
        return F.filter(F.col(lines)["comment"], lambda _, i: boxscores.named(F.get(slugs, i)))

    both = F.concat(comments(boxscores.HOME), comments(boxscores.AWAY))
    return (
        box.join(reports.regular_season_games(schedule), "game_id", "left_semi")
        .select("game_id", "fetched_at", both.alias("comments"))
        .groupBy("game_id")
        .agg(F.max_by("comments", "fetched_at").alias("comments"))
        .select(F.explode("comments").alias("comment"))
    )


def count_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored NBA events per game."""
    return reports.count_by_game(stored_events(spark, tables_dir))


def count_by_action_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored NBA events per action type, subtype and first player."""
    return reports.count_by_action_player(stored_events(spark, tables_dir))


def player_season_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events per season, player and action type (team lines left out)."""
    return reports.player_season_event_counts(stored_events(spark, tables_dir))


def count_by_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored NBA box lines per comment (exact text)."""
    return reports.count_by_comment(
        stored_comments(
            landed.read_landed(spark, tables_dir, "schedule"), landed.read_nba_boxscores(spark, tables_dir)
        )
    )


STORED_PBP_SQL = """
wanted AS (
  SELECT DISTINCT game_id FROM schedule
  WHERE season_type_description = 'Regular Season'
),
landed AS (SELECT * FROM nba_pbp WHERE game_id IN (SELECT game_id FROM wanted)),
stored AS (
  SELECT DISTINCT l.* FROM landed l
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM landed GROUP BY game_id) m
    USING (game_id, fetched_at)
)"""

COUNT_BY_GAME_SQL = "WITH " + STORED_PBP_SQL + "\nSELECT game_id, count(*) AS n FROM stored GROUP BY game_id"

COUNT_BY_ACTION_PLAYER_SQL = (
    "WITH "
    + STORED_PBP_SQL
    + """
SELECT action_type, sub_type, player1_id, player1_name, count(*) AS n
FROM stored GROUP BY action_type, sub_type, player1_id, player1_name"""
)

PLAYER_SEASON_EVENT_COUNTS_SQL = (
    "WITH "
    + STORED_PBP_SQL
    + """
SELECT season, player1_id, action_type, count(*) AS n
FROM stored WHERE player1_id IS NOT NULL AND player1_team_id IS NOT NULL
GROUP BY season, player1_id, action_type"""
)

COUNT_BY_COMMENT_SQL = (
    "WITH " + ingest.STORED_BOX_LINES_SQL + "\nSELECT comment, count(*) AS n FROM stored_lines GROUP BY comment"
)
