"""Keep every player's season totals right while NBA fetches arrive as a stream.

When a game's rows change, the stream hands on the new rows and those that they replace
(:mod:`courtflow.streaming.live_state`). A micro-batch sums both, the replaced ones
negatively, to one row per player and season and appends it to a store. Totals are the
sums over that store. So a later fetch takes back all that the earlier one had added, and
only changed games are read.

A micro-batch that is repeated after a failure finds its own commit and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtflow.plans import reports
from courtflow.session import fresh_path
from courtflow.sources import landed, schemas, store
from courtflow.streaming.live_state import replaced_games, use_state_store

KEYS = ("season", "player_id")
COUNTS = (
    "games",
    "points",
    "field_goals_made",
    "field_goals_attempted",
    "free_throws_made",
    "free_throws_attempted",
    "rebounds",
    "turnovers",
    "fouls",
)
READ = (
    "game_id", "event_num", "fetched_at", "season", "player1_id", "player1_team_id",
    "action_type", "shot_result", "shot_value", "is_field_goal",
)
CHANGE = T.StructType(
    [T.StructField("player_id", T.LongType())]
    + [T.StructField(name, T.LongType()) for name in COUNTS]
    + [T.StructField("season", T.IntegerType())]
)


def total_changes(rows: DataFrame) -> DataFrame:
    """What weighted event rows add to each player's season totals."""
    c = F.col
    action, made, weight = c("action_type"), c("shot_result") == "Made", c("weight")
    shot, free_throw = c("is_field_goal") == 1, action == "Free Throw"

    def count(test: Column) -> Column:
        return F.sum(F.when(test, weight).otherwise(0))

    per_game = (
        rows.where("player1_id is not null and player1_team_id is not null")
        .groupBy("season", c("player1_id").alias("player_id"), "game_id")
        .agg(
            (F.max((weight > 0).cast("int")) - F.max((weight < 0).cast("int"))).alias("games"),
            F.sum(F.when(made, weight * c("shot_value")).otherwise(0)).alias("points"),
            count(shot & made).alias("field_goals_made"),
            count(shot).alias("field_goals_attempted"),
            count(free_throw & made).alias("free_throws_made"),
            count(free_throw).alias("free_throws_attempted"),
            count(action == "Rebound").alias("rebounds"),
            count(action == "Turnover").alias("turnovers"),
            count(action == "Foul").alias("fouls"),
        )
    )
    return per_game.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in COUNTS])


def start_totals_stream(
    spark: SparkSession,
    schedule: DataFrame,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over landed fetch files; its store and checkpoint lie under ``root``."""
    use_state_store(spark)
    reader = spark.readStream.schema(schemas.NBA_PBP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    wanted = reports.regular_season_games(schedule)
    events = reader.parquet(source).select(*READ).join(wanted, "game_id", "left_semi")
    totals = f"{root}/totals"

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        tag = f"totals:{epoch_id}"
        if store.commits(spark, totals).where(F.col("tag") == tag).isEmpty():
            batch_id = store.new_batch_id()
            store.write_rows(total_changes(batch).select(CHANGE.fieldNames()), totals, F.lit(batch_id))
            store.commit_batch(spark, totals, batch_id, 0, tag)

    writer = replaced_games(events).writeStream.outputMode("update").foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every player's season totals so far; players whose rows were all taken back are left out."""
    changes = store.read_committed(spark, f"{root}/totals", CHANGE)
    return changes.groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in COUNTS]).where("games > 0")


def stream_player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed NBA events into a new totals store; return the totals."""
    root = fresh_path(spark, "player-totals")
    schedule = landed.read_landed(spark, tables_dir, "schedule")
    start_totals_stream(spark, schedule, f"{tables_dir}/{{nba_pbp}}.parquet", root).awaitTermination()
    return read_totals(spark, root)


STREAM_PLAYER_TOTALS_SQL = """
WITH latest AS (
  SELECT DISTINCT p.* FROM nba_pbp p
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_pbp GROUP BY game_id) l USING (game_id, fetched_at)
  WHERE game_id IN (SELECT game_id FROM schedule WHERE season_type_description = 'Regular Season')
)
SELECT season, player1_id AS player_id, count(DISTINCT game_id) AS games,
  CAST(coalesce(sum(shot_value) FILTER (shot_result = 'Made'), 0) AS BIGINT) AS points,
  count(*) FILTER (is_field_goal = 1 AND shot_result = 'Made') AS field_goals_made,
  count(*) FILTER (is_field_goal = 1) AS field_goals_attempted,
  count(*) FILTER (action_type = 'Free Throw' AND shot_result = 'Made') AS free_throws_made,
  count(*) FILTER (action_type = 'Free Throw') AS free_throws_attempted,
  count(*) FILTER (action_type = 'Rebound') AS rebounds,
  count(*) FILTER (action_type = 'Turnover') AS turnovers,
  count(*) FILTER (action_type = 'Foul') AS fouls
FROM latest WHERE player1_id IS NOT NULL AND player1_team_id IS NOT NULL GROUP BY ALL"""
