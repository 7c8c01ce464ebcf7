"""Keep every game's score, ball holder and players on court current from a live stream.

The stream's own state holds each game's latest fetch (:mod:`courtflow.streaming.live_state`),
which sorts out fetches that arrive late, twice or in parts. The games that a micro-batch
changes are worked out again from those rows and written to a store with one row per game.
So a micro-batch costs as much as its own games, however many are stored.

A restart resumes from the checkpoint. A repeated micro-batch finds the state as it was
and writes the same game rows again, of which readers see the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from courtflow.plans import live_feed
from courtflow.session import fresh_path
from courtflow.sources import landed, schemas, store
from courtflow.streaming.live_state import changed_games, use_state_store

LIVE_GAME = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("last_event", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_team_possession", T.BooleanType()),
        T.StructField("home_lineup", T.ArrayType(T.LongType())),
        T.StructField("away_lineup", T.ArrayType(T.LongType())),
        T.StructField("season", T.IntegerType()),
    ]
)


def start_live_stream(
    spark: SparkSession,
    box: DataFrame,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    idle_hours: float = 24,
) -> StreamingQuery:
    """Start the stream; its store and checkpoint lie under ``root``.

    ``source`` is a folder of landed files, or a pattern that matches files.
    ``available_now`` processes what has landed and stops. A stream that runs on frees the
    rows of games that have been quiet for ``idle_hours``; a checkpoint belongs to one kind.
    """
    use_state_store(spark)
    reader = spark.readStream.schema(schemas.LANDED["nba_live_pbp"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        games = batch.persist()  # read several times, while the state must be read once
        state = live_feed.latest_game_state(games, box)
        store.write_batch(state, f"{root}/games", store.new_batch_id(), f"live:{epoch_id}")
        games.unpersist()

    changed = changed_games(reader.parquet(source), None if available_now else idle_hours)
    writer = changed.writeStream.outputMode("update").foreachBatch(each_batch)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_live_games(spark: SparkSession, root: str) -> DataFrame:
    """The current state of every game that the stream has seen."""
    return store.read_current(spark, f"{root}/games", LIVE_GAME).drop("season", "fetched_at")


def stream_live_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed live events into new stores; return each game's final state."""
    root = fresh_path(spark, "live-games")
    box = landed.read_nba_boxscores(spark, tables_dir)
    start_live_stream(spark, box, f"{tables_dir}/{{nba_live_pbp}}.parquet", root).awaitTermination()
    return read_live_games(spark, root)
