"""Keep the events store current from a stream of landed NBA fetches.

Landed fetch files are read with Structured Streaming's file source. Each
micro-batch is merged into the committed store by game
(:func:`courtflow.plans.ingest.merge_latest_fetches`), so fetches may arrive in
any order and in any batch sizes. A micro-batch becomes visible at once. A fetch
that lands in several files grows with each micro-batch that brings more of it;
let a trigger take all its files (no ``max_files_per_trigger``) where readers must
not see a part of it.

Restarts resume from the checkpoint. Merging the same rows again writes nothing, so
neither a replay after a crash nor a second checkpoint on the same store repeats or
skips rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.plans import ingest, reports
from courtflow.session import fresh_path
from courtflow.sources import landed, schemas


def start_pbp_stream(
    spark: SparkSession,
    schedule: DataFrame,
    source: str,
    store_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    stream_name: str = "pbp",
):
    """Start the merge stream; returns the ``StreamingQuery``.

    ``source`` is a folder of landed files. A pattern, such as ``{name}.parquet``,
    may also match single files.

    ``available_now`` processes what has landed and stops (the usual
    scheduled-job shape); otherwise the stream keeps polling.
    """
    reader = spark.readStream.schema(schemas.NBA_PBP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed_rows = reader.parquet(source)
    wanted = reports.regular_season_games(schedule)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.join(wanted, "game_id", "left_semi")
        ingest.merge_latest_fetches(spark, rows, store_path, tag=f"stream:{stream_name}:{epoch_id}")

    writer = landed_rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_pbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed NBA events into a new store and return what it holds."""
    root = fresh_path(spark, "pbp-stream")
    query = start_pbp_stream(
        spark,
        landed.read_landed(spark, tables_dir, "schedule"),
        f"{tables_dir}/{{nba_pbp}}.parquet",
        f"{root}/store",
        f"{root}/checkpoint",
    )
    query.awaitTermination()
    return ingest.read_pbp_store(spark, f"{root}/store").select(*ingest.PBP_OUTPUT)
