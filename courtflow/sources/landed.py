"""Scans of the landed feeds.

Landed tables live as ``<tables_dir>/<name>.parquet`` (a file or a folder of
files). Each scan uses the declared schema, so only the columns a plan needs
are read and filters on ``season``/``game_id`` reach the Parquet reader.

Some rules depend on the order rows stand in a landed file (the first box
row of a duplicated athlete wins; starters are listed in box order). Spark
rows have no order, so ``with_file_order`` turns the position into data:
the file path and the row index inside that file, both taken from the
Parquet scan's hidden ``_metadata`` column. Neither depends on how files are
split into tasks, unlike ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.sources import schemas

FILE_ORDER = "file_order"


def landed_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(landed_path(tables_dir, name))


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``file_order``: a struct (file path, row index) that sorts like the file."""
    return df.withColumn(
        FILE_ORDER,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def scan_schedule(
    spark: SparkSession,
    tables_dir: str,
    first_season: int = 1996,
    last_season: int = 2025,
) -> DataFrame:
    """Schedule rows of seasons ``first_season..last_season`` (inclusive), repeats kept."""
    sched = read_landed(spark, tables_dir, "schedule")
    return sched.where(F.col("season").between(first_season, last_season))


def read_nba_pbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "nba_pbp")


def read_nba_live_pbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "nba_live_pbp")


def read_nba_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "nba_boxscores")


def read_espn_pbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "espn_pbp")


def read_espn_player_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ESPN box rows with their ``file_order``."""
    return with_file_order(read_landed(spark, tables_dir, "espn_player_box"))
