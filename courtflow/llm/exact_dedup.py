"""Exact deduplication of whole texts that a huge group of copies cannot slow down.

Copies are combined in three steps, each comparing whole texts: within a task
(the map side of the first aggregation), then within one salt of a digest, then
over a digest's salt winners. However many copies a text has, a task sends one
of them, and the last step sees at most ``salts`` per text. Texts are shuffled
twice; finding each document's group takes only ids and digests.

Defined results: NULL counts as the empty text, so all empty texts are copies of
each other. A repeated row is a copy of itself and counts in ``group_size``. A
NULL doc_id never becomes a group's keep_id unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.session import fresh_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 32


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _digests(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    norm = docs.select("doc_id", normalised(F.col("text")).alias("norm"))
    return norm.withColumn("digest", digest(F.col("norm")))


def text_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per digest: how many different texts have it, their smallest doc_id and their rows.

    The result is written once to the shared folder, since callers read it more than once.
    """
    salted = (
        _digests(docs, digest)
        .withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows"))
    )
    # Dealt by digest alone, so that counting a digest's texts needs no further shuffle.
    winners = (
        salted.repartition(F.col("digest"))
        .groupBy("digest", "norm")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("rows").alias("rows"))
    )
    groups = winners.groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"), F.min("keep_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    path = fresh_path(docs.sparkSession, "text-groups")
    groups.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def exact_copies(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS
) -> DataFrame:
    """Every row's doc_id and digest with keep_id (the smallest doc_id of its text), group_size and kept.

    ``digest`` only spreads the work. Texts are compared whole, so that a digest
    shared by different texts changes nothing: their rows are then matched by text.
    """
    groups = text_groups(docs, digest, salts)
    rows = _digests(docs, digest)
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    found = rows.drop("norm").join(groups.filter("texts = 1"), "digest").select(columns)
    shared = groups.filter("texts > 1").select("digest")
    if not shared.isEmpty():
        mixed = rows.join(shared, "digest", "left_semi")
        by_text = mixed.groupBy("norm").agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        found = found.unionByName(mixed.join(by_text, "norm").select(columns))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept: of equal texts the row with the smallest doc_id.

    A row that is there several times stays once.
    """

    def key(digest: Column, doc_id: Column) -> Column:
        return F.concat(digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))

    # One key for the join and for repeated rows, so that both use one shuffle of the documents.
    winners = text_groups(docs).select(key(F.col("digest"), F.col("keep_id")).alias("winner"))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), key(sha256(normalised(docs["text"])), docs["doc_id"]).alias("own")
    )
    return rows.join(winners, rows["own"] == winners["winner"], "left_semi").dropDuplicates(["own"]).select("row.*")


def exact_dedup_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document with the document that stays for its text, and the text's SHA-256."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
