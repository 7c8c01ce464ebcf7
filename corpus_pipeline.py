"""From raw documents to a training corpus, in five stages.

Each stage takes all documents that the one before kept and returns those that it
keeps, with the columns of ``documents``. ``run`` writes every stage's result to the
shared folder and reads it again, so that a lost executor repeats one stage at most.
The last stage repeats documents of small sources and numbers the copies in ``repetition``.

Defined results: NULL and empty texts are copies of each other, so one of them reaches the
mix, which takes it as often as it takes the whole of its source. Without labels the first
stage keeps every document. Documents without a doc_id go through all stages; exact copies among them go.
Columns beside those of ``documents`` stay as they are, but for one named ``repetition``,
which the mix replaces. No documents give an empty corpus with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtflow.llm.decontamination import drop_leaks
from courtflow.llm.exact_dedup import drop_copies
from courtflow.llm.quality_classifier import feature_table, keep_quality, learn_quality
from courtflow.llm.simhash_dedup import drop_near_copies
from courtflow.llm.source_mix import mix_documents
from courtflow.session import fresh_path


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels beside the documents."""
    model = learn_quality(feature_table(docs), spark.read.parquet(f"{tables}/labels.parquet"))
    return keep_quality(docs, model)


def drop_equal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every text."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as often as their source's share of the mix takes them."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_equal),
    ("simhash near-dedup", drop_similar),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus-stage")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
