"""Mixing sources to target weights by capped water-filling and seeded repetition.

Each source gets a share of the mix in proportion to its weight, but no more than
``max_epochs`` times what it holds; what a capped source leaves over goes to the
others by weight, until no source is above its cap. A source is then taken whole
as often as its target allows, and the rest of the target comes from documents
in the order of a seeded hash. That order is cut at one hash per source, so
whether a document is repeated depends on nothing but its id and its source.

Everything is DataFrame expressions. Documents are shuffled only as rows of
(source, hash, size), dealt by ranges of the hash, so that one large source is
spread over many tasks.

Defined results: a NULL text has size 0, a NULL source is a source of its own, a
source without words has target 0, and rows with one id and source are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.session import fresh_path

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3.0
SPAN_BITS = 12
SEED = 17
SALTS = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... cycle, repeating, over the distinct sources by code point, NULL last.

    The window sorts one row per source in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source", ((F.row_number().over(order) - 1) % cycle + 1).cast("double").alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight); the targets add up to all sizes.

    Each pass fixes the sources whose share is above their cap and shares what is
    left among the others. The driver only sees sums over all sources.
    """
    cap = F.col("source_size") * max_epochs
    level, total = 0.0, sources.agg(F.sum("source_size")).first()[0] or 0
    while total:
        capped = F.col("weight") * level >= cap
        fixed, weight = sources.agg(
            F.sum(F.when(capped, cap).otherwise(0.0)), F.sum(F.when(~capped, F.col("weight")).otherwise(0.0))
        ).first()
        raised = (total - fixed) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def _place(seed: int) -> Column:
    """A document's place in the seeded order, from 0 up to 2**63."""
    return F.expr(f"shiftrightunsigned(xxhash64({seed}, doc_id), 1)")


def mix_plan(docs: DataFrame, weights=cycled_weights, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, and the last place that gets one more.

    ``weights`` maps the table of distinct sources to rows of (source, weight).
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    rows = written(
        docs.select("source", _place(seed).alias("place"), word_count(F.col("text")).alias("size")), "mix-rows"
    ).withColumn("span", F.expr(f"shiftright(place, {63 - SPAN_BITS})"))
    spans = written(rows.groupBy("source", "span").agg(F.sum("size").alias("size")), "mix-spans")
    sizes = spans.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights(sizes.select("source")).withColumnRenamed("source", "named")
    weighted = written(sizes.join(named, F.expr("source <=> named")).drop("named"), "mix-sources")
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = water_fill(weighted, max_epochs).withColumn("whole", whole)

    # The span in which the rest of a source's target ends, and the words before that span.
    rest = targets.select(
        F.col("source").alias("of"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest")
    )
    before = F.sum("size").over(Window.partitionBy("source").orderBy("span")) - F.col("size")
    last = (
        spans.withColumn("before", before)
        .join(rest, F.expr("source <=> of"))
        .filter("rest > 0 and before < rest")
        .groupBy("of", "rest")
        .agg(F.max_by("before", "span").alias("before"), F.max("span").alias("last_span"))
    )
    # Within it, documents count while at least half of their words still fit.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    cuts = (
        rows.join(last, F.expr("source <=> of and span = last_span"))
        .withColumn("middle", F.col("before") + upto - F.col("size") / 2)
        .groupBy("of", "last_span")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("cut"))
        .select("of", F.coalesce("cut", F.expr(f"shiftleft(last_span, {63 - SPAN_BITS}) - 1")).alias("cut"))
    )
    return targets.join(cuts, F.expr("source <=> of"), "left").drop("of", "weight")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows of (row, copies, and the plan's columns), where ``row`` holds all columns of a document."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), _place(seed).alias("place"))
    rows = rows.withColumn("salt", F.col("place") % SALTS)
    # Every source's row is there once per salt, so that a large source is dealt to many tasks.
    plan = plan.withColumn("of_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    copies = F.col("whole") + F.coalesce(F.col("place") <= F.col("cut"), F.lit(False)).cast("long")
    return rows.join(plan, F.expr("row.source <=> source and salt = of_salt")).withColumn("copies", copies)


def mix_documents(docs: DataFrame, weights=cycled_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered from 1 in ``repetition``."""
    mixed = with_copies(docs, mix_plan(docs, weights, max_epochs)).filter("copies > 0")
    numbers = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("repetition")
    columns = [F.col("row").getField(name).alias(name) for name in docs.columns if name != "repetition"]
    return mixed.select(*columns, numbers)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2, 3 repeating."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    size = word_count(F.col("row.text"))
    return with_copies(docs, mix_plan(docs)).select(
        F.col("row.doc_id").alias("doc_id"),
        size.alias("size"),
        "source_size",
        "target",
        (size * F.col("copies")).alias("taken"),
    )
