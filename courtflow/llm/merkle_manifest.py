"""A Merkle tree over a dataset: one hash that vouches for every document, and proofs for each.

Every document is a leaf. Within a language the leaves stand by doc_id, and every eight
neighbours become one node, level by level, until one is left. The languages' nodes, in
order of their names, become the root in the same way.

A parent keeps a copy of its running SHA-256 before each of its children. If one child
changes, hashing goes on from the copy kept there, with the new child and those to its
right, so nothing to its left is read again. The root that a copied document leads to
shows whether the copy is right.

Each task works on a block of 4,096 neighbours (four levels), so trees grow by levels and
not by what a task holds. The way back from the root brings every block the hashes that
stand beside its ancestors.

Defined results: NULL values are hashed as ``-``, so they differ from empty ones. Documents
without a language come first, as do those without a doc_id. Repeated rows are leaves of
their own. An empty table has an empty result.
"""

from __future__ import annotations

import hashlib
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.session import fresh_path

RUN = 8
LEVELS = 4
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ABOVE = "array<struct<slot: int, run: array<string>>>"


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each with its length in bytes before it."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """A node over a run of children, with the running hash before each of them."""

    def __init__(self, run: list[str]):
        self.run, self.before = run, []
        running = hashlib.sha256()
        for child in run:
            self.before.append(running.copy())
            running.update(child.encode())
        self.digest = running.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The node's hash if the child in this slot were another."""
        resumed = self.before[slot].copy()
        resumed.update("".join([child, *self.run[slot + 1 :]]).encode())
        return resumed.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.run[:slot] + self.run[slot + 1 :])


def grow(digests: list[str], size: int) -> list[list[Parent]]:
    """The levels of parents over a block of a tree that has ``size`` nodes at this height."""
    levels = []
    while size > 1 and len(levels) < LEVELS:
        levels.append([Parent(digests[i : i + RUN]) for i in range(0, len(digests), RUN)])
        digests, size = [parent.digest for parent in levels[-1]], math.ceil(size / RUN)
    return levels


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """The nodes with their place within their tree, from 0, and the tree's size.

    Rows are sorted over all tasks and counted per task, so a large tree stays spread.
    """
    spark = nodes.sparkSession
    path = fresh_path(spark, "ordered-nodes")
    keys = [F.col(name).asc_nulls_first() for name in ("tree", *order)]
    ordered = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    starts = parts.select(
        "tree",
        "task",
        (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"),
    )
    return ordered.join(starts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def raised(nodes: DataFrame) -> DataFrame:
    """The nodes four levels up, or each tree's last one."""

    def top(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        digests, size = block.sort_by("place").column("digest").to_pylist(), block.column("size")[0].as_py()
        levels = grow(digests, size)
        digest = levels[-1][0].digest if levels else digests[0]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [math.ceil(size / BLOCK)], "digest": [digest]})

    path = fresh_path(nodes.sparkSession, "nodes")
    grouped = blocks(nodes).select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
    grouped.applyInArrow(top, "tree string, place long, size long, digest string").write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def storeys(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of all trees at every fourth level, the last with one node per tree."""
    found = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        found.append(raised(found[-1]))
        largest = math.ceil(largest / BLOCK)
    return found


def lowered(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The runs above each node up to the root, given those above the nodes four levels up."""

    def extend(block: pa.Table, over: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = grow(block.column("digest").to_pylist(), block.column("size")[0].as_py())
        higher = over.column("above")[0].as_py()
        runs = [
            [{"slot": i // RUN**n % RUN, "run": level[i // RUN ** (n + 1)].run} for n, level in enumerate(levels)] + higher
            for i in range(block.num_rows)
        ]
        return pa.table(
            {
                "tree": block.column("tree"),
                "place": block.column("place"),
                "subroot": pa.array([over.column("subroot")[0].as_py()] * len(runs), pa.string()),
                "above": pa.array(runs, pa.list_(pa.struct({"slot": pa.int32(), "run": pa.list_(pa.string())}))),
            }
        )

    path = fresh_path(nodes.sparkSession, "above")
    grouped = blocks(nodes).select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
    over = above.withColumnRenamed("place", "block").groupBy("tree", "block")
    grouped.cogroup(over).applyInArrow(extend, f"tree string, place long, subroot string, above {ABOVE}").write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def proofs(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf's proof, and the root that its copy leads to."""

    def prove(block: pa.Table, over: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests, copies = block.column("digest").to_pylist(), block.column("copy").to_pylist()
        levels = grow(digests, block.column("size")[0].as_py())
        higher = [(step["slot"], Parent(step["run"])) for step in over.column("above")[0].as_py()]
        top = levels[-1][0].digest if levels else digests[0]
        root = higher[-1][1].digest if higher else top
        beside = ["".join(parent.siblings(slot) for slot, parent in higher)]
        for level in reversed(levels):
            beside = [
                parent.siblings(slot) + beside[i] for i, parent in enumerate(level) for slot in range(len(parent.run))
            ]
        roots = []
        for i, (digest, copy) in enumerate(zip(digests, copies, strict=True)):
            if copy != digest:
                for n, level in enumerate(levels):
                    copy = level[i // RUN ** (n + 1)].fold(i // RUN**n % RUN, copy)
                for slot, parent in higher:
                    copy = parent.fold(slot, copy)
                roots.append(copy)
            else:
                roots.append(root)
        return pa.table(
            {
                "doc_id": block.column("doc_id"),
                "leaf": block.column("digest"),
                "subroot": pa.array([over.column("subroot")[0].as_py()] * len(roots), pa.string()),
                "root": pa.array([root] * len(roots), pa.string()),
                "proof_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in beside], pa.string()),
                "folded_root": pa.array(roots, pa.string()),
                "verified": pa.array([found == root for found in roots], pa.bool_()),
            }
        )

    grouped = blocks(leaves).select("tree", "block", "place", "size", "doc_id", "digest", "copy").groupBy("tree", "block")
    over = above.withColumnRenamed("place", "block").groupBy("tree", "block")
    return grouped.cogroup(over).applyInArrow(
        prove,
        "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )


def verify_copy(docs: DataFrame, copied_text: Column) -> DataFrame:
    """Each document's leaf, proof and root, and whether its copied text leads to the same root."""
    spark = docs.sparkSession
    path = fresh_path(spark, "leaves")
    fields = [docs[name] for name in FIELDS]
    # Names sort bytewise, behind those without a language.
    tree = F.coalesce(F.concat(F.lit("="), docs["lang"]), F.lit("-"))
    docs.select(
        tree.alias("tree"),
        docs["doc_id"].cast("long").alias("doc_id"),
        leaf_hash(fields).alias("digest"),
        leaf_hash([*fields[:-1], copied_text]).alias("copy"),
    ).write.parquet(path)
    leaves = placed(spark.read.parquet(path), ["doc_id", "digest", "copy"])
    languages = storeys(leaves)
    subroots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest")
    tops = placed(subroots, ["language"])
    whole = storeys(tops)
    above = whole[-1].select("tree", "place", F.lit("").alias("subroot"), F.array().cast(ABOVE).alias("above"))
    for nodes in reversed(whole[:-1]):
        above = lowered(nodes, above)
    above = above.drop("subroot", "tree").join(tops.select("place", "language", F.col("digest").alias("subroot")), "place")
    above = above.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "above")
    for nodes in reversed(languages[1:-1]):
        above = lowered(nodes, above)
    return proofs(leaves, above)
