"""Near-duplicate documents by word shingles, found with a chosen-path similarity join.

Documents are linked if their sets of distinct word runs have a Jaccard similarity of
at least ``similarity``. Equal sets are one node of the graph, however many documents
share them, and everything below works on these classes.

1. Every class gets a signature of minwise hashes. Each of several independent trees
   walks a few of its coordinates: the values met so far choose the next one. Classes
   that meet in a tree's node share the hashes on its path, as similar sets do. Depth
   grows with the number of classes and the number of trees follows from ``recall``.
2. Within a node, a class that resembles the average member is compared with all others
   at once and leaves with everything it leads to. What is left branches by further
   coordinates until nodes are small, and those are compared exhaustively. The
   signatures only tell which classes may be linked.
3. Classes that may be linked, directly or through others, come together with their full
   sets, where every link is confirmed exactly. A large group is dealt as pairs of blocks,
   so that no task holds it whole.

Searching goes outwards from one member at a time and leaves out what is already
reached, so that a group of copies gives as many links as members, not all its pairs.

Defined results: NULL and texts without words have an empty set and are linked with
nothing. A text with fewer words than a run has them as its one run. A repeated row
belongs to its copy's component. Rows without a doc_id never name a component that has
others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.components import connected_components
from courtflow.llm.wordhash import BASE, mix, sized_slices, text_bytes, word_hashes, word_spans
from courtflow.session import fresh_path

SHINGLE_WORDS = 3
SIMILARITY = 0.85
RECALL = 0.9999
COORDINATES = 128
SMALL_NODE = 64
BRANCHES = 3
BLOCK_ROWS = 2048
ORDERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def text_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, A-Z lower-cased, as sorted 64-bit hashes."""
    data, at = text_bytes(texts)
    starts, ends, first = word_spans(data, at)
    hashes = word_hashes(data, starts, ends)
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        own = hashes[begin:end]
        length = min(words, len(own))
        runs = np.full(len(own) - length + 1 if length else 0, length, np.uint64)
        for offset in range(length):
            runs = mix(runs * np.uint64(BASE) + own[offset : offset + len(runs)])
        sets.append(np.unique(runs))
    return sets


def signature(members: np.ndarray) -> np.ndarray:
    """The least member under each of the coordinates' orders."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for part in np.array_split(members, len(members) // 4096 + 1):
        np.minimum(least, (part[:, None] * ORDERS).min(0), out=least)
    return least


def set_key(members: np.ndarray) -> bytes:
    """192 bits that equal sets share."""
    return members.sum().tobytes() + mix(members ^ np.uint64(BASE)).sum().tobytes() + len(members).to_bytes(8, "big")


def set_table(docs: DataFrame, words: int, trees: int, depth: int) -> DataFrame:
    """Each row's doc_id, set size, set_key, tree nodes and signature (a byte a coordinate), written once.

    The last three are NULL for empty sets.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sized_slices(batch, "text"):
                sets = text_sets(part.column("text"), words)
                least = [signature(s) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_key": pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                        "nodes": pa.array(
                            [None if x is None else tree_nodes(x, trees, depth).view(np.int64) for x in least],
                            pa.list_(pa.int64()),
                        ),
                        "marks": pa.array(
                            [None if x is None else (x & np.uint64(255)).astype(np.uint8).tobytes() for x in least],
                            pa.binary(),
                        ),
                    }
                )

    schema = "doc_id long, n_shingles long, set_key binary, nodes array<long>, marks binary"
    path = fresh_path(docs.sparkSession, "shingle-sets")
    docs.select("doc_id", "text").mapInArrow(compute, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def tree_shape(sets: int, similarity: float, recall: float) -> tuple[int, int]:
    """Number and depth of the trees: trees enough for the recall, one level per thousandfold."""
    depth = max(1, math.ceil(math.log10(max(sets, 1)) / 3))
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth)), depth


def tree_nodes(least: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """The node that each tree's path leads a signature to."""
    paths = mix(np.arange(1, trees + 1, dtype=np.uint64))
    for _ in range(depth):
        chosen = (paths % np.uint64(COORDINATES)).astype(np.int64)
        paths = mix(paths * np.uint64(BASE) + least[chosen])
    return paths


def search(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all that ``near`` links; it tells which of the given members are near one."""
    left, ones, others = np.arange(size), [], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            found = near(one, left)
            ones.append(np.full(found.sum(), one))
            others.append(left[found])
            reached.extend(left[found])
            left = left[~found]
    return ones, others


def node_links(ids: np.ndarray, marks: np.ndarray, least_share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (a, b) that connect members of one node whose signatures agree in ``least_share`` of all places.

    Branches find the same links again. Only those that join what was apart are kept,
    so a node has fewer links than members.
    """
    above = list(range(len(ids)))

    def top(one: int) -> int:
        while above[one] != one:
            above[one] = one = above[above[one]]
        return one

    for ones, others in branch_links(np.arange(len(ids)), marks, least_share):
        new = np.zeros(len(others), bool)
        for i, (one, other) in enumerate(zip(ones.tolist(), others.tolist(), strict=True)):
            a, b = top(one), top(other)
            new[i] = a != b
            above[b] = a
        yield ids[ones[new]], ids[others[new]]


def branch_links(ids: np.ndarray, marks: np.ndarray, least_share: float, path: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The links that each branch below a node finds; several may find the same."""
    need = least_share * COORDINATES

    while len(ids) > SMALL_NODE:
        counts = np.stack([np.bincount(marks[:, i], minlength=256) for i in range(COORDINATES)])
        average = counts[np.arange(COORDINATES), marks].mean(1) / len(ids)
        if average.max() < least_share:
            break
        # A member like most others: follow it to everything it leads to, which then leaves the node.
        reached, inside = [int(average.argmax())], np.ones(len(ids), bool)
        inside[reached] = False
        while reached:
            one = reached.pop()
            left = np.flatnonzero(inside)
            found = left[(marks[left] == marks[one]).sum(1) >= need]
            yield np.full(len(found), ids[one]), ids[found]
            inside[found] = False
            reached.extend(found.tolist())
        ids, marks = ids[inside], marks[inside]
    if len(ids) <= SMALL_NODE:
        ones, others = search(len(ids), lambda one, left: (marks[left] == marks[one]).sum(1) >= need)
        for a, b in zip(ones, others, strict=True):
            yield ids[a], ids[b]
        return
    for branch in range(BRANCHES):
        child = int(mix(np.array([path * BRANCHES + branch], np.uint64))[0])
        values = marks[:, child % COORDINATES]
        order = np.argsort(values, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
            if 1 < len(part) < len(ids):
                yield from branch_links(ids[part], marks[part], least_share, (child + int(values[part[0]])) % 2**60)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each key, from batches sorted by their column ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("key").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)] if len(keys) else []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column("key")[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def pairs(links: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for a, b in links:
        if len(a):
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def possible_links(classes: DataFrame, similarity: float) -> DataFrame:
    """Links that connect the documents (one per class) whose signatures are similar enough."""
    # Four standard deviations of the estimate below the least similarity.
    least_share = similarity - 4 * math.sqrt(similarity * (1 - similarity) / COORDINATES)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in grouped(batches):
            if node.num_rows > 1:
                marks = np.frombuffer(b"".join(node.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
                yield from pairs(node_links(node.column("first_id").to_numpy(), marks, least_share))

    placed = classes.select(F.explode("nodes").alias("key"), "first_id", "marks")
    return placed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def exact_links(members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links between documents of one ``key`` whose full sets are similar enough."""
    percent = round(similarity * 100)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sized_slices(batch, "text"):
                held = [s.tobytes() for s in text_sets(part.column("text"), words)]
                columns = [part.column("doc_id"), part.column("root"), part.column("blocks"), pa.array(held, pa.large_binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "root", "blocks", "members"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches):
            ids = group.column("doc_id").to_numpy()
            held = [np.frombuffer(s, np.uint64) for s in group.column("members").to_pylist()]
            sizes = np.array([len(s) for s in held])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            names, numbers = np.unique(np.concatenate(held), return_inverse=True)
            marked = np.zeros(len(names), bool)

            def near(one: int, left: np.ndarray) -> np.ndarray:
                own = numbers[starts[one] : starts[one + 1]]
                marked[own] = True
                near_size = 100 * np.minimum(sizes[left], sizes[one]) >= percent * np.maximum(sizes[left], sizes[one])
                shared = np.zeros(len(left), np.int64)
                for i in np.flatnonzero(near_size):
                    shared[i] = np.count_nonzero(marked[numbers[starts[left[i]] : starts[left[i] + 1]]])
                marked[own] = False
                return 100 * shared >= percent * (sizes[left] + sizes[one] - shared)

            yield from pairs((ids[a], ids[b]) for a, b in zip(*search(len(ids), near), strict=True))

    held = members.mapInArrow(sets, "doc_id long, root long, blocks long, members binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    dealt = held.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))
    return (
        dealt.select(key.alias("key"), "doc_id", "members")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(confirm, "a long, b long")
    )


def similar_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Every row's doc_id, n_shingles and component_id, the smallest doc_id that its links lead to."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    trees_of = tree_shape(docs.count(), similarity, recall)
    rows = set_table(docs, words, *trees_of)
    path = fresh_path(spark, "set-classes")
    of_set = F.struct("doc_id", "nodes", "marks")
    rows.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min(of_set).alias("first")).select(
        "set_key", F.col("first.doc_id").alias("first_id"), "first.nodes", "first.marks"
    ).write.parquet(path)
    classes = spark.read.parquet(path)
    loose = connected_components(possible_links(classes, similarity))
    members = loose.union(loose.select("root", "root").distinct()).toDF("doc_id", "root")
    sizes = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    # Members grow with the corpus, so they are never broadcast.
    texts = docs.join(members.join(sizes, "root").hint("merge"), "doc_id")
    links = exact_links(texts, words, similarity)
    roots = connected_components(links)
    found = classes.join(roots, classes["first_id"] == roots["node"], "left").select(
        F.col("set_key").alias("of"), F.coalesce("root", "first_id").alias("root")
    )
    return rows.join(found, rows["set_key"] == found["of"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def shingle_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's number of word runs, its component of near copies and whether it stays for it."""
    found = similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
