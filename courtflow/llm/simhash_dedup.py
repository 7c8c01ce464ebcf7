"""SimHash near-duplicates: documents whose fingerprints differ in a few bits.

A fingerprint has a bit set if more than half of the text's shingle hashes have it.
Equal fingerprints are one node of the graph, however many documents share them.

To find pairs without comparing all, the 64 bits are cut into blocks: if at most
``bits`` bits differ, some ``blocks - bits`` blocks are equal, so every close pair
meets in a bucket of such blocks. Within a bucket, each fingerprint's distances to
fixed reference fingerprints form a table. Two fingerprints whose distances to any
reference differ by more than ``bits`` cannot be close, and only the pairs that pass
are compared. (References alone can't deal pairs to tasks: nearly all fingerprints
are about 32 bits from any of them.) A large bucket is searched outwards from one
member at a time, which leaves out of further comparisons what is already linked, so
that a group of near copies gives as many links as members, not all its pairs.

Defined results: NULL and empty texts have fingerprint 0 and are linked like others;
a repeated row belongs to its copy's component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.components import connected_components
from courtflow.llm.wordhash import BASE, mix, sized_slices
from courtflow.session import fresh_path

SHINGLE_WORDS = 4
BITS = 4
BLOCKS = 7
HASH_SEED = 42
REFERENCES = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(BASE))
SMALL_BUCKET = 4


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words in ASCII lower case; a shorter text is one run."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return []
    joined, ends, end = b" ".join(parts), [], -1
    for part in parts:
        end += len(part) + 1
        ends.append(end)
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[min(words, len(parts)) - 1 :], strict=False)]


def fingerprints(texts: list[str | None], words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text, as a signed 64-bit number."""
    hashes = [np.array(shingle_hashes(text, words), np.uint64) for text in texts]
    sums = [np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0) * 2 > len(h) for h in hashes]
    return np.packbits(np.array(sums, bool).reshape(-1, 64), axis=1, bitorder="little").view(np.int64).ravel()


def fingerprint_table(docs: DataFrame, words: int) -> DataFrame:
    """Rows of doc_id and fingerprint, written once to the shared folder."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sized_slices(batch, "text"):
                prints = pa.array(fingerprints(part.column("text").to_pylist(), words))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), prints], ["doc_id", "fingerprint"])

    path = fresh_path(docs.sparkSession, "fingerprints")
    docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def bucket_keys(fingerprint: Column, bits: int, blocks: int) -> Column:
    """One key for every choice of ``blocks - bits`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - bits)):
        mask = sum(chosen)
        signed = mask - 2**64 if mask >= 2**63 else mask
        keys.append(F.xxhash64(F.lit(number), fingerprint.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def _close(prints: np.ndarray, table: np.ndarray, one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    """Which of the pairs differ in at most ``bits`` bits: by the table first, then by their own bits."""
    passed = np.flatnonzero(np.abs(table[one] - table[other]).max(1, initial=0) <= bits)
    exact = np.bitwise_count(prints[one[passed]] ^ prints[other[passed]]) <= bits
    found = np.zeros(len(one), bool)
    found[passed[exact]] = True
    return found


def bucket_links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints within each bucket; rows are sorted by key."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    size_of = np.repeat(sizes, sizes)
    shared = size_of > 1
    keys, prints, size_of = keys[shared], prints[shared], size_of[shared]
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SMALL_BUCKET):
        one = np.flatnonzero((keys[step:] == keys[:-step]) & (size_of[step:] <= SMALL_BUCKET))
        found = _close(prints, table, one, one + step, bits)
        ones.append(one[found])
        others.append(one[found] + step)
    at = 0
    while at < len(keys):
        size = size_of[at]
        if size > SMALL_BUCKET:
            left, reached = np.arange(at, at + size), []
            while len(left):
                if not reached:
                    reached, left = [left[0]], left[1:]
                one = reached.pop()
                found = _close(prints, table, np.full(len(left), one), left, bits)
                ones.append(np.full(found.sum(), one))
                others.append(left[found])
                reached.extend(left[found])
                left = left[~found]
        at += size
    return prints[np.concatenate(ones)], prints[np.concatenate(others)]


def close_links(nodes: DataFrame, bits: int = BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``bits`` bits apart, directly or through others."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = bucket_links(keys[:upto], prints[:upto], bits)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if whole:
                yield links(whole)
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(len(keys))

    keyed = nodes.select("fingerprint", F.explode(bucket_keys(F.col("fingerprint"), bits, blocks)).alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = BITS, blocks: int = BLOCKS) -> DataFrame:
    """Every row's doc_id and fingerprint with component_id, the smallest doc_id its links lead to."""
    rows = fingerprint_table(docs, words)
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(nodes.select("fingerprint"), bits, blocks))
    grouped = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("root", "fingerprint").alias("root"), "first_id"
    )
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    path = fresh_path(docs.sparkSession, "components")
    grouped.join(least, "root").select("of", "component_id").write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    return rows.join(members, rows["fingerprint"] == members["of"]).drop("of")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = BITS) -> DataFrame:
    """The documents with one of each component, the smallest doc_id, and all their columns.

    Rows that share that doc_id stay together; rows without a doc_id all stay.
    """
    found = near_copies(docs.filter("doc_id is not null"), words, bits)
    dropped = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def simhash_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id among its near copies."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_copies(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
