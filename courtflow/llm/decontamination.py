"""Benchmark decontamination: every training passage queries an index of test items.

The test items are indexed by BM25, in blocks that keep each term's largest impact.
Documents are read in passages that overlap by half, each twice as long as the longest
item or more, so that an item lies whole in some passage. A passage is a query, and an
item is retrieved if the passage reaches its threshold: the score of the item's own text
less the most that the words could weigh which a passage may lack and still be accepted.
So everything that verification would accept is retrieved. As in WAND, a passage's weakest terms that cannot reach any item's
threshold on their own open no block; a block is opened if its largest impacts could
reach its lowest threshold; only then are its items scored. This is done for many
passages at once, and no item that reaches its threshold is lost.

Retrieved pairs are verified on the words themselves: of the item's runs of five words
at least 0.8 must occur in the passage, and so must 0.8 of the words of its answer, which
is the last sentence, or the last five words if that is shorter.

The index is built and broadcast for at most ``INDEX_BYTES`` of items at a time; a
larger set of items is taken in that many turns. How rare a word is, the mean length and
the passages' length come from all items, so the result does not depend on the turns.

Defined results: NULL and empty texts match nothing; items without words are left out;
an item shorter than five words counts as one run; equal items are all reported, and an
item without an item_id is reported with NULL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.wordhash import BASE, mix, sized_slices, text_bytes, word_hashes, word_spans
from courtflow.session import fresh_path

K1, B = 1.2, 0.75
SHINGLE_WORDS = 5
OVERLAP = 0.8
BLOCK_ITEMS = 8
LEAST_STRIDE = 64
INDEX_BYTES = 32 << 20
SLICE_BYTES = 512 << 10
WORD_BYTES = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")) | (np.arange(256) > 127)
MATCHES = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


class Lists(NamedTuple):
    """For each term the members it occurs in and its impact there; term t has entries first[t] to first[t + 1]."""

    first: np.ndarray
    member: np.ndarray
    impact: np.ndarray

    def entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the terms' entries which of the terms it belongs to, and its index."""
        sizes = self.first[terms + 1] - self.first[terms]
        of = np.repeat(np.arange(len(terms)), sizes)
        return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(self.first[terms], sizes)


class ItemCounts(NamedTuple):
    """Of all items: how many there are, their mean and largest number of words, and the items of each word."""

    items: int
    mean: float
    longest: int
    words: np.ndarray  # sorted hashes
    found_in: np.ndarray


class ItemIndex(NamedTuple):
    ids: pa.Array
    runs: list[np.ndarray]  # hashes of the item's runs of words
    answers: list[np.ndarray]  # hashes of its answer's words
    thresholds: np.ndarray
    terms: np.ndarray  # sorted hashes
    rank: np.ndarray  # of each of them: its number in the lists, from the weakest term to the strongest
    strongest: np.ndarray  # largest impact by that number
    items: Lists
    blocks: Lists
    block_thresholds: np.ndarray
    stride: int


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, at = text_bytes(pc.utf8_lower(texts))
    starts, ends, first = word_spans(data, at, WORD_BYTES)
    return word_hashes(data, starts, ends), first


def word_runs(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``length`` words; fewer words are one run."""
    length = max(1, min(length, len(words)))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        runs = mix(runs * np.uint64(BASE) + words[i : len(words) - length + 1 + i])
    return runs


def missable(words: np.ndarray, impact: np.ndarray) -> float:
    """The most that an item's missing words can weigh if ``OVERLAP`` of its runs are there.

    ``words`` numbers the item's words by their places in ``impact``. A word is missing
    only if all runs with it are, and a missing run accounts for as many words as it
    has. So the words are taken by impact per run until the missing runs are used up.
    """
    length = min(SHINGLE_WORDS, len(words))
    runs = np.lib.stride_tricks.sliding_window_view(words, length)
    runs = np.unique(runs, axis=0)
    number, word = np.unique(np.stack([np.repeat(np.arange(len(runs)), length), runs.ravel()]), axis=1)
    in_runs = np.bincount(word, minlength=len(impact))
    room = length * int((1 - OVERLAP) * len(runs) + 1e-9)
    order = np.argsort(-impact / in_runs)
    before = np.cumsum(in_runs[order]) - in_runs[order]
    return float((impact[order] * np.clip((room - before) / in_runs[order], 0, 1)).sum())


def build_index(ids: list[int | None], texts: list[str], counts: ItemCounts) -> ItemIndex | None:
    """Index the items that have words."""
    hashes, first = _words(pa.array(texts, pa.string()))
    kept = np.flatnonzero(np.diff(first))
    if not len(kept):
        return None
    words = [hashes[first[i] : first[i + 1]] for i in kept]
    last = [re.split(r"(?<=[.?!])\s+", texts[i].strip())[-1] for i in kept]
    lengths = np.diff(_words(pa.array(last))[1])
    answers = [np.unique(w[-max(SHINGLE_WORDS, n) :]) for w, n in zip(words, lengths, strict=True)]
    sizes = np.array([len(w) for w in words])
    of = np.repeat(np.arange(len(words)), sizes)
    terms, term = np.unique(np.concatenate(words), return_inverse=True)
    pairs, count = np.unique(term * len(words) + of, return_counts=True)
    term, item = pairs // len(words), pairs % len(words)
    found_in = counts.found_in[np.searchsorted(counts.words, terms)]
    rarity = np.log1p((counts.items - found_in + 0.5) / (found_in + 0.5))
    impact = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[item] / counts.mean))
    strongest = np.zeros(len(terms))
    np.maximum.at(strongest, term, impact)
    order = np.argsort(strongest, kind="stable")
    rank = np.empty(len(terms), np.int64)
    rank[order] = np.arange(len(terms))

    def lists(member: np.ndarray, members: int) -> Lists:
        pair, index = np.unique(rank[term] * members + member, return_inverse=True)
        most = np.zeros(len(pair))
        np.maximum.at(most, index, impact)
        return Lists(np.searchsorted(pair // members, np.arange(len(terms) + 1)), pair % members, most)

    by_item = np.split(impact[np.argsort(item, kind="stable")], np.cumsum(np.bincount(item))[:-1])
    lacking = [missable(np.unique(w, return_inverse=True)[1], own) for w, own in zip(words, by_item, strict=True)]
    thresholds = np.maximum(np.bincount(item, impact, len(words)) - lacking, 0)
    blocks = -(-len(words) // BLOCK_ITEMS)
    lowest = np.full(blocks, np.inf)
    np.minimum.at(lowest, np.arange(len(words)) // BLOCK_ITEMS, thresholds)
    return ItemIndex(
        pa.array(ids, pa.int64()).take(pa.array(kept)), [np.unique(word_runs(w)) for w in words], answers, thresholds, terms, rank,
        strongest[order], lists(item, len(words)), lists(item // BLOCK_ITEMS, blocks), lowest,
        max(LEAST_STRIDE, counts.longest),
    )


def retrieve(index: ItemIndex, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages, items and scores of all pairs that reach the item's threshold.

    The terms of each passage are given once each, from the weakest to the strongest.
    """
    if not len(term):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    begins = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
    number = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(passage))))
    sums = np.cumsum(index.strongest[term])
    upto = sums - (sums[begins] - index.strongest[term[begins]])[number]
    weak = upto < index.block_thresholds.min() * (1 - 1e-9)
    spare = np.bincount(number[weak], index.strongest[term[weak]], len(begins))

    of, entry = index.blocks.entries(term[~weak])
    key, at = np.unique(number[~weak][of] * len(index.block_thresholds) + index.blocks.member[entry], return_inverse=True)
    owner, block = key // len(index.block_thresholds), key % len(index.block_thresholds)
    bound = np.bincount(at, index.blocks.impact[entry], len(key)) + spare[owner]
    opened = key[bound >= index.block_thresholds[block] * (1 - 1e-9)]

    some = np.isin(number, opened // len(index.block_thresholds))
    of, entry = index.items.entries(term[some])
    item = index.items.member[entry]
    owner = number[some][of]
    inside = np.isin(owner * len(index.block_thresholds) + item // BLOCK_ITEMS, opened)
    key, at = np.unique(owner[inside] * len(index.ids) + item[inside], return_inverse=True)
    score = np.bincount(at, index.items.impact[entry[inside]], len(key))
    item = key % len(index.ids)
    good = score >= index.thresholds[item] * (1 - 1e-9)
    return passage[begins][key[good] // len(index.ids)], item[good], score[good]


def match_texts(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of every verified pair."""
    words, first = _words(texts)
    place = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[place] == words)
    text = np.searchsorted(first, known, side="right") - 1
    # Passages are numbered through all texts; each word is in the one that begins in its stride and in the one before.
    strides = np.diff(first) // index.stride + 1
    begin = np.cumsum(strides) - strides
    own = begin[text] + (known - first[text]) // index.stride
    earlier = own > begin[text]
    terms = index.rank[place[known]]
    keys = np.unique(np.concatenate([own, own[earlier] - 1]) * len(index.terms) + np.concatenate([terms, terms[earlier]]))
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage, item, score in zip(*retrieve(index, keys // len(index.terms), keys % len(index.terms)), strict=True):
        of = int(np.searchsorted(begin, passage, side="right") - 1)
        start = first[of] + (passage - begin[of]) * index.stride
        own_words = words[start : min(start + 2 * index.stride, first[of + 1])]
        question = float(np.isin(index.runs[item], word_runs(own_words)).mean())
        answer = float(np.isin(index.answers[item], own_words).mean())
        if question >= OVERLAP and answer >= OVERLAP:
            best[of, int(item)] = max(best.get((of, int(item)), (0.0, 0.0, 0.0)), (float(score), question, answer))
    return [(*pair, *values) for pair, values in best.items()]


def item_words(items: DataFrame) -> DataFrame:
    """Items with the number of their words and the hashes of the different ones, written once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = _words(batch.column("text"))
            words = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            columns = [*batch.columns, pa.array(np.diff(first), pa.int64()), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "text", "n", "words"])

    path = fresh_path(items.sparkSession, "items")
    split_items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    split_items.mapInArrow(split, "item_id long, text string, n long, words array<long>").write.parquet(path)
    return items.sparkSession.read.parquet(path).where("n > 0")


def item_indexes(items: DataFrame, index_bytes: int = INDEX_BYTES) -> Iterator[ItemIndex]:
    """Indexes of all items, each built from about ``index_bytes`` of text at most."""
    items = item_words(items)
    size = F.sum(F.octet_length("text"))
    number, total, mean, longest = items.agg(F.count(F.lit(1)), size, F.mean("n"), F.max("n")).first()
    if not number:
        return
    turns = total // index_bytes + 1
    found_in = items.select(F.explode("words").alias("word")).groupBy("word").count()
    for turn in range(turns):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        rows = chosen.select("item_id", "text").orderBy("item_id", "text").collect()
        # Only the words of this turn's items, so they are bounded as these are.
        own = found_in.join(chosen.select(F.explode("words").alias("word")), "word", "left_semi").toArrow()
        words = own.column("word").to_numpy().view(np.uint64)
        order = np.argsort(words)
        counts = ItemCounts(number, mean, longest, words[order], own.column("count").to_numpy()[order])
        index = build_index([r.item_id for r in rows], [r.text for r in rows], counts) if rows else None
        if index:
            yield index


def find_leaks(docs: DataFrame, items: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Every document with each test item that it holds, and how well they match."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCHES)
    for index in item_indexes(items, index_bytes):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in sized_slices(batch, "text", SLICE_BYTES):
                    rows = match_texts(shared.value, part.column("text"))
                    if rows:
                        text, item, *values = map(pa.array, zip(*rows, strict=True))
                        yield pa.RecordBatch.from_arrays(
                            [part.column("doc_id").take(text), shared.value.ids.take(item), *values],
                            ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                        )

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, MATCHES))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    for index in item_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in sized_slices(batch, "text", SLICE_BYTES):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row[0] for row in match_texts(shared.value, part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that hold items of the benchmark, one row per document and item."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
