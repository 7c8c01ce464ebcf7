"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, none to ``ORDER`` bytes long, with counts
of what follows each context. A byte not seen after a context costs an escape and
is then predicted by the next shorter one, without the bytes already ruled out, so
that every context's probabilities add up to 1. Once all counts are known they are
frozen into code lengths. A text's language is the one that codes it in the fewest bits.

Trees are sparse: a context is stored only where it was seen. They share one table with a
column for each language. It keeps the byte strings that make up the largest share of any
language, as many as fit ``CELLS`` numbers, so that its size has a bound for any corpus and
any number of languages. Whatever precedes a byte in a kept string is kept as well.

Letters of the ASCII range count without case, all digits as one and all white space as a
blank; other bytes are taken as they are.

Defined results: a text that is NULL or holds no letter is ``und`` with score 0,
and so is every text when nothing was learned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.folds import in_fold
from courtflow.llm.wordhash import SPACES, sized_slices, text_bytes
from courtflow.session import fresh_path

ORDER = 5
CELLS = 1 << 22
SHARES = 16  # steps in which the least share of a kept string is chosen, for each factor of two
UNKNOWN = "und"
SLICE_BYTES = 1 << 20


def _symbols() -> np.ndarray:
    """The symbol of each byte; a blank also stands before every text."""
    table = np.arange(256, dtype=np.int64)
    table[list(SPACES)] = ord(" ")
    table[list(b"0123456789")] = ord("0")
    table[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = list(b"abcdefghijklmnopqrstuvwxyz")
    return table


SYMBOL = _symbols()


class Level(NamedTuple):
    """Contexts of one length: bits by string (context and symbol) or by context (of an escape), and language."""

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[Level]


def context_keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For every byte the string of its ORDER predecessors and itself; it does not reach into the text before."""
    symbols = SYMBOL[data]
    keys = symbols.copy()
    filled = at[:-1][at[:-1] < at[1:]]
    for back in range(1, ORDER + 1):
        earlier = np.full_like(symbols, ord(" "))
        earlier[back:] = symbols[:-back]
        for offset in range(back):
            first = filled + offset
            earlier[first[first < len(earlier)]] = ord(" ")
        keys |= earlier << (8 * back)
    return keys


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for part in sized_slices(own, "text", SLICE_BYTES):
                keys, n = np.unique(context_keys(*text_bytes(part.column("text"))), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(keys), pa.string()), "key": keys, "n": n})


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return places, table[places] == keys


def freeze(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Code lengths from the sorted strings of each order, shortest first, and their counts by language."""
    levels, before, shorter = [], np.zeros(0, np.int64), np.zeros(0)
    for order, (keys, seen) in enumerate(parts):
        if order:
            places, _ = _find(before, keys & ((1 << 8 * order) - 1))
            lower = shorter[places]
        else:
            lower = np.full(seen.shape, 1 / 256)
        contexts, first, of = np.unique(keys >> 8, return_index=True, return_inverse=True)
        add = lambda values, first=first: np.add.reduceat(values, first, axis=0) if len(first) else values
        total, distinct = add(seen), add((seen > 0).astype(float))
        rest = 1 - add(np.where(seen > 0, lower, 0))
        # With no unseen symbol left there is nothing to escape to.
        escape = np.where(rest > 1e-9, distinct, 0)
        weight = np.divide(escape, rest * (total + escape), out=np.full(rest.shape, 1e-9), where=escape > 0)
        weight[total == 0] = 1
        before, shorter = keys, np.where(seen > 0, seen / np.maximum(total + escape, 1)[of], weight[of] * lower)
        levels.append(Level(keys, -np.log2(shorter).astype(np.float32), contexts, -np.log2(weight).astype(np.float32)))
    return levels


def learn_languages(docs: DataFrame, cells: int = CELLS) -> LanguageModel:
    """Count contexts over all rows of (text, lang) with both set, and freeze them."""
    spark = docs.sparkSession
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    path = fresh_path(spark, "byte-strings")
    longest = known.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    longest.write.parquet(path)
    longest = spark.read.parquet(path)
    totals = {row["lang"]: row["n"] for row in longest.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], [])

    orders = F.array(
        *(F.struct(F.lit(k).alias("order"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("string")) for k in range(ORDER + 1))
    )
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
    shares = [F.col(f"n{i}") / totals[lang] for i, lang in enumerate(languages)]
    path = fresh_path(spark, "byte-contexts")
    (
        longest.select("lang", "n", F.inline(orders))
        .groupBy("order", "string")
        .agg(*by_language)
        .withColumn("rarity", F.floor(-F.log2(F.array_max(F.array(*shares))) * SHARES))
        .write.parquet(path)
    )
    table = spark.read.parquet(path)
    sizes = sorted((row["rarity"], row["count"]) for row in table.groupBy("rarity").count().collect())
    fits = np.cumsum([size for _, size in sizes]) * len(languages) <= cells
    rarest = max((rarity for (rarity, _), fit in zip(sizes, fits, strict=True) if fit), default=-1)
    kept = table.filter(F.col("rarity") <= rarest).drop("rarity")  # at most `cells` counts

    def strings_of(order: int) -> tuple[np.ndarray, np.ndarray]:
        rows = kept.filter(F.col("order") == order).drop("order").toArrow()
        strings = rows.column("string").to_numpy()
        counts = np.column_stack([rows.column(f"n{i}").to_numpy() for i in range(len(languages))])
        place = np.argsort(strings)
        return strings[place], counts[place]

    return LanguageModel(languages, freeze(map(strings_of, range(ORDER + 1))))


def byte_costs(model: LanguageModel, keys: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each byte, given with its context."""
    costs = np.zeros((len(keys), len(model.languages)), np.float32)
    left = np.arange(len(keys))
    for order in range(ORDER, -1, -1):
        level, strings = model.levels[order], keys[left] & ((1 << 8 * (order + 1)) - 1)
        places, found = _find(level.strings, strings)
        costs[left[found]] += level.bits[places[found]]
        left, strings = left[~found], strings[~found]
        places, found = _find(level.contexts, strings >> 8)
        costs[left[found]] += level.escapes[places[found]]
    costs[left] += 8
    return costs


def code_lengths(model: LanguageModel, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits that each language needs for each text."""
    texts, kinds = len(at) - 1, len(model.languages)
    lengths = np.zeros((texts, kinds))
    if not kinds or not len(data):
        return lengths
    keys, owner = context_keys(data, at), np.repeat(np.arange(texts), np.diff(at))
    step = max(1, CELLS // kinds)
    for start in range(0, len(keys), step):
        costs = byte_costs(model, keys[start : start + step])
        for i in range(kinds):
            lengths[:, i] += np.bincount(owner[start : start + step], costs[:, i], texts)
    return lengths


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of doc_id, lang_pred and score, the chosen language's probability if all are as likely."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen = shared.value
        names = np.array([*frozen.languages, UNKNOWN], object)
        for batch in batches:
            for part in sized_slices(batch, "text", SLICE_BYTES):
                lengths = code_lengths(frozen, *text_bytes(part.column("text")))
                letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False)
                known = letters.to_numpy(zero_copy_only=False) & bool(frozen.languages)
                best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
                if frozen.languages:
                    best = np.where(known, lengths.argmin(1), -1)
                    score = known / np.exp2(lengths.min(1, keepdims=True) - lengths).sum(1)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score}
                )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
