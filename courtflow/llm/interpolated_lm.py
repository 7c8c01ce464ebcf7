"""Language-model scores by deleted interpolation of bigram and unigram estimates.

A word's probability mixes how often it followed the word before it with how often
it occurs at all. How far the pair's estimate can be trusted depends on how often
the word before it was seen, so each range of that count has its own weight. The
weights maximise, by expectation-maximisation, the probability of every training word
after that occurrence has been deleted from the counts.

Counts grow with the corpus and are never gathered in one place. Documents are dealt
into chunks. A chunk sends each of its distinct words and pairs once, as a hash with
its own count, to the shard that adds up that range of hashes, and gets the totals
back in the same order. So the shuffle carries the text once and eight bytes or less
per distinct item of a chunk, however common a word is.

Defined results: a NULL text counts as empty, an empty text is one end token, a document
with held_out NULL is learned from, and if there are no training documents every token
has the same probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.folds import in_fold
from courtflow.llm.wordhash import BASE, mix, sized_slices, text_bytes, word_hashes, word_spans
from courtflow.session import fresh_path

END = np.uint64(0)
#: Ranges of the context's count: none, 1, 2-3, 4-7 and so on.
RANGES = 24
#: Logarithms of probability ratios are counted in steps of 1/STEPS of a decade, from 10**-LOWEST on.
STEPS, LOWEST, BINS = 50, 20, 1500

REQUEST = "chunk long, shard long, pairs boolean, hashes binary, counts binary"
ANSWER = "chunk long, shard long, pairs boolean, counts binary, new long"
TOKENS = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
    "contexts array<long>, pair_contexts array<long>, ratios array<float>, new long, deleted array<long>"
)


def pack(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, so that the shuffle's compression finds the bytes that hardly change."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def tokens_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, those of each with the one before, tokens per text.

    The first word's context is the end, as if texts followed each other.
    """
    words, sizes = [], []
    for part in sized_slices(table, "text", 2 << 20):
        data, at = text_bytes(part.column("text"))
        starts, ends, first = word_spans(data, at)
        hashes = np.maximum(word_hashes(data, starts, ends), 1)
        words.append(np.insert(hashes, first[1:], END))
        sizes.append(np.diff(first) + 1)
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tokens, sizes = np.concatenate(words), np.concatenate(sizes)
    before = np.concatenate([np.zeros(1, np.uint64), tokens[:-1]])
    return tokens, mix(before * np.uint64(BASE) + mix(tokens)), sizes


def _shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's share of sorted hashes begins, and the end."""
    edges = (np.arange(1, shards) * (2**64 // shards)).astype(np.uint64) if shards > 1 else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])


def _requests(shards: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens, pairs, sizes = tokens_of(table)
        learn = np.repeat(~table.column("held_out").to_numpy(), sizes)
        rows = []
        for is_pair, hashes in ((False, tokens), (True, pairs)):
            distinct, index = np.unique(hashes, return_inverse=True)
            counts = np.bincount(index, learn, len(distinct)).astype(np.int64)
            cuts = _shards(distinct, shards)
            for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if b > a:
                    rows.append((table.column("chunk")[0].as_py(), shard, is_pair, pack(distinct[a:b]), pack(counts[a:b])))
        names = ["chunk", "shard", "pairs", "hashes", "counts"]
        return pa.table(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))

    return ask


def _answers(table: pa.Table) -> pa.Table:
    """Add up one shard's counts over all chunks; its first row also tells how many learned items there are."""
    asked = [unpack(x, np.uint64) for x in table.column("hashes").to_pylist()]
    distinct, index = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([unpack(x) for x in table.column("counts").to_pylist()])
    totals = np.bincount(index, counts, len(distinct)).astype(np.int64)
    parts = np.split(totals[index], np.cumsum([len(x) for x in asked])[:-1])
    new = np.zeros(len(parts), np.int64)
    new[0] = np.count_nonzero(totals)
    return table.select(["chunk", "shard", "pairs"]).append_column("counts", [list(map(pack, parts))]).append_column("new", [new])


def _range(counts: np.ndarray) -> np.ndarray:
    """The range of each context count."""
    return np.minimum(np.frexp(counts.astype(np.float64))[1], RANGES - 1)


def _estimates(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """What the score of each document needs besides the weights and the size of the corpus."""
    tokens, pairs, sizes = tokens_of(docs)
    answers = answers.sort_by("shard")

    def totals(hashes: np.ndarray, is_pair: bool) -> np.ndarray:
        found = answers.filter(pc.equal(answers.column("pairs"), is_pair)).column("counts").to_pylist()
        return np.concatenate([unpack(x) for x in found])[np.unique(hashes, return_inverse=True)[1]]

    single, both = totals(tokens, False), totals(pairs, True)
    end = single[np.flatnonzero(tokens == END)[0]]
    context = np.concatenate([[end], single[:-1]])
    held_out = docs.column("held_out").to_numpy()
    at = np.concatenate([[0], np.cumsum(sizes)])
    of = np.repeat(np.arange(len(sizes)), sizes)
    ranges = _range(context)

    # Deleted estimates: a training token's own occurrence is taken out of every count.
    own = ~np.repeat(held_out, sizes) & (context > 1)
    ratio = (both[own] - 1) / (context[own] - 1) / (single[own] - 0.5)
    bins = np.zeros(len(ratio), np.int64)
    bins[ratio > 0] = np.clip((np.log10(ratio[ratio > 0]) + LOWEST) * STEPS, 1, BINS - 1)
    deleted = np.bincount(_range(context[own] - 1) * BINS + bins, minlength=RANGES * BINS)

    seen = both > 0
    order = np.lexsort((ranges[seen], of[seen]))
    ratios = (both[seen] / context[seen] / (single[seen] + 0.5)).astype(np.float32)[order]

    def by_range(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(of[chosen] * RANGES + ranges[chosen], minlength=len(sizes) * RANGES)

    def lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))

    words_only = answers.filter(pc.invert(answers.column("pairs")))
    steps = np.arange(len(sizes) + 1) * RANGES
    once = np.arange(len(sizes)) == 0
    return pa.table(
        {
            "doc_id": docs.column("doc_id"),
            "held_out": docs.column("held_out"),
            "n_tokens": sizes,
            "n_known": np.add.reduceat((single > 0).astype(np.int64), at[:-1]),
            "base": np.add.reduceat(np.log10(single + 0.5), at[:-1]),
            "contexts": lists(by_range(~seen), steps),
            "pair_contexts": lists(by_range(seen), steps),
            "ratios": lists(ratios, np.concatenate([[0], np.cumsum(np.bincount(of[seen], minlength=len(sizes)))])),
            "new": np.where(once, pc.sum(words_only.column("new")).as_py(), 0),
            "deleted": lists(deleted, np.where(np.arange(len(sizes) + 1) > 0, len(deleted), 0)),
        }
    )


def token_estimates(docs: DataFrame) -> DataFrame:
    """Estimates of all tokens of (doc_id, text, held_out), written once to the shared folder."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("chunk"),
        "doc_id",
        "text",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
    )
    answers = (
        dealt.groupBy("chunk")
        .applyInArrow(_requests(parts), REQUEST)
        .groupBy("shard", "pairs")
        .applyInArrow(_answers, ANSWER)
    )
    path = fresh_path(spark, "token-estimates")
    dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_estimates, TOKENS).write.parquet(path)
    return spark.read.parquet(path)


def learn_weights(deleted: np.ndarray, scale: float, steps: int = 100) -> np.ndarray:
    """The pair estimate's weight in each range, from counts of deleted tokens by range and ratio.

    ``scale`` turns a stored ratio into that of the pair's to the single word's
    probability, which is all that expectation-maximisation needs of a token.
    """
    ratio = 10 ** ((np.arange(BINS) + 0.5) / STEPS - LOWEST) * scale
    ratio[0] = 0
    weight = np.full((RANGES, 1), 0.5)
    total = np.maximum(deleted.sum(1, keepdims=True), 1)
    for _ in range(steps):
        share = weight * ratio / (weight * ratio + 1 - weight)
        weight = np.clip((deleted * share).sum(1, keepdims=True) / total, 1e-9, 1 - 1e-6)
    return np.where(deleted.sum(1) > 0, weight[:, 0], 0)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score rows of (doc_id, text, held_out) with a model of those that are not held out."""
    found = token_estimates(docs)
    tokens, kinds = found.agg(
        F.sum(F.when(~F.col("held_out"), F.col("n_tokens")).otherwise(0)), F.sum("new")
    ).first()
    tokens, kinds = tokens or 0, kinds or 0
    log_total = np.log10(tokens + 0.5 * (kinds + 1))
    bins = (
        found.select(F.posexplode("deleted").alias("bin", "n")).filter("n > 0").groupBy("bin").agg(F.sum("n").alias("n"))
    ).toPandas()
    deleted = np.zeros(RANGES * BINS)
    deleted[bins["bin"]] = bins["n"]
    weights = learn_weights(deleted.reshape(RANGES, BINS), 10**log_total)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(divide="ignore"):
            without = np.log10(1 - weights)
        for batch in batches:
            base = batch.column("base").to_numpy() - batch.column("n_tokens").to_numpy() * log_total
            unseen, seen, ratios = (
                batch.column(name).flatten().to_numpy() for name in ("contexts", "pair_contexts", "ratios")
            )
            unseen, seen = unseen.reshape(-1, RANGES), seen.reshape(-1, RANGES)
            weight = weights[np.repeat(np.tile(np.arange(RANGES), len(seen)), seen.ravel())]
            gains = np.log10(1 - weight + weight * ratios.astype(np.float64) * 10**log_total)
            of = np.repeat(np.arange(len(seen)), seen.sum(1))
            model = base + unseen @ without + np.bincount(of, gains, len(seen))
            kept = [batch.column(name) for name in ("doc_id", "held_out", "n_tokens", "n_known")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.full(len(base), tokens)), pa.array(base), pa.array(model)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    columns = ["doc_id", "held_out", "n_tokens", "n_known", "base", "contexts", "pair_contexts", "ratios"]
    return found.select(columns).mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log10 probability under a model of four fifths of the documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", in_fold(F.col("doc_id"), 5, 1).alias("held_out")))
