"""Quality classifier that learns from trusted positives and unlabelled text.

Negative labels are rare and one-sided on the web, so the classifier minimises the
non-negative unbiased risk: the positives' loss weighted by the class prior, plus the
loss of all unlabelled text as negative less the positives' share in it, which may
not fall below zero. The prior is estimated from the labels. Scores are logistic in a
few shape features of the whole text (kinds of characters, word lengths, repeated
words), so they come from one pass and no feature depends on a language's words.

Learning takes about ``FIT_ROWS`` positives and as many unlabelled rows, or all if there are
fewer, chosen by a hash; scoring covers every row.

Defined results: NULL and empty texts are scored by their features, all zero; without
any positive label every document scores the prior, which is then one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.llm.folds import in_fold
from courtflow.llm.wordhash import sized_slices, text_bytes, word_hashes, word_spans
from courtflow.session import fresh_path

FIT_ROWS = 20_000
STEPS = 600
THRESHOLD = 0.3
SLICE_BYTES = 2 << 20

# Characters counted as shares of a text's bytes; all other ASCII signs form one more kind.
KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()-?",
    "shout": b"!",
    "column": b"|\t",
    "space": b" \n\v\f\r",
}
FEATURES = [*KINDS, "other", "repeated", "word_length", "words"]


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # one per feature, then the constant


def text_features(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text."""
    kind = np.full(256, len(KINDS), np.int64)
    for i, members in enumerate(KINDS.values()):
        kind[list(members)] = i
    texts, kinds = len(at) - 1, len(KINDS) + 1
    owner = np.repeat(np.arange(texts), np.diff(at))
    shares = np.bincount(owner * kinds + kind[data], minlength=texts * kinds).reshape(texts, kinds)
    starts, ends, first = word_spans(data, at)
    words = np.diff(first)
    hashes = word_hashes(data, starts, ends)
    of = np.repeat(np.arange(texts), words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    some = np.maximum(words, 1)
    return np.column_stack(
        [
            np.sqrt(shares / np.maximum(np.diff(at), 1)[:, None]),
            np.sqrt(np.bincount(of, again, texts) / some),
            np.bincount(of, ends - starts, texts) / some,
            np.log1p(words),
        ]
    )


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in sized_slices(batch, "text", SLICE_BYTES):
            rows = text_features(*text_bytes(part.column("text")))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "features"])


def feature_table(docs: DataFrame) -> DataFrame:
    """Rows of doc_id and features, written once to the shared folder."""
    path = fresh_path(docs.sparkSession, "text-features")
    docs.select("doc_id", "text").mapInArrow(_features, "doc_id long, features array<double>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by full-batch Adam steps.

    While the unlabelled rows' negative risk less the positives' share is below
    zero, a step goes against that part alone, which undoes overfitting to it.
    """
    everything = np.concatenate([positive, unlabelled])
    mean, spread = everything.mean(0), everything.std(0) + 1e-6
    scaled = [np.column_stack([(x - mean) / spread, np.ones(len(x))]) for x in (positive, unlabelled)]
    weights, slope, square = np.zeros(scaled[0].shape[1]), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, u = (np.clip(x @ weights, -30, 30) for x in scaled)
        as_positive = -(scaled[0] / (1 + np.exp(p))[:, None]).mean(0)
        negative = [(x / (1 + np.exp(-z))[:, None]).mean(0) for x, z in zip(scaled, (p, u), strict=True)]
        risk = np.log1p(np.exp(u)).mean() - prior * np.log1p(np.exp(p)).mean()
        rest = negative[1] - prior * negative[0]
        gradient = prior * as_positive + rest if risk >= 0 else -rest
        gradient = gradient + 1e-4 * weights
        slope, square = 0.9 * slope + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, weights)


def learn_quality(features: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from a table of features and labels of (doc_id, quality), 1 for good.

    The class prior is the share of good rows among the labelled ones.
    """
    marked = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = features.join(marked, "doc_id")
    good, known = labelled.agg(F.count(F.when(F.col("quality") == 1, 1)), F.count(F.lit(1))).first()

    def sample(rows: DataFrame, total: int) -> np.ndarray:
        place = F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 40))
        some = rows.filter(place < min(1.0, fit_rows / total) * (1 << 40)).select("features").toPandas()
        return np.array(some["features"].tolist()).reshape(-1, len(FEATURES))

    size = len(FEATURES)
    empty = QualityModel(np.zeros(size), np.ones(size), np.zeros(size + 1))
    if not good:
        return empty
    # One row of either class is added, so that the prior is never 0 or 1.
    prior = (good + 1) / (known + 2)
    positive, unlabelled = sample(labelled.filter("quality = 1"), good), sample(features, features.count())
    return fit_positive_unlabelled(positive, unlabelled, prior) if len(positive) else empty


def quality_score(model: QualityModel):
    """The score of a row with a ``features`` column, from 0 to 1."""
    slopes = model.weights[:-1] / model.spread
    constant = float(model.weights[-1] - slopes @ model.mean)
    terms = F.zip_with("features", F.array(*map(F.lit, slopes.tolist())), lambda x, w: x * w)
    margin = F.aggregate(terms, F.lit(constant), lambda total, term: total + term)
    return 1 / (1 + F.exp(-margin))


def keep_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    slopes = model.weights[:-1] / model.spread
    constant = model.weights[-1] - slopes @ model.mean
    least = np.log(threshold / (1 - threshold))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sized_slices(batch, "text", SLICE_BYTES):
                margin = text_features(*text_bytes(part.column("text"))) @ slopes + constant
                yield part.filter(pa.array(margin >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labels."""
    features = feature_table(spark.read.parquet(f"{tables}/documents.parquet"))
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out)
    model = learn_quality(features, labels)
    scored = features.select("doc_id", held_out.alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
