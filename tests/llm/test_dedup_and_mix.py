"""Deduplication, near copies, leaks and the source mix against plain loops. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtflow.llm import decontamination, exact_dedup, simhash_dedup, source_mix

SCHEMA = "doc_id long, text string, source string, digest string, size long, row string, copies int"
WORDS = "red green blue fish bird tree stone river cloud light dark cold warm fast slow high low old new far".split()


def made_up_docs(spark, rows):
    """Documents whose extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "d", 5, "r", 2) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    texts = [" ".join(random.choices(WORDS, k=random.randint(1, 60))) for _ in range(60)]
    texts += [texts[0].replace(" ", "\t\n")] * 30 + ["", None, " ", "  ", "word " * 20_000]
    found = [(i, text, random.choice(["a", "b", "c", None])) for i, text in enumerate(texts)]
    return [*found, found[3], (None, "no id", "a"), (None, texts[5], None)]


def normalised(text):
    out, space = [], False
    for char in text or "":
        if char in " \t\n\v\f\r":
            space = True
            continue
        out.append(" " * space + char)
        space = False
    return "".join(out) + " " * space


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text) % 7])
def test_exact_copies_match_a_loop_even_when_digests_collide(spark, rows, digest):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(normalised(text), []).append(i)
    known = {key: [i for i in ids if i is not None] for key, ids in groups.items()}
    want = Counter(
        (i, min(known[normalised(t)], default=None), len(groups[normalised(t)])) for i, t, _ in rows
    )
    found = exact_dedup.exact_copies(made_up_docs(spark, rows), digest, salts=3).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want


def test_drop_copies_keeps_one_whole_row_of_each_text(spark, rows):
    docs = made_up_docs(spark, rows)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [normalised(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normalised(text) for _, text, _ in rows})


def test_fingerprints_match_a_loop():
    def slow(text, size):
        words = text.encode().lower().split()
        runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    texts = ["", "One", "a b c", "A b\tC d e f", "é É x y z w", " ".join(WORDS * 3)]
    found = simhash_dedup.fingerprints([None, *texts], 4).view(np.uint64)
    assert found.tolist() == [0, *(slow(text, 4) for text in texts)]


def test_every_component_of_close_fingerprints_is_found(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, np.int64)
    near = [int(x) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 6), False)) for x in np.repeat(base, 12)]
    prints = np.unique(np.array(near, np.int64))
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin((int(prints[i]) ^ int(prints[j])) & (2**64 - 1)).count("1") <= 4:
                root[max(find(i), find(j))] = min(find(i), find(j))
    want = {int(p): int(prints[find(i)]) for i, p in enumerate(prints) if find(i) != i}
    nodes = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    found = simhash_dedup.connected_components(simhash_dedup.close_links(nodes))
    assert {r.node: r.root for r in found.collect()} == want


def test_near_copies_of_odd_rows(spark, rows):
    docs = made_up_docs(spark, rows)
    found = simhash_dedup.near_copies(docs)
    assert found.count() == len(rows)
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.filter("doc_id is null").count() == 2
    assert simhash_dedup.near_copies(docs.limit(0)).count() == 0


def test_leaks_are_found_wherever_they_stand(spark):
    random.seed(8)
    words = [f"w{i}" for i in range(400)]
    items = {i: " ".join(random.choices(words, k=random.randint(12, 50))) + ". The answer is " + words[i] for i in range(30)}
    clean = [" ".join(random.choices(words, k=random.randint(0, 900))) for _ in range(60)]
    docs, want = [], set()
    for i, text in enumerate(clean):
        if i % 2:
            item, cut = i % 30, random.randint(0, len(text))
            text, _ = text[:cut] + "\n" + items[item].upper() + " - " + text[cut:], want.add((i, item))
        docs.append((i, text, "a"))
    docs += [(100, None, "a"), (101, "", "a"), (None, items[0], "a")]
    tests = spark.createDataFrame([*items.items(), (77, None), (78, "!"), (None, "x")], "item_id long, text string")
    want.add((None, 0))
    frame = made_up_docs(spark, docs)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, tests).collect()}
    assert found == want
    kept = decontamination.drop_leaks(frame, tests)
    assert kept.columns == frame.columns and kept.count() == len(docs) - len(want)
    assert decontamination.drop_leaks(frame, tests.limit(0)).count() == len(docs)


def test_retrieval_loses_no_item_that_scores_enough(spark):
    random.seed(1)
    words = [f"w{i % 7}" if random.random() < 0.5 else f"w{i}" for i in range(300)]
    items = [" ".join(random.choices(words, k=20)) for _ in range(50)]
    (index,) = decontamination.item_indexes(spark.createDataFrame(enumerate(items), "item_id long, text string"))
    for text in items:
        hashes = np.unique(decontamination._words(decontamination.pa.array([text]))[0])
        terms = np.sort(index.rank[np.searchsorted(index.terms, hashes)])
        of, entry = index.items.entries(terms)
        scores = np.bincount(index.items.member[entry], index.items.impact[entry], 50)
        want = set(np.flatnonzero(scores >= index.thresholds * (1 - 1e-9)).tolist())
        found = decontamination.retrieve(index, np.zeros(len(terms), np.int64), terms)
        assert set(found[1].tolist()) == want and np.allclose(found[2], scores[found[1]])


def test_targets_are_shared_by_weight_below_the_caps(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 0, None: 500}
    rows = [(name, size, float(i + 1)) for i, (name, size) in enumerate(sizes.items())]
    found = source_mix.water_fill(spark.createDataFrame(rows, "source string, source_size long, weight double"), 3)
    targets = {r.source: r.target for r in found.collect()}
    assert targets["a"] == 30 and targets["b"] == 300 and targets["d"] == 0
    assert sum(targets.values()) == pytest.approx(1610)
    assert targets["c"] / 3 == pytest.approx(targets[None] / 5)


def test_mix_takes_about_its_targets_and_repeats_itself(spark):
    random.seed(2)
    rows = [(i, "w " * random.randint(0, 40), random.choice("aab")) for i in range(400)] + [(1000, None, None)]
    docs = made_up_docs(spark, rows)
    plan = source_mix.mix_plan(docs)
    taken = source_mix.with_copies(docs, plan).select("row.doc_id", "source", "target", "copies", F.size(F.split("row.text", " ")).alias("n"))
    first, again = taken.collect(), source_mix.with_copies(docs, source_mix.mix_plan(docs)).select("row.doc_id", "copies").collect()
    assert {(r.doc_id, r.copies) for r in first} == {(r.doc_id, r.copies) for r in again}
    assert len(first) == len(rows) and max(r.copies for r in first) <= 3
    sizes = {i: (text or "").count("w") for i, text, _ in rows}
    for source in "ab":
        own = [r for r in first if r.source == source]
        assert abs(sum(sizes[r.doc_id] * r.copies for r in own) - own[0].target) <= 20
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "repetition"]
    assert mixed.count() == sum(r.copies for r in first)
    assert source_mix.mix_documents(docs.limit(0)).count() == 0
