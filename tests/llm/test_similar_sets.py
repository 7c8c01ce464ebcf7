"""Near-duplicates by word runs against a comparison of all pairs."""

from __future__ import annotations

import math
import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from courtflow.llm import chosen_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def runs(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    length = min(3, len(words))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if length else set()


def components(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each document."""
    sets = {i: runs(text) for i, text in texts.items()}
    root = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return {i: (len(sets[i]), root[i]) for i in texts}


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    """The words with some replaced by numbers that stand nowhere else."""
    changed = list(words)
    for place in rng.sample(range(len(words)), edits):
        changed[place] = str(rng.random())
    return " ".join(changed)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: a large group of near copies, chains at the border, a passage that many share, odd ones."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    made: list[str | None] = [edited(base, rng.randrange(0, 12), rng) for _ in range(150)]
    passage = base[:60]
    made += [" ".join([*passage, *(str(rng.random()) for _ in range(30))]) for _ in range(150)]
    chain = [str(i) for i in range(100)]
    for step in range(12):
        made.append(" ".join(chain))
        chain = [*chain[4 + step % 2 :], *(f"c{step}-{i}" for i in range(4 + step % 2))]
    made += [None, "", " \t", "one", "ONE", "one two", "One\ntwo", "one two three", "é x", "É x"]
    rng.shuffle(made)
    return dict(enumerate(made))


@pytest.mark.parametrize("block_rows", [chosen_path.BLOCK_ROWS, 40])
def test_components_equal_those_of_all_pairs(spark, texts, monkeypatch, block_rows):
    monkeypatch.setattr(chosen_path, "BLOCK_ROWS", block_rows)
    found = chosen_path.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts)


def test_large_nodes_keep_their_pairs():
    """Pairs of near copies among many strangers that share a node."""
    rng = np.random.default_rng(3)
    marks = rng.integers(0, 256, (3000, chosen_path.COORDINATES)).astype(np.uint8)
    marks[1::2] = np.where(rng.random((1500, chosen_path.COORDINATES)) < 0.9, marks[::2], marks[1::2])
    ids = np.arange(3000)
    found = {tuple(sorted(p)) for a, b in chosen_path.node_links(ids, marks, 0.72) for p in zip(np.broadcast_to(a, len(b)), b, strict=True)}
    assert all(b == a + 1 and a % 2 == 0 for a, b in found)
    assert len(found) >= 1450


def test_a_group_among_strangers_gives_fewer_links_than_members():
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 256, (3000, chosen_path.COORDINATES)).astype(np.uint8)
    marks[:400] = np.where(rng.random((400, chosen_path.COORDINATES)) < 0.95, marks[0], marks[:400])
    links = [pair for a, b in chosen_path.node_links(np.arange(3000), marks, 0.72) for pair in zip(a, b, strict=True)]
    assert len(links) == 399 and {i for pair in links for i in pair} == set(range(400))


def test_trees_reach_the_recall():
    for sets in (10, 10**5, 10**9):
        trees, depth = chosen_path.tree_shape(sets, 0.85, 0.9999)
        assert 1 - (1 - 0.85**depth) ** trees >= 0.9999
        assert depth == max(1, math.ceil(math.log10(sets) / 3))
