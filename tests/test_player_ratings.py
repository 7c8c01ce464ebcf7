"""Adjusted plus-minus against a least-squares fit over the single stints."""

from __future__ import annotations

import numpy as np
import pytest

from courtflow.plans import player_ratings, stints
from landing_helpers import tables_dir

COLUMNS = (
    "season int, home_lineup array<bigint>, away_lineup array<bigint>, home_possessions bigint, "
    "away_possessions bigint, rated_home_points int, rated_away_points int"
)


def fit(rows, penalty: float) -> dict:
    """Ratings by least squares: a row per stint, and one per player that pulls the rating to 0."""
    out = {}
    for season in {r["season"] for r in rows}:
        used = [
            r for r in rows
            if r["season"] == season
            and r["home_possessions"] + r["away_possessions"] > 0
            and all(len(r[s]) == 5 and len(set(r[s]) - {None}) == 5 for s in ("home_lineup", "away_lineup"))
        ]
        players = sorted({p for r in used for p in r["home_lineup"] + r["away_lineup"]})
        place = {p: i + 1 for i, p in enumerate(players)}
        left, right, played = [], [], dict.fromkeys(players, 0)
        for r in used:
            n = r["home_possessions"] + r["away_possessions"]
            row = np.zeros(len(players) + 1)
            row[0] = 1
            for p in r["home_lineup"]:
                row[place[p]] += 1
            for p in r["away_lineup"]:
                row[place[p]] -= 1
            left.append(row * n**0.5)
            right.append(200 * (r["rated_home_points"] - r["rated_away_points"]) / n * n**0.5)
            for p in set(r["home_lineup"] + r["away_lineup"]):
                played[p] += n
        for p in players:
            row = np.zeros(len(players) + 1)
            row[place[p]] = penalty**0.5
            left.append(row)
            right.append(0)
        if players:
            solution = np.linalg.lstsq(np.array(left), np.array(right), rcond=None)[0]
            out |= {(season, p): (played[p], solution[place[p]]) for p in players}
    return out


def check(ratings, want: dict) -> None:
    got = {(r.season, r.athlete_id): (r.possessions, r.rating) for r in ratings.collect()}
    assert got.keys() == want.keys()
    for key, (possessions, rating) in want.items():
        assert got[key][0] == possessions
        assert got[key][1] == pytest.approx(rating, abs=6e-5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_of_the_feed(spark, scale):
    rows = stints.stints(spark, tables_dir(scale)).select(
        *[c.split()[0] for c in COLUMNS.split(", ")]
    ).toLocalIterator()
    rows = [r.asDict() for r in rows]
    check(player_ratings.adjusted_plus_minus(spark, tables_dir(scale)), fit(rows, player_ratings.PENALTY))


def test_known_effects_are_found(spark):
    """Made-up stints in which every player has a fixed effect; some rows must not count."""
    rng = np.random.default_rng(3)
    effect = dict(enumerate(range(-10, 10), start=1))
    rows = []
    for _ in range(600):
        ten = [int(p) for p in rng.permutation(20)[:10] + 1]
        margin = 4 + sum(effect[p] for p in ten[:5]) - sum(effect[p] for p in ten[5:])
        rows.append((2020, ten[:5], ten[5:], 100, 100, 100 + margin, 100))
    unused = [
        (2020, [1, 2, 3, 4, None], [6, 7, 8, 9, 10], 9, 9, 50, 0),
        (2020, [1, 2, 3, 4, 4], [6, 7, 8, 9, 10], 9, 9, 50, 0),
        (2020, [1, 2, 3, 4, 5], [6, 7, 8, 9, 10], 0, 0, 50, 0),
    ]
    both_sides = [(2021, [1, 2, 3, 4, 5], [5, 6, 7, 8, 9], 3, 4, 6, 2)]
    data = spark.createDataFrame(rows + unused + both_sides, COLUMNS)
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    check(player_ratings.rate_players(data), fit([dict(zip(names, r)) for r in rows + both_sides], 2000))
    free = player_ratings.rate_players(data.where("season = 2020"), penalty=1e-3).collect()
    mean = sum(effect.values()) / 20
    assert all(abs(r.rating - (effect[r.athlete_id] - mean)) < 0.01 for r in free)
