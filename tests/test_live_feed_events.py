"""Period starters and the alignment of both live feeds, against searches and plain loops."""

from __future__ import annotations

import os
import random
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from courtflow.plans import event_alignment, feed_match, period_starters
from courtflow.sources import landed, schemas
from landing_helpers import duck_views, tables_dir
from test_live_games import latest_events


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_starters_match_sql(spark, scale):
    directory = tables_dir(scale)
    found = period_starters.period_starters(spark, directory)
    assert_same_rows(found, duck_views(directory), period_starters.PERIOD_STARTERS_SQL)
    assert found.where("decided").count() > 0.5 * found.count()


def test_starters_are_what_every_possible_five_share(spark):
    """Made-up periods of one team with eight players, searched over all fives that fit the events."""
    rng = random.Random(4)
    squad = range(1, 9)
    rows, want = [], {}
    for period in range(1, 41):
        court, events = rng.sample(squad, 5), []
        for _ in range(rng.randrange(1, 14)):
            if rng.random() < 0.4:
                out, into = rng.choice(court), rng.choice([p for p in squad if p not in court])
                court[court.index(out)] = into
                events.append(("Substitution", into, out))
            else:
                events.append(("Made Shot", rng.choice(court), None))

        def fits(five, events=tuple(events)):
            on = set(five)
            for action, player, out in events:
                if action == "Substitution":
                    if player in on or out not in on:
                        return False
                    on = on - {out} | {player}
                elif player not in on:
                    return False
            return True

        possible = [set(five) for five in combinations(squad, 5) if fits(five)]
        named = {p for event in events for p in event[1:] if p}
        want[period] = sorted(set.intersection(*possible) & named)
        rows += [(len(rows) + i, period, *event) for i, event in enumerate(events)]
    columns = {"event_num": 0, "period": 1, "action_type": 2, "player1_id": 3, "player2_id": 4}
    frame = spark.createDataFrame(rows, "event_num long, period int, action_type string, player1_id long, player2_id long")
    fixed = {"game_id": "'1'", "player1_team_id": "7", "player2_team_id": "7", "fetched_at": "timestamp'2024-01-01'"}
    pbp = frame.selectExpr(
        *[f"cast({f.name if f.name in columns else fixed.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}" for f in schemas.NBA_PBP]
    )
    found = {r.period: r for r in period_starters.starters_of_periods(pbp).collect()}
    assert {period: r.players for period, r in found.items()} == want
    assert all(r.decided == (len(r.players) == 5) for r in found.values())


def least(costs: np.ndarray) -> list[int]:
    """The alignment by the definition: every state's best cost, then forward by preference."""
    rows, columns = costs.shape

    @lru_cache(maxsize=None)
    def cost(i: int, j: int) -> int:
        if i == rows or j == columns:
            return 10 * (rows - i + columns - j)
        return min(cost(i + 1, j + 1) + int(costs[i, j]), cost(i + 1, j) + 10, cost(i, j + 1) + 10)

    partner, i, j = [-1] * rows, 0, 0
    while i < rows and j < columns:
        if cost(i, j) == cost(i + 1, j + 1) + costs[i, j]:
            partner[i] = j
            i, j = i + 1, j + 1
        elif cost(i, j) == cost(i + 1, j) + 10:
            i += 1
        else:
            j += 1
    return partner


def test_alignments_cost_the_least():
    rng = np.random.default_rng(2)
    for _ in range(400):
        costs = rng.choice([0, 1, 5, 10, 20, 21, event_alignment.NEVER], (rng.integers(0, 9), rng.integers(0, 9)))
        assert event_alignment.align(costs).tolist() == least(costs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_aligned_games_match_a_loop(spark, scale):
    directory = tables_dir(scale)
    found = event_alignment.align_feed_events(spark, directory).collect()
    espn = pq.read_table(os.path.join(directory, "espn_live_pbp.parquet")).to_pylist()
    assert len(found) == len(espn)
    names = ("espn_live_pbp", "schedule", "teams")
    games = dict(
        feed_match.match_games(*(landed.read_landed(spark, directory, name) for name in names))
        .select("game_id", "nba_game_id")
        .collect()
    )
    nba = latest_events(directory)
    players = {r["player_id"]: r["espn_athlete_id"] for r in pq.read_table(os.path.join(directory, "players.parquet")).to_pylist()}
    actions = {"Free Throw": 1, "Rebound": 2, "Substitution": 3}
    want = {}
    for game in sorted(games)[:4]:
        own = sorted((r for r in espn if r["game_id"][:9] == game), key=lambda r: r["sequence_number"])
        other = nba.get(games[game], [])
        costs = np.full((len(own), len(other)), event_alignment.NEVER)
        for i, e in enumerate(own):
            points, kind = e["points_attempted"], {155: 2, 156: 2, 584: 3}.get(e["type_id"], 4)
            kind = 0 if points > 1 else 1 if points == 1 else kind
            for j, n in enumerate(other):
                if n["period"] == e["period_number"] and kind == (0 if n["is_field_goal"] == 1 else actions.get(n["action_type"], 4)):
                    left = int(n["clock"][2:4]) * 60 + int(n["clock"][5:7])
                    costs[i, j] = abs(int(e["start_quarter_seconds_remaining"]) - left)
                    costs[i, j] += 5 * (players.get(n["player1_id"]) != e["athlete_id_1"])
        for e, j in zip(own, event_alignment.align(costs), strict=True):
            want[game, e["sequence_number"]] = (games[game], other[j]["event_num"] if j >= 0 else None)
    assert {(r.game_id, r.sequence_number): (r.nba_game_id, r.event_num) for r in found if (r.game_id) in sorted(games)[:4]} == want
    assert sum(r.event_num is not None for r in found) > 0.7 * len(found)
