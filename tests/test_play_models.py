"""Play values, team strength and play patterns against direct solutions and plain searches."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from courtflow.plans import api_feed, play_patterns, play_values, reports, team_strength
from courtflow.sources import landed
from landing_helpers import tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_play_values_satisfy_their_equations(spark, scale):
    """Each value equals the mean over the events themselves, worked out row by row."""
    directory = tables_dir(scale)
    pbp, box = landed.read_nba_live_pbp(spark, directory), landed.read_nba_boxscores(spark, directory)
    found = play_values.expected_points(spark, directory).toPandas()
    keys = found[["action_type", "sub_type", "by_holder"]].astype(object).where(lambda x: x.notna(), None)
    value = {(s, *k): v for s, k, v in zip(found["season"], keys.itertuples(index=False, name=None), found["expected_points"], strict=True)}
    events = play_values.state_events(pbp, box).selectExpr("*", f"from_json(state, '{play_values.STATE}') s").collect()
    possessions, sums = defaultdict(list), defaultdict(list)
    for row in sorted(events, key=lambda r: r.seq):
        possessions[row.game_id, row.possession_no].append(((row.season, *row.s), row.points))
    for rows in possessions.values():
        for (state, _), following in zip(rows, [*rows[1:], None], strict=True):
            sums[state].append(following[1] + value[following[0]] if following else 0)
    assert set(sums) == set(value)
    assert all(abs(np.mean(told) - value[state]) < 1e-5 for state, told in sums.items())
    assert found["n_events"].sum() == len(events)


def test_a_small_chain_has_the_known_values():
    steps = pd.DataFrame(
        [(2020, "miss", "rebound", 2, 0), (2020, "miss", None, 2, 0), (2020, "rebound", "miss", 1, 0), (2020, "rebound", "basket", 1, 2), (2020, "basket", None, 1, 0)],
        columns=["season", "state", "next", "times", "points"],
    )
    values = play_values.solve(steps).set_index("state")["value"]
    # miss = rebound / 2, rebound = (miss + 2) / 2
    assert values.round(9).to_dict() == {"basket": 0, "miss": round(2 / 3, 9), "rebound": round(4 / 3, 9)}


@pytest.mark.parametrize("scale", [*SCALES, "sf0.1"])
def test_team_strength_is_where_repeated_averaging_ends(spark, scale):
    directory = tables_dir(scale)
    found = {(r.season, r.team_id): r for r in team_strength.team_strength(spark, directory).collect()}
    scores = {r.game_id: r.home_score - r.away_score for r in reports.game_final_scores(spark, directory).collect()}
    schedule = landed.read_landed(spark, directory, "schedule").where("season_type_description = 'Regular Season'")
    met = defaultdict(list)
    for game, season, home, away in {tuple(r) for r in schedule.select("game_id", "season", "home_team_id", "away_team_id").collect()}:
        if game in scores and home != away:
            met[season, home].append(((season, away), scores[game]))
            met[season, away].append(((season, home), -scores[game]))
    assert set(met) == set(found) and met
    for team, games in met.items():
        assert found[team].games == len(games)
        assert abs(found[team].mean_margin - np.mean([margin for _, margin in games])) < 1e-5
        assert abs(found[team].rating - np.mean([margin + found[other].rating for other, margin in games])) < 1e-4
    left = set(met)
    while left:
        group, reached = set(), [left.pop()]
        while reached:
            team = reached.pop()
            group.add(team)
            reached += {other for other, _ in met[team]} - group
        left -= group
        assert abs(sum(found[team].rating for team in group)) < 1e-3


def spelled(actions, teams, pattern) -> list[tuple[int, int]]:
    """Matches by a regular expression over each start's own spelling of the rows that follow."""
    names = sorted(set(actions) | {a for step in pattern for a in step.actions})
    found = []
    for start in range(len(actions)):
        first = teams[start]
        relation = ["n" if t is None or first is None else "s" if t == first else "o" for t in teams]
        text = "".join(f"{chr(65 + names.index(a))}{r}" for a, r in zip(actions[start:], relation[start:], strict=True))
        sides = {"same": "s", "other": "o", "either": "[sno]"}
        steps = [
            f"(?:[{''.join(chr(65 + names.index(a)) for a in sorted(s.actions))}]{sides[s.team]}){'*' * s.repeats}" for s in pattern
        ]
        ends = [n for n in range(1, len(actions) - start + 1) if re.fullmatch("".join(steps), text[: 2 * n])]
        if ends:
            found.append((start, start + ends[0] - 1))
    return found


def test_patterns_match_regular_expressions():
    rng = random.Random(8)
    for _ in range(500):
        actions, teams = rng.choices("abc", k=12), rng.choices([1, 2, None], [4, 4, 1], k=12)
        pattern = [
            play_patterns.Step(frozenset(rng.sample("abc", rng.randrange(1, 4))), rng.choice(["same", "other", "either"]), rng.random() < 0.4)
            for _ in range(rng.randrange(1, 5))
        ]
        assert play_patterns.matches(actions, teams, pattern) == spelled(actions, teams, pattern)


@pytest.mark.parametrize("scale", SCALES)
def test_second_chance_baskets(spark, scale):
    directory = tables_dir(scale)
    rows = api_feed.flag_api_events(api_feed.clean_api_events(landed.read_nba_live_pbp(spark, directory)))
    games = defaultdict(list)
    for row in rows.select("game_id", "event_num", "action_type", "new_team_id").collect():
        games[row.game_id].append(row[1:])
    want = set()
    for game, events in games.items():
        events.sort()
        numbers, actions, teams = zip(*events, strict=True)
        for first, last in spelled(actions, teams, play_patterns.SECOND_CHANCE):
            want.add((game, numbers[first], numbers[last], last - first + 1, teams[first]))
    found = play_patterns.find_plays(spark, directory).collect()
    assert {tuple(row) for row in found} == want and len(found) == len(want) > 0
