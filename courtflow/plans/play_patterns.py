"""Find every place in live games where a sequence of plays occurs, such as a second-chance basket.

A pattern is an ordered list of steps. Each names the action types that it takes, whose play
it must be compared with the match's first row (``same`` team, the ``other`` one, or
``either``), and whether it takes one row or any number of them, none included.

A match is an unbroken run of a game's analysed rows. Each row that can begin one gives its
shortest. The steps form an automaton; all starts of a game are followed at once, each with
the set of steps that it may have reached, so a game is read once. A start is followed
only as long as it can still match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.apply import per_game_apply
from courtflow.plans import api_feed
from courtflow.sources import landed

FOUND = "game_id string, first_event long, last_event long, n_events long, team_id long"


@dataclass(frozen=True)
class Step:
    """One step of a pattern."""

    actions: frozenset[str]
    team: str = "same"
    repeats: bool = False

    def takes(self, action: str, team: int | None, first_team: int | None) -> bool:
        if action not in self.actions:
            return False
        known = team is not None and first_team is not None
        return self.team == "either" or (known and (team == first_team) == (self.team == "same"))


SECOND_CHANCE = (
    Step(frozenset({"Missed Shot"})),
    Step(frozenset({"Rebound"})),
    Step(frozenset({"Missed Shot", "Rebound"}), repeats=True),
    Step(frozenset({"Made Shot"})),
)


def reachable(step: int, pattern: Sequence[Step]) -> set[int]:
    """A step and those after it that repeated steps let one skip to."""
    steps = {step}
    while step < len(pattern) and pattern[step].repeats:
        step += 1
        steps.add(step)
    return steps


def matches(actions: Sequence[str], teams: Sequence[int | None], pattern: Sequence[Step]) -> list[tuple[int, int]]:
    """First and last row of the shortest match from each row that begins one."""
    begin = reachable(0, pattern)
    found, open_starts = [], {}
    for row, (action, team) in enumerate(zip(actions, teams, strict=True)):
        open_starts[row] = begin
        for start, steps in list(open_starts.items()):
            reached = set()
            for step in steps:
                if step < len(pattern) and pattern[step].takes(action, team, teams[start]):
                    reached |= reachable(step if pattern[step].repeats else step + 1, pattern)
            if len(pattern) in reached:
                found.append((start, row))
            if not reached or len(pattern) in reached:
                del open_starts[start]
            else:
                open_starts[start] = reached
    return sorted(found)


def find_pattern(pbp: DataFrame, pattern: Sequence[Step] = SECOND_CHANCE) -> DataFrame:
    """Every match of the pattern in the games' latest fetches."""

    def search(game: pd.DataFrame) -> pd.DataFrame:
        teams = [None if pd.isna(team) else int(team) for team in game["new_team_id"]]
        events = game["event_num"].tolist()
        rows = [
            (game["game_id"].iloc[0], events[first], events[last], last - first + 1, teams[first])
            for first, last in matches(game["action_type"].tolist(), teams, pattern)
        ]
        columns = ["game_id", "first_event", "last_event", "n_events", "team_id"]
        return pd.DataFrame(rows, columns=columns).astype({"team_id": "Int64"})

    events = api_feed.flag_api_events(api_feed.clean_api_events(pbp))
    return per_game_apply(events.select("game_id", "event_num", "action_type", "new_team_id"), search, FOUND)


def find_plays(spark: SparkSession, tables_dir: str, pattern: Sequence[Step] = SECOND_CHANCE) -> DataFrame:
    """Baskets after an offensive rebound in the live feed, or another pattern of the caller's."""
    return find_pattern(landed.read_nba_live_pbp(spark, tables_dir), pattern)
