"""NBA queries against row-by-row loops, and against answers worked out by hand.

The loops read the tables without Spark and follow each rule one event at a time.
The small landing is made up for the test: it has a refetched game that lost an
event, copied rows, empty box lists, NULLs and season types that nearly match.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from courtflow.plans import api_feed, boxscores, reports, stored_reports
from courtflow.sources import schemas
from landing_helpers import tables_dir

LAST_THROWS = ("Free Throw 1 of 1", "Free Throw 2 of 2", "Free Throw 3 of 3")


# ------------------------------------------------------------------ loops


def equal(a, b):
    return None if a is None or b is None else a == b


def negated(a):
    return None if a is None else not a


def both(*values):
    return False if False in values else None if None in values else True


def either(*values):
    return True if True in values else None if None in values else False


def read_rows(directory: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(directory, f"{name}.parquet")).to_pylist()


def cleaned_games(directory: str) -> dict[str, list[dict]]:
    fetches = defaultdict(lambda: defaultdict(dict))
    for row in read_rows(directory, "nba_pbp"):
        fetches[row["game_id"]][row["fetched_at"]][row["event_num"]] = row
    games = {}
    for game, by_fetch in fetches.items():
        latest = by_fetch[max(by_fetch)]
        games[game] = [
            row
            for row in [latest[n] for n in sorted(latest)][1:]
            if row["action_type"] not in (None, "Substitution", "Instant Replay", "Timeout")
            and row["sub_type"] not in (None, "end")
            and row["description"] not in (None, " ")
        ]
    return games


def acting_team(row: dict):
    return row["player1_id"] if row["team_id"] == 0 else row["team_id"]


def flags_of(rows: list[dict], i: int) -> tuple:
    row = rows[i]
    before = rows[i - 1]["player1_team_id"] if i else None
    after = rows[i + 1] if i + 1 < len(rows) else {"sub_type": None, "player1_team_id": None}
    rebound = both(equal(row["action_type"], "Rebound"), negated(equal(acting_team(row), before)))
    turnover = equal(row["action_type"], "Turnover")
    made = both(equal(row["is_field_goal"], 1), equal(row["shot_result"], "Made"))
    fouled = both(
        equal(after["sub_type"], "Shooting"), negated(equal(after["player1_team_id"], row["player1_team_id"]))
    )
    and1 = both(made, fouled)
    plain = both(made, negated(and1))
    throw = row["sub_type"] in LAST_THROWS and "MISS" not in row["description"]
    return rebound, turnover, made, and1, plain, throw, either(rebound, turnover, plain, throw)


def home_teams(directory: str) -> dict[str, int | None]:
    latest = {}
    for row in read_rows(directory, "nba_boxscores"):
        if row["game_id"] not in latest or row["fetched_at"] > latest[row["game_id"]]["fetched_at"]:
            latest[row["game_id"]] = row
    lines = {g: r["home_team_player_traditional"] or r["away_team_player_traditional"] for g, r in latest.items()}
    return {game: first[0]["home_team_id"] if first else None for game, first in lines.items()}


def holders(rows: list[dict], home: int | None) -> list[bool | None]:
    jumps = [equal(row["player3_team_id"], home) for row in rows]
    state: list[bool | None] = []
    for i, row in enumerate(rows):
        if i == 0:
            state.append(jumps[0])
        elif row["sub_type"] == "start" and row["period"] in (2, 3):
            state.append(negated(jumps[0]))
        elif row["sub_type"] == "start" and row["period"] == 4:
            state.append(jumps[0])
        elif row["sub_type"] == "start":
            state.append(jumps[i + 1] if i + 1 < len(rows) else None)
        elif row["action_type"] == "Jump Ball":
            state.append(jumps[i])
        else:
            ended = flags_of(rows, i - 1)[-1]
            state.append(None if state[-1] is None or ended is None else state[-1] != ended)
    return state


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flags_follow_the_loop(spark, scale):
    directory = tables_dir(scale)
    want = {
        (game, row["event_num"]): flags_of(rows, i)
        for game, rows in cleaned_games(directory).items()
        for i, row in enumerate(rows)
    }
    got = api_feed.api_event_flags(spark, directory).collect()
    assert len(got) == len(want) > 0
    assert {(r.game_id, r.event_num): tuple(r)[2:] for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holder_follows_the_loop(spark, scale):
    directory = tables_dir(scale)
    home = home_teams(directory)
    want = {
        (game, row["event_num"]): holder
        for game, rows in cleaned_games(directory).items()
        for row, holder in zip(rows, holders(rows, home.get(game)), strict=True)
    }
    got = api_feed.api_possession_state(spark, directory).collect()
    assert {(r.game_id, r.event_num): r.home_team_possession for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_team_possession_ends_follow_the_loop(spark, scale):
    directory = tables_dir(scale)
    want = defaultdict(lambda: [0] * 5)
    for rows in cleaned_games(directory).values():
        for i, row in enumerate(rows):
            rebound, turnover, _, _, plain, throw, ends = flags_of(rows, i)
            counts = want[row["season"], acting_team(row)]
            for kind, flag in enumerate((ends, turnover, rebound, plain, throw)):
                counts[kind] += flag is True
    got = reports.team_possession_ends(spark, directory).collect()
    assert len(got) == len(want)
    assert {(r.season, r.team): list(r)[2:] for r in got} == want


# ------------------------------------------------------------------ a landing worked out by hand

FIRST, SECOND = dt.datetime(2026, 1, 1, 5), dt.datetime(2026, 1, 2, 5)

# game_id, season, season type
SCHEDULE = [
    ("F", 1995, "Regular Season"),
    ("E", 1996, "Regular Season"),
    ("B", 2025, "Regular Season"),
    ("D", 2025, "Regular Season"),
    ("C", 2025, "regular season"),
    ("G", 2025, "Regular Season "),
    ("A", 2026, "Regular Season"),
    ("A", 2026, "Regular Season"),
]
# game_id, season, fetched_at, event_num, period, home_score, away_score, action_type, sub_type, player1: id, name, team
EVENTS = [
    ("A", 2026, FIRST, 1, 9, 0, 0, "period", "start", None, None, None),
    ("A", 2026, FIRST, 2, 1, 0, 0, "Foul", "", 11, "K", 1),
    ("A", 2026, FIRST, 3, 1, 50, 60, "Foul", "", 11, "K", 1),
    ("A", 2026, SECOND, 5, 2, 2, 3, "Foul", "", 11, "K", 1),
    ("A", 2026, SECOND, 4, 4, 9, 8, "Foul", None, 11, "K", 1),
    ("A", 2026, SECOND, 4, 4, 9, 8, "Foul", None, 11, "K", 1),
    ("A", 2026, SECOND, 3, 1, 0, 0, "foul", "", 11, "K", 1),
    ("A", 2026, SECOND, 2, 1, 0, 0, "Foul", "", 11, "K", 1),
    ("B", 2025, FIRST, 1, 1, 0, 0, "Foul", "", 11, "K", 1),
    ("B", 2025, FIRST, 7, 1, 1, 0, "Foul", "", 2, None, None),
    ("C", 2025, FIRST, 1, 1, 4, 5, "Foul", "", 11, "K", 1),
]
# person_id, player_slug, comment
LATER_LINES = [
    (12, "y", "DNP "), (13, None, "DNP "), (14, "", None), (15, "z", "DNP"), (16, "w", None), (17, "v", ""),
]
# game_id, season, fetched_at, (home team, away team), home lines, away lines
BOXES = [
    ("A", 2026, SECOND, (1, 2), [], LATER_LINES),
    ("A", 2026, SECOND, (1, 2), [], LATER_LINES),
    ("A", 2026, FIRST, (8, 9), [(11, "x", "")], [(12, "y", "old")]),
    ("B", 2025, FIRST, (1, 2), [], []),
    ("C", 2025, FIRST, (3, 4), [(31, "c", "")], [(41, "d", "DNP")]),
]


def _row(schema, **values) -> tuple:
    return tuple(values.get(name) for name in schema.fieldNames())


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("nba-by-hand"))
    names = (
        "game_id season fetched_at event_num period home_score away_score action_type sub_type "
        "player1_id player1_name player1_team_id"
    ).split()

    def lines(teams, listed):
        return [
            _row(schemas.BOX_LINE, home_team_id=teams[0], away_team_id=teams[1], person_id=i, player_slug=s, comment=c)
            for i, s, c in listed
        ]

    tables = {
        "schedule": [
            _row(schemas.SCHEDULE, game_id=g, season=s, season_type_description=kind) for g, s, kind in SCHEDULE
        ],
        "nba_pbp": [_row(schemas.NBA_PBP, **dict(zip(names, event, strict=True))) for event in EVENTS],
        "nba_boxscores": [(g, s, lines(t, home), lines(t, away), at) for g, s, at, t, home, away in BOXES],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(f"{directory}/{name}.parquet")
    return directory


ANSWERS = [
    (reports.late_events, [("A", 2, 3, 2)]),
    (reports.game_final_scores, [("A", 2, 3, 4, 4), ("B", 1, 0, 2, 1), ("C", 4, 5, 1, 1)]),
    (reports.running_game_total, [(1996, 1, 1), (2025, 2, 3)]),
    (
        reports.ingest_progress,
        [
            (1995, 1, 0, 1, 3, False), (1996, 1, 0, 1, 3, False), (2025, 2, 1, 1, 3, False), (2026, 1, 1, 0, 3, True),
        ],
    ),
    (api_feed.attach_game_teams_job, [("A", 1, 2), ("B", None, None), ("C", 3, 4)]),
    (
        boxscores.union_boxscore,
        [
            *[("A", SECOND, n, "away", *line) for n, line in enumerate(LATER_LINES, start=1)] * 2,
            ("A", FIRST, 1, "home", 11, "x", ""), ("A", FIRST, 2, "away", 12, "y", "old"),
            ("C", FIRST, 1, "home", 31, "c", ""), ("C", FIRST, 2, "away", 41, "d", "DNP"),
        ],
    ),
    (
        boxscores.upsert_latest_boxscores,
        [("A", 2026, SECOND, 0, 6, 4), ("B", 2025, FIRST, 0, 0, 0), ("C", 2025, FIRST, 1, 1, 2)],
    ),
    (stored_reports.count_by_game, [("A", 4), ("B", 2)]),
    (
        stored_reports.count_by_action_player,
        [("Foul", "", 11, "K", 3), ("Foul", None, 11, "K", 1), ("foul", "", 11, "K", 1), ("Foul", "", 2, None, 1)],
    ),
    (stored_reports.count_by_comment, [("DNP ", 1), ("DNP", 1), (None, 1), ("", 1)]),
    (
        stored_reports.player_season_event_counts,
        [(2026, 11, "Foul", 3), (2026, 11, "foul", 1), (2025, 11, "Foul", 1)],
    ),
]


@pytest.mark.parametrize(("job", "answer"), ANSWERS, ids=[job.__name__ for job, _ in ANSWERS])
def test_answers_by_hand(spark, landing, job, answer):
    assert Counter(map(tuple, job(spark, landing).collect())) == Counter(answer)
