"""Generated games against plain loops: state, lineup folds, possession numbers, latest fetch.

Every game here is made up by hypothesis for the test. Each example holds
several games in one DataFrame, so one Spark action checks all of them.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtflow.operators.lineups import lineup_history
from courtflow.operators.ordered import game_window
from courtflow.operators.possessions import number_possessions
from courtflow.operators.state import reset_and_flip

SETTINGS = settings(
    max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
maybe_bool = st.one_of(st.none(), st.booleans())


def _xor(a, b):
    return None if a is None or b is None else a != b


# ------------------------------------------------------------------ reset and flip

state_row = st.tuples(st.booleans(), maybe_bool, maybe_bool)  # (is_reset, anchor, flip)
state_game = st.lists(state_row, min_size=1, max_size=30).map(
    lambda rows: [(True, rows[0][1], rows[0][2]), *rows[1:]]
)


def state_loop(rows):
    out, state = [], None
    for is_reset, anchor, flip in rows:
        state = anchor if is_reset else _xor(state, flip)
        out.append(state)
    return out


@SETTINGS
@given(games=st.lists(state_game, min_size=1, max_size=6))
def test_reset_and_flip_matches_a_loop(spark, games):
    rows = [(g, i, *r) for g, game in enumerate(games) for i, r in enumerate(game)]
    df = spark.createDataFrame(rows, "game int, seq int, is_reset boolean, anchor boolean, flip boolean")
    got = reset_and_flip(
        df, game_window("game", "seq"), F.col("is_reset"), F.col("anchor"), F.col("flip"), "state"
    )
    got = {(r["game"], r["seq"]): r["state"] for r in got.collect()}
    want = {(g, i): s for g, game in enumerate(games) for i, s in enumerate(state_loop(game))}
    assert got == want


# ------------------------------------------------------------------ lineup fold

player = st.integers(min_value=1, max_value=9)
substitution = st.tuples(player, st.one_of(st.none(), player))  # (entering, leaving)
lineup_case = st.tuples(st.lists(player, min_size=0, max_size=6), st.lists(substitution, max_size=12))


def lineup_loop(starters, subs):
    current = list(starters)
    history = [tuple(current)]
    for entering, leaving in subs:
        current = [entering if p == leaving else p for p in current]
        history.append(tuple(current))
    return history


@SETTINGS
@given(cases=st.lists(lineup_case, min_size=1, max_size=6))
def test_lineup_fold_matches_a_loop(spark, cases):
    rows = [
        (g, starters, [(k, entering, leaving) for k, (entering, leaving) in enumerate(subs)])
        for g, (starters, subs) in enumerate(cases)
    ]
    df = spark.createDataFrame(
        rows,
        "game int, starters array<bigint>, subs array<struct<seq:int,in:bigint,out:bigint>>",
    )
    got = df.select("game", lineup_history(F.col("subs"), F.col("starters")).alias("history"))
    got = {r["game"]: [tuple(x) for x in r["history"]] for r in got.collect()}
    want = {g: lineup_loop(starters, subs) for g, (starters, subs) in enumerate(cases)}
    assert got == want


# ------------------------------------------------------------------ possession numbers

event_row = st.tuples(st.integers(min_value=1, max_value=3), maybe_bool, maybe_bool)  # period, holder, ends
event_game = st.lists(event_row, min_size=1, max_size=30).map(lambda rows: sorted(rows, key=lambda r: r[0]))


def possession_loop(rows):
    out, number, prev = [], 0, None
    for period, holder, ends in rows:
        if prev is None or period != prev[0] or holder != prev[1] or prev[2] is True:
            number += 1
        out.append(number)
        prev = (period, holder, ends)
    return out


@SETTINGS
@given(games=st.lists(event_game, min_size=1, max_size=6))
def test_possession_numbers_match_a_loop(spark, games):
    rows = [(g, i, *r) for g, game in enumerate(games) for i, r in enumerate(game)]
    df = spark.createDataFrame(rows, "game int, seq int, period int, holder boolean, ends boolean")
    got = number_possessions(
        df, game_window("game", "seq"), F.col("period"), F.col("holder"), F.col("ends")
    )
    got = {(r["game"], r["seq"]): r["possession_no"] for r in got.collect()}
    want = {(g, i): n for g, game in enumerate(games) for i, n in enumerate(possession_loop(game))}
    assert got == want


# ------------------------------------------------------------------ latest fetch

landed_key = st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.integers(min_value=1, max_value=6),
    st.one_of(st.none(), st.integers(min_value=1, max_value=3)),
)
landed_rows = st.lists(st.tuples(landed_key, st.integers(min_value=1, max_value=3)), min_size=1, max_size=40)


def latest_loop(rows):
    """Each game's largest fetch time, one row per event of it (NULL times never win)."""
    latest = {}
    for game, _event, fetch in rows:
        if fetch is not None:
            latest[game] = max(latest.get(game, fetch), fetch)
    return sorted({(g, e, f) for g, e, f in rows if f is not None and f == latest[g]}, key=repr)


@settings(SETTINGS, max_examples=12)
@given(drawn=landed_rows)
def test_latest_fetch_matches_a_loop(spark, drawn):
    from courtflow.operators.ordered import latest_rows

    # Rows equal on (game, event, fetch) are copies: the payload follows the key.
    rows = [key + (repr(key),) for key, copies in drawn for _ in range(copies)]
    df = spark.createDataFrame(rows, "game_id string, event_num int, fetched_at int, payload string")
    want = latest_loop([r[:3] for r in rows])
    got = sorted(((r[0], r[1], r[2]) for r in latest_rows(df).collect()), key=repr)
    assert got == want
