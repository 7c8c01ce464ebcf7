"""Generated ESPN games, landed as Parquet, against the row-by-row version of the rules.

Every game here is made up by hypothesis for the test: random event types
(substitutions, period ends, jump balls, free throws, dropped kinds, unknown
types), athletes missing from or listed twice in the box, NULL teams and
unknown "did not play" values. Each example writes one pair of landed files
and runs the Spark jobs against the loops of ``test_espn_brute_force`` and
against the reference SQL run by DuckDB over the same files.
"""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import assert_same_rows
from landing_helpers import duck_views
from courtflow.plans import espn_feed, possession_tables, stints
from courtflow.sources import schemas
from test_espn_brute_force import (
    Feed,
    _assert_same,
    _rounded,
    _spark_rows,
    holder_rows,
    lineup_rating_rows,
    margin_rows,
    possession_event_rows,
    stint_rows,
)

HOME, AWAY = 1, 2
ATHLETES = [11, 12, 13, 14, 15, 16, 21, 22, 23, 24, 25, 26, 99]
TYPES = [None, 0, 92, 97, 99, 102, 103, 155, 412, 584, 615, 9]
FIRST_TYPES = [92, 155, 615]
TEXTS = ["Shooting Foul", "Transition Take Foul", "Free Throw 1 of 1", "Jump Shot", "Defensive Rebound"]
SHORT = [None, "Turnover", "shot", "bad pass TURNOVER"]

maybe_athlete = st.one_of(st.none(), st.sampled_from(ATHLETES))
event = st.fixed_dictionaries(
    {
        "type_id": st.sampled_from(TYPES),
        "type_text": st.sampled_from(TEXTS),
        "short_description": st.sampled_from(SHORT),
        "athlete_id_1": maybe_athlete,
        "athlete_id_2": maybe_athlete,
        "athlete_id_3": maybe_athlete,
        "team_id": st.sampled_from([HOME, AWAY, None]),
        "scoring_play": st.booleans(),
        "score_value": st.integers(min_value=0, max_value=3),
        "new_period": st.booleans(),
    }
)
first_event = event.flatmap(lambda e: st.sampled_from(FIRST_TYPES).map(lambda t: {**e, "type_id": t}))
box_row = st.fixed_dictionaries(
    {
        "athlete_id": st.sampled_from(ATHLETES),
        "team_id": st.sampled_from([HOME, AWAY]),
        "starter": st.booleans(),
        "did_not_play": st.sampled_from([False, False, True, None]),
    }
)
game = st.tuples(
    st.lists(event, max_size=24).flatmap(lambda rest: first_event.map(lambda first: [first, *rest])),
    st.lists(box_row, max_size=16),
)


def _pbp_rows(game_id: str, events: list[dict]) -> list[dict]:
    rows, period, home, away, clock = [], 1, 0, 0, 720.0
    for seq, e in enumerate(events, start=1):
        if e["new_period"] and period < 5:
            period, clock = period + 1, (720.0 if period < 4 else 300.0)
        if e["scoring_play"]:
            home += e["score_value"] if e["team_id"] == HOME else 0
            away += e["score_value"] if e["team_id"] == AWAY else 0
        clock = max(clock - 7.5, 0.0)
        rows.append(
            {
                "game_id": game_id, "sequence_number": seq, "type_id": e["type_id"],
                "type_text": e["type_text"], "text": f"event {seq}",
                "short_description": e["short_description"], "athlete_id_1": e["athlete_id_1"],
                "athlete_id_2": e["athlete_id_2"], "athlete_id_3": e["athlete_id_3"],
                "team_id": e["team_id"], "shooting_play": e["score_value"] > 0,
                "scoring_play": e["scoring_play"], "score_value": e["score_value"],
                "points_attempted": e["score_value"], "coordinate_x_raw": None, "coordinate_y_raw": None,
                "home_team_id": HOME, "home_team_abbrev": "HOM", "away_team_id": AWAY,
                "away_team_abbrev": "AWY", "home_score": home, "away_score": away,
                "period_number": period, "start_quarter_seconds_remaining": clock,
                "end_quarter_seconds_remaining": clock, "wallclock": None, "season": 2020,
            }
        )
    return rows


def _box_rows(game_id: str, box: list[dict]) -> list[dict]:
    return [
        {
            "game_id": int(game_id), "season": 2020, "athlete_id": b["athlete_id"],
            "athlete_display_name": f"player {b['athlete_id']}", "team_id": b["team_id"],
            "team_abbreviation": "HOM" if b["team_id"] == HOME else "AWY",
            "home_away": "home" if b["team_id"] == HOME else "away", "starter": b["starter"],
            "did_not_play": b["did_not_play"], "reason": None, "minutes": None, "points": 0,
            "rebounds": 0, "assists": 0, "plus_minus": "0",
        }
        for b in box
    ]


def _land(spark, games) -> str:
    directory = tempfile.mkdtemp(prefix="espn-generated-")
    pbp, box = [], []
    for k, (events, box_list) in enumerate(games):
        game_id = str(401000001 + k)
        pbp += _pbp_rows(game_id, events)
        box += _box_rows(game_id, box_list)
    for name, rows, schema in (
        ("espn_pbp", pbp, schemas.ESPN_PBP),
        ("espn_player_box", box, schemas.ESPN_PLAYER_BOX),
    ):
        ordered = [tuple(r[f] for f in schema.fieldNames()) for r in rows]
        # One file, written in list order, so the file order is the generated order.
        spark.createDataFrame(ordered, schema).coalesce(1).write.parquet(os.path.join(directory, f"{name}.parquet"))
    return directory


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(games=st.lists(game, min_size=1, max_size=3))
def test_generated_espn_games_match_the_loops(spark, games):
    directory = _land(spark, games)
    feed = Feed(directory)
    _assert_same(_spark_rows(espn_feed.lookup_athlete_teams(spark, directory)), feed.lookup_rows())
    _assert_same(_spark_rows(espn_feed.espn_event_flags(spark, directory)), feed.flag_rows())
    _assert_same(_spark_rows(espn_feed.espn_track_lineups(spark, directory)), feed.lineup_rows())
    _assert_same(_spark_rows(espn_feed.espn_possession_state(spark, directory)), holder_rows(feed))
    stint_list = stint_rows(feed)
    _assert_same(_rounded(_spark_rows(stints.stints(spark, directory)), {11, 12}), stint_list)
    margins = _rounded(_spark_rows(stints.player_on_court_margin(spark, directory)), {4})
    want_margins = margin_rows(stint_list)
    if want_margins:
        _assert_same(margins, want_margins)
    else:
        assert margins == []
    ratings = _rounded(_spark_rows(stints.lineup_ratings(spark, directory)), {4, 9, 10, 11})
    _assert_same(ratings, lineup_rating_rows(stint_list))
    starters = [
        (g, side, tuple(athletes)) for (g, side), athletes in feed.starters().items() if athletes
    ]
    got_starters = _spark_rows(espn_feed.starting_lineups(spark, directory))
    assert sorted(got_starters, key=repr) == sorted(starters, key=repr)
    events = [
        (*row[:8], tuple((team["team_id"], tuple(team["players"])) for team in row[8]))
        for row in possession_tables.possession_events(spark, directory).collect()
    ]
    _assert_same(events, possession_event_rows(feed))
    con = duck_views(directory)
    for job, sql in (
        (espn_feed.espn_events_clean, espn_feed.ESPN_EVENTS_CLEAN_SQL),
        (espn_feed.espn_fill_prev_foul, espn_feed.FILL_PREV_FOUL_SQL),
        (espn_feed.espn_unknown_athletes, espn_feed.ESPN_UNKNOWN_ATHLETES_SQL),
    ):
        assert_same_rows(job(spark, directory), con, sql)
