"""Laws of the incremental loads and the upsert, on small made-up games."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from courtflow.plans import ingest
from courtflow.sources import schemas, store

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)
T1 = dt.datetime(2024, 1, 2, 12, 0, 0)


def _schedule(spark, rows):
    full = [
        (gid, season, kind, T0, 1, 2, "HOM", "AWY", 3, None) for gid, season, kind in rows
    ]
    return spark.createDataFrame(full, schemas.SCHEDULE)


def _events(spark, rows):
    """rows: (game_id, season, event_num, fetched_at, description)."""
    names = schemas.NBA_PBP.fieldNames()
    out = []
    for gid, season, num, fetched, desc in rows:
        r = dict.fromkeys(names)
        r.update(
            game_id=gid, event_num=num, season=season, period=1, clock="PT12M00.00S",
            minute_game=0.0, description=desc, action_type="Jump Ball", sub_type="",
            away_score=0, home_score=0, is_field_goal=0, shot_value=0, shot_result="",
            team_id=1, fetched_at=fetched,
        )
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, schemas.NBA_PBP)


def _stored(spark, path):
    return sorted(
        (r["game_id"], r["event_num"], r["description"])
        for r in ingest.read_pbp_store(spark, path).collect()
    )


@pytest.fixture()
def games(spark):
    schedule = _schedule(
        spark,
        [
            ("0022300001", 2023, "Regular Season"),
            ("0022300002", 2023, "Regular Season"),
            ("0022300002", 2023, "Regular Season"),
            ("0022400003", 2024, "Regular Season"),
            ("0042300004", 2023, "Playoffs"),
        ],
    )
    events = _events(
        spark,
        [
            ("0022300001", 2023, 1, T0, "g1 a"),
            ("0022300001", 2023, 2, T0, "g1 b"),
            ("0022300002", 2023, 1, T0, "g2 old"),
            ("0022300002", 2023, 1, T1, "g2 new"),
            ("0022300002", 2023, 1, T1, "g2 new"),
            ("0022400003", 2024, 1, T0, "g3"),
            ("0042300004", 2023, 1, T0, "g4 playoff"),
        ],
    )
    return schedule, events


def test_empty_store_loads_each_wanted_game_once(spark, games):
    schedule, events = games
    path = tempfile.mkdtemp(prefix="store-") + "/pbp"
    assert ingest.load_pbp(spark, schedule, events, path) == 3
    assert _stored(spark, path) == [
        ("0022300001", 1, "g1 a"),
        ("0022300001", 2, "g1 b"),
        ("0022300002", 1, "g2 new"),
        ("0022400003", 1, "g3"),
    ]


def test_second_run_writes_nothing(spark, games):
    schedule, events = games
    path = tempfile.mkdtemp(prefix="store-") + "/pbp"
    ingest.load_pbp(spark, schedule, events, path)
    before = store.commits(spark, path).count()
    assert ingest.load_pbp(spark, schedule, events, path) == 0
    assert store.commits(spark, path).count() == before


def test_partial_store_only_appends_new_games(spark, games):
    schedule, events = games
    path = tempfile.mkdtemp(prefix="store-") + "/pbp"
    first = events.where("game_id = '0022300001'")
    ingest.load_pbp(spark, schedule, first, path)
    # A later run whose landed rows for g1 changed must leave g1 untouched.
    changed = events.where("game_id <> '0022300001'").unionByName(
        _events(spark, [("0022300001", 2023, 9, T1, "g1 late")])
    )
    assert ingest.load_pbp(spark, schedule, changed, path) == 2
    stored = _stored(spark, path)
    assert ("0022300001", 9, "g1 late") not in stored
    assert [r for r in stored if r[0] == "0022300001"] == [
        ("0022300001", 1, "g1 a"),
        ("0022300001", 2, "g1 b"),
    ]


def test_interrupted_load_is_hidden_and_retried(spark, games):
    schedule, events = games
    path = tempfile.mkdtemp(prefix="store-") + "/pbp"

    def stop(batch_no, batch_id):
        if batch_no == 2:
            raise ingest.LoadInterrupted(batch_id)

    with pytest.raises(ingest.LoadInterrupted):
        ingest.load_pbp(spark, schedule, events, path, seasons_per_batch=1, before_commit=stop)
    # Season 2023 was committed, season 2024 written but not committed.
    assert {r[0] for r in _stored(spark, path)} == {"0022300001", "0022300002"}
    assert ingest.load_pbp(spark, schedule, events, path, seasons_per_batch=1) == 1
    stored = _stored(spark, path)
    assert len(stored) == len(set(stored)) == 4


def test_box_load_keeps_only_named_lines(spark):
    line_names = schemas.BOX_LINE.fieldNames()

    def line(slug):
        r = dict.fromkeys(line_names)
        r.update(game_id="0022300001", home_team_id=1, away_team_id=2, person_id=7, player_slug=slug)
        return tuple(r[n] for n in line_names)

    box = spark.createDataFrame(
        [("0022300001", 2023, [line("a"), line("")], [line(None)], T0)], schemas.NBA_BOXSCORES
    )
    schedule = _schedule(spark, [("0022300001", 2023, "Regular Season")])
    path = tempfile.mkdtemp(prefix="store-") + "/box"
    assert ingest.load_boxscores(spark, schedule, box, path) == 1
    rows = ingest.read_box_store(spark, path).collect()
    assert [(r["player_slug"], r["box_seq"], r["home_away"]) for r in rows] == [("a", 1, "home")]
    # The game is stored, so a rerun adds nothing even though it has unnamed lines.
    assert ingest.load_boxscores(spark, schedule, box, path) == 0


def test_upsert_keeps_latest_fetch_whatever_the_order(spark, games):
    _, events = games
    path = tempfile.mkdtemp(prefix="store-") + "/latest"
    newer = events.where("game_id = '0022300002' AND description = 'g2 new'")
    older = events.where("game_id = '0022300002' AND description = 'g2 old'")
    assert ingest.merge_latest_fetches(spark, newer, path) == 1
    assert ingest.merge_latest_fetches(spark, older, path) == 0
    assert _stored(spark, path) == [("0022300002", 1, "g2 new")]
    path2 = tempfile.mkdtemp(prefix="store-") + "/latest"
    ingest.merge_latest_fetches(spark, older, path2)
    ingest.merge_latest_fetches(spark, newer, path2)
    assert _stored(spark, path2) == [("0022300002", 1, "g2 new")]


def test_stored_rows_plan_equals_what_a_load_writes(spark, games):
    schedule, events = games
    path = tempfile.mkdtemp(prefix="store-") + "/pbp"
    ingest.load_pbp(spark, schedule, events, path)
    planned = sorted(
        (r["game_id"], r["event_num"], r["description"])
        for r in ingest.stored_pbp_rows(schedule, events).collect()
    )
    assert planned == _stored(spark, path)


def test_games_of_any_season_are_loaded_unless_bounds_are_given(spark, tmp_path):
    """Made-up games of seasons far apart."""
    schedule = _schedule(spark, [("0022600001", 2026, "Regular Season"), ("0024600001", 1946, "Regular Season")])
    events = _events(spark, [("0022600001", 2026, 1, T0, "new"), ("0024600001", 1946, 1, T0, "old")])
    assert ingest.load_pbp(spark, schedule, events, f"{tmp_path}/all") == 2
    assert ingest.load_pbp(spark, schedule, events, f"{tmp_path}/late", first_season=2000) == 1
    assert _stored(spark, f"{tmp_path}/late") == [("0022600001", 1, "new")]
