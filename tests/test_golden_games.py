"""Two hand-worked games, one per feed, with every expected value worked out by hand.

All rows are made up for the test: home is team 1 (players 11-17), away is
team 2 (players 21-26).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.plans import api_feed, espn_feed, possession_tables
from courtflow.sources import landed, schemas

N = None
FETCH = dt.datetime(2024, 1, 1, 12, 0, 0)

# event_num, period, action_type, sub_type, description, team_id, player1_id,
# player1_team_id, player3_team_id, shot_result,
# -> is_possession_end, home_team_possession, possession_no ("drop" = filtered out)
GOLDEN_NBA = [
    (1, 1, "period", "start", "Start", 0, N, N, N, "", "drop"),
    (2, 1, "Jump Ball", "", "Tip", 1, 11, 1, 1, "", (False, True, 1)),
    (3, 1, "Missed Shot", "Jumper", "MISS jumper", 1, 11, 1, N, "Missed", (False, True, 1)),
    (4, 1, "Rebound", "", "Board", 1, 12, 1, N, "", (False, True, 1)),
    (5, 1, "Made Shot", "Layup", "Layup", 1, 12, 1, N, "Made", (False, True, 1)),
    (6, 1, "Substitution", "", "Sub", 2, 21, 2, N, "", "drop"),
    (7, 1, "Foul", "Shooting", "Foul", 2, 22, 2, N, "", (False, True, 1)),
    (8, 1, "Free Throw", "Free Throw 1 of 1", "Good", 1, 12, 1, N, "", (True, True, 1)),
    (9, 1, "Missed Shot", "Jumper", "MISS jumper", 2, 23, 2, N, "Missed", (False, False, 2)),
    (10, 1, "Rebound", "", "Team board", 0, 1, N, N, "", (True, False, 2)),
    (11, 1, "Turnover", "Bad Pass", "Pass", 1, 13, 1, N, "", (True, True, 3)),
    (12, 1, "period", "end", "End", 0, N, N, N, "", "drop"),
    (13, 2, "period", "start", "Start", 0, N, N, N, "", (False, False, 4)),
    (14, 2, "Free Throw", "Free Throw 2 of 2", "MISS second", 2, 23, 2, N, "", (False, False, 4)),
    (15, 2, "Jump Ball", "", "Held ball", 2, 23, 2, 1, "", (False, True, 5)),
    (16, 2, "Made Shot", "Dunk", "Dunk", 1, 11, 1, N, "Made", (True, True, 5)),
    (17, 3, "period", "start", "Start", 0, N, N, N, "", (False, False, 6)),
    (18, 3, "Rebound", "", "Board", 2, 24, 2, N, "", (None, False, 6)),
    (19, 3, "Turnover", "Travel", "Travel", 2, 24, 2, N, "", (True, None, 7)),
    (20, 4, "period", "start", "Start", 0, N, N, N, "", (False, True, 8)),
    (21, 4, "Timeout", "Regular", "Timeout", 0, 1, N, N, "", "drop"),
    (22, 4, "Turnover", N, "Lost", 1, 13, 1, N, "", "drop"),
    (23, 4, "Instant Replay", "", "Review", 0, N, N, N, "", "drop"),
    (24, 4, "Foul", "Personal", " ", 2, 22, 2, N, "", "drop"),
    (25, 5, "period", "start", "Start", 0, N, N, N, "", (False, False, 9)),
    (26, 5, "Jump Ball", "", "Tip", 1, 11, 1, 2, "", (False, False, 9)),
    (27, 5, "Made Shot", "Layup", "Layup", 2, 25, 2, N, "Made", (None, False, 9)),
]

# sequence_number, period, type_id, type_text, team_id, athlete_id_1, athlete_id_2,
# score_value -> possession_change, home_possession, possession_no, home, away lineups
H0, A0 = (11, 12, 13, 14, 15), (21, 22, 23, 24, 25)
H1, A1 = (11, 16, 13, 14, 15), (21, 22, 23, 24, 26)
GOLDEN_ESPN = [
    (1, 1, 615, "Jumpball", 1, 11, 21, 0, (False, True, 1, H0, A0)),
    (2, 1, 900, "Jump Shot", 1, 11, N, 2, (False, True, 1, H0, A0)),
    (3, 1, 901, "Shooting Foul", 2, 21, N, 0, (False, True, 1, H0, A0)),
    (4, 1, 584, "Substitution", 1, 16, 12, 0, "drop"),
    (5, 1, 97, "Free Throw 1 of 1", 1, 11, N, 1, (True, True, 1, H1, A0)),
    (6, 1, 103, "Free Throw Technical", 1, 13, N, 0, (False, False, 2, H1, A0)),
    (7, 1, 155, "Defensive Rebound", 2, 22, N, 0, (False, False, 2, H1, A0)),
    (8, 1, 903, "Bad Pass Turnover", 2, 22, N, 0, (True, False, 2, H1, A0)),
    (9, 1, 214, "Challenge", 2, N, N, 0, "drop"),
    (10, 1, 902, "Transition Take Foul", 2, 23, N, 0, (False, True, 3, H1, A0)),
    (11, 1, 97, "Free Throw 1 of 1", 1, 16, N, 1, (False, True, 3, H1, A0)),
    (12, 1, 412, "End Period", N, N, N, 0, (False, True, 3, H1, A0)),
    (13, 2, 584, "Substitution", 2, 26, 25, 0, "drop"),
    (14, 2, 584, "Substitution", 1, 17, 12, 0, "drop"),
    (15, 2, 900, "Jump Shot", 2, 26, N, 3, (True, False, 4, H1, A1)),
    (16, 2, 615, "Jumpball", 2, 21, 11, 0, (False, True, 5, H1, A1)),
    (17, 2, 412, "End Period", N, N, N, 0, (False, False, 6, H1, A1)),
    (18, 3, 900, "Jump Shot", 2, 21, N, 0, (False, False, 7, H1, A1)),
    (19, 3, 155, "Defensive Rebound", 1, 14, N, 0, (True, False, 7, H1, A1)),
    (20, 3, 412, "End Period", N, N, N, 0, (False, True, 8, H1, A1)),
    (21, 4, 903, "Bad Pass Turnover", 1, 14, N, 0, (True, True, 9, H1, A1)),
    (22, 4, 412, "End Period", N, N, N, 0, (False, False, 10, H1, A1)),
]


def _nba_frames(spark):
    names = schemas.NBA_PBP.fieldNames()
    rows = []
    for (seq, period, action, sub, desc, team, p1, p1t, p3t, shot, _exp) in GOLDEN_NBA:
        r = dict.fromkeys(names)
        r.update(
            game_id="0020000001", event_num=seq, season=2023, period=period, clock="PT00M00.00S",
            minute_game=float(seq), description=desc, action_type=action, sub_type=sub,
            away_score=0, home_score=0, player1_id=p1, player1_team_id=p1t, player3_team_id=p3t,
            is_field_goal=1 if shot else 0, shot_value=0, shot_result=shot, team_id=team,
            team_tricode={1: "HOM", 2: "AWY"}.get(team), fetched_at=FETCH,
        )
        rows.append(tuple(r[n] for n in names))
    pbp = spark.createDataFrame(rows, schemas.NBA_PBP)
    line = dict.fromkeys(schemas.BOX_LINE.fieldNames())
    line.update(game_id="0020000001", home_team_id=1, away_team_id=2, team_id=1, person_id=11)
    box_line = tuple(line[n] for n in schemas.BOX_LINE.fieldNames())
    box = spark.createDataFrame([("0020000001", 2023, [box_line], [], FETCH)], schemas.NBA_BOXSCORES)
    return pbp, box


def _espn_frames(spark):
    names = schemas.ESPN_PBP.fieldNames()
    rows = []
    for (seq, period, type_id, text, team, a1, a2, score, _exp) in GOLDEN_ESPN:
        r = dict.fromkeys(names)
        r.update(
            game_id="401000001", sequence_number=seq, type_id=type_id, type_text=text,
            text=f"play: {text}", short_description=text, athlete_id_1=a1, athlete_id_2=a2,
            team_id=team, shooting_play=False, scoring_play=score > 0, score_value=score,
            points_attempted=0, home_team_id=1, home_team_abbrev="HOM", away_team_id=2,
            away_team_abbrev="AWY", home_score=0, away_score=0, period_number=period,
            start_quarter_seconds_remaining=0.0, end_quarter_seconds_remaining=0.0, season=2023,
        )
        rows.append(tuple(r[n] for n in names))
    pbp = spark.createDataFrame(rows, schemas.ESPN_PBP)
    box_rows = []
    players = [(p, 1, "home") for p in range(11, 18)] + [(p, 2, "away") for p in range(21, 27)]
    for i, (athlete, team, side) in enumerate(players):
        starter = athlete in H0 or athlete in A0
        box_rows.append(
            (401000001, 2023, athlete, f"P{athlete}", team, "T", side, starter, False, None,
             20.0, 0, 0, 0, "+0", i)
        )
    with_row = T.StructType(schemas.ESPN_PLAYER_BOX.fields + [T.StructField("row", T.LongType())])
    box = spark.createDataFrame(
        box_rows, with_row
    ).withColumn(landed.FILE_ORDER, F.struct(F.lit("box").alias("file"), F.col("row").alias("row")))
    return pbp, box.drop("row")


def test_nba_golden_game(spark):
    pbp, box = _nba_frames(spark)
    annotated = api_feed.annotate_api_feed(pbp, box)
    numbered = possession_tables.api_possession_rows(annotated)
    got = {
        r["seq"]: (r["ends"], r["home_has_ball"], r["possession_no"])
        for r in numbered.collect()
    }
    want = {row[0]: row[-1] for row in GOLDEN_NBA if row[-1] != "drop"}
    assert got == want
    labels = {r["event_num"]: r["possession_team"] for r in annotated.collect()}
    assert labels[2] == "HOM" and labels[9] == "AWY" and labels[19] is None


@pytest.mark.parametrize("label_col", ["foul_label", "prev_foul"])
def test_espn_golden_game(spark, label_col):
    pbp, box = _espn_frames(spark)
    annotated = espn_feed.annotate_espn_feed(pbp, box, foul_label_col=label_col)
    numbered = possession_tables.espn_possession_rows(annotated)
    got = {
        r["seq"]: (
            r["ends"],
            r["home_has_ball"],
            r["possession_no"],
            tuple(r["home_lineup"]),
            tuple(r["away_lineup"]),
        )
        for r in numbered.collect()
    }
    want = {row[0]: row[-1] for row in GOLDEN_ESPN if row[-1] != "drop"}
    if label_col == "prev_foul":
        # Comparing the foul's free text never matches a foul label, so the made
        # free throw after the take foul changes possession and the period-end
        # row is already held by the away team; everything else is unchanged.
        # The extra holder change on row 12 starts one more possession.
        assert got[11][0] is True and got[12][1] is False
        shifted = {
            k: (v[0], v[1], v[2] + (1 if k >= 12 else 0), v[3], v[4])
            for k, v in want.items()
            if k not in (11, 12)
        }
        assert {k: v for k, v in got.items() if k not in (11, 12)} == shifted
        return
    assert got == want
