"""ESPN queries against a literal row-by-row version of their rules.

The landed files are read with pyarrow in file order and each rule is
applied with plain Python loops and dicts, NULL as ``None`` with SQL
three-valued logic where the rule leaves it. The Spark jobs must agree row
for row on the test tables and on the odd copy (nulls, repeats).
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from landing_helpers import tables_dir
from courtflow.plans import espn_feed, possession_tables, stints

DROPPED_TYPES = {0, 9, 214, 215, 216, 277, 278, 279, 280}
KEEP_BALL_TYPES = {103, 105, 106, 108}
FINAL_FREE_THROWS = {97, 99, 102}
KEEP_BALL_FOULS = {"Transition Take Foul", "Away from Play Foul"}
SUBSTITUTION = 584
END_OF_PERIOD = 412
JUMP_BALL = 615
SCALES = ["sf0.01", "odd"]


def _and(*xs):
    if any(x is False for x in xs):
        return False
    return None if any(x is None for x in xs) else True


def _or(*xs):
    if any(x is True for x in xs):
        return True
    return None if any(x is None for x in xs) else False


def _not(x):
    return None if x is None else not x


def _eq(a, b):
    return None if a is None or b is None else a == b


def _in(x, values):
    return None if x is None else x in values


def _xor(a, b):
    return None if a is None or b is None else a != b


def _contains(text, word):
    return False if text is None else word in text.lower()


class Feed:
    """Cleaned events per game in sequence order, and played box rows in file order."""

    def __init__(self, directory: str):
        pbp = pq.read_table(os.path.join(directory, "espn_pbp.parquet")).to_pylist()
        box = pq.read_table(os.path.join(directory, "espn_player_box.parquet")).to_pylist()
        games = defaultdict(list)
        for r in pbp:
            if r["type_id"] not in DROPPED_TYPES:
                games[r["game_id"][:9]].append(r)
        self.games = {g: sorted(rows, key=lambda r: r["sequence_number"]) for g, rows in games.items()}
        self.played = [dict(r, game_id=str(r["game_id"])) for r in box if r["did_not_play"] is False]
        self.team_of = {}
        for r in self.played:
            self.team_of.setdefault((r["game_id"], r["athlete_id"]), r["team_id"])

    def analysed(self):
        """Each game's rows that have a type and are no substitution."""
        kept = {g: [r for r in rows if r["type_id"] not in (SUBSTITUTION, None)] for g, rows in self.games.items()}
        return [(g, rows) for g, rows in kept.items() if rows]

    def athlete_team(self, game, athlete):
        return None if athlete is None else self.team_of.get((game, athlete))

    def starters(self):
        out = defaultdict(list)
        for r in self.played:
            if r["starter"]:
                out[(r["game_id"], r["home_away"])].append(r["athlete_id"])
        return out

    def lookup_rows(self):
        return [
            (g, r["sequence_number"], *(self.athlete_team(g, r[f"athlete_id_{k}"]) for k in (1, 2, 3)))
            for g, rows in self.games.items()
            for r in rows
        ]

    def foul_carry(self, rows):
        text = label = None
        out = []
        for r in rows:
            if _contains(r["type_text"], "foul"):
                text, label = r["text"], r["type_text"]
            out.append((text, label))
        return out

    def flag_rows(self):
        out = []
        for g, rows in self.games.items():
            carry = self.foul_carry(rows)
            for i, r in enumerate(rows):
                prev = rows[i - 1] if i > 0 else None
                nxt = rows[i + 1] if i + 1 < len(rows) else None
                prev_type = prev["type_id"] if prev else None
                defensive = _and(_eq(r["type_id"], 155), prev_type not in KEEP_BALL_TYPES)
                turnover = _contains(r["short_description"], "turnover")
                and1 = _and(
                    r["scoring_play"],
                    _eq(nxt["type_text"] if nxt else None, "Shooting Foul"),
                    _not(
                        _eq(
                            self.athlete_team(g, r["athlete_id_1"]),
                            self.athlete_team(g, nxt["athlete_id_1"]) if nxt else None,
                        )
                    ),
                )
                made_no_and1 = _and(r["score_value"] >= 2, _not(and1))
                free_throw = _contains(r["type_text"], "free throw")
                final_ft = _in(r["type_id"], FINAL_FREE_THROWS)
                made_final_ft = _and(final_ft, r["scoring_play"])
                keep = _and(
                    free_throw,
                    r["scoring_play"],
                    _or(r["type_id"] in KEEP_BALL_TYPES, _in(carry[i][1], KEEP_BALL_FOULS)),
                )
                change = _or(defensive, turnover, made_no_and1, _and(made_final_ft, _not(keep)))
                out.append(
                    (
                        g, r["sequence_number"], defensive, turnover, and1, made_no_and1,
                        free_throw, final_ft, made_final_ft, keep, change,
                    )
                )
        return out

    def lineup_rows(self):
        starters = self.starters()
        out = []
        for g, rows in self.games.items():
            home = list(starters.get((g, "home"), []))
            away = list(starters.get((g, "away"), []))
            for r in rows:
                if r["type_id"] == SUBSTITUTION:
                    for side, team in ((home, r["home_team_id"]), (away, r["away_team_id"])):
                        leaving = r["athlete_id_2"]
                        if leaving is not None and r["team_id"] is not None and r["team_id"] == team:
                            # Every slot holding the leaving player takes the entering one.
                            side[:] = [r["athlete_id_1"] if p == leaving else p for p in side]
                elif r["type_id"] is not None:
                    out.append((g, r["sequence_number"], tuple(home), tuple(away)))
        return out


def holder_rows(feed: Feed):
    """Whether home holds the ball during each non-substitution event, as a loop.

    A reset sets the state outright: the end of periods 1-2 (the opening tip's loser), of period 3 (its winner), a jump
    ball (its winner), or the game's first row (the tip, flipped if that row
    ends a possession). Any other row flips the state when it ends a
    possession. The holder during a row is the state before it, except on
    the first row.
    """
    change = {(r[0], r[1]): r[-1] for r in feed.flag_rows()}
    out = []
    for g, rows in feed.analysed():
        tip = _eq(rows[0]["team_id"], rows[0]["home_team_id"])
        state = None
        for i, r in enumerate(rows):
            kind, period, flip = r["type_id"], r["period_number"], change[(g, r["sequence_number"])]
            if kind == END_OF_PERIOD and period in (1, 2):
                after = _not(tip)
            elif kind == END_OF_PERIOD and period == 3:
                after = tip
            elif kind == JUMP_BALL:
                after = _eq(r["team_id"], r["home_team_id"])
            elif i == 0:
                after = _xor(tip, flip)
            else:
                after = _xor(state, flip)
            out.append((g, r["sequence_number"], after if i == 0 else state))
            state = after
    return out


def game_clock(period, seconds_left):
    done = 720 * min(period - 1, 4) + 300 * max(period - 5, 0)
    return done + (720 if period <= 4 else 300) - seconds_left


def stint_rows(feed: Feed):
    """Stints as a loop: a new one on a game's first row, a period change or a lineup change."""
    lineups = {(r[0], r[1]): (r[2], r[3]) for r in feed.lineup_rows()}
    holder = {(r[0], r[1]): r[2] for r in holder_rows(feed)}
    change = {(r[0], r[1]): r[-1] for r in feed.flag_rows()}
    out = []
    for g, rows in feed.analysed():
        game = []
        prev = None
        for r in rows:
            key = (g, r["sequence_number"])
            home, away = lineups[key]
            clock = game_clock(r["period_number"], r["start_quarter_seconds_remaining"])
            if prev is None or r["period_number"] != prev["period_number"] or lineups[key] != prev_lineups:
                game.append(
                    dict(
                        no=len(game) + 1, period=r["period_number"], home=home, away=away,
                        first=r["sequence_number"], n=0, start=clock,
                        home_before=prev["home_score"] if prev else 0,
                        away_before=prev["away_score"] if prev else 0, hp=0, ap=0, hk=0, ak=0,
                    )
                )
            st = game[-1]
            st.update(last=r["sequence_number"], last_clock=clock, home_after=r["home_score"],
                      away_after=r["away_score"], n=st["n"] + 1)
            if holder[key] is not None:
                st["hk"] += r["home_score"] - (prev["home_score"] if prev else 0)
                st["ak"] += r["away_score"] - (prev["away_score"] if prev else 0)
            if change[key] is True and holder[key] is True:
                st["hp"] += 1
            if change[key] is True and holder[key] is False:
                st["ap"] += 1
            prev, prev_lineups = r, lineups[key]
        for i, st in enumerate(game):
            end = game[i + 1]["start"] if i + 1 < len(game) else st["last_clock"]
            out.append(
                (
                    g, st["no"], rows[0]["season"], st["period"], rows[0]["home_team_id"],
                    rows[0]["away_team_id"], st["home"], st["away"], st["first"], st["last"], st["n"],
                    round(st["start"], 6), round(end - st["start"], 6),
                    st["home_after"] - st["home_before"], st["away_after"] - st["away_before"],
                    st["hp"], st["ap"], st["hk"], st["ak"],
                )
            )
    return out


def margin_rows(stint_list):
    """Per season, team and player: sums over the stints on court, as a loop."""
    totals = {}
    for st in stint_list:
        season, home_team, away_team = st[2], st[4], st[5]
        for team, lineup, pf, pa, qf, qa in (
            (home_team, st[6], st[13], st[14], st[15], st[16]),
            (away_team, st[7], st[14], st[13], st[16], st[15]),
        ):
            for athlete in {p for p in lineup if p is not None}:
                t = totals.setdefault((season, team, athlete), [0, 0.0, 0, 0, 0, 0])
                for k, v in enumerate((1, st[12], pf, pa, qf, qa)):
                    t[k] += v
    return [
        (season, team, athlete, n, round(sec, 6), pf, pa, qf, qa, pf - pa)
        for (season, team, athlete), (n, sec, pf, pa, qf, qa) in totals.items()
    ]


def lineup_rating_rows(stint_list):
    """Per season, team and sorted lineup: sums over its stints and ratings, as a loop.

    Ratings count the points of events whose holder is known.
    """
    totals = {}
    for st in stint_list:
        season, home_team, away_team = st[2], st[4], st[5]
        for team, lineup, pf, pa, qf, qa, kf, ka in (
            (home_team, st[6], st[13], st[14], st[15], st[16], st[17], st[18]),
            (away_team, st[7], st[14], st[13], st[16], st[15], st[18], st[17]),
        ):
            key = (season, team, tuple(sorted(p for p in lineup if p is not None))
                   + tuple(p for p in lineup if p is None))
            t = totals.setdefault(key, [0, 0.0, 0, 0, 0, 0, 0, 0])
            for k, v in enumerate((1, st[12], pf, pa, qf, qa, kf, ka)):
                t[k] += v

    def per_100(points, possessions):
        return round(points * 100.0 / possessions, 6) if possessions > 0 else None

    out = []
    for (season, team, lineup), (n, sec, pf, pa, qf, qa, kf, ka) in totals.items():
        off, dfn = per_100(kf, qf), per_100(ka, qa)
        net = None if off is None or dfn is None else round(off - dfn, 6)
        out.append((season, team, lineup, n, round(sec, 6), pf, pa, qf, qa, off, dfn, net))
    return out


def possession_event_rows(feed: Feed):
    """Possession events as a loop over each game's non-substitution rows.

    A possession starts on the game's first row, when the period changes,
    when the holder changes (unknown counts as a value of its own), or on
    the row after one that ends a possession.
    """
    lineups = {(r[0], r[1]): (r[2], r[3]) for r in feed.lineup_rows()}
    holder = {(r[0], r[1]): r[2] for r in holder_rows(feed)}
    change = {(r[0], r[1]): r[-1] for r in feed.flag_rows()}
    out = []
    for g, rows in feed.analysed():
        number, prev = 0, None
        for r in rows:
            key = (g, r["sequence_number"])
            if (
                prev is None
                or r["period_number"] != prev["period_number"]
                or holder[key] != holder[(g, prev["sequence_number"])]
                or change[(g, prev["sequence_number"])] is True
            ):
                number += 1
            home_has_ball = holder[key]
            label = None if home_has_ball is None else (
                r["home_team_abbrev"] if home_has_ball else r["away_team_abbrev"]
            )
            home, away = lineups[key]
            out.append(
                (
                    g, number, r["sequence_number"], r["period_number"], r["type_text"], r["text"],
                    label, change[key], ((r["home_team_id"], home), (r["away_team_id"], away)),
                )
            )
            prev = r
    return out


def _spark_rows(df):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()]


def _assert_same(got, want):
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:3]
    extra = list((cg - cw).elements())[:3]
    assert cg == cw, f"missing {missing} extra {extra} (got {len(got)} want {len(want)})"
    assert len(want) > 0


@pytest.fixture(scope="module", params=SCALES)
def case(request):
    return tables_dir(request.param), Feed(tables_dir(request.param))


def test_lookup_athlete_teams(spark, case):
    directory, feed = case
    _assert_same(_spark_rows(espn_feed.lookup_athlete_teams(spark, directory)), feed.lookup_rows())


def test_starting_lineups(spark, case):
    directory, feed = case
    want = [(g, side, tuple(ids)) for (g, side), ids in feed.starters().items()]
    _assert_same(_spark_rows(espn_feed.starting_lineups(spark, directory)), want)


def test_event_flags(spark, case):
    directory, feed = case
    _assert_same(_spark_rows(espn_feed.espn_event_flags(spark, directory)), feed.flag_rows())


def test_track_lineups(spark, case):
    directory, feed = case
    _assert_same(_spark_rows(espn_feed.espn_track_lineups(spark, directory)), feed.lineup_rows())


def test_possession_state(spark, case):
    directory, feed = case
    _assert_same(_spark_rows(espn_feed.espn_possession_state(spark, directory)), holder_rows(feed))


def _rounded(rows, positions):
    return [
        tuple(round(v, 6) if i in positions and v is not None else v for i, v in enumerate(r))
        for r in rows
    ]


def test_stints(spark, case):
    directory, feed = case
    got = _rounded(_spark_rows(stints.stints(spark, directory)), {11, 12})
    _assert_same(got, stint_rows(feed))


def test_player_on_court_margin(spark, case):
    directory, feed = case
    got = _rounded(_spark_rows(stints.player_on_court_margin(spark, directory)), {4})
    _assert_same(got, margin_rows(stint_rows(feed)))


def test_possession_events(spark, case):
    directory, feed = case
    got = [
        (*row[:8], tuple((team["team_id"], tuple(team["players"])) for team in row[8]))
        for row in possession_tables.possession_events(spark, directory).collect()
    ]
    _assert_same(got, possession_event_rows(feed))


def test_check_view_labels_the_holder(spark, case):
    directory, feed = case
    want = [(r[0], r[2], r[3], r[5], r[6]) for r in possession_event_rows(feed)]
    got = _spark_rows(
        espn_feed.espn_check_view(spark, directory).select(
            "game_id", "sequence_number", "period_number", "text", "possession"
        )
    )
    _assert_same(got, want)


def test_lineup_ratings(spark, case):
    directory, feed = case
    got = _rounded(_spark_rows(stints.lineup_ratings(spark, directory)), {4, 9, 10, 11})
    _assert_same(got, lineup_rating_rows(stint_rows(feed)))
