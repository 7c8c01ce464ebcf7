"""NBA live feed: who is on court during each event, and where each game stands.

The live feed has the columns of the NBA feed, but its substitutions name both
players, so lineups can be followed. A side starts with the lines of its latest
box score that carry a position, in list order; every substitution then puts the
entering player into the slot of the leaving one.

* ``live_lineups``: both lineups beside every event that is no substitution.
* ``live_possession_events``: the events of each possession with the players on court.
* ``live_games``: one row per game with its latest score, ball holder and lineups;
  :mod:`courtflow.streaming.live_stream` keeps it current.

Games without a box score have empty lineups and an unknown holder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.lineups import track_lineups
from courtflow.operators.ordered import game_window
from courtflow.plans import api_feed, possession_tables
from courtflow.plans.boxscores import AWAY, HOME
from courtflow.sources import landed

KEY = "game_id"
ORDER = "event_num"


def _starters(lines: str) -> Column:
    """Players of a box list whose line has a position, in list order."""
    position = F.col(lines)["position"]
    return F.filter(F.col(lines)["person_id"], lambda _, i: F.coalesce(F.get(position, i) != "", F.lit(False)))


def game_sides(box: DataFrame) -> DataFrame:
    """Team ids and starters of both sides, from each game's latest box score."""
    home_id, away_id = api_feed.first_line_teams()
    sides = F.struct(
        home_id.alias("home_team_id"),
        away_id.alias("away_team_id"),
        _starters(HOME).alias("home_starters"),
        _starters(AWAY).alias("away_starters"),
    )
    return (
        box.select(KEY, "fetched_at", sides.alias("sides"))
        .groupBy(KEY)
        .agg(F.max_by("sides", "fetched_at").alias("sides"))
        .select(KEY, "sides.*")
    )


def with_lineups(pbp: DataFrame, box: DataFrame) -> DataFrame:
    """Each game's latest fetch with ``home_lineup`` and ``away_lineup`` after every row."""
    c = F.col
    sides = game_sides(box)
    events = api_feed.current_fetch(pbp).join(sides.select(KEY, "home_team_id", "away_team_id"), KEY, "left")
    tracked = track_lineups(
        events,
        sides.select(KEY, "home_starters", "away_starters"),
        game_window(KEY, ORDER),
        KEY,
        ORDER,
        is_sub=is_substitution(),
        is_home_sub=c("player1_team_id") == c("home_team_id"),
        is_away_sub=c("player1_team_id") == c("away_team_id"),
        player_in=c("player1_id"),
        player_out=c("player2_id"),
    )
    return tracked.drop("home_team_id", "away_team_id")


def is_substitution() -> Column:
    return F.col("action_type") == "Substitution"


def latest_game_state(pbp: DataFrame, box: DataFrame) -> DataFrame:
    """One row per game: its last event's period and score, the ball holder and both lineups.

    The holder is that of the last analysed event; it is NULL if unknown.
    """
    last = F.struct("period", "home_score", "away_score", "home_lineup", "away_lineup")
    games = (
        with_lineups(pbp, box)
        .groupBy(KEY)
        .agg(
            F.first("season").alias("season"),
            F.max("fetched_at").alias("fetched_at"),
            F.max(ORDER).alias("last_event"),
            F.max_by(last, ORDER).alias("last"),
        )
    )
    holders = (
        api_feed.annotate_api_feed(pbp, box)
        .groupBy(KEY)
        .agg(F.max_by("home_team_possession", ORDER).alias("home_team_possession"))
    )
    return games.join(holders, KEY, "left").select(
        KEY, "season", "fetched_at", "last_event", "last.*", "home_team_possession"
    )


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return landed.read_nba_live_pbp(spark, tables_dir), landed.read_nba_boxscores(spark, tables_dir)


def live_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The players on court for each side on every live event that is no substitution."""
    pbp, box = _inputs(spark, tables_dir)
    return with_lineups(pbp, box).where(~is_substitution()).select(KEY, ORDER, "home_lineup", "away_lineup")


def live_possession_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each possession's events in the live feed, with both teams' players on court."""
    pbp, box = _inputs(spark, tables_dir)
    annotated = api_feed.annotate_api_feed(with_lineups(pbp, box), box)
    return possession_tables.events_on_court(
        possession_tables.api_possession_rows(
            annotated, ("home_team_id", "away_team_id", "home_lineup", "away_lineup")
        )
    )


# ------------------------------------------------------------------ reference SQL

LIVE_STARTERS_SQL = """
WITH box AS (
  SELECT DISTINCT b.* FROM nba_boxscores b
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_boxscores GROUP BY game_id) l
    USING (game_id, fetched_at)
)
SELECT game_id,
  [x.person_id FOR x IN home_team_player_traditional IF x.position <> ''] AS home_starters,
  [x.person_id FOR x IN away_team_player_traditional IF x.position <> ''] AS away_starters
FROM box"""
