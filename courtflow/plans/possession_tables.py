"""Possession tables over annotated games, for either feed.

* ``possessions``: one row per (game, possession) with its events as an
  ordered array, numbered by :func:`courtflow.operators.possessions.number_possessions`.
* ``possession_events``: the nesting flattened back to one row per event,
  with the players on court for both teams (ESPN feed, which has lineups).
* ``game_bundle``: one record per game holding its latest box score and its
  possessions with their events.
* ``game_pace``: per game, each side's possessions, final points and points
  per 100 possessions, for either feed.
* ``per_game_apply``: a caller's own pandas function run on each game's
  ordered events; the packaged example tracks the score margin and lead
  changes through each NBA game.

Grouping keys always contain ``game_id``, so nesting reuses the game
partitioning of the windows that produced the rows. One-row possessions
(period markers, jump balls) are kept; ``game_pace`` leaves out those made
of period markers alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions.rules import per_100
from courtflow.operators.apply import per_game_apply as apply_per_game
from courtflow.operators.ordered import game_window
from courtflow.operators.possessions import flatten_possessions, nest_possessions, number_possessions
from courtflow.plans import api_feed, boxscores, espn_feed
from courtflow.sources import landed

# Actions that mark a period's start or end in either feed.
PERIOD_MARKERS = ["period", "End Period", "End Game"]

EVENT_FIELDS = ["seq", "period", "action", "description", "team_id", "player1_id", "holder", "ends"]


def api_possession_rows(annotated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Annotated NBA events in the common event layout, numbered into possessions.

    ``extra`` names further columns to keep.
    """
    rows = annotated.select(
        F.lit("nba").alias("feed"),
        "game_id",
        F.col("event_num").alias("seq"),
        "period",
        F.col("action_type").alias("action"),
        "description",
        F.col("new_team_id").alias("team_id"),
        "player1_id",
        F.col("possession_team").alias("holder"),
        F.col("home_team_possession").alias("home_has_ball"),
        F.col("is_possession_end").alias("ends"),
        "home_score",
        "away_score",
        *extra,
    )
    return number_possessions(
        rows, game_window("game_id", "seq"), F.col("period"), F.col("home_has_ball"), F.col("ends")
    )


def espn_possession_rows(annotated: DataFrame) -> DataFrame:
    """Annotated ESPN events in the common event layout, numbered into possessions."""
    rows = annotated.select(
        F.lit("espn").alias("feed"),
        "game_id",
        F.col("sequence_number").alias("seq"),
        F.col("period_number").alias("period"),
        F.col("type_text").alias("action"),
        F.col("text").alias("description"),
        F.col("play_team").alias("team_id"),
        F.col("athlete_id_1").alias("player1_id"),
        F.col("possession").alias("holder"),
        F.col("home_possession").alias("home_has_ball"),
        F.col("possession_change").alias("ends"),
        "home_score",
        "away_score",
        "home_team_id",
        "away_team_id",
        "home_lineup",
        "away_lineup",
    )
    return number_possessions(
        rows, game_window("game_id", "seq"), F.col("period"), F.col("home_has_ball"), F.col("ends")
    )


def nest(rows: DataFrame, extra_event_fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per (feed, game, possession) with ordered ``events``."""
    return nest_possessions(
        rows, ["feed", "game_id"], "seq", EVENT_FIELDS + list(extra_event_fields), "holder", "period"
    )


def possessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered possessions with their ordered events, for both feeds."""
    api = api_feed.annotate_api_feed(
        landed.read_nba_pbp(spark, tables_dir), landed.read_nba_boxscores(spark, tables_dir)
    )
    espn = espn_feed.annotate_espn_feed(
        landed.read_espn_pbp(spark, tables_dir), landed.read_espn_player_box(spark, tables_dir)
    )
    api_nested = nest(api_possession_rows(api))
    espn_nested = nest(espn_possession_rows(espn).drop("home_lineup", "away_lineup"))
    return api_nested.unionByName(espn_nested)


def events_on_court(rows: DataFrame) -> DataFrame:
    """Events of each possession with both teams' players on court.

    Lineups travel nested as arrays and the per-team ``on_court`` list is
    built after flattening.
    """
    nested = nest(rows, ("home_team_id", "away_team_id", "home_lineup", "away_lineup"))
    flat = flatten_possessions(nested, ["feed", "game_id"])
    return flat.select(
        "game_id",
        "possession_no",
        "seq",
        "period",
        "action",
        "description",
        "holder",
        "ends",
        F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("home_lineup").alias("players")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("away_lineup").alias("players")),
        ).alias("on_court"),
    )


def possession_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ESPN possession's events with both teams' players on court."""
    espn = espn_feed.annotate_espn_feed(
        landed.read_espn_pbp(spark, tables_dir), landed.read_espn_player_box(spark, tables_dir)
    )
    return events_on_court(espn_possession_rows(espn))


def game_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per NBA game: its latest box score lines and its possessions with events."""
    pbp = landed.read_nba_pbp(spark, tables_dir)
    box = landed.read_nba_boxscores(spark, tables_dir)
    nested = nest(api_possession_rows(api_feed.annotate_api_feed(pbp, box)))
    per_game = nested.groupBy("game_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("possession_no", "period", "holder", "n_events", "events")
            )
        ).alias("possessions")
    )
    latest_box = boxscores.latest_boxscores(box).select(
        "game_id",
        F.struct(
            F.col("fetched_at"), F.col(boxscores.HOME).alias("home"), F.col(boxscores.AWAY).alias("away")
        ).alias("boxscore"),
    )
    return per_game.join(latest_box, "game_id", "left").select(
        "game_id", "boxscore", F.size("possessions").alias("n_possessions"), "possessions"
    )


def game_pace_of(rows: DataFrame) -> DataFrame:
    """Per feed and game: each side's possessions, final points and points per 100 possessions.

    A possession belongs to the side holding the ball on its first event. Runs
    of period markers alone are no possessions. Ratings divide the points that a
    side scored in possessions with a known holder by its own possessions; what
    was scored while the holder was unknown is reported apart. All keys start with
    the game, so they reuse the partitioning of the numbering windows.
    """
    c = F.col
    per_possession = rows.groupBy("feed", "game_id", "possession_no").agg(
        F.min_by("home_has_ball", "seq").alias("home_has_ball"),
        F.max_by("home_score", "seq").alias("home_score"),
        F.max_by("away_score", "seq").alias("away_score"),
        F.coalesce(F.bool_and(c("action").isin(PERIOD_MARKERS)), F.lit(False)).alias("marker"),
    )
    w = game_window(["feed", "game_id"], "possession_no")
    unknown = c("home_has_ball").isNull()
    scored = per_possession.withColumns(
        {f"{side}_scored": c(f"{side}_score") - F.lag(f"{side}_score", 1, 0).over(w) for side in ("home", "away")}
    )
    played = ~c("marker")
    per_game = scored.groupBy("feed", "game_id").agg(
        F.count_if(played).alias("possessions"),
        F.count_if(played & c("home_has_ball")).alias("home_possessions"),
        F.count_if(played & ~c("home_has_ball")).alias("away_possessions"),
        F.count_if(played & unknown).alias("unknown_possessions"),
        F.max_by("home_score", "possession_no").alias("home_points"),
        F.max_by("away_score", "possession_no").alias("away_points"),
        F.sum(F.when(unknown, c("home_scored")).otherwise(0)).alias("home_points_unknown"),
        F.sum(F.when(unknown, c("away_scored")).otherwise(0)).alias("away_points_unknown"),
    )
    return per_game.withColumns(
        {
            f"{side}_offensive_rating": per_100(
                c(f"{side}_points") - c(f"{side}_points_unknown"), c(f"{side}_possessions")
            )
            for side in ("home", "away")
        }
    )


def game_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possessions, points and points per 100 possessions of both sides in every game, both feeds."""
    api = api_feed.annotate_api_feed(
        landed.read_nba_pbp(spark, tables_dir), landed.read_nba_boxscores(spark, tables_dir)
    )
    espn = espn_feed.annotate_espn_feed(
        landed.read_espn_pbp(spark, tables_dir), landed.read_espn_player_box(spark, tables_dir)
    )
    return game_pace_of(api_possession_rows(api)).unionByName(game_pace_of(espn_possession_rows(espn)))


# ------------------------------------------------------------------ per-game pandas hook

MARGIN_SCHEMA = (
    "game_id string, event_num bigint, margin int, leader string, lead_change boolean, "
    "lead_changes bigint"
)


def score_margin(game: pd.DataFrame) -> pd.DataFrame:
    """Home-minus-away margin after each event and the lead changes so far.

    A lead change is an event after which the leader differs from the last
    team that led (ties do not end a lead).
    """
    margin = (game["home_score"].astype("int64") - game["away_score"].astype("int64")).to_numpy()
    leader = np.where(margin > 0, "home", np.where(margin < 0, "away", "tie"))
    last_leader = pd.Series(np.where(leader == "tie", None, leader)).ffill().shift(1)
    change = (leader != "tie") & last_leader.notna().to_numpy() & (leader != last_leader.to_numpy())
    return pd.DataFrame(
        {
            "game_id": game["game_id"],
            "event_num": game["event_num"],
            "margin": margin.astype("int32"),
            "leader": leader,
            "lead_change": change,
            "lead_changes": np.cumsum(change).astype("int64"),
        }
    )


def per_game_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`score_margin` on every NBA game's latest fetch, in feed order."""
    cur = api_feed.current_fetch(landed.read_nba_pbp(spark, tables_dir)).select(
        "game_id", "event_num", "home_score", "away_score"
    )
    return apply_per_game(cur, score_margin, MARGIN_SCHEMA, key="game_id", order=("event_num",))
