"""Stints and on-court margins: who was on the floor, and what happened meanwhile.

A *stint* is a run of consecutive events of one game and period with the
same ten players on court. It is the unit that plus-minus style player
ratings are fitted on: each stint says which five played against which five,
for how long, how many possessions each side had and how many points each
side scored.

* ``stints``: one row per (game, stint) from the annotated ESPN feed.
* ``player_on_court_margin``: per season, team and player, the sums over the
  stints the player was on court for (points for and against, their margin,
  seconds and possessions).
* ``lineup_ratings``: per season, team and five on court, the same sums and
  the points scored and allowed per 100 possessions.

Stints are numbered with window functions over the same
``partitionBy(game_id).orderBy(sequence_number)`` as the annotation and
grouped on keys that start with ``game_id``, so they add no shuffle of
events. The per-player sums shuffle one partial aggregate row per player and
task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions.rules import per_100
from courtflow.operators.ordered import game_window, running
from courtflow.plans import espn_feed
from courtflow.sources import landed

KEY = "game_id"
ORDER = "sequence_number"

# Regulation periods last 12 minutes, overtime periods 5.
REGULATION_PERIODS = 4
REGULATION_SECONDS = 720
OVERTIME_SECONDS = 300

STINT_COLUMNS = [
    "game_id",
    "stint_no",
    "season",
    "period",
    "home_team_id",
    "away_team_id",
    "home_lineup",
    "away_lineup",
    "first_seq",
    "last_seq",
    "n_events",
    "start_clock",
    "seconds",
    "home_points",
    "away_points",
    "home_possessions",
    "away_possessions",
    "rated_home_points",
    "rated_away_points",
]


def game_clock(period: Column, seconds_left: Column) -> Column:
    """Seconds played in the game when ``seconds_left`` remain in ``period``."""
    regulation_done = F.least(period - 1, F.lit(REGULATION_PERIODS)) * REGULATION_SECONDS
    overtime_done = F.greatest(period - 1 - REGULATION_PERIODS, F.lit(0)) * OVERTIME_SECONDS
    length = F.when(period <= REGULATION_PERIODS, REGULATION_SECONDS).otherwise(OVERTIME_SECONDS)
    return (regulation_done + overtime_done + length - seconds_left).cast("double")


def number_stints(annotated: DataFrame) -> DataFrame:
    """Add ``stint_no``, the game ``clock`` of each row and the score before it.

    A stint starts on a game's first row, when the period changes, or when
    either side's lineup differs from the previous row's (null-safe).
    """
    c = F.col
    w = game_window(KEY, ORDER)
    start = (
        F.lag(F.lit(1)).over(w).isNull()
        | ~F.lag("period_number").over(w).eqNullSafe(c("period_number"))
        | ~F.lag("home_lineup").over(w).eqNullSafe(c("home_lineup"))
        | ~F.lag("away_lineup").over(w).eqNullSafe(c("away_lineup"))
    )
    marked = annotated.withColumns(
        {
            "__start": start.cast("int"),
            "clock": game_clock(c("period_number"), c("start_quarter_seconds_remaining")),
            "home_before": F.lag("home_score", 1, 0).over(w),
            "away_before": F.lag("away_score", 1, 0).over(w),
        }
    )
    return marked.withColumn("stint_no", F.sum("__start").over(running(w))).drop("__start")


def first(col: str) -> Column:
    """Value of ``col`` on a group's first event."""
    return F.min_by(F.col(col), F.col(ORDER))


def last(col: str) -> Column:
    """Value of ``col`` on a group's last event."""
    return F.max_by(F.col(col), F.col(ORDER))


def stints_of(annotated: DataFrame) -> DataFrame:
    """One row per (game, stint) of annotated events without substitution rows.

    Points are the score change from before the stint's first row to after
    its last. A possession is counted for the side holding the ball on the
    row that ends it (rows with an unknown holder count for neither).
    ``seconds`` runs from the stint's first row to the next stint's first
    row; a game's last stint ends at its last row.
    The rated points are those of events with a known holder, which ratings
    divide by the possessions counted.
    """
    c = F.col
    ends = F.coalesce(c("possession_change"), F.lit(False))

    def known_points(side: str) -> Column:
        scored = c(f"{side}_score") - c(f"{side}_before")
        return F.sum(F.when(c("home_possession").isNotNull(), scored).otherwise(0))

    per_stint = (
        number_stints(annotated)
        .groupBy(KEY, "stint_no")
        .agg(
            F.min("season").alias("season"),
            F.min("period_number").alias("period"),
            F.min("home_team_id").alias("home_team_id"),
            F.min("away_team_id").alias("away_team_id"),
            first("home_lineup").alias("home_lineup"),
            first("away_lineup").alias("away_lineup"),
            F.min(ORDER).alias("first_seq"),
            F.max(ORDER).alias("last_seq"),
            F.count(F.lit(1)).alias("n_events"),
            first("clock").alias("start_clock"),
            last("clock").alias("__last_clock"),
            (last("home_score") - first("home_before")).alias("home_points"),
            (last("away_score") - first("away_before")).alias("away_points"),
            known_points("home").alias("rated_home_points"),
            known_points("away").alias("rated_away_points"),
            F.count(F.when(ends & c("home_possession"), 1)).alias("home_possessions"),
            F.count(F.when(ends & ~c("home_possession"), 1)).alias("away_possessions"),
        )
    )
    next_start = F.lead("start_clock").over(game_window(KEY, "stint_no"))
    return per_stint.withColumn(
        "seconds", F.coalesce(next_start, c("__last_clock")) - c("start_clock")
    ).select(*STINT_COLUMNS)


def team_sides(stints: DataFrame, lineup: Callable[[Column], Column]) -> DataFrame:
    """Each stint twice, once from each team's side, from one pass over the stints."""

    def side(own: str, other: str) -> Column:
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            lineup(F.col(f"{own}_lineup")).alias("lineup"),
            F.col(f"{own}_points").alias("points_for"),
            F.col(f"{other}_points").alias("points_against"),
            F.col(f"rated_{own}_points").alias("rated_for"),
            F.col(f"rated_{other}_points").alias("rated_against"),
            F.col(f"{own}_possessions").alias("possessions_for"),
            F.col(f"{other}_possessions").alias("possessions_against"),
        )

    both = F.array(side("home", "away"), side("away", "home"))
    return stints.select("season", KEY, "stint_no", "seconds", F.inline(both))


def on_court_rows(stints: DataFrame) -> DataFrame:
    """One row per stint and player on court, with the stint seen from the player's side.

    A player listed twice in one lineup counts once; unknown (NULL) slots
    are skipped.
    """
    sides = team_sides(stints, lambda players: F.array_distinct(F.filter(players, lambda x: x.isNotNull())))
    return sides.withColumn("athlete_id", F.explode("lineup"))


def player_margins(stints: DataFrame) -> DataFrame:
    """Per season, team and player: stints, seconds, points and possessions on court."""
    return (
        on_court_rows(stints)
        .groupBy("season", "team_id", "athlete_id")
        .agg(
            F.count(F.lit(1)).alias("stints"),
            F.sum("seconds").alias("seconds"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
            F.sum("possessions_for").alias("possessions_for"),
            F.sum("possessions_against").alias("possessions_against"),
        )
        .withColumn("plus_minus", F.col("points_for") - F.col("points_against"))
    )


def lineup_ratings_of(stints: DataFrame) -> DataFrame:
    """Per season, team and lineup: stints, seconds, points and possessions, and ratings.

    The lineup is the sorted list of the five tracked on court (repeats and
    unknown slots kept as tracked). The offensive rating is points scored per
    100 own possessions, the defensive one points allowed per 100 of the
    opponent's, the net rating their difference. Both leave out points scored
    while the holder was unknown, since such possessions count for neither side.
    One partial aggregate row per lineup and task is shuffled.
    """
    c = F.col
    totals = team_sides(stints, F.array_sort).groupBy("season", "team_id", "lineup").agg(
        F.count(F.lit(1)).alias("stints"),
        F.sum("seconds").alias("seconds"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
        F.sum("possessions_for").alias("possessions_for"),
        F.sum("possessions_against").alias("possessions_against"),
        per_100(F.sum("rated_for"), F.sum("possessions_for")).alias("offensive_rating"),
        per_100(F.sum("rated_against"), F.sum("possessions_against")).alias("defensive_rating"),
    )
    return totals.withColumn("net_rating", c("offensive_rating") - c("defensive_rating"))


def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return espn_feed.annotate_espn_feed(
        landed.read_espn_pbp(spark, tables_dir), landed.read_espn_player_box(spark, tables_dir)
    )


def stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ESPN game's stints: ten players on court, time, points and possessions."""
    return stints_of(_annotated(spark, tables_dir))


def player_on_court_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's on-court points for and against, seconds and possessions per season and team."""
    return player_margins(stints_of(_annotated(spark, tables_dir)))


def lineup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each five-man unit's minutes, points and ratings per season and team."""
    return lineup_ratings_of(stints_of(_annotated(spark, tables_dir)))
