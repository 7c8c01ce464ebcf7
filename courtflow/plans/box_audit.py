"""Compare the points in every fetched NBA box score with the play-by-play known at that time.

A box score and the events are fetched at different times, and both are corrected later.
So each box score is compared with the latest fetch of events that isn't later than
itself. Fetch times of both kinds stand in one order per game, where the latest events
fetch is carried forward: no box score searches for its match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.operators.ordered import running
from courtflow.plans.boxscores import AWAY, HOME
from courtflow.sources import landed

BOX = ["game_id", "fetched_at"]


def events_known_at(box_times: DataFrame, event_times: DataFrame) -> DataFrame:
    """Each box score's (game_id, fetched_at) with the latest events fetch up to then, or NULL."""
    both = box_times.select(*BOX, F.lit(None).cast("timestamp").alias("events_at")).unionByName(
        event_times.select(*BOX, F.col("fetched_at").alias("events_at"))
    )
    # At equal times the events come first.
    order = Window.partitionBy("game_id").orderBy("fetched_at", F.col("events_at").isNull())
    known = F.last("events_at", ignorenulls=True).over(running(order))
    return both.withColumn("events_fetched_at", known).where("events_at is null").drop("events_at")


def scored_points(pbp: DataFrame) -> DataFrame:
    """Points of every scorer in every fetch of events, copies of an event once."""
    made = pbp.where("shot_result = 'Made' and player1_id is not null and player1_team_id is not null")
    return (
        made.select(*BOX, "event_num", "player1_id", "shot_value")
        .dropDuplicates([*BOX, "event_num"])
        .groupBy(*BOX, F.col("player1_id").alias("person_id"))
        .agg(F.sum("shot_value").alias("event_points"))
    )


def audit_points(box: DataFrame, pbp: DataFrame) -> DataFrame:
    """One row per box score and person: points there, points in the events, and the difference."""
    people = F.concat(*[F.arrays_zip(F.col(side)["person_id"], F.col(side)["points"]) for side in (HOME, AWAY)])
    lines = box.select(*BOX, people.alias("people")).dropDuplicates(BOX)
    times = events_known_at(lines.select(*BOX), pbp.select(*BOX).distinct())
    listed = (
        lines.select(*BOX, F.inline("people").alias("person_id", "box_points"))
        .where("person_id <> 0")
        .withColumn("event_points", F.lit(None).cast("long"))
    )
    events = scored_points(pbp).withColumnRenamed("fetched_at", "events_fetched_at")
    scorers = times.join(events, ["game_id", "events_fetched_at"]).select(
        *BOX, "person_id", F.lit(None).cast("long").alias("box_points"), "event_points"
    )
    people = (
        listed.unionByName(scorers)
        .groupBy(*BOX, "person_id")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("box_points", "event_points")])
    )
    event_points = F.when(F.col("events_fetched_at").isNotNull(), F.col("event_points"))
    return people.join(times, BOX).select(
        *BOX,
        "person_id",
        "events_fetched_at",
        "box_points",
        event_points.alias("event_points"),
        (F.col("box_points") - event_points).alias("difference"),
    )


def audit_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed NBA box score's points beside those of the events known at its time."""
    return audit_points(landed.read_nba_boxscores(spark, tables_dir), landed.read_nba_pbp(spark, tables_dir))


AUDIT_BOXSCORES_SQL = """
WITH box AS (
  SELECT DISTINCT game_id, fetched_at, list_concat(home_team_player_traditional, away_team_player_traditional) AS lines
  FROM nba_boxscores
),
times AS (
  SELECT b.game_id, b.fetched_at, max(e.fetched_at) AS events_fetched_at
  FROM box b LEFT JOIN (SELECT DISTINCT game_id, fetched_at FROM nba_pbp) e
    ON e.game_id = b.game_id AND e.fetched_at <= b.fetched_at
  GROUP BY ALL
),
listed AS (
  SELECT game_id, fetched_at, l.person_id AS person_id, CAST(coalesce(sum(l.points), 0) AS BIGINT) AS points
  FROM (SELECT game_id, fetched_at, unnest(lines) AS l FROM box) WHERE l.person_id <> 0 GROUP BY ALL
),
made AS (
  SELECT DISTINCT game_id, fetched_at, event_num, player1_id, shot_value FROM nba_pbp
  WHERE shot_result = 'Made' AND player1_id IS NOT NULL AND player1_team_id IS NOT NULL
),
scored AS (
  SELECT t.game_id, t.fetched_at, player1_id AS person_id, CAST(sum(shot_value) AS BIGINT) AS points
  FROM times t JOIN made m ON m.game_id = t.game_id AND m.fetched_at = t.events_fetched_at GROUP BY ALL
)
SELECT game_id, fetched_at, person_id, events_fetched_at, coalesce(l.points, 0) AS box_points,
  CASE WHEN events_fetched_at IS NOT NULL THEN coalesce(s.points, 0) END AS event_points,
  coalesce(l.points, 0) - CASE WHEN events_fetched_at IS NOT NULL THEN coalesce(s.points, 0) END AS difference
FROM listed l FULL JOIN scored s USING (game_id, fetched_at, person_id) JOIN times USING (game_id, fetched_at)"""
