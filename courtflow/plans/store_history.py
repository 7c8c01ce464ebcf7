"""What each commit changed in an events store, so that copies elsewhere can follow it.

A copy that applies a commit's rows (put ``added`` and ``changed``, take out ``removed``)
holds what readers of the store see after that commit. Only games that the commit
wrote are read, in their old and new version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.plans import ingest, reports
from courtflow.session import fresh_path
from courtflow.sources import landed, store


def event_changes(spark: SparkSession, store_path: str) -> DataFrame:
    """Every commit's added, removed and changed events, with the commit's number from 1."""
    times = store.commit_times(spark, store_path)
    steps = [
        store.row_changes(spark, store_path, ingest.PBP_STORE_SCHEMA, "event_num", before, after).withColumn(
            "commit_no", F.lit(number)
        )
        for number, (before, after) in enumerate(zip([None, *times[:-1]], times, strict=True), start=1)
    ]
    return reduce(DataFrame.unionByName, steps)


def load_fetch_by_fetch(spark: SparkSession, schedule: DataFrame, pbp: DataFrame, store_path: str) -> None:
    """Store every wanted game's first fetch in one commit, then its second in the next, and so on."""
    wanted = pbp.join(reports.regular_season_games(schedule), "game_id", "left_semi")
    times = wanted.select("game_id", "fetched_at").distinct()
    fetch = F.row_number().over(Window.partitionBy("game_id").orderBy("fetched_at"))
    path = fresh_path(spark, "fetch-numbers")
    times.withColumn("fetch", fetch).write.parquet(path)
    numbered = spark.read.parquet(path)
    for number in range(1, (numbered.agg(F.max("fetch")).first()[0] or 0) + 1):
        rows = wanted.join(numbered.where(F.col("fetch") == number), ["game_id", "fetched_at"], "left_semi")
        ingest.merge_latest_fetches(spark, rows.select(pbp.columns), store_path)


def store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed NBA fetches one after another; return what each commit changed."""
    path = fresh_path(spark, "pbp-history")
    schedule = landed.read_landed(spark, tables_dir, "schedule")
    load_fetch_by_fetch(spark, schedule, landed.read_nba_pbp(spark, tables_dir), path)
    columns = ("commit_no", "game_id", "event_num", "change", "description", "home_score", "away_score")
    return event_changes(spark, path).select(*columns)


STORE_CHANGES_SQL = """
WITH wanted AS (
  SELECT DISTINCT p.* FROM nba_pbp p
  WHERE game_id IN (SELECT game_id FROM schedule WHERE season_type_description = 'Regular Season')
),
fetches AS (SELECT *, dense_rank() OVER (PARTITION BY game_id ORDER BY fetched_at) AS nth FROM wanted),
new AS (SELECT * EXCLUDE (fetched_at) FROM fetches),
old AS (SELECT * REPLACE (nth + 1 AS nth) FROM new),
later AS (SELECT DISTINCT game_id, nth FROM new),
pairs AS (
  SELECT coalesce(n.nth, o.nth) AS commit_no, coalesce(n.game_id, o.game_id) AS game_id,
         coalesce(n.event_num, o.event_num) AS event_num,
         CASE WHEN o.game_id IS NULL THEN 'added' WHEN n.game_id IS NULL THEN 'removed'
              WHEN n IS DISTINCT FROM o THEN 'changed' END AS change,
         CASE WHEN n.game_id IS NULL THEN o.description ELSE n.description END AS description,
         CASE WHEN n.game_id IS NULL THEN o.home_score ELSE n.home_score END AS home_score,
         CASE WHEN n.game_id IS NULL THEN o.away_score ELSE n.away_score END AS away_score
  FROM new n FULL JOIN old o ON n.game_id = o.game_id AND n.event_num = o.event_num AND n.nth = o.nth
)
SELECT CAST(commit_no AS INTEGER) AS commit_no, game_id, event_num, change, description, home_score, away_score
FROM pairs SEMI JOIN later ON later.game_id = pairs.game_id AND later.nth = commit_no
WHERE change IS NOT NULL"""
