"""Incremental loads of NBA events and box scores into committed stores.

A load reads the schedule, keeps the regular-season games, subtracts the
games already stored (an anti-join on ``game_id`` against the store's
committed game index) and appends the rest, each game from its latest fetch,
partitioned by season. Nothing is written when no game is new, so a second
run is a no-op. Seasons are published in batches (``seasons_per_batch``);
every batch becomes visible at once through its commit row, so a reader
never sees half a season, and a load that dies mid-write is simply run
again: uncommitted files stay hidden and their games are still "new".

The same store supports an upsert by game (``merge_latest_fetches``): a
game's visible rows are replaced only by a fetch with a later
``fetched_at``; an older fetch arriving late changes nothing, and more rows
of the stored fetch are added to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtflow.operators.ordered import latest_rows
from courtflow.plans import boxscores, reports
from courtflow.session import fresh_path
from courtflow.sources import landed, schemas, store

PBP_STORE_SCHEMA = schemas.NBA_PBP
BOX_STORE_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("box_seq", T.IntegerType()),
        T.StructField("home_away", T.StringType()),
    ]
    + [f for f in schemas.BOX_LINE.fields if f.name != "game_id"]
    + [T.StructField("season", T.IntegerType())]
)

PBP_OUTPUT = [
    "game_id",
    "event_num",
    "season",
    "action_type",
    "description",
    "home_score",
    "away_score",
    "fetched_at",
]
BOX_OUTPUT = [
    "game_id",
    "season",
    "home_away",
    "box_seq",
    "person_id",
    "team_id",
    "player_slug",
    "comment",
    "minutes",
    "points",
]


class LoadInterrupted(RuntimeError):
    """Raised by a batch hook to stop a load between writing and committing."""


BatchHook = Callable[[int, str], None]


def _season_batches(seasons: list[int], per_batch: int | None) -> list[list[int]]:
    seasons = sorted(seasons)
    if not per_batch or per_batch >= len(seasons):
        return [seasons] if seasons else []
    return [seasons[i : i + per_batch] for i in range(0, len(seasons), per_batch)]


def _load_batches(
    rows: DataFrame,
    landed_new: DataFrame,
    store_path: str,
    seasons_per_batch: int | None,
    before_commit: BatchHook | None,
    tag: str,
    games: DataFrame | None = None,
) -> int:
    """Write ``rows`` in season batches; return the games committed.

    ``landed_new`` is the landed input of the new games, before any shuffle:
    it tells cheaply whether anything is new and, when batches are asked
    for, which seasons there are (one value per season, bounded by the
    calendar). The rows are computed once, by one write that gives each row
    its season's batch id, and the game index of all batches is written in
    one job; the batches are then published one commit row at a time, so
    each season group becomes visible at once and an interruption leaves the
    later ones hidden.
    """
    spark = landed_new.sparkSession
    if landed_new.isEmpty():
        return 0
    if seasons_per_batch:
        seasons = sorted(r[0] for r in landed_new.select("season").distinct().collect())
        batches = _season_batches(seasons, seasons_per_batch)
    else:
        batches = [None]
    ids = [store.new_batch_id() for _ in batches]
    if batches == [None]:
        batch_of_row = F.lit(ids[0])
    else:
        batch_of_row = F.when(F.col("season").isin(batches[0]), ids[0])
        for batch, batch_id in zip(batches[1:], ids[1:]):
            batch_of_row = batch_of_row.when(F.col("season").isin(batch), batch_id)
    store.write_rows(rows, store_path, batch_of_row)
    if games is not None:
        games = games.withColumn("batch_id", batch_of_row)
    return store.publish(spark, store_path, ids, tag, before_commit, games)


# ------------------------------------------------------------------ play-by-play


def new_pbp_rows(
    spark: SparkSession,
    schedule: DataFrame,
    pbp: DataFrame,
    store_path: str,
    first_season: int | None = None,
    last_season: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(rows, landed_new): what the next load appends, and the landed rows it comes from.

    Rows are each new regular-season game's latest fetch without copies.
    """
    wanted = _wanted_games(schedule, first_season, last_season)
    new = wanted.join(store.stored_game_ids(spark, store_path), "game_id", "left_anti")
    landed_new = pbp.join(new, "game_id", "left_semi")
    return latest_event_rows(landed_new), landed_new


def _wanted_games(schedule: DataFrame, first_season: int | None, last_season: int | None) -> DataFrame:
    """Regular-season games, of all seasons unless a bound is given."""
    if first_season is not None:
        schedule = schedule.where(F.col("season") >= first_season)
    if last_season is not None:
        schedule = schedule.where(F.col("season") <= last_season)
    return reports.regular_season_games(schedule)


def latest_event_rows(pbp: DataFrame) -> DataFrame:
    """Each game's latest fetch without copies: the rows a load stores for a game."""
    return latest_rows(pbp, "game_id", "event_num", "fetched_at")


def stored_pbp_rows(
    schedule: DataFrame, pbp: DataFrame, first_season: int | None = None, last_season: int | None = None
) -> DataFrame:
    """Exactly the rows a load into an empty events store appends, as a plan.

    Reports that only need what a load would hold read this instead of
    writing a store first; Catalyst prunes the scan to the columns the
    report uses.
    """
    wanted = _wanted_games(schedule, first_season, last_season)
    return latest_event_rows(pbp.join(wanted, "game_id", "left_semi"))


def load_pbp(
    spark: SparkSession,
    schedule: DataFrame,
    pbp: DataFrame,
    store_path: str,
    first_season: int | None = None,
    last_season: int | None = None,
    seasons_per_batch: int | None = None,
    before_commit: BatchHook | None = None,
) -> int:
    """Append every new regular-season game's latest fetch; return games committed."""
    rows, landed_new = new_pbp_rows(spark, schedule, pbp, store_path, first_season, last_season)
    return _load_batches(rows, landed_new, store_path, seasons_per_batch, before_commit, "pbp")


def read_pbp_store(spark: SparkSession, store_path: str) -> DataFrame:
    return store.read_current(spark, store_path, PBP_STORE_SCHEMA)


def compact_pbp(spark: SparkSession, store_path: str) -> list[str]:
    """Merge the events store's small batches and free the space of rows no reader sees.

    An interruption loses nothing; running it again finishes the work. Returns the
    dead batches of earlier runs, which stay on disk (see ``store.remove_dead_batches``).
    """
    store.merge_batches(spark, store_path, PBP_STORE_SCHEMA)
    return store.remove_dead_batches(spark, store_path)


def merge_latest_fetches(spark: SparkSession, fetches: DataFrame, store_path: str, tag: str = "merge") -> int:
    """Upsert by game: a later fetch replaces a game's rows, more rows of the stored fetch complete them.

    The incoming rows are reduced to each game's latest fetch and compared with
    the store's current version per game (a small per-game table). An older fetch
    changes nothing. If a fetch lands in parts, each part that has new events
    writes the whole game again with them, so a game's rows always come from one
    batch. Merging the same rows twice writes nothing.
    """
    incoming = latest_rows(fetches, "game_id", "event_num", "fetched_at")
    versions = store.current_versions(spark, store_path)
    stored = versions.select("game_id", F.col("fetched_at").alias("stored_at"))
    compared = incoming.join(stored, "game_id", "left")
    newer = compared.where(F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at")))
    # Only batches that hold games of these fetches are read again.
    touched = versions.join(fetches.select("game_id", "fetched_at").distinct(), ["game_id", "fetched_at"], "left_semi")
    held = store.read_versions(spark, store_path, PBP_STORE_SCHEMA, touched)
    same = compared.where(F.col("fetched_at") == F.col("stored_at")).drop("stored_at")
    added = same.join(held.select("game_id", "event_num"), ["game_id", "event_num"], "left_anti")
    grown = held.join(added.select("game_id").distinct(), "game_id", "left_semi")
    rows = newer.drop("stored_at").unionByName(added).unionByName(grown.select(added.columns))
    return store.write_batch(rows, store_path, store.new_batch_id(), tag)


# ------------------------------------------------------------------ box scores


def new_box_rows(
    spark: SparkSession,
    schedule: DataFrame,
    box: DataFrame,
    store_path: str,
    first_season: int | None = None,
    last_season: int | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(lines, games, landed_new) of the next box load.

    ``games`` lists every new game's latest fetch, so a game whose lines are
    all unnamed is still recorded as loaded.
    """
    wanted = _wanted_games(schedule, first_season, last_season)
    new = wanted.join(store.stored_game_ids(spark, store_path), "game_id", "left_anti")
    landed_new = box.join(new, "game_id", "left_semi")
    latest = boxscores.latest_boxscores(landed_new)
    # The index needs three columns of the latest fetch; a separate hash
    # aggregate over just those keeps it from re-reading the line arrays.
    games = landed_new.groupBy("game_id").agg(
        F.max_by("season", "fetched_at").alias("season"), F.max("fetched_at").alias("fetched_at")
    )
    return named_lines(latest), games, landed_new


def named_lines(latest: DataFrame) -> DataFrame:
    """Box lines of the given box records that carry a player slug."""
    return boxscores.flatten_boxscores(latest).where(boxscores.named(F.col("player_slug")))


def load_boxscores(
    spark: SparkSession,
    schedule: DataFrame,
    box: DataFrame,
    store_path: str,
    first_season: int | None = None,
    last_season: int | None = None,
    seasons_per_batch: int | None = None,
    before_commit: BatchHook | None = None,
) -> int:
    lines, games, landed_new = new_box_rows(spark, schedule, box, store_path, first_season, last_season)
    return _load_batches(
        lines, landed_new, store_path, seasons_per_batch, before_commit, "box", games=games
    )


def read_box_store(spark: SparkSession, store_path: str) -> DataFrame:
    return store.read_current(spark, store_path, BOX_STORE_SCHEMA)


# ------------------------------------------------------------------ jobs


def ingest_pbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed NBA events into a new store; return what the store holds."""
    path = fresh_path(spark, "pbp-store")
    load_pbp(
        spark,
        landed.read_landed(spark, tables_dir, "schedule"),
        landed.read_nba_pbp(spark, tables_dir),
        path,
    )
    return read_pbp_store(spark, path).select(*PBP_OUTPUT)


def loaded_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_path(spark, "box-store")
    load_boxscores(
        spark,
        landed.read_landed(spark, tables_dir, "schedule"),
        landed.read_nba_boxscores(spark, tables_dir),
        path,
    )
    return read_box_store(spark, path)


def ingest_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load named box lines of landed regular-season games into a new store."""
    return loaded_boxscores(spark, tables_dir).select(*BOX_OUTPUT)


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recovery drill: a load dies after writing its second batch, then is rerun.

    The first run publishes one season per batch and stops between writing
    and committing the second; the rerun starts from the store's committed
    state. The store must end exactly as after one clean load.
    """
    path = fresh_path(spark, "pbp-store")
    schedule = landed.read_landed(spark, tables_dir, "schedule")
    pbp = landed.read_nba_pbp(spark, tables_dir)

    def stop_at_second(batch_no: int, batch_id: str) -> None:
        if batch_no == 2:
            raise LoadInterrupted(f"stopped before committing {batch_id}")

    try:
        load_pbp(spark, schedule, pbp, path, seasons_per_batch=1, before_commit=stop_at_second)
    except LoadInterrupted:
        pass
    load_pbp(spark, schedule, pbp, path, seasons_per_batch=1)
    return read_pbp_store(spark, path).select(*PBP_OUTPUT)


def upsert_latest_pbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed NBA fetch into a new store, one fetch per game."""
    path = fresh_path(spark, "pbp-latest")
    merge_latest_fetches(spark, landed.read_nba_pbp(spark, tables_dir), path)
    return read_pbp_store(spark, path).select(
        "game_id", "event_num", "season", "description", "home_score", "away_score", "fetched_at"
    )


INGEST_PBP_SQL = """
WITH wanted AS (
  SELECT DISTINCT game_id FROM schedule
  WHERE season_type_description = 'Regular Season'
),
landed AS (SELECT p.* FROM nba_pbp p WHERE game_id IN (SELECT game_id FROM wanted)),
latest AS (SELECT game_id, max(fetched_at) AS fetched_at FROM landed GROUP BY game_id)
SELECT DISTINCT game_id, event_num, season, action_type, description, home_score, away_score, fetched_at
FROM landed JOIN latest USING (game_id, fetched_at)"""

STORED_BOX_LINES_SQL = """
wanted AS (
  SELECT DISTINCT game_id FROM schedule WHERE season_type_description = 'Regular Season'
),
latest AS (
  SELECT DISTINCT b.* FROM nba_boxscores b
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_boxscores GROUP BY game_id) l
    USING (game_id, fetched_at)
  WHERE game_id IN (SELECT game_id FROM wanted)
),
lines AS (
  SELECT game_id, season, 'home' AS home_away, unnest(home_team_player_traditional) AS l,
         generate_subscripts(home_team_player_traditional, 1) AS pos, 0 AS off
  FROM latest
  UNION ALL
  SELECT game_id, season, 'away', unnest(away_team_player_traditional),
         generate_subscripts(away_team_player_traditional, 1), len(home_team_player_traditional)
  FROM latest
),
stored_lines AS (
  SELECT game_id, season, home_away, CAST(pos + off AS INTEGER) AS box_seq, l.person_id AS person_id,
         l.team_id AS team_id, l.player_slug AS player_slug, l.comment AS comment,
         l.minutes AS minutes, l.points AS points
  FROM lines WHERE l.player_slug IS NOT NULL AND l.player_slug <> ''
)"""

INGEST_BOXSCORES_SQL = "WITH " + STORED_BOX_LINES_SQL + "\nSELECT * FROM stored_lines"

UPSERT_LATEST_PBP_SQL = """
SELECT DISTINCT game_id, event_num, season, description, home_score, away_score, fetched_at
FROM nba_pbp
JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_pbp GROUP BY game_id) l
  USING (game_id, fetched_at)"""
