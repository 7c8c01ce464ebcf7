"""Stored tables on plain Parquet, published one batch at a time.

A plain Parquet append is not atomic: a load that dies half way leaves files
behind, and a game whose rows are half written would look loaded and be
skipped for ever. So every write is a *batch*:

* rows go to ``<store>/data/season=<s>/batch_id=<b>/``;
* one row per game written goes to ``<store>/_games/batch_id=<b>/``
  (game id, season, the fetch it came from);
* only then is one row appended to ``<store>/_commits`` naming the batch.

Readers only see batches named in ``_commits``, so an interrupted batch stays
invisible and a rerun simply loads its games again under a new batch id.
A game may be written by several batches (an upsert of a later fetch); the
current version of a game is the committed one with the largest
``fetched_at``. Version resolution reads the small ``_games`` index, not the
event rows, and the event rows are then matched on ``(game_id, batch_id)``. The index
also names each game's files, so :func:`read_games` opens those alone, and
:func:`read_versions` only the batches of the games asked for. One writer at a time is
assumed.

Older versions stay until they are freed, so the store can be read as of any commit,
and :func:`row_changes` lists what changed between two.

A load that publishes several batches (groups of seasons) writes all their
rows in one job, each row tagged with its batch id, and their index in one
more; only the commit rows are appended one batch at a time.

Many small batches slow readers down. ``merge_batches`` writes them again as one,
and ``remove_dead_batches`` then frees the space of what nobody can read any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("n_games", T.LongType(), False),
        T.StructField("tag", T.StringType(), True),
    ]
)

GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.StringType(), True),
        T.StructField("season", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("files", T.ArrayType(T.StringType()), True),
    ]
)


# Ids given out by this process. Only folders of these batches are ever removed.
_own_batches: set[str] = set()


def new_batch_id(prefix: str = "b") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    batch_id = f"{prefix}{stamp}-{uuid.uuid4().hex[:10]}"
    _own_batches.add(batch_id)
    return batch_id


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder; a folder that does not exist yet reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc.getCondition() or "") or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def commits(spark: SparkSession, store: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The commit rows, or those up to the one committed at ``as_of``."""
    made = _read_or_empty(spark, f"{store}/_commits", COMMITS_SCHEMA)
    return made if as_of is None else made.where(F.col("committed_at") <= F.lit(as_of))


def commit_times(spark: SparkSession, store: str) -> list[dt.datetime]:
    """When each commit was made, in order; each is an ``as_of`` that the store can be read at."""
    return sorted(row["committed_at"] for row in commits(spark, store).select("committed_at").collect())


def committed_games(spark: SparkSession, store: str) -> DataFrame:
    """Index rows (game_id, season, fetched_at, batch_id, files) of committed batches."""
    games = _read_or_empty(spark, f"{store}/_games", GAMES_SCHEMA)
    return games.join(commits(spark, store).select("batch_id"), "batch_id", "left_semi")


def current_versions(spark: SparkSession, store: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The committed version of each game: (game_id, fetched_at, batch_id).

    Of several batches with a game's latest fetch, the one committed last counts.
    """
    games = _read_or_empty(spark, f"{store}/_games", GAMES_SCHEMA)
    dated = games.join(commits(spark, store, as_of).select("batch_id", "committed_at"), "batch_id")
    return (
        dated.groupBy("game_id")
        .agg(F.max(F.struct("fetched_at", "committed_at", "batch_id")).alias("v"))
        .select("game_id", "v.fetched_at", "v.batch_id")
    )


def stored_game_ids(spark: SparkSession, store: str) -> DataFrame:
    return committed_games(spark, store).select("game_id").distinct()


def read_current(
    spark: SparkSession, store: str, row_schema: T.StructType, as_of: dt.datetime | None = None
) -> DataFrame:
    """The store's visible rows: each game's current committed version.

    ``row_schema`` is the row layout without ``batch_id``; it must contain
    ``season`` (a partition column) and ``game_id``. With ``as_of`` (one of
    :func:`commit_times`) the rows are those that readers saw after that commit, as
    long as :func:`remove_dead_batches` has not freed them.
    """
    return _rows_of(_data(spark, store, row_schema), current_versions(spark, store, as_of))


def _data(spark: SparkSession, store: str, row_schema: T.StructType) -> DataFrame:
    schema = T.StructType(list(row_schema.fields) + [T.StructField("batch_id", T.StringType())])
    return _read_or_empty(spark, f"{store}/data", schema)


def _rows_of(data: DataFrame, versions: DataFrame) -> DataFrame:
    """The data rows of some games' versions.

    Versions are broadcast: a game has one, of some hundred bytes, and hundreds of
    events, which would otherwise all be shuffled for every read.
    """
    held = F.broadcast(versions.select("game_id", "batch_id"))
    return data.join(held, ["game_id", "batch_id"], "left_semi").drop("batch_id")


def read_committed(spark: SparkSession, store: str, row_schema: T.StructType) -> DataFrame:
    """All rows of committed batches, for stores whose batches add up."""
    return _data(spark, store, row_schema).join(commits(spark, store), "batch_id", "left_semi").drop("batch_id")


def read_versions(spark: SparkSession, store: str, row_schema: T.StructType, versions: DataFrame) -> DataFrame:
    """The rows of some games' versions (game_id, batch_id), from those batches' files alone.

    The batches are looked up first, at most one per commit, so that planning leaves
    out all other folders.
    """
    batches = [row["batch_id"] for row in versions.select("batch_id").distinct().collect()]
    return _rows_of(_data(spark, store, row_schema).where(F.col("batch_id").isin(batches)), versions)


def read_games(spark: SparkSession, store: str, row_schema: T.StructType, game_ids: list[str]) -> DataFrame:
    """The visible rows of a few games, from the files that hold them.

    The index names each game's files, so nothing else is listed or opened.
    """
    dated = committed_games(spark, store).where(F.col("game_id").isin(game_ids))
    dated = dated.join(commits(spark, store).select("batch_id", "committed_at"), "batch_id")
    latest = F.max_by(F.struct("season", "batch_id", "files"), F.struct("fetched_at", "committed_at", "batch_id"))
    held = dated.groupBy("game_id").agg(latest.alias("at")).select("at.*").collect()
    paths = {f"{store}/data/season={r['season']}/batch_id={r['batch_id']}/{name}" for r in held for name in r["files"] or []}
    if not paths:
        return spark.createDataFrame([], row_schema)
    rows = spark.read.schema(row_schema).option("basePath", f"{store}/data").parquet(*sorted(paths))
    return rows.where(F.col("game_id").isin(game_ids)).select(row_schema.fieldNames())


def row_changes(
    spark: SparkSession,
    store: str,
    row_schema: T.StructType,
    key: str,
    before: dt.datetime | None,
    after: dt.datetime | None = None,
) -> DataFrame:
    """What happened to each row from one commit to another (None: before the first, up to the last).

    ``change`` is ``added``, ``removed`` or ``changed``; the row's values are the new ones,
    or for a removed row the old ones. ``key`` tells a game's rows apart. A fetch time
    alone is no change. Only games whose version differs are read.
    """
    new = current_versions(spark, store, after)
    old = current_versions(spark, store, before) if before is not None else new.limit(0)
    replaced = old.join(new, ["game_id", "batch_id"], "left_anti")
    written = new.join(old, ["game_id", "batch_id"], "left_anti")
    names = [name for name in row_schema.fieldNames() if name not in ("game_id", key)]

    def rows(versions: DataFrame, side: str) -> DataFrame:
        return read_versions(spark, store, row_schema, versions).select("game_id", key, F.struct(*names).alias(side))

    both = rows(replaced, "old").join(rows(written, "new"), ["game_id", key], "full")
    same = [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in names if name != "fetched_at"]
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~reduce(and_, same), "changed")
    )
    return (
        both.withColumn("change", change)
        .where("change is not null")
        .select("game_id", key, "change", F.coalesce("new", "old").alias("row"))
        .select("game_id", key, "change", "row.*")
    )


def _written_games(spark: SparkSession, store: str, batch_ids: list[str]) -> DataFrame:
    """(game_id, season, fetched_at, batch_id, files) of the rows some batches wrote.

    Only those batches' folders are listed (a glob on the partition path),
    and only three columns are read.
    """
    data = f"{store}/data"
    schema = T.StructType(
        [
            T.StructField("game_id", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("season", T.IntegerType()),
            T.StructField("batch_id", T.StringType()),
        ]
    )
    pattern = batch_ids[0] if len(batch_ids) == 1 else "{" + ",".join(batch_ids) + "}"
    try:
        written = (
            spark.read.schema(schema)
            .option("basePath", data)
            .parquet(f"{data}/season=*/batch_id={pattern}")
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], GAMES_SCHEMA)
        raise
    return written.groupBy("batch_id", "game_id").agg(
        F.first("season").alias("season"),
        F.max("fetched_at").alias("fetched_at"),
        F.collect_set("_metadata.file_name").alias("files"),
    )


def write_rows(rows: DataFrame, store: str, batch_id: Column) -> None:
    """Append rows under ``data/season=<s>/batch_id=<b>``; nothing becomes visible yet.

    ``batch_id`` may differ per row (one write for several batches). Rows
    arrive partitioned by game, so every task would otherwise write a file
    into every season folder. The rebalance on ``season`` lets adaptive
    execution cut each season into files of the advisory partition size,
    splitting a season that holds much of the data over many tasks.
    """
    (
        rows.withColumn("batch_id", batch_id)
        .hint("rebalance", "season")
        .write.mode("append")
        .partitionBy("season", "batch_id")
        .parquet(f"{store}/data")
    )


def index_batches(
    spark: SparkSession, store: str, batch_ids: list[str], games: DataFrame | None = None
) -> dict[str, int]:
    """Write the game index of written batches in one job; return the games of each batch.

    The index rows (game_id, season, fetched_at, batch_id) are read back from
    the batches' own files, unless ``games`` gives them (for games that may
    keep no rows). Index rows stay invisible until their batch's commit row
    exists. ``files`` names the game's data files. The counts come from the
    index just written, one row per batch.
    """
    written = _written_games(spark, store, batch_ids)
    if games is not None:
        files = written.select("game_id", "batch_id", "files")
        written = games.select("game_id", "season", "fetched_at", "batch_id").join(files, ["game_id", "batch_id"], "left")
    index = written.select("game_id", "season", "fetched_at", "batch_id", "files")
    index.write.mode("append").partitionBy("batch_id").parquet(f"{store}/_games")
    counts = (
        _read_or_empty(spark, f"{store}/_games", GAMES_SCHEMA)
        .where(F.col("batch_id").isin(batch_ids))
        .groupBy("batch_id")
        .count()
        .collect()
    )
    return {r["batch_id"]: r["count"] for r in counts}


def commit_batch(spark: SparkSession, store: str, batch_id: str, n_games: int, tag: str | None = None) -> None:
    """Append the commit row that makes one indexed batch visible."""
    commit = spark.createDataFrame(
        [(batch_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), n_games, tag)],
        COMMITS_SCHEMA,
    )
    commit.coalesce(1).write.mode("append").parquet(f"{store}/_commits")


def publish(
    spark: SparkSession,
    store: str,
    batch_ids: list[str],
    tag: str | None = None,
    before_commit: Callable[[int, str], None] | None = None,
    games: DataFrame | None = None,
) -> int:
    """Index written batches, then commit them one at a time in order; return the games committed.

    A batch with no games is not committed. ``before_commit(n, batch_id)``
    runs before the n-th batch's commit row (an exception there leaves that
    batch and the later ones unpublished).
    """
    counts = index_batches(spark, store, batch_ids, games)
    total = 0
    for n, batch_id in enumerate(batch_ids, start=1):
        written = counts.get(batch_id, 0)
        if written == 0:
            continue
        if before_commit is not None:
            before_commit(n, batch_id)
        commit_batch(spark, store, batch_id, written, tag)
        total += written
    return total


def write_batch(
    rows: DataFrame,
    store: str,
    batch_id: str,
    tag: str | None = None,
    before_commit: Callable[[], None] | None = None,
    games: DataFrame | None = None,
) -> int:
    """Write one batch and publish it with a commit row; return the games committed.

    The rows are computed once, by the write (see :func:`write_rows` and
    :func:`publish`).
    """
    write_rows(rows, store, F.lit(batch_id))
    if games is not None:
        games = games.withColumn("batch_id", F.lit(batch_id))
    hook = None if before_commit is None else (lambda _n, _bid: before_commit())
    return publish(rows.sparkSession, store, [batch_id], tag, hook, games)


def merge_batches(
    spark: SparkSession,
    store: str,
    row_schema: T.StructType,
    full_games: int = 50_000,
    before_commit: Callable[[], None] | None = None,
) -> int:
    """Write small batches, and those with superseded games, again as one; return the games moved.

    A batch stays if it has ``full_games`` games or more and all are current. The
    new batch becomes visible by its commit row, with the same rows as before, so
    readers see no change at any time. Nothing is written if that would
    only copy one batch. The old files stay until :func:`remove_dead_batches`.
    """
    current = current_versions(spark, store)
    written = committed_games(spark, store).groupBy("batch_id").agg(F.count(F.lit(1)).alias("written"))
    visible = current.groupBy("batch_id").agg(F.count(F.lit(1)).alias("visible"))
    # One row per batch that readers still use.
    batches = visible.join(written, "batch_id").collect()
    stale = [b for b in batches if b["visible"] < b["written"]]
    small = [b for b in batches if b["visible"] == b["written"] < full_games]
    if not stale and len(small) < 2:
        return 0
    merged = [b["batch_id"] for b in stale + small]
    seasons = committed_games(spark, store).select("game_id", "batch_id", "season")
    moved = current.where(F.col("batch_id").isin(merged))
    games = moved.join(seasons, ["game_id", "batch_id"]).select("game_id", "season", "fetched_at")
    rows = read_versions(spark, store, row_schema, moved)
    return write_batch(rows, store, new_batch_id("m"), "merge", before_commit, games)


def remove_dead_batches(spark: SparkSession, store: str) -> list[str]:
    """Delete batches that readers no longer use; return the ids of dead batches left in place.

    Dead are batches whose games all have a newer version, and batches never
    committed. Only batches that this process wrote are deleted; those of
    earlier runs are returned, for their owner to remove. Run it when no load
    is writing and no query that began before the merge still reads.
    """
    live = {r["batch_id"] for r in current_versions(spark, store).select("batch_id").distinct().collect()}
    jvm = spark.sparkContext._jvm
    left = set()
    for pattern in (f"{store}/data/season=*/batch_id=*", f"{store}/_games/batch_id=*"):
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in files.globStatus(path) or []:
            batch_id = status.getPath().getName().removeprefix("batch_id=")
            if batch_id in live:
                continue
            if batch_id in _own_batches:
                files.delete(status.getPath(), True)
            else:
                left.add(batch_id)
    return sorted(left)
