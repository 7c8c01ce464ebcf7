"""Ordered, per-game building blocks.

All sequential rules in this engine stay inside one game. Games are the
partition key of every window, so a game never spans tasks, and parallelism
grows with the number of games. Choosing a game's latest fetch is part of the
same stage, so a task holds all landed fetches of a game, some hundred rows each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Rows of a game stage that one task sorts and holds: some 200 games, about 100 MB.
TASK_ROWS = 100_000


def game_tasks(rows: DataFrame) -> int:
    """Tasks for a table's game stage: one per ``TASK_ROWS``, and enough to use every core.

    Their number grows with the table, so the memory of each does not.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / TASK_ROWS))


def game_window(key: str | Sequence[str], order: str | Sequence[str]) -> WindowSpec:
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def running(window: WindowSpec) -> WindowSpec:
    """Start of the game up to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def latest_rows(
    df: DataFrame,
    key: str = "game_id",
    order: str = "event_num",
    version: str = "fetched_at",
) -> DataFrame:
    """One row per (key, order) from each key's latest version, in the game stage.

    Chooses the latest ``version`` of each key and drops copies (rows equal
    on key, order and version) with window functions over
    ``partitionBy(key).orderBy(order, version)``. The plan gets exactly one
    shuffle of the rows, on ``key``, and one sort; later windows on
    ``partitionBy(key).orderBy(order)`` reuse both, because that ordering is
    a prefix of this one.
    """
    w = game_window(key, [order, version])
    prev_order = F.lag(order).over(w)
    prev_version = F.lag(version).over(w)
    is_copy = F.coalesce((prev_order == F.col(order)) & (prev_version == F.col(version)), F.lit(False))
    return (
        df.withColumns({"__latest": F.max(version).over(whole(w)), "__copy": is_copy})
        .where((F.col(version) == F.col("__latest")) & ~F.col("__copy"))
        .drop("__latest", "__copy")
    )
