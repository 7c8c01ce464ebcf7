"""Possessions: numbering, nesting and flattening.

A possession starts on a game's first row, when the period changes, when the
team holding the ball changes (null-safe), or right after a row that ends a
possession. ``possession_no`` is the running count of starts in the game.

Nesting groups a game's rows into one record per possession with its events
as an ordered array; flattening turns that back into one row per event.
The grouping key contains the game, so it reuses the game partitioning of
the windows before it and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtflow.operators.ordered import running


def number_possessions(
    df: DataFrame,
    window: WindowSpec,
    period: Column,
    holder: Column,
    ends: Column,
    name: str = "possession_no",
) -> DataFrame:
    """Add the running possession number ``name``."""
    start = (
        F.lag(F.lit(1)).over(window).isNull()
        | ~F.lag(period).over(window).eqNullSafe(period)
        | ~F.lag(holder).over(window).eqNullSafe(holder)
        | F.coalesce(F.lag(ends).over(window), F.lit(False))
    )
    return df.withColumn("__start", start.cast("int")).withColumn(
        name, F.sum("__start").over(running(window))
    ).drop("__start")


def nest_possessions(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str,
    event_cols: Sequence[str],
    holder: str,
    period: str,
    name: str = "possession_no",
) -> DataFrame:
    """One row per (keys, possession) with ``events`` sorted by ``order``.

    ``keys`` must include the game column the rows are partitioned by, so
    the grouping reuses that partitioning.
    """
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    ev = F.struct(F.col(order), *[F.col(c) for c in event_cols if c != order])
    return df.groupBy(*key_cols, name).agg(
        F.min(period).alias("period"),
        F.min_by(F.col(holder), F.col(order)).alias(holder),
        F.count(F.lit(1)).alias("n_events"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
        F.array_sort(F.collect_list(ev)).alias("events"),
    )


def flatten_possessions(
    nested: DataFrame, keys: str | Sequence[str], name: str = "possession_no"
) -> DataFrame:
    """One row per event of the nested possessions."""
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    return nested.select(*key_cols, name, F.inline("events"))
