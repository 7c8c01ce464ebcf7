"""Run a caller's own table function on each game.

Built-in rules are windows; this is the escape hatch for logic that is
easier to state in pandas. Spark shuffles events by game, hands each game
to the function as one pandas frame already sorted in feed order, and
stacks what it returns. One game is bounded by the sport (hundreds of
events), so the per-group frame stays small; the data moves between the
JVM and Python in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from courtflow.session import ship_package


def per_game_apply(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    key: str = "game_id",
    order: Sequence[str] = ("event_num",),
) -> DataFrame:
    """Apply ``func`` to each game's rows (sorted by ``order``) and union the results."""
    order_cols = list(order)
    ship_package(df.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values(order_cols, kind="stable").reset_index(drop=True)
        return func(ordered)

    return df.groupBy(key).applyInPandas(run, schema)
