"""Reset-and-flip state as window functions.

Ball possession is a recurrence: each row either *resets* the state to a
value that needs no history (an opening tip, a period start, a jump ball) or
keeps the previous state, *flipped* when a possession ended. Written as a
loop it is inherently serial; but between two resets the state is just the
reset's value XOR the parity of the flips seen since, so it is a running
count over an ordered window:

* ``T`` and ``N`` are running counts of true and unknown (NULL) flips on
  non-reset rows;
* at each row, the latest reset's anchor and its ``T``/``N`` are carried
  forward with ``last(..., ignorenulls)``;
* the state is NULL when an unknown flip or an unknown anchor lies in the
  current stretch, and otherwise ``anchor XOR odd(T - T_reset)``.

A NULL anchor is a real reset (the state is unknown until the next one), so
anchors are wrapped in a struct before being carried forward. All of it runs
in one window partition/order, sharing the sort with the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtflow.operators.ordered import running


def reset_and_flip(
    df: DataFrame,
    window: WindowSpec,
    is_reset: Column,
    anchor: Column,
    flip: Column,
    name: str,
) -> DataFrame:
    """Add boolean ``name`` with ``state[i] = anchor[i]`` on reset rows, else
    ``state[i-1] XOR flip[i]``.

    ``is_reset`` must be non-NULL and true on each partition's first row.
    ``anchor`` and ``flip`` may be NULL (unknown); unknown propagates until the
    next reset, as logical XOR does.
    """
    wr = running(window)
    tmp = [f"__{name}_{s}" for s in ("r", "a", "ft", "fn", "t", "n", "t0", "n0", "a0")]
    r, a, ft, fn, t, n, t0, n0, a0 = tmp
    c = F.col
    marked = df.withColumns(
        {
            r: is_reset,
            a: F.when(is_reset, F.struct(anchor.alias("v"))),
            ft: F.when(~is_reset & F.coalesce(flip, F.lit(False)), 1).otherwise(0),
            fn: F.when(~is_reset & flip.isNull(), 1).otherwise(0),
        }
    )
    counted = marked.withColumns({t: F.sum(ft).over(wr), n: F.sum(fn).over(wr)})
    carried = counted.withColumns(
        {
            t0: F.last(F.when(c(r), c(t)), True).over(wr),
            n0: F.last(F.when(c(r), c(n)), True).over(wr),
            a0: F.last(a, True).over(wr),
        }
    )
    state = F.when(c(n) - c(n0) > 0, F.lit(None).cast("boolean")).otherwise(
        c(a0)["v"] != ((c(t) - c(t0)) % 2 == 1)
    )
    return carried.withColumn(name, state).drop(*tmp)
