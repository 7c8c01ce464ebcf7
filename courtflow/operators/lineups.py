"""Players on court, as a fold over each game's substitutions.

Each side starts from its starters. A substitution puts the entering player
into the slot of the leaving one; a leaving player who is not on court (or
unknown) changes nothing. This is a true fold: whether a substitution
applies depends on the lineup it meets.

Per game, each side's substitutions are collected in feed order and folded
once with ``aggregate`` into the list of successive lineups (starters
first). That per-game row is joined back to the events once, and each event
picks lineup number k, where k is the side's running substitution count.
A game's substitutions are bounded by the game itself (a few dozen per
side), so the per-game arrays stay small however many games there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtflow.operators.ordered import running


def lineup_history(subs: Column, starters: Column) -> Column:
    """Fold ordered substitution structs (fields ``in``, ``out``) over ``starters``.

    Returns ``[starters, after 1st sub, after 2nd sub, ...]``.
    """

    def step(acc: Column, s: Column) -> Column:
        current = F.element_at(acc, -1)
        nxt = F.transform(current, lambda x: F.when(x == s["out"], s["in"]).otherwise(x))
        return F.concat(acc, F.array(nxt))

    return F.aggregate(subs, F.array(starters), step)


def track_lineups(
    events: DataFrame,
    starters: DataFrame,
    window: WindowSpec,
    key: str,
    order: str,
    is_sub: Column,
    is_home_sub: Column,
    is_away_sub: Column,
    player_in: Column,
    player_out: Column,
) -> DataFrame:
    """Add ``home_lineup`` and ``away_lineup``: each side's five after all earlier rows.

    ``starters`` has one row per game with ``home_starters`` and
    ``away_starters`` arrays (missing means no starters). ``is_sub`` is a
    plain predicate on the row (for example ``type_id = 584``) so the scan
    feeding the per-game fold can skip everything else; ``is_home_sub`` and
    ``is_away_sub`` say which side a substitution changes. The lineup of a
    row includes the effect of substitutions on that row itself, which
    matters only for substitution rows.
    """
    empty = F.array().cast("array<bigint>")
    home_sub = F.coalesce(is_sub & is_home_sub, F.lit(False))
    away_sub = F.coalesce(is_sub & is_away_sub, F.lit(False))
    sub = F.struct(F.col(order).alias("seq"), player_in.alias("in"), player_out.alias("out"))
    subs = (
        events.where(is_sub)
        .groupBy(key)
        .agg(
            F.array_sort(F.collect_list(F.when(home_sub, sub))).alias("__hs"),
            F.array_sort(F.collect_list(F.when(away_sub, sub))).alias("__as"),
        )
    )
    per_game = starters.join(subs, key, "full").select(
        key,
        lineup_history(F.coalesce("__hs", F.array()), F.coalesce("home_starters", empty)).alias("__hh"),
        lineup_history(F.coalesce("__as", F.array()), F.coalesce("away_starters", empty)).alias("__ah"),
    )
    wr = running(window)
    return (
        events.withColumn("__hk", F.sum(home_sub.cast("int")).over(wr))
        .withColumn("__ak", F.sum(away_sub.cast("int")).over(wr))
        # One row per game grows with the feed, so it is never broadcast.
        .join(per_game.hint("merge"), key, "left")
        .withColumn("home_lineup", F.coalesce(F.get(F.col("__hh"), F.col("__hk")), empty))
        .withColumn("away_lineup", F.coalesce(F.get(F.col("__ah"), F.col("__ak")), empty))
        .drop("__hk", "__ak", "__hh", "__ah")
    )
