"""Who was on court when each period of a live game began, from the period's own events.

Lineups carried on from the opening five go wrong at period breaks, where changes are
often not logged. A period's own events tell: whoever acts before coming in was there
from the start, and whoever's first mention is their coming in was not. A player who
plays a whole period without being named can't be found this way, so a team may have
fewer than five; ``decided`` tells whether the events settle it.

Technical fouls name nobody, since players on the bench get them too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.plans import api_feed
from courtflow.sources import landed

KEY = "game_id"


def starters_of_periods(pbp: DataFrame) -> DataFrame:
    """One row per game, period and team with the players on court at its start, in order of their ids."""
    c = F.col
    enters = F.coalesce(c("action_type") == "Substitution", F.lit(False))
    named = F.array(
        *[
            F.struct(
                c(f"player{n}_team_id").alias("team_id"),
                c(f"player{n}_id").alias("player"),
                (enters if n == 1 else F.lit(False)).alias("enters"),
            )
            for n in (1, 2, 3)
        ]
    )
    named = F.when(c("sub_type").eqNullSafe("Technical"), F.slice(named, 1, 0)).otherwise(
        F.filter(named, lambda x: x["team_id"].isNotNull() & x["player"].isNotNull())
    )
    # Rows that name nobody still tell that there was such a period.
    mentions = api_feed.current_fetch(pbp).select(KEY, "event_num", "period", F.inline_outer(named))
    # Of the mentions in one row, coming in counts.
    first = F.min(F.struct("event_num", (~c("enters")).alias("there"))).alias("first")
    players = mentions.groupBy(KEY, "period", "team_id", "player").agg(first)
    there = F.when(c("first.there"), F.struct("period", "team_id", "player"))
    games = players.groupBy(KEY).agg(
        F.collect_set("period").alias("periods"),
        F.collect_set("team_id").alias("teams"),
        F.collect_list(there).alias("there"),
    )
    on_court = F.filter("there", lambda x: (x["period"] == c("period")) & (x["team_id"] == c("team_id")))
    return (
        games.withColumn("period", F.explode("periods"))
        .withColumn("team_id", F.explode("teams"))
        .withColumn("players", F.array_sort(F.transform(on_court, lambda x: x["player"])))
        .select(KEY, "period", "team_id", "players", (F.size("players") == 5).alias("decided"))
    )


def period_starters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The players on court for each team at the start of every period of the live feed's games."""
    return starters_of_periods(landed.read_nba_live_pbp(spark, tables_dir))


PERIOD_STARTERS_SQL = """
WITH latest AS (
  SELECT DISTINCT p.* FROM nba_live_pbp p
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_live_pbp GROUP BY game_id) l USING (game_id, fetched_at)
),
named AS (
  SELECT game_id, period, event_num, player1_team_id AS team_id, player1_id AS player, action_type = 'Substitution' AS enters
  FROM latest WHERE sub_type IS DISTINCT FROM 'Technical'
  UNION ALL
  SELECT game_id, period, event_num, player2_team_id, player2_id, false FROM latest WHERE sub_type IS DISTINCT FROM 'Technical'
  UNION ALL
  SELECT game_id, period, event_num, player3_team_id, player3_id, false FROM latest WHERE sub_type IS DISTINCT FROM 'Technical'
),
mentions AS (SELECT * FROM named WHERE team_id IS NOT NULL AND player IS NOT NULL),
starters AS (
  SELECT game_id, period, team_id, player FROM mentions m
  GROUP BY ALL
  HAVING NOT bool_or(enters AND event_num = (
    SELECT min(event_num) FROM mentions f
    WHERE f.game_id = m.game_id AND f.period = m.period AND f.team_id = m.team_id AND f.player = m.player))
),
lists AS (SELECT game_id, period, team_id, list(player ORDER BY player) AS players FROM starters GROUP BY ALL)
SELECT game_id, period, team_id, coalesce(players, []) AS players, coalesce(len(players), 0) = 5 AS decided
FROM (SELECT DISTINCT game_id, period FROM latest) JOIN (SELECT DISTINCT game_id, team_id FROM mentions) USING (game_id)
LEFT JOIN lists USING (game_id, period, team_id)"""
