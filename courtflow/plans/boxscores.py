"""NBA box scores: flatten the two landed lists, keep each game's latest fetch.

A landed box score is one record per fetch of a game holding two arrays of
player lines, home then away. ``flatten_boxscores`` turns it into one row per
line with ``box_seq`` (position, home list first, from 1) and ``home_away``,
in a single generator over the concatenated lists, so no join or union of the
two halves is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.sources import landed, schemas

HOME = "home_team_player_traditional"
AWAY = "away_team_player_traditional"


def _tagged(col: str, side: str):
    return F.transform(F.col(col), lambda x: F.struct(F.lit(side).alias("home_away"), x.alias("line")))


def flatten_boxscores(box: DataFrame, keep: tuple[str, ...] = ("game_id", "season", "fetched_at")) -> DataFrame:
    """One row per box line: ``keep`` columns, ``box_seq``, ``home_away`` and the line's fields."""
    both = F.concat(_tagged(HOME, "home"), _tagged(AWAY, "away"))
    return (
        box.select(*keep, F.posexplode(both).alias("pos", "e"))
        .select(
            *keep,
            (F.col("pos") + 1).cast("int").alias("box_seq"),
            F.col("e.home_away").alias("home_away"),
            *[F.col(f"e.line.{f}").alias(f) for f in schemas.BOX_LINE.fieldNames() if f not in keep],
        )
    )


def latest_boxscores(box: DataFrame) -> DataFrame:
    """Each game's latest box fetch (copies of one fetch count once).

    ``max_by`` picks the record per game in one partial aggregation.
    """
    rec = F.struct("season", "fetched_at", HOME, AWAY)
    return (
        box.groupBy("game_id")
        .agg(F.max_by(rec, "fetched_at").alias("r"))
        .select("game_id", "r.season", "r.fetched_at", f"r.{HOME}", f"r.{AWAY}")
    )


def named(line_slug):
    return (line_slug.isNotNull()) & (line_slug != "")


def union_boxscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed box line of every fetch, home list then away, nothing dropped."""
    box = landed.read_nba_boxscores(spark, tables_dir)
    lines = flatten_boxscores(box)
    return lines.select(
        "game_id", "fetched_at", "box_seq", "home_away", "person_id", "player_slug", "comment"
    )


def upsert_latest_boxscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per game, its latest fetch, with home/away/named line counts."""
    # Counting before choosing the fetch keeps the lines themselves out of the shuffle.
    home, away = F.col(HOME)["player_slug"], F.col(AWAY)["player_slug"]
    counts = {
        "season": F.col("season"),
        "n_home": F.size(home),
        "n_away": F.size(away),
        "n_named": F.size(F.filter(F.concat(home, away), named)),
    }
    return (
        landed.read_nba_boxscores(spark, tables_dir)
        .select("game_id", "fetched_at", *[value.alias(name) for name, value in counts.items()])
        .groupBy("game_id")
        .agg(F.max("fetched_at").alias("fetched_at"), *[F.max_by(name, "fetched_at").alias(name) for name in counts])
        .select("game_id", "season", "fetched_at", "n_home", "n_away", "n_named")
    )


UNION_BOXSCORE_SQL = """
WITH lines AS (
  SELECT game_id, fetched_at, 'home' AS home_away, unnest(home_team_player_traditional) AS l,
         generate_subscripts(home_team_player_traditional, 1) AS pos, 0 AS off
  FROM nba_boxscores
  UNION ALL
  SELECT game_id, fetched_at, 'away', unnest(away_team_player_traditional),
         generate_subscripts(away_team_player_traditional, 1), len(home_team_player_traditional)
  FROM nba_boxscores
)
SELECT game_id, fetched_at, CAST(pos + off AS INTEGER) AS box_seq, home_away,
       l.person_id AS person_id, l.player_slug AS player_slug, l.comment AS comment
FROM lines"""

UPSERT_LATEST_BOXSCORES_SQL = """
SELECT DISTINCT b.game_id, b.season, b.fetched_at,
  CAST(len(home_team_player_traditional) AS INTEGER) AS n_home,
  CAST(len(away_team_player_traditional) AS INTEGER) AS n_away,
  CAST(len(list_filter(list_concat(home_team_player_traditional, away_team_player_traditional),
                       lambda x: x.player_slug IS NOT NULL AND x.player_slug <> '')) AS INTEGER) AS n_named
FROM nba_boxscores b
JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_boxscores GROUP BY game_id) l
  USING (game_id, fetched_at)"""
