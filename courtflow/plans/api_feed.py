"""NBA feed: which team has the ball on each play.

The chain, for every landed game at once:

1. ``current_fetch``: keep each game's latest fetch, without copies.
2. ``clean_api_events``: drop each game's first row, then substitutions,
   replays, timeouts, period ends and one-space descriptions.
3. ``flag_api_events``: the four ways a possession ends (defensive rebound,
   turnover, made field goal without an and-one, made last free throw),
   using the previous and next kept rows of the same game.
4. ``game_teams``: home and away team ids from each game's latest box score.
5. ``possession_state``: whether the home team holds the ball during each
   row (reset on the opening tip, period starts and jump balls; flipped by
   the previous row's possession end).
6. ``label_possession``: the holder's tricode.

Events are shuffled once by game; every later step is a window or join on
``game_id`` that reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import rules
from courtflow.operators.ordered import game_window, latest_rows, whole
from courtflow.operators.state import reset_and_flip
from courtflow.sources import landed

KEY = "game_id"
ORDER = "event_num"


def _w():
    """Each game's rows in feed order."""
    return game_window(KEY, ORDER)


CLEAN_COLUMNS = [
    "game_id",
    "event_num",
    "period",
    "action_type",
    "sub_type",
    "description",
    "team_id",
    "player1_id",
    "player1_team_id",
    "player3_team_id",
]

FLAG_COLUMNS = [
    "is_defensive_rebound",
    "is_turnover",
    "is_made_fg",
    "is_and1",
    "is_made_fg_no_and1",
    "is_final_ft",
    "is_possession_end",
]


# ------------------------------------------------------------------ stages


def current_fetch(pbp: DataFrame) -> DataFrame:
    """Each game's latest fetch (largest ``fetched_at``), one row per event."""
    return latest_rows(pbp, KEY, ORDER, "fetched_at")


def clean_api_events(pbp: DataFrame) -> DataFrame:
    """Analysis events of each game's latest fetch, all landed columns kept."""
    cur = current_fetch(pbp)
    return (
        cur.withColumn("__rn", F.row_number().over(_w()))
        .where(F.col("__rn") > 1)
        .drop("__rn")
        .where(rules.api_keep_event(F.col("action_type"), F.col("sub_type"), F.col("description")))
    )


def flag_api_events(clean: DataFrame) -> DataFrame:
    """Add ``new_team_id`` and the possession-end flags to cleaned events."""
    c = F.col
    w = _w()
    made = (c("is_field_goal") == 1) & (c("shot_result") == "Made")
    and1 = made & (F.lead("sub_type").over(w) == "Shooting") & (
        F.lead("player1_team_id").over(w) != c("player1_team_id")
    )
    new_team = rules.resolve_team_id(c("team_id"), c("player1_id"))
    flagged = clean.withColumns(
        {
            "new_team_id": new_team,
            "is_defensive_rebound": (c("action_type") == "Rebound")
            & (new_team != F.lag("player1_team_id").over(w)),
            "is_turnover": c("action_type") == "Turnover",
            "is_made_fg": made,
            "is_and1": and1,
            "is_final_ft": rules.api_final_free_throw(c("sub_type"), c("description")),
        }
    )
    return flagged.withColumns(
        {
            "is_made_fg_no_and1": c("is_made_fg") & ~c("is_and1"),
            "is_possession_end": c("is_defensive_rebound")
            | c("is_turnover")
            | (c("is_made_fg") & ~c("is_and1"))
            | c("is_final_ft"),
        }
    ).select(*clean.columns, "new_team_id", *FLAG_COLUMNS)


def first_line_teams() -> tuple[Column, Column]:
    """Home and away team id of a box record's first line.

    The first line is the home list's first element, or the away list's when
    the home list is empty.
    """
    home = F.col("home_team_player_traditional")
    away = F.col("away_team_player_traditional")
    # Struct-field projections keep the scan to two nested fields per list.
    use_home = F.size(home["home_team_id"]) > 0
    home_id = F.when(use_home, F.get(home["home_team_id"], 0)).otherwise(F.get(away["home_team_id"], 0))
    away_id = F.when(use_home, F.get(home["away_team_id"], 0)).otherwise(F.get(away["away_team_id"], 0))
    return home_id, away_id


def game_teams(box: DataFrame) -> DataFrame:
    """Home and away team ids per game from the first line of its latest box fetch.

    ``max_by`` over ``fetched_at`` picks the latest fetch in one partial aggregation.
    """
    home_id, away_id = first_line_teams()
    # Two max_by over plain ids keep the aggregation buffer fixed-width, so it
    # runs as a hash aggregate; copies of a fetch are identical, so both pick
    # the same fetch.
    return (
        box.select(KEY, "fetched_at", home_id.alias("home_team_id"), away_id.alias("away_team_id"))
        .groupBy(KEY)
        .agg(
            F.max_by("home_team_id", "fetched_at").alias("home_team_id"),
            F.max_by("away_team_id", "fetched_at").alias("away_team_id"),
        )
    )


def attach_game_teams(pbp: DataFrame, box: DataFrame) -> DataFrame:
    """One row per landed game with its home and away team ids (NULL without a box)."""
    games = pbp.select(KEY).distinct()
    return games.join(game_teams(box), KEY, "left")


def possession_state(flagged: DataFrame) -> DataFrame:
    """Add ``home_team_possession`` (needs ``home_team_id`` and the flags)."""
    c = F.col
    w = _w()
    jump = c("player3_team_id") == c("home_team_id")
    with_ctx = flagged.withColumns(
        {
            "__rn": F.row_number().over(w),
            "__jump": jump,
            "__tip": F.first(jump).over(whole(w)),
            "__next_jump": F.lead(jump).over(w),
            "__flip": F.lag("is_possession_end").over(w),
        }
    )
    is_start = c("sub_type") == "start"
    anchor = (
        F.when(c("__rn") == 1, c("__tip"))
        .when(is_start & c("period").isin(2, 3), ~c("__tip"))
        .when(is_start & (c("period") == 4), c("__tip"))
        .when(is_start & c("period").isNotNull(), c("__next_jump"))
        .when(is_start, F.lit(None).cast("boolean"))
        .when(c("action_type") == "Jump Ball", c("__jump"))
    )
    is_reset = (c("__rn") == 1) | F.coalesce(is_start, F.lit(False)) | F.coalesce(
        c("action_type") == "Jump Ball", F.lit(False)
    )
    out = reset_and_flip(with_ctx, w, is_reset, anchor, c("__flip"), "home_team_possession")
    return out.drop("__rn", "__jump", "__tip", "__next_jump", "__flip")


def label_possession(state: DataFrame) -> DataFrame:
    """Add ``possession_team``: the tricode of the team holding the ball.

    A side's label is the largest ``team_tricode`` among the game's cleaned
    rows whose ``team_id`` is that side's id.
    """
    c = F.col
    g = whole(_w())
    home_label = F.max(F.when(c("team_id") == c("home_team_id"), c("team_tricode"))).over(g)
    away_label = F.max(F.when(c("team_id") == c("away_team_id"), c("team_tricode"))).over(g)
    return state.withColumns({"home_label": home_label, "away_label": away_label}).withColumn(
        "possession_team",
        rules.label_holder(c("home_team_possession"), c("home_label"), c("away_label")),
    )


def annotate_api_feed(pbp: DataFrame, box: DataFrame) -> DataFrame:
    """Cleaned events of every game with flags, home/away ids, holder state and tricode."""
    clean = clean_api_events(pbp)
    flagged = flag_api_events(clean).join(game_teams(box), KEY, "left")
    return label_possession(possession_state(flagged))


# ------------------------------------------------------------------ jobs


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return landed.read_nba_pbp(spark, tables_dir), landed.read_nba_boxscores(spark, tables_dir)


def api_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis events of each NBA game's latest fetch."""
    return clean_api_events(landed.read_nba_pbp(spark, tables_dir)).select(*CLEAN_COLUMNS)


def api_event_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possession-end flags of each cleaned NBA event."""
    clean = clean_api_events(landed.read_nba_pbp(spark, tables_dir))
    return flag_api_events(clean).select(KEY, ORDER, *FLAG_COLUMNS)


def attach_game_teams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away team ids of each landed NBA game."""
    pbp, box = _inputs(spark, tables_dir)
    return attach_game_teams(pbp, box)


def api_possession_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the home team holds the ball during each cleaned NBA event."""
    pbp, box = _inputs(spark, tables_dir)
    return annotate_api_feed(pbp, box).select(KEY, ORDER, "home_team_possession")


def api_possession_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tricode of the team holding the ball on each cleaned NBA event."""
    pbp, box = _inputs(spark, tables_dir)
    return annotate_api_feed(pbp, box).select(KEY, ORDER, "possession_team")


def check_view(annotated: DataFrame) -> DataFrame:
    """Description beside holder, minute and flags, for reading a game by eye."""
    return annotated.select(
        KEY,
        ORDER,
        "description",
        "possession_team",
        "minute_game",
        F.col("is_field_goal").cast("boolean").alias("is_field_goal"),
        *FLAG_COLUMNS,
    )


def api_check_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection view of the annotated NBA feed."""
    pbp, box = _inputs(spark, tables_dir)
    return check_view(annotate_api_feed(pbp, box))


def api_feed_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed NBA game as cleaned events with flags and the team holding the ball."""
    pbp, box = _inputs(spark, tables_dir)
    return annotate_api_feed(pbp, box).select(
        KEY,
        ORDER,
        "season",
        "period",
        "clock",
        "minute_game",
        "description",
        "action_type",
        "sub_type",
        "team_id",
        "new_team_id",
        "team_tricode",
        "player1_id",
        "player1_team_id",
        "player3_team_id",
        "home_score",
        "away_score",
        "home_team_id",
        "away_team_id",
        *FLAG_COLUMNS,
        "home_team_possession",
        "possession_team",
    )


# ------------------------------------------------------------------ reference SQL
# DuckDB SQL over the landed tables (registered as views of the same names),
# used by the tests to check the Spark plans above.

CURRENT_FETCH_SQL = """
current_fetch AS (
  SELECT DISTINCT p.*
  FROM nba_pbp p
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_pbp GROUP BY game_id) l
    USING (game_id, fetched_at)
)"""

CLEAN_EVENTS_SQL = (
    CURRENT_FETCH_SQL
    + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY event_num) AS rn FROM current_fetch
),
clean AS (
  SELECT * EXCLUDE (rn) FROM numbered
  WHERE rn > 1
    AND action_type NOT IN ('Substitution', 'Instant Replay', 'Timeout')
    AND sub_type <> 'end' AND description <> ' '
)"""
)

API_EVENTS_CLEAN_SQL = (
    "WITH "
    + CLEAN_EVENTS_SQL
    + """
SELECT game_id, event_num, period, action_type, sub_type, description, team_id,
       player1_id, player1_team_id, player3_team_id
FROM clean"""
)

FLAGS_SQL = (
    CLEAN_EVENTS_SQL
    + """,
nb AS (
  SELECT *, CASE WHEN team_id = 0 THEN player1_id ELSE team_id END AS new_team_id,
         lag(player1_team_id) OVER w AS prev_p1t,
         lead(sub_type) OVER w AS next_sub_type,
         lead(player1_team_id) OVER w AS next_p1t
  FROM clean
  WINDOW w AS (PARTITION BY game_id ORDER BY event_num)
),
f1 AS (
  SELECT *,
    action_type = 'Rebound' AND new_team_id <> prev_p1t AS is_defensive_rebound,
    action_type = 'Turnover' AS is_turnover,
    is_field_goal = 1 AND shot_result = 'Made' AS is_made_fg,
    coalesce(sub_type IN ('Free Throw 1 of 1', 'Free Throw 2 of 2', 'Free Throw 3 of 3')
             AND NOT contains(description, 'MISS'), false) AS is_final_ft
  FROM nb
),
f2 AS (
  SELECT *, is_made_fg AND next_sub_type = 'Shooting' AND next_p1t <> player1_team_id AS is_and1
  FROM f1
),
f3 AS (SELECT *, is_made_fg AND NOT is_and1 AS is_made_fg_no_and1 FROM f2),
flags AS (
  SELECT *, is_defensive_rebound OR is_turnover OR is_made_fg_no_and1 OR is_final_ft
            AS is_possession_end
  FROM f3
)"""
)

API_EVENT_FLAGS_SQL = (
    "WITH "
    + FLAGS_SQL
    + """
SELECT game_id, event_num, is_defensive_rebound, is_turnover, is_made_fg, is_and1,
       is_made_fg_no_and1, is_final_ft, is_possession_end
FROM flags"""
)

GAME_TEAMS_SQL = """
box_latest AS (
  SELECT DISTINCT game_id,
    CASE WHEN len(home_team_player_traditional) > 0
         THEN home_team_player_traditional[1].home_team_id
         ELSE away_team_player_traditional[1].home_team_id END AS home_team_id,
    CASE WHEN len(home_team_player_traditional) > 0
         THEN home_team_player_traditional[1].away_team_id
         ELSE away_team_player_traditional[1].away_team_id END AS away_team_id
  FROM nba_boxscores b
  JOIN (SELECT game_id, max(fetched_at) AS fetched_at FROM nba_boxscores GROUP BY game_id) l
    USING (game_id, fetched_at)
)"""

ATTACH_GAME_TEAMS_SQL = (
    "WITH "
    + GAME_TEAMS_SQL
    + """
SELECT g.game_id, b.home_team_id, b.away_team_id
FROM (SELECT DISTINCT game_id FROM nba_pbp) g LEFT JOIN box_latest b USING (game_id)"""
)

API_STATE_SQL = (
    FLAGS_SQL
    + ","
    + GAME_TEAMS_SQL
    + """,
s0 AS (
  SELECT f.*, b.home_team_id, b.away_team_id,
         row_number() OVER w AS rn, f.player3_team_id = b.home_team_id AS jump
  FROM flags f LEFT JOIN box_latest b USING (game_id)
  WINDOW w AS (PARTITION BY game_id ORDER BY event_num)
),
s1 AS (
  SELECT *,
    first_value(jump) OVER (PARTITION BY game_id ORDER BY event_num
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tip,
    lead(jump) OVER w AS next_jump, lag(is_possession_end) OVER w AS flip
  FROM s0 WINDOW w AS (PARTITION BY game_id ORDER BY event_num)
),
s2 AS (
  SELECT *, rn = 1 OR sub_type = 'start' OR action_type = 'Jump Ball' AS is_reset,
    CASE WHEN rn = 1 THEN tip
         WHEN sub_type = 'start' AND period IN (2, 3) THEN NOT tip
         WHEN sub_type = 'start' AND period = 4 THEN tip
         WHEN sub_type = 'start' AND period IS NOT NULL THEN next_jump
         WHEN sub_type = 'start' THEN NULL
         WHEN action_type = 'Jump Ball' THEN jump END AS anchor
  FROM s1
),
s3 AS (
  SELECT *, sum(CASE WHEN is_reset THEN 1 ELSE 0 END)
              OVER (PARTITION BY game_id ORDER BY event_num ROWS UNBOUNDED PRECEDING) AS seg
  FROM s2
),
s4 AS (
  SELECT *,
    first_value(anchor) OVER ws AS seg_anchor,
    sum(CASE WHEN NOT is_reset AND flip THEN 1 ELSE 0 END) OVER ws AS t_flips,
    sum(CASE WHEN NOT is_reset AND flip IS NULL THEN 1 ELSE 0 END) OVER ws AS n_flips
  FROM s3 WINDOW ws AS (PARTITION BY game_id, seg ORDER BY event_num ROWS UNBOUNDED PRECEDING)
),
state AS (
  SELECT *, CASE WHEN n_flips > 0 THEN NULL ELSE seg_anchor <> (t_flips % 2 = 1) END
              AS home_team_possession
  FROM s4
),
labelled AS (
  SELECT *,
    CASE WHEN home_team_possession THEN home_label
         WHEN NOT home_team_possession THEN away_label END AS possession_team
  FROM (
    SELECT *,
      max(CASE WHEN team_id = home_team_id THEN team_tricode END) OVER (PARTITION BY game_id) AS home_label,
      max(CASE WHEN team_id = away_team_id THEN team_tricode END) OVER (PARTITION BY game_id) AS away_label
    FROM state
  ) x
)"""
)

API_POSSESSION_STATE_SQL = (
    "WITH " + API_STATE_SQL + "\nSELECT game_id, event_num, home_team_possession FROM labelled"
)

API_POSSESSION_TEAM_SQL = "WITH " + API_STATE_SQL + "\nSELECT game_id, event_num, possession_team FROM labelled"

API_CHECK_VIEW_SQL = (
    "WITH "
    + API_STATE_SQL
    + """
SELECT game_id, event_num, description, possession_team, minute_game,
       CAST(is_field_goal AS BOOLEAN) AS is_field_goal, is_defensive_rebound, is_turnover, is_made_fg,
       is_and1, is_made_fg_no_and1, is_final_ft, is_possession_end
FROM labelled"""
)
