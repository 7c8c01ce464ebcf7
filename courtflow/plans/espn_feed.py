"""ESPN feed: flags, players on court and which team has the ball.

The chain, for every landed game at once:

1. ``clean_espn_events``: drop unknown, goaltending and challenge rows, key
   games by the first nine characters of their id, call the team
   ``play_team``.
2. ``played_box``, ``athlete_teams``, ``game_starters``: box rows of players
   who played, reduced to a per-game athlete -> team map (the row standing
   first in the box file wins for an athlete listed twice, chosen by a
   partial aggregate per athlete) and each side's starters in box order.
3. ``fill_prev_foul``: the latest foul's text and label carried forward.
4. ``flag_espn_events``: rebounds, turnovers, and-ones, free throws,
   keep-ball free throws and possession change, using neighbouring rows
   (substitutions included).
5. ``lineups``: the five on court for each side (see
   :mod:`courtflow.operators.lineups`).
6. ``possession_state``: substitutions removed, the holder *after* each row
   is a reset-and-flip state (resets at period ends and jump balls), shifted
   one row to give the holder *during* each row.

Events are shuffled once by game; the per-game team maps and starters join
on ``game_id`` and every window reuses the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions import rules
from courtflow.operators.lineups import track_lineups
from courtflow.operators.ordered import game_tasks, game_window, running, whole
from courtflow.operators.state import reset_and_flip
from courtflow.session import fresh_path
from courtflow.sources import landed

KEY = "game_id"
ORDER = "sequence_number"


def _w():
    """Each game's rows in feed order."""
    return game_window(KEY, ORDER)


CLEAN_COLUMNS = [
    "game_id",
    "sequence_number",
    "type_id",
    "type_text",
    "play_team",
    "athlete_id_1",
    "athlete_id_2",
    "period_number",
]

FLAG_COLUMNS = [
    "is_defensive_rebound",
    "is_turnover",
    "is_and1_fg",
    "is_made_fg_no_and1",
    "is_free_throw",
    "is_final_free_throw",
    "is_made_final_free_throw",
    "keep_ball_after_ft",
    "possession_change",
]


# ------------------------------------------------------------------ stages


def clean_espn_events(pbp: DataFrame) -> DataFrame:
    """Analysis rows keyed by the cut game id, with ``team_id`` renamed ``play_team``."""
    return (
        pbp.where(rules.espn_keep_event(F.col("type_id")))
        .withColumn("game_id", rules.cut_game_id(F.col("game_id")))
        .withColumnRenamed("team_id", "play_team")
    )


def played_box(box: DataFrame) -> DataFrame:
    """Box rows whose ``did_not_play`` is false (true and NULL dropped); id as text."""
    return box.where(F.col("did_not_play") == F.lit(False)).withColumn(
        "game_id", F.col("game_id").cast("string")
    )


def athlete_teams(played: DataFrame) -> DataFrame:
    """One row per game with ``team_of``, a map from athlete id to team id.

    An athlete listed twice keeps the first listing's team (by place in the
    box file). A partial aggregate on (game, athlete, file) first keeps each
    athlete's first row per file, so repeated box rows collapse map-side
    and are spread over tasks by athlete. Per game, the survivors are
    sorted by (athlete, file, row) and the first entry of each athlete
    is kept by comparing it with its neighbour.
    """
    file_path = F.col(landed.FILE_ORDER)["file"]
    row_index = F.col(landed.FILE_ORDER)["row"]
    first_in_file = (
        played.where(F.col("athlete_id").isNotNull())
        .groupBy(KEY, "athlete_id", file_path.alias("file"))
        .agg(F.min(row_index).alias("row"), F.min_by("team_id", row_index).alias("team_id"))
    )
    rows = F.col("rows")
    first = F.filter(
        rows, lambda x, i: (i == 0) | (F.get(rows, i - 1)["athlete_id"] != x["athlete_id"])
    )
    return (
        first_in_file.groupBy(KEY)
        .agg(F.array_sort(F.collect_list(F.struct("athlete_id", "file", "row", "team_id"))).alias("rows"))
        .select(
            KEY,
            F.map_from_arrays(
                F.transform(first, lambda x: x["athlete_id"]), F.transform(first, lambda x: x["team_id"])
            ).alias("team_of"),
        )
    )


def game_starters(played: DataFrame) -> DataFrame:
    """One row per game with ``home_starters`` and ``away_starters`` in box-file order."""
    listing = F.struct(
        F.col(landed.FILE_ORDER).alias("o"),
        F.col("athlete_id").alias("athlete_id"),
        F.col("home_away").alias("side"),
    )

    def side(name: str):
        return F.transform(F.filter("rows", lambda x: x["side"] == name), lambda x: x["athlete_id"])

    return (
        played.where(F.col("starter") & F.col("athlete_id").isNotNull())
        .groupBy(KEY)
        .agg(F.array_sort(F.collect_list(listing)).alias("rows"))
        .select(KEY, side("home").alias("home_starters"), side("away").alias("away_starters"))
    )


def starting_lineups_of(played: DataFrame) -> DataFrame:
    """One row per game and side with starters, in box-file order."""
    return (
        played.where(F.col("starter"))
        .groupBy(KEY, "home_away")
        .agg(F.array_sort(F.collect_list(F.struct(landed.FILE_ORDER, "athlete_id"))).alias("s"))
        .select(KEY, "home_away", F.transform("s", lambda x: x["athlete_id"]).alias("starters"))
    )


def lookup_teams(events: DataFrame, teams_of_games: DataFrame) -> DataFrame:
    """Add ``athlete_{1,2,3}_team`` from the game's ``team_of`` map (NULL if unknown)."""
    joined = events.join(teams_of_games.select(KEY, "team_of").hint("merge"), KEY, "left")
    teams = {}
    for k in (1, 2, 3):
        athlete = F.col(f"athlete_id_{k}")
        teams[f"athlete_{k}_team"] = F.when(athlete.isNotNull(), F.col("team_of")[athlete])
    return joined.withColumns(teams).drop("team_of")


def fill_prev_foul(events: DataFrame) -> DataFrame:
    """Add ``prev_foul`` (text) and ``foul_label`` (type) of the latest foul so far."""
    foul = F.when(
        rules.espn_is_foul(F.col("type_text")),
        F.struct(F.col("text").alias("text"), F.col("type_text").alias("label")),
    )
    return (
        events.withColumn("__foul", F.last(foul, True).over(running(_w())))
        .withColumns({"prev_foul": F.col("__foul")["text"], "foul_label": F.col("__foul")["label"]})
        .drop("__foul")
    )


def flag_espn_events(events: DataFrame, foul_label_col: str = "foul_label") -> DataFrame:
    """Add the possession flags. Needs ``athlete_1_team`` and ``foul_label``.

    ``foul_label_col="prev_foul"`` compares the foul's free text instead of
    its type label.
    """
    c = F.col
    w = _w()
    and1 = (
        c("scoring_play")
        & (F.lead("type_text").over(w) == "Shooting Foul")
        & (c("athlete_1_team") != F.lead("athlete_1_team").over(w))
    )
    is_free_throw = rules.contains_ci(c("type_text"), "free throw")
    final_ft = c("type_id").isin(rules.ESPN_LAST_FREE_THROWS)
    first = events.withColumns(
        {
            "is_defensive_rebound": (c("type_id") == rules.ESPN_DEFENSIVE_REBOUND)
            & ~rules.in_list(F.lag("type_id").over(w), rules.ESPN_KEEP_BALL_FREE_THROWS),
            "is_turnover": rules.contains_ci(c("short_description"), "turnover"),
            "is_and1_fg": and1,
            "is_free_throw": is_free_throw,
            "is_final_free_throw": final_ft,
            "is_made_final_free_throw": final_ft & c("scoring_play"),
            "keep_ball_after_ft": is_free_throw
            & c("scoring_play")
            & (
                rules.in_list(c("type_id"), rules.ESPN_KEEP_BALL_FREE_THROWS)
                | c(foul_label_col).isin(rules.ESPN_KEEP_BALL_FOUL_LABELS)
            ),
        }
    )
    no_and1 = (c("score_value") >= 2) & ~c("is_and1_fg")
    return first.withColumns(
        {
            "is_made_fg_no_and1": no_and1,
            "possession_change": c("is_defensive_rebound")
            | c("is_turnover")
            | no_and1
            | (c("is_made_final_free_throw") & ~c("keep_ball_after_ft")),
        }
    )


def lineups(events: DataFrame, starters: DataFrame) -> DataFrame:
    """Add ``home_lineup`` and ``away_lineup`` (``game_starters`` gives each side's starters)."""
    c = F.col
    is_sub = c("type_id") == rules.ESPN_SUBSTITUTION
    return track_lineups(
        events,
        starters.select(KEY, "home_starters", "away_starters"),
        _w(),
        KEY,
        ORDER,
        is_sub,
        c("play_team") == c("home_team_id"),
        c("play_team") == c("away_team_id"),
        c("athlete_id_1"),
        c("athlete_id_2"),
    )


def drop_substitutions(events: DataFrame) -> DataFrame:
    """Remove substitution rows, and rows without a type, which no rule can judge."""
    return events.where(F.col("type_id") != rules.ESPN_SUBSTITUTION)


def possession_state(events: DataFrame) -> DataFrame:
    """Add ``home_possession`` (holder during the row) and ``possession`` (abbreviation).

    Runs on typed rows without substitutions; needs ``possession_change``.
    """
    c = F.col
    w = _w()
    own = c("play_team") == c("home_team_id")
    ctx = events.withColumns({"__rn": F.row_number().over(w), "__tip": F.first(own).over(whole(w))})
    end_of_period = c("type_id") == rules.ESPN_END_OF_PERIOD
    anchor = (
        F.when(end_of_period & c("period_number").isin(1, 2), ~c("__tip"))
        .when(end_of_period & (c("period_number") == 3), c("__tip"))
        .when(c("type_id") == rules.ESPN_JUMP_BALL, own)
        .when(c("__rn") == 1, c("__tip") != c("possession_change"))
    )
    is_reset = (
        F.coalesce(end_of_period & c("period_number").isin(1, 2, 3), F.lit(False))
        | (c("type_id") == rules.ESPN_JUMP_BALL)
        | (c("__rn") == 1)
    )
    after = reset_and_flip(ctx, w, is_reset, anchor, c("possession_change"), "__after")
    during = F.when(c("__rn") == 1, c("__after")).otherwise(F.lag("__after").over(w))
    return (
        after.withColumn("home_possession", during)
        .withColumn(
            "possession",
            rules.label_holder(c("home_possession"), c("home_team_abbrev"), c("away_team_abbrev")),
        )
        .drop("__rn", "__tip", "__after")
    )


def annotate_espn_feed(pbp: DataFrame, box: DataFrame, foul_label_col: str = "foul_label") -> DataFrame:
    """Cleaned ESPN events with flags, lineups, holder state and holder abbreviation.

    Substitution rows are used for the lineups and the neighbour-based flags,
    then removed. The fouls come first, as their window sorts the events once
    for all later joins and windows.
    """
    events, teams, starters = deal_games(pbp, box)
    flagged = flag_espn_events(lookup_teams(fill_prev_foul(events), teams), foul_label_col)
    return possession_state(drop_substitutions(lineups(flagged, starters)))


def deal_games(pbp: DataFrame, box: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned events, ``athlete_teams`` and ``game_starters``, all dealt by game to the same tasks."""
    tasks = game_tasks(pbp)
    played = played_box(box)
    tables = clean_espn_events(pbp), athlete_teams(played), game_starters(played)
    events, teams, starters = (table.repartition(tasks, KEY) for table in tables)
    return events, teams, starters


def unknown_athletes(events_with_teams: DataFrame) -> DataFrame:
    """(game_id, sequence_number, slot, athlete_id) for named athletes with no known team."""
    slots = F.array(
        *[
            F.struct(
                F.lit(k).alias("slot"),
                F.col(f"athlete_id_{k}").alias("athlete_id"),
                F.col(f"athlete_{k}_team").alias("team"),
            )
            for k in (1, 2, 3)
        ]
    )
    return (
        events_with_teams.select(KEY, ORDER, F.inline(slots))
        .where(F.col("athlete_id").isNotNull() & F.col("team").isNull())
        .select(KEY, ORDER, "slot", "athlete_id")
    )


# ------------------------------------------------------------------ jobs


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return landed.read_espn_pbp(spark, tables_dir), landed.read_espn_player_box(spark, tables_dir)


def espn_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_espn_events(landed.read_espn_pbp(spark, tables_dir)).select(*CLEAN_COLUMNS)


def espn_played_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return played_box(landed.read_espn_player_box(spark, tables_dir)).select(
        "game_id", "athlete_id", "team_id", "home_away", "starter"
    )


def starting_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return starting_lineups_of(played_box(landed.read_espn_player_box(spark, tables_dir)))


def lookup_athlete_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, teams, _ = deal_games(*_inputs(spark, tables_dir))
    return lookup_teams(events, teams).select(
        KEY, ORDER, "athlete_1_team", "athlete_2_team", "athlete_3_team"
    )


def espn_fill_prev_foul(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = clean_espn_events(landed.read_espn_pbp(spark, tables_dir))
    return fill_prev_foul(events).select(KEY, ORDER, "prev_foul", "foul_label")


def espn_event_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, teams, _ = deal_games(*_inputs(spark, tables_dir))
    return flag_espn_events(lookup_teams(fill_prev_foul(events), teams)).select(KEY, ORDER, *FLAG_COLUMNS)


def espn_track_lineups(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, _, starters = deal_games(*_inputs(spark, tables_dir))
    return drop_substitutions(lineups(events, starters)).select(KEY, ORDER, "home_lineup", "away_lineup")


def espn_possession_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    pbp, box = _inputs(spark, tables_dir)
    return annotate_espn_feed(pbp, box).select(KEY, ORDER, "home_possession")


def espn_check_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    pbp, box = _inputs(spark, tables_dir)
    return annotate_espn_feed(pbp, box).select(KEY, ORDER, "text", "possession", "period_number")


def espn_feed_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    pbp, box = _inputs(spark, tables_dir)
    return annotate_espn_feed(pbp, box).select(
        KEY,
        ORDER,
        "season",
        "period_number",
        "type_id",
        "type_text",
        "text",
        "play_team",
        "athlete_id_1",
        "athlete_id_2",
        "athlete_id_3",
        "athlete_1_team",
        "score_value",
        "scoring_play",
        "home_team_id",
        "away_team_id",
        "home_team_abbrev",
        "away_team_abbrev",
        "home_score",
        "away_score",
        "prev_foul",
        "foul_label",
        *FLAG_COLUMNS,
        "home_lineup",
        "away_lineup",
        "home_possession",
        "possession",
    )


def order_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events sorted by game id text, then feed order (the order is the result)."""
    clean = clean_espn_events(landed.read_espn_pbp(spark, tables_dir))
    return clean.select(KEY, ORDER, "type_id").orderBy(KEY, ORDER)


def events_of_game(clean: DataFrame, game: str) -> DataFrame:
    return clean.where(F.col(KEY) == F.lit(game))


def one_game_events(spark: SparkSession, tables_dir: str, game: str | None = None) -> DataFrame:
    """Cleaned events of one game (by default the smallest game id)."""
    pbp = landed.read_espn_pbp(spark, tables_dir)
    clean = clean_espn_events(pbp)
    if game is None:
        target = clean.select(F.min(KEY)).scalar()
        chosen = clean.where(F.col(KEY) == target)
    else:
        # A landed id starts with the cut one; this test reaches the Parquet scan.
        chosen = events_of_game(clean_espn_events(pbp.where(F.col(KEY).startswith(game))), game)
    return chosen.select(KEY, ORDER, "type_id", "type_text")


def espn_unknown_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine events naming an athlete absent from the game's played box rows.

    The rows are written to a side table under the shared folder and read back.
    """
    pbp, box = _inputs(spark, tables_dir)
    quarantine = unknown_athletes(lookup_teams(clean_espn_events(pbp), athlete_teams(played_box(box))))
    path = fresh_path(spark, "espn-quarantine")
    quarantine.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ reference SQL

CLEAN_SQL = """
clean AS (
  SELECT substring(CAST(game_id AS VARCHAR), 1, 9) AS game_id, sequence_number, type_id, type_text,
         text, short_description, team_id AS play_team, athlete_id_1, athlete_id_2, athlete_id_3,
         scoring_play, score_value, home_team_id, away_team_id, home_team_abbrev, away_team_abbrev,
         period_number
  FROM espn_pbp
  WHERE NOT coalesce(type_id IN (0, 9, 214, 215, 216, 277, 278, 279, 280), false)
)"""

ESPN_EVENTS_CLEAN_SQL = (
    "WITH "
    + CLEAN_SQL
    + """
SELECT game_id, sequence_number, type_id, type_text, play_team, athlete_id_1, athlete_id_2, period_number
FROM clean"""
)

ESPN_PLAYED_BOX_SQL = """
SELECT CAST(game_id AS VARCHAR) AS game_id, athlete_id, team_id, home_away, starter
FROM espn_player_box WHERE did_not_play = false"""

FILL_PREV_FOUL_SQL = (
    "WITH "
    + CLEAN_SQL
    + """,
f AS (
  SELECT *, CASE WHEN coalesce(lower(type_text) LIKE '%foul%', false) THEN sequence_number END AS foul_seq
  FROM clean
),
g AS (
  SELECT *, max(foul_seq) OVER (PARTITION BY game_id ORDER BY sequence_number
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_foul
  FROM f
)
SELECT g.game_id, g.sequence_number, p.text AS prev_foul, p.type_text AS foul_label
FROM g LEFT JOIN clean p ON p.game_id = g.game_id AND p.sequence_number = g.last_foul"""
)

ORDER_BY_GAME_SQL = (
    "WITH " + CLEAN_SQL + "\nSELECT game_id, sequence_number, type_id FROM clean ORDER BY game_id, sequence_number"
)

ONE_GAME_EVENTS_SQL = (
    "WITH "
    + CLEAN_SQL
    + """
SELECT game_id, sequence_number, type_id, type_text FROM clean
WHERE game_id = (SELECT min(game_id) FROM clean)"""
)

ESPN_UNKNOWN_ATHLETES_SQL = (
    "WITH "
    + CLEAN_SQL
    + """,
played AS (
  SELECT DISTINCT CAST(game_id AS VARCHAR) AS game_id, athlete_id
  FROM espn_player_box WHERE did_not_play = false
),
slots AS (
  SELECT game_id, sequence_number, 1 AS slot, athlete_id_1 AS athlete_id FROM clean
  UNION ALL SELECT game_id, sequence_number, 2, athlete_id_2 FROM clean
  UNION ALL SELECT game_id, sequence_number, 3, athlete_id_3 FROM clean
)
SELECT s.game_id, s.sequence_number, s.slot, s.athlete_id FROM slots s
WHERE s.athlete_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM played p WHERE p.game_id = s.game_id AND p.athlete_id = s.athlete_id)"""
)
