"""Declared schemas of the landed feeds.

Every read goes through one of these, so a feed that changes a column type
fails at the scan instead of producing silently wrong comparisons, and
Parquet column pruning works from a known layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEDULE = _struct(
    ("game_id", S),
    ("season", I),
    ("season_type_description", S),
    ("game_date_time_utc", TS),
    ("home_team_id", L),
    ("away_team_id", L),
    ("home_team_tricode", S),
    ("away_team_tricode", S),
    ("game_status", I),
    ("arena_name", S),
)

NBA_PBP = _struct(
    ("game_id", S),
    ("event_num", L),
    ("season", I),
    ("period", I),
    ("clock", S),
    ("minute_game", D),
    ("description", S),
    ("action_type", S),
    ("sub_type", S),
    ("away_score", I),
    ("home_score", I),
    ("player1_id", L),
    ("player1_name", S),
    ("player1_team_id", L),
    ("player2_id", L),
    ("player2_name", S),
    ("player2_team_id", L),
    ("player3_id", L),
    ("player3_name", S),
    ("player3_team_id", L),
    ("is_field_goal", I),
    ("shot_value", I),
    ("shot_result", S),
    ("team_id", L),
    ("team_tricode", S),
    ("fetched_at", TS),
)

BOX_LINE = _struct(
    ("game_id", S),
    ("home_team_id", L),
    ("away_team_id", L),
    ("team_id", L),
    ("team_tricode", S),
    ("person_id", L),
    ("first_name", S),
    ("family_name", S),
    ("name_i", S),
    ("player_slug", S),
    ("position", S),
    ("comment", S),
    ("jersey_num", S),
    ("minutes", S),
    ("field_goals_made", I),
    ("field_goals_attempted", I),
    ("three_pointers_made", I),
    ("three_pointers_attempted", I),
    ("free_throws_made", I),
    ("free_throws_attempted", I),
    ("rebounds_total", I),
    ("assists", I),
    ("steals", I),
    ("blocks", I),
    ("turnovers", I),
    ("fouls_personal", I),
    ("points", I),
    ("plus_minus_points", D),
)

NBA_BOXSCORES = _struct(
    ("game_id", S),
    ("season", I),
    ("home_team_player_traditional", T.ArrayType(BOX_LINE, True)),
    ("away_team_player_traditional", T.ArrayType(BOX_LINE, True)),
    ("fetched_at", TS),
)

ESPN_PBP = _struct(
    ("game_id", S),
    ("sequence_number", L),
    ("type_id", I),
    ("type_text", S),
    ("text", S),
    ("short_description", S),
    ("athlete_id_1", L),
    ("athlete_id_2", L),
    ("athlete_id_3", L),
    ("team_id", L),
    ("shooting_play", B),
    ("scoring_play", B),
    ("score_value", I),
    ("points_attempted", I),
    ("coordinate_x_raw", D),
    ("coordinate_y_raw", D),
    ("home_team_id", L),
    ("home_team_abbrev", S),
    ("away_team_id", L),
    ("away_team_abbrev", S),
    ("home_score", I),
    ("away_score", I),
    ("period_number", I),
    ("start_quarter_seconds_remaining", D),
    ("end_quarter_seconds_remaining", D),
    ("wallclock", TS),
    ("season", I),
)

ESPN_PLAYER_BOX = _struct(
    ("game_id", L),
    ("season", I),
    ("athlete_id", L),
    ("athlete_display_name", S),
    ("team_id", L),
    ("team_abbreviation", S),
    ("home_away", S),
    ("starter", B),
    ("did_not_play", B),
    ("reason", S),
    ("minutes", D),
    ("points", I),
    ("rebounds", I),
    ("assists", I),
    ("plus_minus", S),
)

TEAMS = _struct(
    ("team_id", L),
    ("team_tricode", S),
    ("team_city", S),
    ("team_name", S),
    ("espn_team_id", L),
    ("first_season", I),
    ("last_season", I),
)

PLAYERS = _struct(
    ("player_id", L),
    ("espn_athlete_id", L),
    ("display_name", S),
    ("first_name", S),
    ("family_name", S),
    ("player_slug", S),
    ("position", S),
    ("from_season", I),
    ("to_season", I),
)

LANDED = {
    "schedule": SCHEDULE,
    "nba_pbp": NBA_PBP,
    "nba_live_pbp": NBA_PBP,
    "nba_boxscores": NBA_BOXSCORES,
    "espn_pbp": ESPN_PBP,
    "espn_live_pbp": ESPN_PBP,
    "espn_player_box": ESPN_PLAYER_BOX,
    "teams": TEAMS,
    "players": PLAYERS,
}
