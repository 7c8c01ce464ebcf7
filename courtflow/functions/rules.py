"""Row-level rules of the two feeds, as Spark column expressions.

Everything here is a built-in expression, so it compiles into whole-stage
generated code next to the scan. Missing values follow SQL three-valued
logic unless a rule says otherwise; where a text or list test on a NULL must
read as false, the rule wraps it in ``coalesce(..., false)`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# NBA feed: action types that are not part of the analysed play sequence.
API_SKIPPED_ACTIONS = ["Substitution", "Instant Replay", "Timeout"]

# NBA feed: sub types of the last free throw of a trip.
API_LAST_FREE_THROWS = ["Free Throw 1 of 1", "Free Throw 2 of 2", "Free Throw 3 of 3"]

# ESPN type codes dropped before analysis: 0 unknown, 9 defensive goaltending,
# 214-216 and 277 coach challenges, 278-280 referee challenges.
ESPN_DROPPED_TYPES = [0, 9, 214, 215, 216, 277, 278, 279, 280]

# ESPN free-throw codes after which the shooting team keeps the ball:
# 103 technical, 105 flagrant 2 of 2, 106 flagrant 1 of 1, 108 clear path.
ESPN_KEEP_BALL_FREE_THROWS = [103, 105, 106, 108]

# ESPN codes of the last free throw of a trip: 97 (1 of 1), 99 (2 of 2), 102 (3 of 3).
ESPN_LAST_FREE_THROWS = [97, 99, 102]

# ESPN foul labels whose free throws keep the ball with the shooting team.
ESPN_KEEP_BALL_FOUL_LABELS = ["Transition Take Foul", "Away from Play Foul"]

ESPN_SUBSTITUTION = 584
ESPN_END_OF_PERIOD = 412
ESPN_JUMP_BALL = 615
ESPN_DEFENSIVE_REBOUND = 155


def season_label(season: Column) -> Column:
    """1999 -> '1999-00', 2019 -> '2019-20'."""
    return F.format_string("%d-%02d", season, (season + 1) % 100)


def cut_game_id(game_id: Column) -> Column:
    """ESPN game ids are keyed by their first nine characters."""
    return F.substring(game_id.cast("string"), 1, 9)


def resolve_team_id(team_id: Column, player1_id: Column) -> Column:
    """Team and timeout rows carry team 0 and the team id in player1_id."""
    return F.when(team_id == 0, player1_id).otherwise(team_id)


def contains_ci(text: Column, needle: str) -> Column:
    """Case-insensitive substring test; NULL text is false."""
    return F.coalesce(F.lower(text).contains(needle.lower()), F.lit(False))


def in_list(value: Column, values: list) -> Column:
    """Membership where a NULL value counts as not in the list."""
    return F.coalesce(value.isin(values), F.lit(False))


def api_keep_event(action_type: Column, sub_type: Column, description: Column) -> Column:
    """Kept rows: not a skipped action, not a period end, not a one-space text.

    A NULL in any tested column fails the test, so the row is dropped.
    """
    return (
        ~action_type.isin(API_SKIPPED_ACTIONS)
        & (sub_type != "end")
        & (description != " ")
    )


def api_final_free_throw(sub_type: Column, description: Column) -> Column:
    """A made last free throw; 'MISS' is matched case-sensitively; NULLs read false."""
    return F.coalesce(
        sub_type.isin(API_LAST_FREE_THROWS) & ~description.contains("MISS"),
        F.lit(False),
    )


# ---------------------------------------------------------------- ESPN feed


def espn_keep_event(type_id: Column) -> Column:
    """Drop unknown, goaltending and challenge rows; a NULL type is kept."""
    return ~in_list(type_id, ESPN_DROPPED_TYPES)


def espn_is_foul(type_text: Column) -> Column:
    return contains_ci(type_text, "foul")


def label_holder(state: Column, home_label: Column, away_label: Column) -> Column:
    """Home label when the state is true, away when false, NULL when unknown."""
    return F.when(state, home_label).when(~state, away_label)


def per_100(points: Column, possessions: Column) -> Column:
    """Points per 100 possessions, rounded to 6 places; NULL without possessions."""
    return F.when(possessions > 0, F.round(points * 100.0 / possessions, 6))
