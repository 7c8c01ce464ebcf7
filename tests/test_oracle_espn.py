"""ESPN-feed and stored-table queries against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from landing_helpers import duck_views, tables_dir
from courtflow.plans import espn_feed, feed_match, ingest, stored_reports
from courtflow.streaming import pbp_stream

CASES = [
    ("espn_events_clean", espn_feed.espn_events_clean, espn_feed.ESPN_EVENTS_CLEAN_SQL),
    ("espn_played_box", espn_feed.espn_played_box, espn_feed.ESPN_PLAYED_BOX_SQL),
    ("fill_prev_foul", espn_feed.espn_fill_prev_foul, espn_feed.FILL_PREV_FOUL_SQL),
    ("one_game_events", espn_feed.one_game_events, espn_feed.ONE_GAME_EVENTS_SQL),
    ("espn_unknown_athletes", espn_feed.espn_unknown_athletes, espn_feed.ESPN_UNKNOWN_ATHLETES_SQL),
    ("count_by_game", stored_reports.count_by_game, stored_reports.COUNT_BY_GAME_SQL),
    ("count_by_action_player", stored_reports.count_by_action_player, stored_reports.COUNT_BY_ACTION_PLAYER_SQL),
    ("player_season_event_counts", stored_reports.player_season_event_counts, stored_reports.PLAYER_SEASON_EVENT_COUNTS_SQL),
    ("count_by_comment", stored_reports.count_by_comment, stored_reports.COUNT_BY_COMMENT_SQL),
    ("match_feed_games", feed_match.match_feed_games, feed_match.MATCH_FEED_GAMES_SQL),
    ("stream_ingest_pbp", pbp_stream.stream_ingest_pbp, ingest.INGEST_PBP_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, name, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), duck_views(tables_dir(scale)), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_by_game_keeps_order(spark, scale):
    assert_same_rows(
        espn_feed.order_by_game(spark, tables_dir(scale)),
        duck_views(tables_dir(scale)),
        espn_feed.ORDER_BY_GAME_SQL,
        ordered=True,
    )
