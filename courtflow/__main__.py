"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files courtflow.zip courtflow/__main__.py JOB TABLES_DIR OUTPUT_DIR
    python -m courtflow JOB TABLES_DIR OUTPUT_DIR --master local[8]

``TABLES_DIR`` holds the landed tables as ``<name>.parquet``; the result goes
to ``OUTPUT_DIR``, which must not exist yet. Jobs that write stores (loads,
upserts, the stream, the quarantine) put them under ``spark.checkpoint.dir``.
``python -m courtflow --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtflow.plans import (
    api_feed,
    box_audit,
    boxscores,
    espn_feed,
    event_alignment,
    feed_match,
    ingest,
    live_feed,
    period_starters,
    play_patterns,
    play_values,
    player_ratings,
    possession_tables,
    reports,
    stints,
    store_history,
    stored_reports,
    team_strength,
    win_chances,
)
from courtflow.session import build_session
from courtflow.streaming import live_stream, pbp_stream, player_totals

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "scan_schedule": reports.scan_schedule,
    "filter_regular_season": reports.filter_regular_season,
    "distinct_games": reports.distinct_games,
    "new_games": reports.new_games,
    "season_label": reports.season_label,
    "running_game_total": reports.running_game_total,
    "ingest_progress": reports.ingest_progress,
    "late_events": reports.late_events,
    "game_final_scores": reports.game_final_scores,
    "team_possession_ends": reports.team_possession_ends,
    "api_events_clean": api_feed.api_events_clean,
    "api_event_flags": api_feed.api_event_flags,
    "attach_game_teams": api_feed.attach_game_teams_job,
    "api_possession_state": api_feed.api_possession_state,
    "api_possession_team": api_feed.api_possession_team,
    "api_check_view": api_feed.api_check_view,
    "api_feed_annotate": api_feed.api_feed_annotate,
    "union_boxscore": boxscores.union_boxscore,
    "upsert_latest_boxscores": boxscores.upsert_latest_boxscores,
    "espn_events_clean": espn_feed.espn_events_clean,
    "espn_played_box": espn_feed.espn_played_box,
    "starting_lineups": espn_feed.starting_lineups,
    "lookup_athlete_teams": espn_feed.lookup_athlete_teams,
    "fill_prev_foul": espn_feed.espn_fill_prev_foul,
    "espn_event_flags": espn_feed.espn_event_flags,
    "track_lineups": espn_feed.espn_track_lineups,
    "espn_possession_state": espn_feed.espn_possession_state,
    "espn_check_view": espn_feed.espn_check_view,
    "espn_feed_annotate": espn_feed.espn_feed_annotate,
    "order_by_game": espn_feed.order_by_game,
    "one_game_events": espn_feed.one_game_events,
    "espn_unknown_athletes": espn_feed.espn_unknown_athletes,
    "ingest_pbp": ingest.ingest_pbp,
    "ingest_boxscores": ingest.ingest_boxscores,
    "resume_interrupted_load": ingest.resume_interrupted_load,
    "upsert_latest_pbp": ingest.upsert_latest_pbp,
    "stream_ingest_pbp": pbp_stream.stream_ingest_pbp,
    "count_by_game": stored_reports.count_by_game,
    "count_by_action_player": stored_reports.count_by_action_player,
    "count_by_comment": stored_reports.count_by_comment,
    "player_season_event_counts": stored_reports.player_season_event_counts,
    "possessions": possession_tables.possessions,
    "possession_events": possession_tables.possession_events,
    "game_bundle": possession_tables.game_bundle,
    "game_pace": possession_tables.game_pace,
    "per_game_apply": possession_tables.per_game_apply,
    "stints": stints.stints,
    "player_on_court_margin": stints.player_on_court_margin,
    "lineup_ratings": stints.lineup_ratings,
    "live_lineups": live_feed.live_lineups,
    "live_possession_events": live_feed.live_possession_events,
    "stream_live_games": live_stream.stream_live_games,
    "match_feed_games": feed_match.match_feed_games,
    "adjusted_plus_minus": player_ratings.adjusted_plus_minus,
    "period_starters": period_starters.period_starters,
    "align_feed_events": event_alignment.align_feed_events,
    "store_changes": store_history.store_changes,
    "stream_player_totals": player_totals.stream_player_totals,
    "audit_boxscores": box_audit.audit_boxscores,
    "expected_points": play_values.expected_points,
    "find_plays": play_patterns.find_plays,
    "team_strength": team_strength.team_strength,
    "win_probability": win_chances.win_probability,
}


def run(spark: SparkSession, job: str, tables_dir: str, output_dir: str) -> None:
    """Run ``job`` over ``tables_dir`` and write its result to ``output_dir`` (a new folder)."""
    JOBS[job](spark, tables_dir).write.mode("errorifexists").parquet(output_dir)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtflow", description="Run one basketball play-by-play job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="JOB")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <name>.parquet landed tables")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    spark = build_session(args.master, app_name=f"courtflow-{args.job}")
    run(spark, args.job, args.tables_dir, args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
