"""Physical plan checks: the properties that make the jobs scale.

Read from ``explain("formatted")``: no Python stage in the annotate chains,
no window that gathers all rows in one partition, one shuffle of the NBA
events, and scans that read only what a job uses.
"""

from __future__ import annotations

import re

import pytest

from landing_helpers import tables_dir
from courtflow.operators import ordered
from courtflow.plans import api_feed, boxscores, espn_feed, player_ratings, possession_tables, stints, stored_reports


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def read_schema(plan: str, table: str) -> str:
    """The ReadSchema line of the scan of ``table``."""
    match = re.search(rf"Location: [^\n]*{table}\.parquet[^\n]*\n(?:[^\n]*\n)*?ReadSchema: ([^\n]*)", plan)
    assert match, f"no scan of {table}"
    return match.group(1)


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.01")


@pytest.mark.parametrize("job", [api_feed.api_feed_annotate, espn_feed.espn_feed_annotate])
def test_annotate_chains_stay_in_the_jvm(spark, small, capsys, job):
    plan = plan_of(job(spark, small), capsys)
    assert "EvalPython" not in plan and "InPandas" not in plan
    assert "SinglePartition" not in plan


def test_nba_events_are_shuffled_once(spark, small, capsys):
    plan = plan_of(api_feed.api_feed_annotate(spark, small), capsys)
    exchanges = re.findall(r"Arguments: hashpartitioning\(([a-z_]+)#", plan)
    # One exchange of the events and one of the box-score partial aggregate.
    assert exchanges == ["game_id", "game_id"]
    box = read_schema(plan, "nba_boxscores")
    assert "person_id" not in box and "home_team_id" in box


def test_counts_read_only_the_columns_they_need(spark, small, capsys):
    plan = plan_of(stored_reports.count_by_game(spark, small), capsys)
    assert read_schema(plan, "nba_pbp") == "struct<game_id:string,event_num:bigint,fetched_at:timestamp>"


def test_substitution_scan_is_pushed_down(spark, small, capsys):
    plan = plan_of(espn_feed.espn_track_lineups(spark, small), capsys)
    assert "EqualTo(type_id,584)" in plan


def test_a_game_filter_on_nba_results_reaches_both_scans(spark, small, capsys):
    """game_id partitions every window, so one game's filter moves below them to Parquet."""
    from pyspark.sql import functions as F

    df = api_feed.api_feed_annotate(spark, small).where(F.col("game_id") == "0010000001")
    plan = plan_of(df, capsys)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", plan)
    assert len(pushed) == 2 and all("EqualTo(game_id,0010000001)" in p for p in pushed)


def test_box_score_counts_shuffle_no_lines(spark, small, capsys):
    comments = plan_of(stored_reports.count_by_comment(spark, small), capsys)
    lists = read_schema(comments, "nba_boxscores")
    assert "comment:string" in lists and "player_slug" in lists and "person_id" not in lists
    counts = plan_of(boxscores.upsert_latest_boxscores(spark, small), capsys)
    assert "person_id" not in read_schema(counts, "nba_boxscores")
    # Plain values only, so the partial aggregation needs no sort.
    assert "SortAggregate" not in counts


def test_one_named_game_is_filtered_in_the_scan(spark, small, capsys):
    plan = plan_of(espn_feed.one_game_events(spark, small, "400000001"), capsys)
    assert "StringStartsWith(game_id,400000001)" in plan


def test_both_sides_of_a_stint_share_one_pass(spark, small, capsys):
    """The margins need no more windows than the stints they are made of."""

    def windows(df) -> int:
        return len(re.findall(r"^\(\d+\) Window\b", plan_of(df, capsys), re.M))

    assert windows(stints.player_on_court_margin(spark, small)) <= windows(stints.stints(spark, small))


@pytest.mark.parametrize("job", [possession_tables.possession_events, espn_feed.espn_feed_annotate, stints.stints, player_ratings.adjusted_plus_minus, stints.lineup_ratings, stints.player_on_court_margin])
def test_game_tasks_grow_with_the_feed(spark, small, capsys, monkeypatch, job):
    """A task holds a fixed number of events, however large the feed is."""
    monkeypatch.setattr(ordered, "TASK_ROWS", 500)
    rows = spark.read.parquet(f"{small}/espn_pbp.parquet").count()
    dealt = re.findall(r"Arguments: hashpartitioning\(game_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_of(job(spark, small), capsys))
    assert len(dealt) >= 3 and set(dealt) == {str(-(-rows // 500))}
