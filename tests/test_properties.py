"""Properties over the test tables: invariance, round trips and brute-force checks."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from landing_helpers import duck_views, tables_dir
from courtflow.plans import api_feed, ingest, possession_tables
from courtflow.sources import landed
from courtflow.streaming import pbp_stream


def _sorted_rows(df):
    return sorted(rows_of(df.toPandas()), key=repr)


def test_input_partitioning_changes_nothing(spark):
    base = tables_dir("sf0.01")
    pbp = landed.read_nba_pbp(spark, base)
    box = landed.read_nba_boxscores(spark, base)
    cols = ["game_id", "event_num", "home_team_possession", "possession_team", "is_possession_end"]
    plain = api_feed.annotate_api_feed(pbp, box).select(*cols)
    shuffled = api_feed.annotate_api_feed(pbp.repartition(7, F.rand(seed=3)), box).select(*cols)
    assert _sorted_rows(plain) == _sorted_rows(shuffled)


def test_a_game_never_changes_another(spark):
    base = tables_dir("sf0.01")
    pbp = landed.read_nba_pbp(spark, base)
    box = landed.read_nba_boxscores(spark, base)
    games = sorted(r[0] for r in pbp.select("game_id").distinct().collect())
    half = games[: len(games) // 2]
    cols = ["game_id", "event_num", "home_team_possession", "possession_team"]
    alone = api_feed.annotate_api_feed(pbp.where(F.col("game_id").isin(half)), box).select(*cols)
    together = (
        api_feed.annotate_api_feed(pbp, box).select(*cols).where(F.col("game_id").isin(half))
    )
    assert _sorted_rows(alone) == _sorted_rows(together)


def test_nesting_then_flattening_returns_every_event_once(spark):
    base = tables_dir("sf0.01")
    annotated = api_feed.annotate_api_feed(
        landed.read_nba_pbp(spark, base), landed.read_nba_boxscores(spark, base)
    )
    rows = possession_tables.api_possession_rows(annotated)
    nested = possession_tables.nest(rows)
    flat = nested.select("game_id", "possession_no", F.inline("events")).select(
        "game_id", "possession_no", "seq", "holder", "ends"
    )
    assert _sorted_rows(flat) == _sorted_rows(
        rows.select("game_id", "possession_no", "seq", "holder", "ends")
    )
    counts = nested.agg(F.sum("n_events")).first()[0]
    assert counts == annotated.count()


def test_per_game_hook_matches_plain_pandas(spark):
    base = tables_dir("sf0.01")
    got = possession_tables.per_game_apply(spark, base).toPandas()
    cur = api_feed.current_fetch(landed.read_nba_pbp(spark, base)).select(
        "game_id", "event_num", "home_score", "away_score"
    ).toPandas()
    want = []
    for _, game in cur.sort_values(["game_id", "event_num"]).groupby("game_id"):
        leader, changes = None, 0
        for r in game.itertuples():
            margin = int(r.home_score) - int(r.away_score)
            now = "home" if margin > 0 else "away" if margin < 0 else "tie"
            change = now != "tie" and leader is not None and now != leader
            changes += change
            if now != "tie":
                leader = now
            want.append((r.game_id, r.event_num, margin, now, change, changes))
    got_rows = sorted(rows_of(got))
    assert got_rows == sorted(want)


def test_stream_restarts_and_ignores_late_older_fetches(spark):
    """Landed fetches arrive as separate files, newest first, over two runs."""
    base = tables_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "nba_pbp.parquet"))
    keys = table.select(["game_id", "fetched_at"]).to_pandas()
    source = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="stream-")
    fetches = sorted(
        keys.groupby(["game_id", "fetched_at"]).indices.items(),
        key=lambda kv: kv[0][1],
        reverse=True,
    )
    half = len(fetches) // 2

    def land(items, start):
        for i, (_, idx) in enumerate(items, start=start):
            pq.write_table(table.take(idx), os.path.join(source, f"fetch-{i:05d}.parquet"))

    schedule = landed.read_landed(spark, base, "schedule")
    land(fetches[:half], 0)
    q = pbp_stream.start_pbp_stream(
        spark, schedule, source, f"{root}/store", f"{root}/ck", max_files_per_trigger=5
    )
    q.awaitTermination()
    land(fetches[half:], half)
    q = pbp_stream.start_pbp_stream(
        spark, schedule, source, f"{root}/store", f"{root}/ck", max_files_per_trigger=7
    )
    q.awaitTermination()
    result = ingest.read_pbp_store(spark, f"{root}/store").select(*ingest.PBP_OUTPUT)
    assert_same_rows(result, duck_views(base), ingest.INGEST_PBP_SQL)


def test_copies_and_older_fetches_of_a_game_change_nothing(spark):
    """A game landed as many copies and fetches gives the same rows as one clean fetch."""
    from courtflow.operators.ordered import latest_rows

    pbp = landed.read_nba_pbp(spark, tables_dir("sf0.01"))
    game = pbp.select("game_id").orderBy("game_id").first()[0]
    one = pbp.where(F.col("game_id") == game)
    # Made up for the test: 30 copies of the game and 5 older fetches of it.
    copies = one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(30)))).drop("n")
    older = one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(5))))
    older = older.withColumn("fetched_at", F.col("fetched_at") - F.make_dt_interval("n")).drop("n")
    assert _sorted_rows(latest_rows(pbp.unionByName(copies).unionByName(older))) == _sorted_rows(latest_rows(pbp))


def test_building_a_query_runs_no_job(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "plans only")
    api_feed.api_check_view(spark, tables_dir("sf0.01"))
    assert not tracker.getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")


@pytest.mark.parametrize("files_per_trigger", [None, 1])
def test_a_fetch_split_over_files_is_completed(spark, files_per_trigger):
    """Every third row of all games lands in each of three files; a second checkpoint repeats nothing."""
    base = tables_dir("sf0.01")
    table = pq.read_table(os.path.join(base, "nba_pbp.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "nba_pbp.parquet")
    os.mkdir(source)
    for part in range(3):
        pq.write_table(table.take(list(range(part, table.num_rows, 3))), os.path.join(source, f"{part}.parquet"))
    schedule = landed.read_landed(spark, base, "schedule")
    for checkpoint in ("first", "second"):
        pbp_stream.start_pbp_stream(
            spark, schedule, f"{root}/{{nba_pbp}}.parquet", f"{root}/store", f"{root}/{checkpoint}", files_per_trigger
        ).awaitTermination()
        result = ingest.read_pbp_store(spark, f"{root}/store").select(*ingest.PBP_OUTPUT)
        assert_same_rows(result, duck_views(base), ingest.INGEST_PBP_SQL)


def test_game_bundle_holds_each_games_possessions_and_latest_box(spark):
    """Unnesting the bundle gives the NBA possessions; its box score is the latest fetch."""
    base = tables_dir("sf0.01")
    bundle = possession_tables.game_bundle(spark, base)
    unnested = bundle.select("game_id", F.inline("possessions")).select(
        "game_id", "possession_no", "period", "holder", "n_events", "events"
    )
    nba = possession_tables.possessions(spark, base).where(F.col("feed") == "nba").select(
        "game_id", "possession_no", "period", "holder", "n_events", "events"
    )
    assert _sorted_rows(unnested) == _sorted_rows(nba)
    sizes = bundle.where(F.col("n_possessions") != F.size("possessions")).count()
    assert sizes == 0
    latest = duck_views(base).execute(
        "SELECT game_id, max(fetched_at) FROM nba_boxscores GROUP BY game_id"
    ).fetchall()
    latest = {g: t for g, t in latest}
    got = {r["game_id"]: r["fetched_at"] for r in bundle.select("game_id", "boxscore.fetched_at").collect()}
    assert got == {g: latest.get(g) for g in got}
    assert len(got) == nba.select("game_id").distinct().count()


def test_espn_input_partitioning_changes_nothing(spark):
    """File order is data taken at the scan, so shuffling both inputs changes no ESPN result."""
    from courtflow.plans import espn_feed

    base = tables_dir("odd")
    pbp = landed.read_espn_pbp(spark, base)
    box = landed.read_espn_player_box(spark, base)
    cols = ["game_id", "sequence_number", "athlete_1_team", "possession_change", "home_lineup", "away_lineup",
            "home_possession"]
    plain = espn_feed.annotate_espn_feed(pbp, box).select(*cols)
    shuffled = espn_feed.annotate_espn_feed(
        pbp.repartition(7, F.rand(seed=5)), box.repartition(5, F.rand(seed=9))
    ).select(*cols)
    assert _sorted_rows(plain) == _sorted_rows(shuffled)


def test_latest_fetch_of_null_keys_and_versions(spark):
    """A NULL game id is a group of its own; rows without a fetch time are never the latest."""
    import datetime as dt

    from courtflow.operators.ordered import latest_rows

    # Made-up rows for the test: copies, an older fetch, NULL keys and NULL fetch times.
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        ("a", 1, t1, "x"), ("a", 1, t2, "y"), ("a", 2, t2, "z"), ("a", 2, t2, "z"),
        (None, 1, t1, "n1"), (None, 1, t2, "n2"), (None, 2, None, "nv"),
        ("b", 1, None, "bv"), ("b", 2, t1, "b2"),
    ]
    df = spark.createDataFrame(rows, "game_id string, event_num int, fetched_at timestamp, v string")
    plain = _sorted_rows(latest_rows(df))
    assert [r[-1] for r in sorted(plain, key=lambda r: r[-1])] == ["b2", "n2", "y", "z"]


def _pace_loop(rows):
    """Per game, as a loop over events: possessions by holder, and ratings of the points scored in known ones."""
    from collections import Counter, defaultdict

    games = defaultdict(list)
    for r in rows:
        games[r[0]].append(r)
    out = []
    for game, events in games.items():
        events.sort(key=lambda r: r[1])
        runs, prev = [], None
        for r in events:
            if prev is None or r[2] != prev[2] or r[3] != prev[3] or prev[4] is True:
                runs.append({"holder": r[3], "home": 0, "away": 0, "played": False})
            runs[-1]["home"] += r[5] - (prev[5] if prev else 0)
            runs[-1]["away"] += r[6] - (prev[6] if prev else 0)
            runs[-1]["played"] |= r[7] not in ("period", "End Period", "End Game")
            prev = r
        held = Counter(run["holder"] for run in runs if run["played"])

        def rating(side, n):
            known = sum(run[side] for run in runs if run["holder"] is not None)
            return round(known * 100.0 / n, 6) if n else None

        out.append(
            (game, sum(held.values()), held[True], held[False], held[None], events[-1][5], events[-1][6],
             rating("home", held[True]), rating("away", held[False]))
        )
    return sorted(out, key=repr)


def test_pace_of_a_game_worked_out_by_hand(spark):
    # Made up: home scores 2 and 3, away 2, and home 2 more while nobody is known to hold the ball.
    events = [
        (1, "period", None, False, 0, 0), (2, "Made Shot", True, True, 2, 0), (3, "Made Shot", False, True, 2, 2),
        (4, "Made Shot", None, True, 4, 2), (5, "Made Shot", True, True, 7, 2), (6, "period", True, False, 7, 2),
    ]
    rows = spark.createDataFrame(
        [("nba", "g", n, *event) for n, event in enumerate(events)],
        "feed string, game_id string, possession_no long, seq int, action string, home_has_ball boolean, ends boolean, "
        "home_score int, away_score int",
    )
    pace = possession_tables.game_pace_of(rows).first()
    assert (pace.possessions, pace.home_possessions, pace.away_possessions, pace.unknown_possessions) == (4, 2, 1, 1)
    assert (pace.home_offensive_rating, pace.away_offensive_rating, pace.home_points_unknown) == (250.0, 200.0, 2)


def test_game_pace_matches_a_loop(spark):
    from courtflow.plans import espn_feed

    for scale in ("sf0.01", "odd"):
        base = tables_dir(scale)
        pace = possession_tables.game_pace(spark, base)
        cols = ["game_id", "possessions", "home_possessions", "away_possessions", "unknown_possessions",
                "home_points", "away_points", "home_offensive_rating", "away_offensive_rating"]
        nba = api_feed.annotate_api_feed(landed.read_nba_pbp(spark, base), landed.read_nba_boxscores(spark, base))
        nba_rows = nba.select("game_id", "event_num", "period", "home_team_possession", "is_possession_end",
                              "home_score", "away_score", "action_type").collect()
        espn = espn_feed.annotate_espn_feed(
            landed.read_espn_pbp(spark, base), landed.read_espn_player_box(spark, base)
        )
        espn_rows = espn.select("game_id", "sequence_number", "period_number", "home_possession",
                                "possession_change", "home_score", "away_score", "type_text").collect()
        for feed, rows in (("nba", nba_rows), ("espn", espn_rows)):
            got = sorted((tuple(r) for r in pace.where(F.col("feed") == feed).select(*cols).collect()), key=repr)
            assert got == _pace_loop([tuple(r) for r in rows])
