"""Where the test tables are, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "schedule", "nba_pbp", "nba_live_pbp", "nba_boxscores", "espn_pbp", "espn_live_pbp", "espn_player_box", "teams", "players",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck_views(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(directory, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
