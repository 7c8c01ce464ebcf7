"""Keep every game's latest fetch in the stream's own state, and hand on whole games as they change.

The live feed brings a game's events in any order and in any number of parts. For each
game the state holds the rows of its latest fetch as one compressed table, some hundred
rows. A micro-batch reads its new rows and the state of their games, nothing else: no
stored table is scanned, however many games there have been.

* Rows of a later fetch replace what is held, rows of an older one change nothing.
* Rows of the fetch held are added; copies count once and hand nothing on.
* With ``idle_hours``, a game that nothing has come for in that time gives up its rows when the timer
  fires and keeps only its fetch time. After that, a later fetch starts it again, and late
  parts of the finished one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

KEY = "game_id"
EVENT = "event_num"
FETCH = "fetched_at"
HOUR_MS = 3_600_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_state_store(spark: SparkSession) -> None:
    """Choose the state store that these operators need."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def pack(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(held: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(held).read_all().to_pandas()


def merge_fetch(held: pd.DataFrame | None, fetched_at: pd.Timestamp | None, rows: pd.DataFrame) -> pd.DataFrame | None:
    """The game's latest fetch after more rows have come, or None if they change nothing."""
    latest = rows[FETCH].max()
    if fetched_at is not None and latest < fetched_at:
        return None
    rows = rows[rows[FETCH] == latest].drop_duplicates(EVENT)
    if fetched_at is None or latest > fetched_at:
        return rows
    if held is None:
        return None
    added = rows[~rows[EVENT].isin(held[EVENT])]
    return pd.concat([held, added], ignore_index=True) if len(added) else None


class LatestFetch(StatefulProcessor):
    """Per game: the time of its latest fetch, that fetch's rows, and a timer that frees them."""

    def __init__(self, idle_hours: float | None):
        self.idle_ms = None if idle_hours is None else int(idle_hours * HOUR_MS)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.game = handle.getValueState("game", "fetched_at timestamp, rows binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fetched_at, held = self.game.get() if self.game.exists() else (None, None)
        fetched_at = None if fetched_at is None else pd.Timestamp(fetched_at)
        # A game's new rows come as one frame or a few; each is small.
        merged = merge_fetch(None if held is None else unpack(held), fetched_at, pd.concat(rows, ignore_index=True))
        if merged is None:
            return
        self.game.update((merged[FETCH].iloc[0], pack(merged)))
        if self.idle_ms is not None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.idle_ms)
        yield from self.tell(None if held is None else unpack(held), merged)

    def tell(self, before: pd.DataFrame | None, after: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """What the stream hands on when a game's rows change."""
        yield after

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fetched_at, _ = self.game.get()
        self.game.update((fetched_at, None))
        return iter(())

    def close(self) -> None:
        pass


class Replacement(LatestFetch):
    """Hands on a changed game's former rows too, to be taken back."""

    def tell(self, before: pd.DataFrame | None, after: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if before is not None:
            yield before.assign(weight=-1)
        yield after.assign(weight=1)


def replaced_games(events: DataFrame) -> DataFrame:
    """As :func:`changed_games`, with ``weight`` 1 for the new rows and -1 for those that they replace."""
    fields = [T.StructField(f.name, f.dataType) for f in events.schema.fields]
    return events.groupBy(KEY).transformWithStateInPandas(
        statefulProcessor=Replacement(None),
        outputStructType=T.StructType([*fields, T.StructField("weight", T.IntegerType())]),
        outputMode="Update",
        timeMode="None",
    )


def changed_games(events: DataFrame, idle_hours: float | None = None) -> DataFrame:
    """From a stream of event rows, the whole latest fetch of every game that they change.

    Without ``idle_hours`` games are held for good. A stream with timers keeps running
    batches for them, so it can't be one that stops when all input is read.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in events.schema.fields])
    return events.groupBy(KEY).transformWithStateInPandas(
        statefulProcessor=LatestFetch(idle_hours),
        outputStructType=schema,
        outputMode="Update",
        timeMode="None" if idle_hours is None else "ProcessingTime",
    )
