"""Timers after each click, in event time and by the clock of arrival.

The users' due times are dealt over a fixed number of slots, so that one call
of the processor serves many users and a busy user is spread over all tasks.
Those of a slot wait in state behind one registered timer, set to the first of
them.  When it fires it emits a row for every time that is due, and is set to
the next one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.session import run_folder
from eventide.streaming.sources import SLOTS, slot, stream_table
from eventide.streaming.stateful import processed, start, state_of, watched, watched_clicks

TIMER_SCHEMA = "kind string, seq long, user_name string, time long"


def due_times(users: str, times: bytes) -> pd.DataFrame:
    """``user_name`` and ``time`` of a slot's waiting timers, from its state."""
    return pd.DataFrame({"user_name": pd.Series(json.loads(users), dtype=object), "time": np.frombuffer(times, np.int64)})


class DelayedRows(StatefulProcessor):
    """An ``arrival`` row for each row, and a ``timer`` row ``delay_ms`` after its ``time``."""

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "users string, times binary")

    def due(self) -> pd.DataFrame:
        return due_times(*(self.waiting.get() if self.waiting.exists() else ("[]", b"")))

    def wait(self, due: pd.DataFrame) -> None:
        self.waiting.update((json.dumps(due["user_name"].tolist()), due["time"].to_numpy(np.int64).tobytes()))
        if len(due):
            self.handle.registerTimer(int(due["time"].min()))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        due = [self.due()]
        for frame in rows:
            due.append(frame[["user_name", "time"]].assign(time=frame["time"] + self.delay_ms))
            yield frame.assign(kind="arrival")[["kind", "seq", "user_name", "time"]]
        self.wait(pd.concat(due).drop_duplicates())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = self.due()
        now = due["time"] <= timerValues.getCurrentWatermarkInMs()
        if now.any():
            self.wait(due[~now])
            fired = due[now].assign(kind="timer", seq=pd.array([None] * int(now.sum()), "Int64"))
            yield fired[["kind", "seq", "user_name", "time"]]

    def close(self) -> None:
        pass


def _fired(spark: SparkSession, rows: DataFrame, out: str, delay_ms: int) -> DataFrame:
    """Run the timers over ``rows`` (``seq, user_name, time``).  Those still
    waiting when the input ends fire then, and a time that two micro-batches
    waited for counts once."""
    rows = rows.withColumn("slot", slot("user_name", "time"))
    start(processed(rows, "slot", DelayedRows(delay_ms), TIMER_SCHEMA), out).awaitTermination()

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for users, times in batch.itertuples(index=False, name=None):
                yield due_times(users, times)

    waiting = state_of(spark, out, "waiting").select("value.users", "value.times").mapInPandas(rest, "user_name string, time long")
    written = spark.read.schema(TIMER_SCHEMA).parquet(f"{out}/rows")
    timers = written.where("kind = 'timer'").select("user_name", "time").union(waiting).distinct()
    return written.where("kind = 'arrival'").union(timers.selectExpr("'timer'", "cast(null as long)", "user_name", "time"))


def event_timers_stream(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                        delay_ms: int = 10_000, delay: str = "1 minute") -> DataFrame:
    """Per click an ``arrival`` row, and per user one ``timer`` row ``delay_ms``
    after each distinct click time, emitted when the watermark (``delay``
    behind the newest click) passes it: ``kind, seq, user_name, time``."""
    clicks = watched_clicks(spark, base, delay, max_files).withColumnRenamed("ts", "time")
    return _fired(spark, clicks, out or run_folder(spark, "event_timers_stream"), delay_ms)


def processing_timers_stream(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                             delay_ms: int = 10_000) -> DataFrame:
    """The same after each distinct arrival millisecond, emitted when the clock
    of arrival passes it.  That clock is ``received_at``, so clicks of the past
    fire their timers in the same order as they did when they arrived."""
    clicks = stream_table(spark, base, "click_events", max_files).select(
        "seq", "user_name", F.unix_millis("received_at").alias("time"))
    clicks = watched(clicks, "0 seconds", "time").dropDuplicates(["seq"])
    return _fired(spark, clicks, out or run_folder(spark, "processing_timers_stream"), delay_ms)
