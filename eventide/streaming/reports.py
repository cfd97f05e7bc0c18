"""Live window reports that later clicks correct.

Users are dealt over a fixed number of slots, so that one call of Python serves
many of them.  A slot keeps its clicks as one row per user and second: the first
and last time and the number of clicks.  All windows follow from these.  A timer
at the end of the next open window reports it when the watermark passes; a click
that arrives later reports the changed window again under a higher version.
Sessions grow, and two of them merge when a late click fills the gap: the one
that vanishes is reported again with no clicks.

Clicks are counted per task before they reach a slot, so a user with much of
the traffic sends few rows.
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
from eventide.streaming.sources import slot
from eventide.streaming.stateful import processed, start, state_of, watched_clicks

PART_SCHEMA = "user_name string, first long, last long, views long"
REPORT_SCHEMA = "report string, slot int, user_name string, first long, end long, views long, visitors long, version long"
STATE_SCHEMA = "users string, clicks binary, reported long, version long"
REPORTS = ["user", "session", "visitors"]
WINDOW = ["user", "first", "end", "views", "visitors"]
#: Stretches of this length are kept as one row: it divides every window and is below the gap of a session.
STRETCH_MS = 1_000
#: Clicks of a task that are counted together before they are sent to their slots.
COUNTED_ROWS = 1 << 20


def joined(keys: np.ndarray, windows: np.ndarray, merging: bool) -> tuple[np.ndarray, np.ndarray]:
    """Windows (rows of start, end and clicks) of equal keys added up, and the
    place of each one's key: those with the same start or, if ``merging``,
    those that touch."""
    order = np.lexsort([windows[:, 0], keys])
    keys, (first, end, views) = keys[order], windows[order].T
    new = np.ones(len(keys), bool)
    if merging:
        # Ends of one key never reach those of the next, so one running maximum serves all.
        step = keys * (end.max(initial=0) - first.min(initial=0) + 1)
        new[1:] = (first + step)[1:] > np.maximum.accumulate(end + step)[:-1]
        new[1:] |= keys[1:] != keys[:-1]
    else:
        new[1:] = (first[1:] != first[:-1]) | (keys[1:] != keys[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return at, windows
    return order[at], np.stack([first[at], np.maximum.reduceat(end, at), np.add.reduceat(views, at)], axis=1)


def stretches(clicks: np.ndarray) -> np.ndarray:
    """Clicks (rows of user, first time, last time and number) of the same user
    and second as one row."""
    second = clicks[:, 1] // STRETCH_MS
    order = np.lexsort([second, clicks[:, 0]])
    (user, first, last, views), second = clicks[order].T, second[order]
    new = np.ones(len(order), bool)
    new[1:] = (second[1:] != second[:-1]) | (user[1:] != user[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return clicks
    return np.stack([user[at], np.minimum.reduceat(first, at), np.maximum.reduceat(last, at), np.add.reduceat(views, at)], axis=1)


def numbered(frames: Iterator[pd.DataFrame], users: dict) -> Iterator[np.ndarray]:
    """The clicks of each frame, with users as numbers; new ones are added to ``users``."""
    for frame in frames:
        codes, names = pd.factorize(frame["user_name"], use_na_sentinel=False)
        own = np.array([users.setdefault(n if isinstance(n, str) else None, len(users)) for n in names], np.int64)
        yield np.column_stack([own[codes], frame[["first", "last", "views"]].to_numpy(np.int64)])


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The clicks of a task, added up per user and second."""
    def found() -> pd.DataFrame:
        rows = pd.DataFrame(stretches(np.concatenate(held)), columns=["user_name", "first", "last", "views"])
        return rows.assign(user_name=np.array(list(users), object)[rows["user_name"]])

    users, held, n = {}, [], 0
    for clicks in numbered(batches, users):
        held.append(clicks)
        n += len(clicks)
        if n >= COUNTED_ROWS:
            yield found()
            users.clear()
            held, n = [], 0
    if n:
        yield found()


def windows_of(report: str, clicks: np.ndarray) -> pd.DataFrame:
    """The windows of a report that hold ``clicks``; ``visitors`` has one for all users (-1)."""
    user, first, last, views = clicks.T
    if report == "session":
        found = np.stack([first, last + 2_000, views], axis=1)
    elif report == "user":
        first = first - first % 5_000
        found = np.stack([first, first + 5_000, views], axis=1)
    else:
        first = (first - first % 2_000 - 2_000 * np.arange(5)[:, None]).ravel()
        found, user = np.stack([first, first + 10_000, np.tile(views, 5)], axis=1), np.tile(user, 5)
    at, found = joined(user, found, report == "session")
    user, visitors = user[at], np.ones(len(at), np.int64)
    if report == "visitors":
        everyone = np.zeros(len(at), np.int64)
        visitors = joined(everyone, np.column_stack([found[:, :2], visitors]), False)[1][:, 2]
        found = joined(everyone, found, False)[1]
        user = np.full(len(found), -1)
    return pd.DataFrame(np.column_stack([user, found, visitors]), columns=WINDOW)


def named(windows: pd.DataFrame, report: str, slot: int, users: list, version: int) -> pd.DataFrame:
    """Windows as rows of a report."""
    names = np.array([*users, None], object)[windows["user"]]
    return windows.assign(report=report, slot=slot, user_name=names, version=version)[
        ["report", "slot", "user_name", "first", "end", "views", "visitors", "version"]]


class WindowReports(StatefulProcessor):
    """Reports the windows of a slot's users as they close, and again when they change."""

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("windows", STATE_SCHEMA)

    def load(self) -> tuple[list, np.ndarray, int, int]:
        if not self.state.exists():
            return [], np.zeros((0, 4), np.int64), -1, 0
        users, clicks, reported, version = self.state.get()
        return json.loads(users), np.frombuffer(clicks, np.int64).reshape(-1, 4), reported, version

    def report(self, key: tuple, users: list, before: np.ndarray, clicks: np.ndarray, reported: int, watermark: int,
               version: int) -> Iterator[pd.DataFrame]:
        """Save the state, wait for the next window to close, and return the
        windows that closed or changed since those up to ``reported`` were told."""
        self.state.update((json.dumps(users), clicks.tobytes(), watermark, version + 1))
        waiting = []
        for report in REPORTS:
            now = windows_of(report, clicks)
            closed = now["end"] <= watermark
            waiting.append(now["end"][~closed].min())
            if before is clicks:
                changed = now[closed & (now["end"] > reported)]
            else:
                told = windows_of(report, before)
                told = told[told["end"] <= reported]
                # Of a window that changed, only the new form is told; one that vanished has no clicks.
                changed = pd.concat([told.assign(old=True), now.assign(old=False)]).drop_duplicates(WINDOW, keep=False)
                changed = changed.sort_values("old").drop_duplicates(["user", "first"])
                changed = changed[changed["old"] | (changed["end"] <= watermark)]
                changed = changed.assign(views=changed["views"].where(~changed["old"], 0))[WINDOW]
            if len(changed):
                yield named(changed, report, key[0], users, version + 1)
        if not np.isnan(waiting).all():
            self.handle.registerTimer(int(np.nanmin(waiting)))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        users, before, reported, version = self.load()
        numbers = {user: i for i, user in enumerate(users)}
        clicks = stretches(np.concatenate([before, *numbered(rows, numbers)]))
        watermark = max(reported, timerValues.getCurrentWatermarkInMs())
        yield from self.report(key, list(numbers), before, clicks, reported, watermark, version)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        users, clicks, reported, version = self.load()
        watermark = timerValues.getCurrentWatermarkInMs()
        if watermark > reported:
            yield from self.report(key, users, clicks, clicks, reported, watermark, version)

    def close(self) -> None:
        pass


def still_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows in state that no timer has reported."""
    for batch in batches:
        for slot_id, users, packed, reported, version in batch.itertuples(index=False, name=None):
            for report in REPORTS:
                windows = windows_of(report, np.frombuffer(packed, np.int64).reshape(-1, 4))
                yield named(windows[windows["end"] > reported], report, slot_id, json.loads(users), version + 1)


def latest(spark: SparkSession, out: str) -> DataFrame:
    """``report, user_name, first, end, views, visitors`` of every reported
    window of a slot: its last version, and windows still open when the input ended."""
    waiting = state_of(spark, out, "windows").select("key.*", "value.*").mapInPandas(still_open, REPORT_SCHEMA)
    rows = spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/rows").unionByName(waiting)
    last = rows.groupBy("report", "slot", "user_name", "first").agg(
        F.max_by(F.struct("end", "views", "visitors"), "version").alias("last"))
    return last.select("report", "user_name", "first", "last.*").where("views > 0")


def click_windows_stream_job(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None,
                             delay: str = "1 minute") -> DataFrame:
    """Three live traffic reports from one click stream, each in its own
    folder under ``out``/rows: clicks per user in 5 s windows (``user``), clicks
    per user session with gaps up to 2 s (``session``), and views and visitors
    of all users in 10 s windows every 2 s (``visitors``).

    Returns ``report, user_name`` (null in ``visitors``), ``window_start,
    window_end, views, visitors`` and ``ratio`` (views per visitor) of every
    window and session.  Every click counts, however late; replays count once.
    The ``visitors`` folder holds the share of each slot of users in a window,
    reported when the window closes; the shares are added up here.
    """
    out = out or run_folder(spark, "click_windows_stream_job")
    clicks = watched_clicks(spark, base, delay, max_files).select(
        "user_name", F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).cast("long").alias("views"))
    clicks = clicks.mapInPandas(counted, PART_SCHEMA).withColumn("slot", slot("user_name"))
    start(processed(clicks, "slot", WindowReports(), REPORT_SCHEMA), out, folders=("report",)).awaitTermination()
    found = latest(spark, out).groupBy("report", "user_name", "first", "end").agg(
        F.sum("views").alias("views"), F.sum("visitors").alias("visitors"))
    return found.select("report", "user_name", F.timestamp_millis("first").alias("window_start"), F.timestamp_millis("end").alias("window_end"),
                        "views", "visitors", (F.col("views") / F.col("visitors")).alias("ratio"))


CLICK_WINDOWS_STREAM_SQL = """
WITH clicks AS (SELECT DISTINCT seq, user_name, ts FROM click_events),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) > 2000, true) AS new FROM clicks),
numbered AS (SELECT *, sum(new::int) OVER (PARTITION BY user_name ORDER BY ts, seq) AS session FROM gaps),
hops AS (SELECT *, ts - ts % 2000 - 2000 * unnest(range(5)) AS s FROM clicks),
reports AS (
  SELECT 'user' AS report, user_name, ts - ts % 5000 AS s, ts - ts % 5000 + 5000 AS e, count(*) AS views, 1 AS visitors
  FROM clicks GROUP BY ALL
  UNION ALL SELECT 'session', user_name, min(ts), max(ts) + 2000, count(*), 1 FROM numbered GROUP BY user_name, session
  UNION ALL SELECT 'visitors', NULL, s, s + 10000, count(*), count(DISTINCT user_name) FROM hops GROUP BY s)
SELECT report, user_name, make_timestamptz(s * 1000) AS window_start, make_timestamptz(e * 1000) AS window_end,
  views, visitors, views / visitors AS ratio FROM reports"""
