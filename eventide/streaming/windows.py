"""Window rankings that are reported when a window closes.

The counts of a window's URLs are kept in state.  A timer at the window's end
ranks it once the watermark passes, and a click that arrives later reports the
window's ranking again under a higher version.  Counts only grow, so a later
ranking has at least as many rows and replaces the earlier one whole.  Clicks
are counted per task before they reach the state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from eventide.functions.timefmt import floor_to
from eventide.session import run_folder
from eventide.streaming.stateful import processed, start, state_of, watched_clicks

COUNT_SCHEMA = "period long, first long, url string, cnt long"
RANK_SCHEMA = "first long, rn int, url string, cnt long, version long"
#: Windows that start within this many milliseconds share an entry of the state.
PERIOD_MS = 60_000


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.groupby(["period", "first", "url"], as_index=False)["cnt"].sum()


def ranking(first: int, counts: dict[str, int], n: int, version: int) -> list[tuple]:
    """A window's ``n`` most viewed URLs; on a tie the one that sorts first as UTF-8."""
    best = sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))[:n]
    return [(first, rank, url, cnt, version) for rank, (url, cnt) in enumerate(best, 1)]


class WindowRankings(StatefulProcessor):
    """Ranks the windows of a period as they close, and again when they change."""

    def __init__(self, n: int, size_ms: int):
        self.n, self.size_ms = n, size_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("windows", "counts string, reported long, version long")

    def report(self, windows: dict[str, dict], changed: set, reported: int, watermark: int, version: int) -> pd.DataFrame:
        """Save the state, wait for the next window to close, and return the
        rankings of windows that closed since ``reported`` or ``changed`` after."""
        ends = {first: int(first) + self.size_ms for first in windows}
        due = [first for first, end in ends.items() if end <= watermark and (end > reported or first in changed)]
        self.state.update((json.dumps(windows), watermark, version + 1))
        if waiting := [end for end in ends.values() if end > watermark]:
            self.handle.registerTimer(min(waiting))
        rows = [row for first in due for row in ranking(int(first), windows[first], self.n, version + 1)]
        return pd.DataFrame(rows, columns=["first", "rn", "url", "cnt", "version"])

    def load(self) -> tuple[dict[str, dict], int, int]:
        if not self.state.exists():
            return {}, -1, 0
        counts, reported, version = self.state.get()
        return json.loads(counts), reported, version

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        windows, reported, version = self.load()
        changed = set()
        for frame in rows:
            for first, url, cnt in frame[["first", "url", "cnt"]].itertuples(index=False, name=None):
                counts = windows.setdefault(str(first), {})
                counts[url] = counts.get(url, 0) + int(cnt)
                changed.add(str(first))
        yield self.report(windows, changed, reported, max(reported, timerValues.getCurrentWatermarkInMs()), version)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        windows, reported, version = self.load()
        watermark = timerValues.getCurrentWatermarkInMs()
        if watermark > reported:
            yield self.report(windows, set(), reported, watermark, version)

    def close(self) -> None:
        pass


def sliding_top_urls_stream(spark: SparkSession, base: str, out: str | None = None, max_files: int | None = None, n: int = 2,
                            size_ms: int = 10_000, slide_ms: int = 5_000, delay: str = "1 minute") -> DataFrame:
    """The ``n`` most viewed URLs of each sliding window, ranked when the
    window closes (the watermark is ``delay`` behind the newest click) and
    again for each later click; ``out``/rows holds the rankings as they were
    reported.  Windows still open when the input ends are ranked then.
    ``size_ms`` must be a multiple of ``slide_ms``."""
    out = out or run_folder(spark, "sliding_top_urls_stream")
    clicks = watched_clicks(spark, base, delay, max_files, ("seq", "url", "ts")).where("url is not null")
    last = floor_to(F.col("ts"), slide_ms)
    firsts = F.explode(F.array(*(last - slide_ms * i for i in range(size_ms // slide_ms))))
    counts = clicks.select(firsts.alias("first"), "url").select(floor_to(F.col("first"), PERIOD_MS).alias("period"), "first", "url", F.lit(1).cast("long").alias("cnt"))
    counts = counts.mapInPandas(counted, COUNT_SCHEMA)
    start(processed(counts, "period", WindowRankings(n, size_ms), RANK_SCHEMA), out).awaitTermination()

    def still_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for counts, reported, version in batch.itertuples(index=False, name=None) for first, own in json.loads(counts).items()
                    if int(first) + size_ms > reported for row in ranking(int(first), own, n, version + 1)]
            yield pd.DataFrame(rows, columns=["first", "rn", "url", "cnt", "version"])

    waiting = state_of(spark, out, "windows").select("value.*").mapInPandas(still_open, RANK_SCHEMA)
    rows = spark.read.schema(RANK_SCHEMA).parquet(f"{out}/rows").union(waiting)
    latest = rows.groupBy("first", "rn").agg(F.max_by(F.struct("url", "cnt"), "version").alias("last"))
    return latest.select(F.timestamp_millis("first").alias("window_start"), F.timestamp_millis(F.col("first") + size_ms).alias("window_end"), "rn", "last.url", "last.cnt")
