"""Time and count windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open, ``[start, end)``.  Assignment is
integer arithmetic (``ts - pmod(ts, size)``), so it is exact for any long
time and needs no timestamp conversion.  Aggregations after assignment are
ordinary hash aggregates with map-side partial aggregation, which absorb hot
keys without a special plan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.timefmt import floor_to
from eventide.operators.scan import ROWS_PER_BUCKET, keyed_running


def tumble(df: DataFrame, ts: str, size_ms: int, start: str = "window_start",
           end: str = "window_end") -> DataFrame:
    """Adds the bounds of the tumbling window holding ``ts``."""
    return (df.withColumn(start, floor_to(F.col(ts), size_ms))
              .withColumn(end, F.col(start) + F.lit(size_ms)))


def hop(df: DataFrame, ts: str, size_ms: int, slide_ms: int, start: str = "window_start",
        end: str = "window_end") -> DataFrame:
    """One row per sliding window (``size_ms`` every ``slide_ms``) holding ``ts``."""
    n = math.ceil(size_ms / slide_ms)
    latest = floor_to(F.col(ts), slide_ms)
    return (df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
              .withColumn(start, latest - F.col("_k") * F.lit(slide_ms))
              .where(F.col(ts) < F.col(start) + F.lit(size_ms))
              .withColumn(end, F.col(start) + F.lit(size_ms))
              .drop("_k"))


def slice_counts(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int,
                 slide_ms: int) -> DataFrame:
    """Rows (``_n``) per ``keys`` and ``_slice``, the slices of time that no
    sliding window cuts."""
    part = floor_to(F.col(ts), math.gcd(size_ms, slide_ms)).alias("_slice")
    return df.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("_n"))


def hop_counts(df: DataFrame, keys: Sequence[str], ts: str, size_ms: int, slide_ms: int,
               out: str = "cnt") -> DataFrame:
    """Rows per ``keys`` and sliding window.  Rows are counted once per slice,
    and only these counts are copied to the windows that hold the slice."""
    counts = slice_counts(df, keys, ts, size_ms, slide_ms)
    return hop(counts, "_slice", size_ms, slide_ms).groupBy(
        *keys, "window_start", "window_end").agg(F.sum("_n").alias(out))


def cumulate(df: DataFrame, ts: str, step_ms: int, max_ms: int, start: str = "window_start",
             end: str = "window_end") -> DataFrame:
    """One row per cumulative window holding ``ts``: within each period of
    ``max_ms`` the windows ``[p, p + step)``, ``[p, p + 2 step)``, ...,
    ``[p, p + max)``."""
    period = floor_to(F.col(ts), max_ms)
    first_end = floor_to(F.col(ts), step_ms) + F.lit(step_ms)
    return (df.withColumn(start, period)
              .withColumn(end, F.explode(F.sequence(first_end, period + F.lit(max_ms),
                                                    F.lit(step_ms)))))


def to_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turns epoch-ms window bounds into UTC timestamp columns."""
    for c in cols:
        df = df.withColumn(c, F.timestamp_millis(F.col(c)))
    return df


def sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap: int,
             order: Sequence[str] | None = None,
             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``session_start``: a new session starts where the time since the
    key's previous row exceeds ``gap`` (a gap of exactly ``gap`` continues).

    The previous time and the running session start are both bucketed scans,
    so a hot key is split over many tasks.
    """
    from eventide.operators.scan import with_previous

    order = list(order or [time_col])
    prev = with_previous(df, keys, order, 1, [time_col], out="_p",
                         rows_per_bucket=rows_per_bucket)
    prev_time = F.try_element_at(F.col("_p"), F.lit(1))[time_col]
    flagged = prev.withColumn(
        "_start", F.when(prev_time.isNull() | (F.col(time_col) - prev_time > gap),
                         F.col(time_col))).drop("_p")
    return keyed_running(flagged, keys, order, {"session_start": ("max", F.col("_start"))},
                         rows_per_bucket=rows_per_bucket).drop("_start")


def count_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], size: int,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``n`` (1-based position of the row in its key) and ``g``, the
    count window ``(n - 1) div size + 1`` the row belongs to."""
    numbered = keyed_running(df, keys, order, {"n": ("count", F.lit(1))},
                             rows_per_bucket=rows_per_bucket)
    return numbered.withColumn("g", F.call_function("div", F.col("n") - 1, F.lit(size)) + 1)


def top_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                  rank: str = "rn") -> DataFrame:
    """Keeps the first ``n`` rows of each group by ``order`` and numbers them.

    ``row_number`` with a ``<= n`` filter lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each task ships at most
    ``n`` rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
