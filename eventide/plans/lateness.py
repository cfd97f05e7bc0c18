"""Watermarks, late data and window-close reports, replayed over tables.

A stream's watermark after some rows have arrived is ``max(ts) - delay - 1``.
On a table in arrival order that is an exclusive running maximum, computed
with the bucketed global scan (per-range maxima, a tiny broadcast carry,
and a local window), so no step needs the whole input in one task.  Rows
are then classified against their window's end:

* on time: ``wm_before < end - 1`` (the window is still open);
* accepted late: the window closed but ``end - 1 + lateness`` has not passed;
* too late: otherwise; these go to a separate output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import (ROWS_PER_BUCKET, global_running, keyed_running,
                                     smallest_at_or_above)
from eventide.operators.windows import to_timestamps, tumble
from eventide.plans.rows import DISTINCT_CLICKS_CTE
from eventide.plans.sql_jobs import VALID_LINES_CTE
from eventide.session import run_folder
from eventide.sources.lines import click_lines
from eventide.sources.tables import clicks, read_table


def with_watermark_before(df: DataFrame, order: list[str], ts: str, delay_ms: int,
                          out: str = "wm", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds the watermark in force when each row arrived (rows strictly
    earlier in ``order``): ``max(ts) - delay - 1``, null for the first row."""
    run = global_running(df, order, {"_m": ("max", F.col(ts))}, inclusive=False,
                         rows_per_bucket=rows_per_bucket)
    return run.withColumn(out, F.col("_m") - F.lit(delay_ms + 1)).drop("_m")


def watermark_audit(spark: SparkSession, base: str, delay_ms: int = 0,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each click with the watermark in force when it arrived (``seq`` order)."""
    c = clicks(spark, base, ["seq", "user_name", "ts"])
    return with_watermark_before(c, ["seq"], "ts", delay_ms, "wm", rows_per_bucket).select(
        "seq", "user_name", "ts", "wm")


WATERMARK_AUDIT_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
       AND 1 PRECEDING) - 1 AS wm FROM c"""


def watermark_monotonic(spark: SparkSession, base: str,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Signals in arrival order with the watermark of an input assumed
    ordered (no delay) and whether each row was behind it."""
    s = read_table(spark, base, "keyed_signals", ["seq", "ts"])
    w = with_watermark_before(s, ["seq"], "ts", 0, "wm", rows_per_bucket)
    return w.select("seq", "ts", "wm",
                    (F.col("wm").isNotNull() & (F.col("ts") <= F.col("wm"))).alias("behind"))


WATERMARK_MONOTONIC_SQL = """
WITH w AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
           AND 1 PRECEDING) - 1 AS wm FROM keyed_signals)
SELECT seq, ts, wm, (wm IS NOT NULL AND ts <= wm) AS behind FROM w"""


def merged_stream_watermark_job(spark: SparkSession, base: str, delay_ms: int = 2000,
                                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Typed clicks and parsed click lines merged in arrival order; each row
    with the merged watermark (the smaller of the two inputs' watermarks,
    null until both have delivered a row)."""
    events = clicks(spark, base, ["seq", "user_name", "url", "ts", "received_at"]).select(
        F.lit("events").alias("source"), F.lit(0).alias("_rank"), F.col("seq").alias("id"),
        "user_name", "url", "ts", "received_at")
    lines = click_lines(spark, base, with_arrival=True).select(
        F.lit("lines").alias("source"), F.lit(1).alias("_rank"), F.col("line_no").alias("id"),
        "user_name", "url", "ts", "received_at")
    merged = events.unionByName(lines).withColumn("_arr", F.unix_micros("received_at"))
    run = global_running(
        merged, ["_arr", "_rank", "id"],
        {"_me": ("max", F.when(F.col("_rank") == 0, F.col("ts"))),
         "_ml": ("max", F.when(F.col("_rank") == 1, F.col("ts")))},
        inclusive=False, rows_per_bucket=rows_per_bucket)
    wm = F.when(F.col("_me").isNotNull() & F.col("_ml").isNotNull(),
                F.least(F.col("_me"), F.col("_ml")) - F.lit(delay_ms + 1))
    return run.select("source", "id", "user_name", "url", "ts", wm.alias("wm"))


def classify_lateness(lines: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``window_start``, ``window_end`` and ``lateness_class`` (``on_time``,
    ``accepted`` or ``too_late``) to lines in ``line_no`` arrival order."""
    run = global_running(lines, ["line_no"], {"_m": ("max", F.col("ts"))}, inclusive=False,
                         rows_per_bucket=rows_per_bucket)
    w = tumble(run, "ts", size_ms)
    progress = F.col("_m") - F.lit(delay_ms)
    cls = (F.when(F.col("_m").isNull() | (progress < F.col("window_end")), F.lit("on_time"))
            .when(progress < F.col("window_end") + F.lit(lateness_ms), F.lit("accepted"))
            .otherwise(F.lit("too_late")))
    return w.withColumn("lateness_class", cls).drop("_m")


def late_rows(spark: SparkSession, base: str, size_ms: int = 10000, delay_ms: int = 2000,
              lateness_ms: int = 60000, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The click lines that arrive after their window's allowed lateness."""
    c = classify_lateness(click_lines(spark, base), size_ms, delay_ms, lateness_ms,
                          rows_per_bucket)
    return c.where(F.col("lateness_class") == "too_late").select(
        "line_no", "user_name", "url", "ts")


LATENESS_CTE = VALID_LINES_CTE + """,
m AS (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS mx, ts - ((ts % 10000) + 10000) % 10000 AS ws FROM v),
k AS (SELECT *, CASE WHEN mx IS NULL OR mx - 2000 < ws + 10000 THEN 'on_time'
                     WHEN mx - 2000 < ws + 70000 THEN 'accepted' ELSE 'too_late' END AS cls FROM m)"""

LATE_ROWS_SQL = LATENESS_CTE + """
SELECT line_no, user_name, url, ts FROM k WHERE cls = 'too_late'"""


def late_data_audit(spark: SparkSession, base: str, size_ms: int = 10000, delay_ms: int = 2000,
                    lateness_ms: int = 60000, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per window, how many lines were on time, accepted late and too late."""
    c = classify_lateness(click_lines(spark, base), size_ms, delay_ms, lateness_ms,
                          rows_per_bucket)
    counts = [F.count(F.when(F.col("lateness_class") == k, 1)).alias(k)
              for k in ("on_time", "accepted", "too_late")]
    return c.groupBy("window_start").agg(*counts)


LATE_DATA_AUDIT_SQL = LATENESS_CTE + """
SELECT ws AS window_start, count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'accepted') AS accepted,
       count(*) FILTER (WHERE cls = 'too_late') AS too_late FROM k GROUP BY ws"""


def late_url_counts_job(spark: SparkSession, base: str, size_ms: int = 10000,
                        delay_ms: int = 2000, lateness_ms: int = 60000,
                        out: str | None = None,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """URL counts per window, re-fired once per accepted late line.

    Firing 1 reports the on-time count (when there is one); the ``j``-th
    accepted line adds a firing counting the on-time lines plus ``j``.  Once
    a line is accepted no later line of that window can be on time (the
    watermark never falls), so on-time lines always precede accepted ones.
    Invalid lines go to ``quarantine/`` and too-late lines to ``late/``
    under ``out`` (a new run folder by default).  The classified lines are
    written once to ``classified/`` and both outputs are read from there,
    so the ordered scan runs once and the lineage is cut.
    """
    out = out or run_folder(spark, "late_url_counts")
    classify_lateness(click_lines(spark, base, quarantine=f"{out}/quarantine"), size_ms,
                      delay_ms, lateness_ms, rows_per_bucket) \
        .write.mode("overwrite").parquet(f"{out}/classified")
    c = spark.read.parquet(f"{out}/classified")
    c.where(F.col("lateness_class") == "too_late").select(
        "line_no", "user_name", "url", "ts").write.mode("overwrite").parquet(f"{out}/late")
    keys = ["url", "window_start", "window_end"]
    on_time = c.where(F.col("lateness_class") == "on_time").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("c0"))
    accepted = keyed_running(c.where(F.col("lateness_class") == "accepted"), keys, ["line_no"],
                             {"j": ("count", F.lit(1))}, rows_per_bucket)
    first = on_time.select(*keys, F.lit(1).alias("firing"), F.col("c0").alias("cnt"))
    later = accepted.join(on_time, keys, "left").select(
        *keys, (F.col("j") + F.when(F.col("c0").isNotNull(), 1).otherwise(0)).cast("int").alias(
            "firing"),
        (F.col("j") + F.coalesce(F.col("c0"), F.lit(0))).alias("cnt"))
    out = first.unionByName(later).withColumn("firing", F.col("firing").cast("int"))
    return to_timestamps(out, ["window_start", "window_end"])


LATE_URL_COUNTS_SQL = LATENESS_CTE + """,
o AS (SELECT url, ws, count(*) AS c0 FROM k WHERE cls = 'on_time' GROUP BY ALL),
a AS (SELECT url, ws, row_number() OVER (PARTITION BY url, ws ORDER BY line_no) AS j
      FROM k WHERE cls = 'accepted')
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, 1 AS firing,
       c0 AS cnt FROM o
UNION ALL
SELECT a.url, epoch_ms(a.ws), epoch_ms(a.ws + 10000), (j + CASE WHEN c0 IS NULL THEN 0 ELSE 1 END)::INT,
       j + coalesce(c0, 0) FROM a LEFT JOIN o USING (url, ws)"""


def tumble_close_report(spark: SparkSession, base: str, size_ms: int = 10000,
                        delay_ms: int = 5000,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Clicks per user per window with the watermark that closed the window.

    The watermark after line ``i`` is ``M_i - delay - 1`` with ``M_i`` the
    running maximum; a window ending at ``e`` closes at the first line with
    ``M_i >= e + delay``, i.e. at the smallest running maximum at or above
    that threshold, which is an as-of lookup.  Lines arriving after the
    window closed are dropped.
    """
    lines = click_lines(spark, base)
    # One scan: M_{i-1} (exclusive) and M_i = greatest(M_{i-1}, ts_i).
    before = global_running(lines, ["line_no"], {"_mb": ("max", F.col("ts"))}, inclusive=False,
                            rows_per_bucket=rows_per_bucket)
    before = tumble(before.withColumn("_mi", F.greatest(F.col("_mb"), F.col("ts"))), "ts",
                    size_ms)
    run = before
    counted = before.where(F.col("_mb").isNull()
                           | (F.col("_mb") < F.col("window_end") + F.lit(delay_ms)))
    per_window = counted.groupBy("user_name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"))
    thresholds = per_window.select((F.col("window_end") + F.lit(delay_ms)).alias("_t"))
    closes = smallest_at_or_above(run, "_mi", thresholds, "_t", "_close", rows_per_bucket)
    return per_window.withColumn("_t", F.col("window_end") + F.lit(delay_ms)).join(
        closes, "_t", "left").select(
        "user_name", "window_start", "window_end", "cnt",
        (F.col("_close") - F.lit(delay_ms + 1)).alias("close_wm"))


TUMBLE_CLOSE_REPORT_SQL = VALID_LINES_CTE + """,
m AS (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
             max(ts) OVER (ORDER BY line_no) AS mi,
             ts - ((ts % 10000) + 10000) % 10000 AS ws FROM v),
g AS (SELECT user_name, ws, count(*) AS cnt FROM m WHERE mb IS NULL OR mb < ws + 15000 GROUP BY ALL)
SELECT user_name, ws AS window_start, ws + 10000 AS window_end, cnt,
       (SELECT min(mi) FROM m WHERE mi >= g.ws + 15000) - 5001 AS close_wm FROM g"""
