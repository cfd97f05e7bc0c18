"""Windowed and ranked click analytics.

Counting jobs assign windows by integer arithmetic and aggregate with
partial (map-side) aggregation, so a hot user or URL is pre-combined in
every task before the shuffle.  Distinct counts aggregate twice, first by
``(window, user)`` and then by window, which keeps per-task state bounded.
Rankings use ``row_number`` with a limit, which Spark turns into a partial
``WindowGroupLimit`` ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timefmt import floor_div
from eventide.operators.scan import ROWS_PER_BUCKET, first_per_key
from eventide.operators.windows import (count_groups, hop, hop_counts, sessions, slice_counts,
                                        to_timestamps, top_per_group, tumble)
from eventide.plans.rows import DISTINCT_CLICKS_CTE
from eventide.sources.tables import clicks, read_table


def _urls(spark: SparkSession, base: str) -> DataFrame:
    return clicks(spark, base, ["seq", "url", "ts"]).where(F.col("url").isNotNull())


def tumble_reduce(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Clicks per user in tumbling event-time windows."""
    c = tumble(clicks(spark, base, ["seq", "user_name", "ts"]), "ts", size_ms)
    counted = c.groupBy("user_name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"))
    return to_timestamps(counted, ["window_start", "window_end"])


TUMBLE_REDUCE_SQL = DISTINCT_CLICKS_CTE + """
SELECT user_name, epoch_ms(ts - ((ts % 5000) + 5000) % 5000) AS window_start,
       epoch_ms(ts - ((ts % 5000) + 5000) % 5000 + 5000) AS window_end, count(*) AS cnt
FROM c GROUP BY ALL"""


def tumble_url_views(spark: SparkSession, base: str, size_ms: int = 10000) -> DataFrame:
    """Views per URL in tumbling windows, bounds as epoch ms."""
    c = tumble(_urls(spark, base), "ts", size_ms)
    return c.groupBy("url", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt")).select("url", "cnt", "window_start", "window_end")


TUMBLE_URL_VIEWS_SQL = DISTINCT_CLICKS_CTE + """
SELECT url, count(*) AS cnt, ts - ((ts % 10000) + 10000) % 10000 AS window_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end
FROM c WHERE url IS NOT NULL GROUP BY url, window_start, window_end"""


def state_window_count(spark: SparkSession, base: str, size_ms: int = 10000) -> DataFrame:
    """Per URL and window, the count as it is emitted at the window's last
    millisecond (``emit_ts = window_end - 1``)."""
    return tumble_url_views(spark, base, size_ms).select(
        "url", "window_start", "window_end", (F.col("window_end") - 1).alias("emit_ts"), "cnt")


STATE_WINDOW_COUNT_SQL = f"""SELECT url, window_start, window_end, window_end - 1 AS emit_ts, cnt
FROM ({TUMBLE_URL_VIEWS_SQL})"""


def tumble_mean_time(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Truncated mean click time per user and window, summed as decimal so
    large inputs cannot overflow."""
    c = tumble(clicks(spark, base, ["seq", "user_name", "ts"]), "ts", size_ms)
    agg = c.groupBy("user_name", "window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("ts").cast("decimal(38,0)")).alias("_s"))
    return agg.select("user_name", "window_start", "cnt",
                      floor_div(F.col("_s"), F.col("cnt").cast("decimal(38,0)")).alias("mean_ts"))


TUMBLE_MEAN_TIME_SQL = DISTINCT_CLICKS_CTE + """
SELECT user_name, ts - ((ts % 5000) + 5000) % 5000 AS window_start, count(*) AS cnt,
       floor(sum(ts::HUGEINT) / count(*))::BIGINT AS mean_ts FROM c GROUP BY ALL"""


def _distinct_users_per_window(c: DataFrame) -> DataFrame:
    """``(window, user)`` pairs first, then one row per window."""
    pairs = c.groupBy("window_start", "window_end", "user_name").agg(
        F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("window_start", "window_end").agg(
        F.sum("_n").alias("pv"), F.count(F.lit(1)).alias("uv"))


def tumble_unique_visitors(spark: SparkSession, base: str, size_ms: int = 10000) -> DataFrame:
    """Exact distinct users per tumbling window over all clicks.

    A replay repeats a click's user and time, so it cannot change a
    distinct count: the raw table is read without the replay
    de-duplication, which saves a full shuffle."""
    c = tumble(read_table(spark, base, "click_events", ["user_name", "ts"]), "ts", size_ms)
    out = _distinct_users_per_window(c).select("window_start", "window_end", "uv")
    return to_timestamps(out, ["window_start", "window_end"])


TUMBLE_UNIQUE_VISITORS_SQL = DISTINCT_CLICKS_CTE + """
SELECT epoch_ms(ts - ((ts % 10000) + 10000) % 10000) AS window_start,
       epoch_ms(ts - ((ts % 10000) + 10000) % 10000 + 10000) AS window_end,
       count(DISTINCT user_name) AS uv FROM c GROUP BY ALL"""


def approx_unique_visitors_window(spark: SparkSession, base: str, size_ms: int = 10000,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per window with a mergeable HyperLogLog++
    sketch: constant memory per window however many users it has.  Replays
    cannot change a distinct count, so the raw table is read as is."""
    c = tumble(read_table(spark, base, "click_events", ["user_name", "ts"]), "ts", size_ms)
    out = c.groupBy("window_start").agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("uv_est"))
    return to_timestamps(out, ["window_start"])


def hop_views_per_visitor(spark: SparkSession, base: str, size_ms: int = 10000,
                          slide_ms: int = 2000) -> DataFrame:
    """Views divided by distinct users in sliding windows."""
    views = hop_visitors(clicks(spark, base, ["seq", "user_name", "ts"]), size_ms, slide_ms)
    out = views.withColumn("ratio", F.col("pv").cast("double") / F.col("uv"))
    return to_timestamps(out, ["window_start", "window_end"])


def hop_visitors(c: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Views (``pv``) and distinct users (``uv``) of each sliding window.

    A user counts at the first slice of time in which a window sees them, which
    is the one whose previous slice of that user lies before the window.  So
    only windows are aggregated, not every pair of a user and a window."""
    by_time = Window.partitionBy("user_name").orderBy("_slice")
    slices = slice_counts(c, ["user_name"], "ts", size_ms, slide_ms).withColumn("_before", F.lag("_slice").over(by_time))
    new = F.col("_before").isNull() | (F.col("_before") < F.col("window_start"))
    return hop(slices, "_slice", size_ms, slide_ms).groupBy("window_start", "window_end").agg(
        F.sum("_n").alias("pv"), F.count_if(new).alias("uv"))


HOP_VIEWS_PER_VISITOR_SQL = DISTINCT_CLICKS_CTE + """,
w AS (SELECT c.*, (ts - ((ts % 2000) + 2000) % 2000) - k * 2000 AS ws
      FROM c, range(0, 5) r(k))
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS pv,
       count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS ratio
FROM w GROUP BY ws"""


def approx_views_per_visitor_hop(spark: SparkSession, base: str, size_ms: int = 10000,
                                 slide_ms: int = 2000, rsd: float = 0.01) -> DataFrame:
    """Exact views over estimated distinct users per sliding window."""
    c = hop(clicks(spark, base, ["seq", "user_name", "ts"]), "ts", size_ms, slide_ms)
    out = c.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("user_name", rsd).alias("_uv"))
    out = out.select("window_start", "pv", (F.col("pv") / F.col("_uv")).alias("ratio_est"))
    return to_timestamps(out, ["window_start"])


def hop_count(spark: SparkSession, base: str, size_ms: int = 10000,
              slide_ms: int = 5000) -> DataFrame:
    """Views per URL in sliding windows."""
    out = hop_counts(_urls(spark, base), ["url"], "ts", size_ms, slide_ms)
    return to_timestamps(out, ["window_start", "window_end"])


HOP_COUNT_SQL = DISTINCT_CLICKS_CTE + """,
w AS (SELECT c.*, (ts - ((ts % 5000) + 5000) % 5000) - k * 5000 AS ws
      FROM c, range(0, 2) r(k) WHERE url IS NOT NULL)
SELECT url, epoch_ms(ws) AS window_start, epoch_ms(ws + 10000) AS window_end, count(*) AS cnt
FROM w GROUP BY url, ws"""


def url_counts_per_window(spark: SparkSession, base: str, size_ms: int = 10000,
                          slide_ms: int = 5000) -> DataFrame:
    return hop_counts(_urls(spark, base), ["url"], "ts", size_ms, slide_ms)


def sliding_top_urls_job(spark: SparkSession, base: str, n: int = 2, size_ms: int = 10000,
                         slide_ms: int = 5000) -> DataFrame:
    """The ``n`` most viewed URLs of each sliding window (count descending,
    ties by URL ascending)."""
    counts = url_counts_per_window(spark, base, size_ms, slide_ms)
    ranked = top_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col("url")], n)
    out = ranked.select("window_start", "window_end", "rn", "url", "cnt")
    return to_timestamps(out, ["window_start", "window_end"])


SLIDING_TOP_URLS_SQL = f"""
SELECT window_start, window_end, rn::INTEGER AS rn, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY cnt DESC, url) AS rn
  FROM ({HOP_COUNT_SQL})) WHERE rn <= 2"""


def hop_top_n_report(spark: SparkSession, base: str, n: int = 2, size_ms: int = 10000,
                     slide_ms: int = 5000) -> DataFrame:
    """One report per sliding window: its top ``n`` URLs as an ordered array."""
    counts = url_counts_per_window(spark, base, size_ms, slide_ms)
    ranked = top_per_group(counts, ["window_start"], [F.col("cnt").desc(), F.col("url")], n)
    report = ranked.groupBy("window_start", "window_end").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rn", "url", "cnt"))),
                    lambda x: F.struct(x["url"].alias("url"), x["cnt"].alias("cnt"))).alias("top"))
    return to_timestamps(report, ["window_start", "window_end"])


def session_count(spark: SparkSession, base: str, gap_ms: int = 2000,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Clicks per user session; a gap above ``gap_ms`` starts a new session."""
    c = clicks(spark, base, ["seq", "user_name", "ts"])
    s = sessions(c, ["user_name"], "ts", gap_ms, order=["ts", "seq"],
                 rows_per_bucket=rows_per_bucket)
    out = s.groupBy("user_name", "session_start").agg(
        (F.max("ts") + gap_ms).alias("session_end"), F.count(F.lit(1)).alias("cnt"))
    return to_timestamps(out, ["session_start", "session_end"])


SESSION_COUNT_SQL = DISTINCT_CLICKS_CTE + """,
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts, seq) <= 2000
                     THEN 0 ELSE 1 END AS new_s FROM c),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_name ORDER BY ts, seq) AS sid FROM f)
SELECT user_name, epoch_ms(min(ts)) AS session_start, epoch_ms(max(ts) + 2000) AS session_end,
       count(*) AS cnt FROM s GROUP BY user_name, sid"""


def window_collections(spark: SparkSession, base: str, size_ms: int = 10000) -> DataFrame:
    """Per window: distinct user count, URL frequency map, sorted distinct
    users and the first of them."""
    c = tumble(clicks(spark, base, ["seq", "user_name", "url", "ts"]), "ts", size_ms)
    users = c.groupBy("window_start", "user_name").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("window_start").agg(F.sort_array(F.collect_list("user_name")).alias("users"))
    urls = c.where(F.col("url").isNotNull()).groupBy("window_start", "url").agg(
        F.count(F.lit(1)).alias("_n")).groupBy("window_start").agg(
        F.map_from_entries(F.collect_list(F.struct("url", "_n"))).alias("url_counts"))
    out = users.join(urls, "window_start", "left").select(
        "window_start", F.size("users").cast("long").alias("n_users"),
        F.coalesce(F.col("url_counts"), F.create_map().cast("map<string,bigint>")).alias(
            "url_counts"),
        "users", F.element_at("users", 1).alias("first_user"))
    return to_timestamps(out, ["window_start"])


def window_traffic_summary(spark: SparkSession, base: str, size_ms: int = 10000) -> DataFrame:
    """Per window: views, distinct visitors, and the top URL with its count."""
    c = tumble(clicks(spark, base, ["seq", "user_name", "url", "ts"]), "ts", size_ms)
    traffic = _distinct_users_per_window(c)
    top = c.where(F.col("url").isNotNull()).groupBy("window_start", "url").agg(
        F.count(F.lit(1)).alias("cnt")).groupBy("window_start").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("url").alias("url"))).alias("_t"))
    out = traffic.join(top, "window_start", "left").select(
        "window_start", "pv", "uv", F.col("_t.url").alias("top_url"),
        (-F.col("_t.neg")).alias("top_cnt"))
    return to_timestamps(out, ["window_start"])


WINDOW_TRAFFIC_SUMMARY_SQL = DISTINCT_CLICKS_CTE + """,
w AS (SELECT *, ts - ((ts % 10000) + 10000) % 10000 AS ws FROM c),
t AS (SELECT ws, count(*) AS pv, count(DISTINCT user_name) AS uv FROM w GROUP BY ws),
u AS (SELECT ws, url, count(*) AS cnt FROM w WHERE url IS NOT NULL GROUP BY ws, url),
r AS (SELECT ws, url, cnt FROM u QUALIFY row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) = 1)
SELECT epoch_ms(t.ws) AS window_start, pv, uv, url AS top_url, cnt AS top_cnt
FROM t LEFT JOIN r USING (ws)"""


def top_n(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The ``n`` users with most clicks over all input, ranked (ties by name)."""
    counts = clicks(spark, base, ["seq", "user_name"]).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("cnt"))
    ranked = top_per_group(counts, [], [F.col("cnt").desc(), F.col("user_name")], n)
    return ranked.select(F.col("rn").cast("long").alias("rn"), "user_name", "cnt")


TOP_N_SQL = DISTINCT_CLICKS_CTE + """
SELECT rn, user_name, cnt FROM (SELECT user_name, count(*) AS cnt,
  row_number() OVER (ORDER BY count(*) DESC, user_name) AS rn FROM c GROUP BY user_name)
WHERE rn <= 2"""


def group_count(spark: SparkSession, base: str) -> DataFrame:
    """Per user: clicks, and clicks that have a URL."""
    return clicks(spark, base, ["seq", "user_name", "url"]).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.count("url").alias("cnt_url"))


GROUP_COUNT_SQL = (DISTINCT_CLICKS_CTE +
                   " SELECT user_name, count(*) AS cnt, count(url) AS cnt_url FROM c GROUP BY 1")


def count_window(spark: SparkSession, base: str, size: int = 10,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per user, a summary of each full group of ``size`` consecutive clicks."""
    c = count_groups(clicks(spark, base, ["seq", "user_name", "ts"]), ["user_name"], ["seq"],
                     size, rows_per_bucket)
    out = c.groupBy("user_name", "g").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("cnt"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    return out.where(F.col("cnt") == size)


COUNT_WINDOW_SQL = DISTINCT_CLICKS_CTE + """,
n AS (SELECT *, (row_number() OVER (PARTITION BY user_name ORDER BY seq) - 1) // 10 + 1 AS g FROM c)
SELECT user_name, g, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS cnt,
       min(ts) AS min_ts, max(ts) AS max_ts FROM n GROUP BY user_name, g HAVING count(*) = 10"""


def every_n_mean(spark: SparkSession, base: str, size: int = 5,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per user, the truncated mean time of each group of ``size`` clicks."""
    c = count_groups(clicks(spark, base, ["seq", "user_name", "ts"]), ["user_name"], ["seq"],
                     size, rows_per_bucket)
    out = c.groupBy("user_name", "g").agg(
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("ts").cast("decimal(38,0)")).alias("_s"))
    return out.where(F.col("_n") == size).select(
        "user_name", "g", "last_seq",
        floor_div(F.col("_s"), F.lit(size).cast("decimal(38,0)")).alias("mean_ts"))


EVERY_N_MEAN_SQL = DISTINCT_CLICKS_CTE + """,
n AS (SELECT *, (row_number() OVER (PARTITION BY user_name ORDER BY seq) - 1) // 5 + 1 AS g FROM c)
SELECT user_name, g, max(seq) AS last_seq, floor(sum(ts::HUGEINT) / 5)::BIGINT AS mean_ts
FROM n GROUP BY user_name, g HAVING count(*) = 5"""


def periodic_user_views_job(spark: SparkSession, base: str, period_ms: int = 10000) -> DataFrame:
    """Every ``period_ms`` from a user's first click, the user's cumulative
    click count, including idle periods, up to the last event time."""
    c = clicks(spark, base, ["seq", "user_name", "ts"])
    return periodic_views(c, c.agg(F.max("ts")).first()[0], period_ms)


def periodic_views(c: DataFrame, horizon: int | None, period_ms: int) -> DataFrame:
    """The periodic counts of the clicks ``c`` up to the time ``horizon``.

    Each click is counted at the first tick at or after it.  A running sum
    runs only over the ticks where a user's count changes (at most one row
    per click, and per user at most the number of ticks, which the time
    span bounds); each constant stretch of ticks is then expanded with
    ``sequence``, so the large tick-level output is generated in place and
    never shuffled or sorted.
    """
    spark = c.sparkSession
    if horizon is None:
        return spark.createDataFrame([], "user_name string, tick long, views long")
    h = F.lit(int(horizon))
    first = first_per_key(c, ["user_name"], "seq", "ts", "f").withColumn(
        "last_k", F.call_function("div", h - F.col("f"), F.lit(period_ms)))
    first = first.where(F.col("last_k") >= 1)
    kidx = F.greatest(F.lit(1).cast("long"), F.call_function(
        "div", F.col("ts") - F.col("f") + F.lit(period_ms - 1), F.lit(period_ms)))
    changes = (c.join(first, "user_name").withColumn("k", kidx)
               .where(F.col("k") <= F.col("last_k"))
               .groupBy("user_name", "k").agg(F.count(F.lit(1)).alias("_n"),
                                               F.first("last_k").alias("last_k"),
                                               F.first("f").alias("f")))
    w = Window.partitionBy("user_name").orderBy("k")
    runs = (changes.withColumn("views", F.sum("_n").over(
                w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
            .withColumn("_next", F.coalesce(F.lead("k").over(w), F.col("last_k") + 1))
            .withColumn("_first", F.min("k").over(w.rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing))))
    # The expansion multiplies rows; spread the small change table over all
    # cores first so that AQE's coalescing of it does not serialise the output.
    # Users whose ticks fall on the same times lie together: files then keep
    # the repeated times in little space, and times are most of the output.
    at = F.pmod("f", F.lit(period_ms))
    runs = runs.repartitionByRange(spark.sparkContext.defaultParallelism, at, "user_name", "k") \
        .sortWithinPartitions(at, "user_name", "k")
    counted = runs.select("user_name", "f", "views", F.explode(
        F.sequence(F.col("k"), F.col("_next") - 1)).alias("k"))
    leading = runs.where((F.col("k") == F.col("_first")) & (F.col("_first") > 1)).select(
        "user_name", "f", F.lit(0).cast("long").alias("views"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_first") - 1)).alias("k"))
    idle = first.join(changes.select("user_name").distinct(), "user_name", "left_anti").select(
        "user_name", "f", F.lit(0).cast("long").alias("views"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("last_k"))).alias("k"))
    out = counted.unionByName(leading).unionByName(idle)
    return out.select("user_name", (F.col("f") + F.col("k") * period_ms).alias("tick"), "views")


PERIODIC_USER_VIEWS_SQL = DISTINCT_CLICKS_CTE + """,
f AS (SELECT user_name, arg_min(ts, seq) AS f FROM c GROUP BY 1),
h AS (SELECT max(ts) AS h FROM c),
t AS (SELECT user_name, f + 10000 * k AS tick FROM f, h, range(1, (h - f) // 10000 + 1) r(k))
SELECT t.user_name, tick, (SELECT count(*) FROM c WHERE c.user_name = t.user_name AND c.ts <= tick)
       AS views FROM t"""
