"""Per-row running results: counts, maxima, leaders, previous values,
histories, expiring state, timers and changelogs.

A stream operator that emits one row per input row is, on a table, a scan in
arrival order.  All of these use the bucketed scans in
``eventide.operators.scan``, so a user with a large share of the clicks is
spread over many tasks instead of one ordered partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import floor_div
from eventide.operators.scan import (ROWS_PER_BUCKET, first_per_key, global_running,
                                     keyed_history, keyed_running, with_previous)
from eventide.plans.rows import DISTINCT_CLICKS_CTE
from eventide.session import run_folder
from eventide.sources.lines import sensor_readings
from eventide.sources.tables import clicks


def running_count(spark: SparkSession, base: str,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Clicks so far per user, after each click (``seq`` order)."""
    c = clicks(spark, base, ["seq", "user_name"])
    return keyed_running(c, ["user_name"], ["seq"], {"n": ("count", F.lit(1))},
                         rows_per_bucket).select("seq", "user_name", "n")


RUNNING_COUNT_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM c"""


def running_max(spark: SparkSession, base: str,
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Largest click time so far per user; the URL stays the user's first."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    first = first_per_key(c, ["user_name"], "seq", "url", "first_url")
    run = keyed_running(c, ["user_name"], ["seq"], {"max_ts": ("max", F.col("ts"))},
                        rows_per_bucket)
    return run.join(first, "user_name").select(
        "seq", "user_name", F.col("first_url").alias("url"), "max_ts")


RUNNING_MAX_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS url,
       max(ts) OVER (PARTITION BY user_name ORDER BY seq) AS max_ts FROM c"""


def running_max_by(spark: SparkSession, base: str,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The whole click with the largest time so far; the earlier click wins a tie."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    best = F.struct(F.col("ts").alias("ts"), (-F.col("seq")).alias("neg_seq"),
                    F.col("url").alias("url"))
    run = keyed_running(c, ["user_name"], ["seq"], {"_best": ("max", best)}, rows_per_bucket)
    return run.select("seq", "user_name", (-F.col("_best.neg_seq")).alias("max_seq"),
                      F.col("_best.url").alias("url"), F.col("_best.ts").alias("ts"))


RUNNING_MAX_BY_SQL = DISTINCT_CLICKS_CTE + """,
b AS (SELECT seq, user_name, max({'ts': ts, 'neg': -seq, 'url': url})
        OVER (PARTITION BY user_name ORDER BY seq) AS m FROM c)
SELECT seq, user_name, -m.neg AS max_seq, m.url AS url, m.ts AS ts FROM b"""


def running_reduce(spark: SparkSession, base: str,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Highest temperature so far per sensor, with the current reading's time."""
    r = sensor_readings(spark, base)
    run = keyed_running(r, ["sensor_id"], ["line_no"],
                        {"max_temp": ("max", F.col("temperature"))}, rows_per_bucket)
    return run.select("line_no", "sensor_id", "reading_ts", "max_temp")


def sensor_rolling_max_job(spark: SparkSession, base: str,
                           rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each reading, the whole reading holding the sensor's highest
    temperature so far; the earlier line wins a tie."""
    r = sensor_readings(spark, base,
                        quarantine=f"{run_folder(spark, 'sensor_rolling_max')}/quarantine")
    best = F.struct(F.col("temperature").alias("t"), (-F.col("line_no")).alias("neg"),
                    F.col("reading_ts").alias("rts"))
    run = keyed_running(r, ["sensor_id"], ["line_no"], {"_best": ("max", best)},
                        rows_per_bucket)
    return run.select("line_no", "sensor_id", F.col("_best.rts").alias("reading_ts"),
                      F.col("_best.t").alias("temperature"))


def running_leader(spark: SparkSession, base: str,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """After each click, the most active user so far.

    A click whose running count reaches the leader's count takes the lead,
    so the leader is the arg-max of ``(count, seq)`` over all clicks so far:
    a global running maximum, computed per ``seq`` range and carried over.
    """
    c = clicks(spark, base, ["seq", "user_name"])
    counted = keyed_running(c, ["user_name"], ["seq"], {"n": ("count", F.lit(1))},
                            rows_per_bucket)
    lead = F.struct(F.col("n").alias("n"), F.col("seq").alias("s"),
                    F.col("user_name").alias("u"))
    run = global_running(counted, ["seq"], {"_lead": ("max", lead)},
                         rows_per_bucket=rows_per_bucket)
    return run.select("seq", F.col("_lead.u").alias("leader"),
                      F.col("_lead.n").alias("leader_cnt"))


RUNNING_LEADER_SQL = DISTINCT_CLICKS_CTE + """,
n AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM c),
l AS (SELECT seq, max({'n': n, 's': seq, 'u': user_name}) OVER (ORDER BY seq) AS m FROM n)
SELECT seq, m.u AS leader, m.n AS leader_cnt FROM l"""


def moving_average(spark: SparkSession, base: str, preceding: int = 3,
                   rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Truncated mean time of each click and the user's ``preceding`` clicks
    before it in event-time order."""
    c = clicks(spark, base, ["seq", "user_name", "ts"])
    p = with_previous(c, ["user_name"], ["ts", "seq"], preceding, ["ts"], "_p", rows_per_bucket)
    total = F.aggregate(F.col("_p"), F.col("ts").cast("decimal(38,0)"),
                        lambda acc, x: acc + x["ts"].cast("decimal(38,0)"))
    count = (F.size("_p") + 1).cast("decimal(38,0)")
    return p.select("seq", "user_name", "ts", floor_div(total, count).alias("avg_ts"))


MOVING_AVERAGE_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, ts, floor(sum(ts::HUGEINT) OVER w / count(*) OVER w)::BIGINT AS avg_ts
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""


def state_last_value(spark: SparkSession, base: str,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each click with the same user's previous click (``seq`` order)."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    p = with_previous(c, ["user_name"], ["seq"], 1, ["seq", "url", "ts"], "_p", rows_per_bucket)
    prev = F.try_element_at(F.col("_p"), F.lit(1))
    return p.select("seq", "user_name", prev["seq"].alias("prev_seq"),
                    prev["url"].alias("prev_url"), prev["ts"].alias("prev_ts"))


STATE_LAST_VALUE_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url,
       lag(ts) OVER w AS prev_ts FROM c WINDOW w AS (PARTITION BY user_name ORDER BY seq)"""


def state_history(spark: SparkSession, base: str,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """After each click, the ``seq`` of all of the user's clicks so far."""
    c = clicks(spark, base, ["seq", "user_name"])
    return keyed_history(c, ["user_name"], "seq", "seq", "history", rows_per_bucket).select(
        "seq", "user_name", "history")


def state_counts(spark: SparkSession, base: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """After each click: the user's count so far and the count for this URL."""
    c = clicks(spark, base, ["seq", "user_name", "url"])
    per_user = keyed_running(c, ["user_name"], ["seq"], {"n_user": ("count", F.lit(1))},
                             rows_per_bucket)
    per_url = keyed_running(per_user, ["user_name", "url"], ["seq"],
                            {"n_url": ("count", F.col("url"))}, rows_per_bucket)
    return per_url.select("seq", "user_name", "url", "n_user",
                          F.when(F.col("url").isNotNull(), F.col("n_url")).alias("n_url"))


STATE_COUNTS_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, url, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n_user,
       CASE WHEN url IS NOT NULL THEN row_number() OVER (PARTITION BY user_name, url ORDER BY seq)
       END AS n_url FROM c"""


def state_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Each click's time with the user's first URL (reducing state keeps the
    first URL and the latest time)."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    first = first_per_key(c, ["user_name"], "seq", "url", "first_url")
    return c.join(first, "user_name").select("seq", "user_name", "first_url", "ts")


STATE_REDUCE_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, first_value(url) OVER (PARTITION BY user_name ORDER BY seq) AS first_url,
       ts FROM c"""


def state_ttl(spark: SparkSession, base: str, ttl_ms: int = 3_600_000,
              rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each click with the user's previous click, unless that state expired:
    it lives ``ttl_ms`` of arrival time after its last read or write."""
    c = clicks(spark, base, ["seq", "user_name", "received_at"]).withColumn(
        "_at", F.unix_micros("received_at"))
    p = with_previous(c, ["user_name"], ["seq"], 1, ["seq", "_at"], "_p", rows_per_bucket)
    prev = F.try_element_at(F.col("_p"), F.lit(1))
    alive = F.col("_at") - prev["_at"] < F.lit(ttl_ms * 1000)
    return p.select("seq", "user_name", F.when(alive, prev["seq"]).alias("prev_seq"))


STATE_TTL_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, user_name, CASE WHEN epoch_us(received_at) - lag(epoch_us(received_at)) OVER w
       < 3600000000 THEN lag(seq) OVER w END AS prev_seq
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY seq)"""


def timer_rows(events: DataFrame, key: str, time_col: str, delay_ms: int) -> DataFrame:
    """An ``arrival`` row per event and one ``timer`` row per distinct
    ``(key, time + delay)``: registering the same timer twice fires it once."""
    arrivals = events.select(F.lit("arrival").alias("kind"), F.col("seq"),
                             F.col(key), F.col(time_col).alias("time"))
    timers = events.select(F.col(key), (F.col(time_col) + delay_ms).alias("time")).distinct() \
        .select(F.lit("timer").alias("kind"), F.lit(None).cast("long").alias("seq"),
                F.col(key), "time")
    return arrivals.unionByName(timers)


def event_timers(spark: SparkSession, base: str, delay_ms: int = 10000) -> DataFrame:
    """Arrival rows and event-time timer rows ``delay_ms`` after each click time."""
    return timer_rows(clicks(spark, base, ["seq", "user_name", "ts"]), "user_name", "ts",
                      delay_ms)


EVENT_TIMERS_SQL = DISTINCT_CLICKS_CTE + """
SELECT 'arrival' AS kind, seq, user_name, ts AS time FROM c
UNION ALL SELECT DISTINCT 'timer', NULL::BIGINT, user_name, ts + 10000 FROM c"""


def processing_timers(spark: SparkSession, base: str, delay_ms: int = 10000) -> DataFrame:
    """Arrival rows and processing-time timer rows ``delay_ms`` after each
    arrival millisecond."""
    c = clicks(spark, base, ["seq", "user_name", "received_at"]).withColumn(
        "arrival_ms", F.unix_millis("received_at"))
    return timer_rows(c, "user_name", "arrival_ms", delay_ms)


PROCESSING_TIMERS_SQL = DISTINCT_CLICKS_CTE + """
SELECT 'arrival' AS kind, seq, user_name, epoch_us(received_at) // 1000 AS time FROM c
UNION ALL SELECT DISTINCT 'timer', NULL::BIGINT, user_name, epoch_us(received_at) // 1000 + 10000
FROM c"""


def click_changelog(counted: DataFrame) -> DataFrame:
    """Changelog rows of a per-user count, given each click's running count
    ``n``: ``+I 1`` for the first click, else ``-U n-1`` then ``+U n``."""
    changes = F.when(F.col("n") == 1, F.array(F.struct(F.lit("+I").alias("op"),
                                                       F.col("n").alias("cnt")))) \
        .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("n") - 1).alias("cnt")),
                           F.struct(F.lit("+U").alias("op"), F.col("n").alias("cnt"))))
    return counted.select("seq", "user_name", F.explode(changes).alias("_c")).select(
        "seq", F.col("_c.op").alias("op"), "user_name", F.col("_c.cnt").alias("cnt"))


USER_CLICK_CHANGELOG_SQL = DISTINCT_CLICKS_CTE + """,
n AS (SELECT seq, user_name, row_number() OVER (PARTITION BY user_name ORDER BY seq) AS n FROM c)
SELECT seq, '+I' AS op, user_name, n AS cnt FROM n WHERE n = 1
UNION ALL SELECT seq, '-U', user_name, n - 1 FROM n WHERE n > 1
UNION ALL SELECT seq, '+U', user_name, n FROM n WHERE n > 1"""
