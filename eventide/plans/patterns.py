"""Sequence detection over login events in event-time order.

A pattern of ``k`` strictly adjacent rows is matched by attaching the
``k - 1`` previous rows of the same user (bucketed scan, so a busy user is
split over tasks) and testing one predicate per position.  Every row is
considered, however late it arrived, and overlapping matches are all
reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.records import login_record
from eventide.operators.scan import ROWS_PER_BUCKET, keyed_running, with_previous
from eventide.session import run_folder
from eventide.sources.tables import read_table


def adjacent_matches(events: DataFrame, key: str, order: Sequence[str], column: str,
                     steps: Sequence[str], payload: Sequence[str],
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Rows ending a run of ``len(steps)`` adjacent rows of a key whose
    ``column`` equals ``steps`` in order (exact comparison).  Adds ``_p``, the
    earlier rows of the match, oldest first."""
    k = len(steps) - 1
    p = with_previous(events, [key], order, k, list(payload), "_p", rows_per_bucket)
    cond = (F.size("_p") == k) & (F.col(column) == steps[-1])
    for i, step in enumerate(steps[:-1]):
        cond = cond & (F.col("_p")[i][column] == step)
    return p.where(cond)


def login_fail_alert_job(spark: SparkSession, base: str,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Three failed logins in a row per user, one alert per (overlapping) match."""
    return login_fail_alerts(read_table(
        spark, base, "login_events", ["seq", "user_id", "ip_address", "event_type", "ts"]),
        rows_per_bucket)


def login_fail_alerts(logins: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The alerts of the given login rows."""
    m = adjacent_matches(logins, "user_id", ["ts", "seq"], "event_type", ["fail"] * 3,
                         ["seq", "ts", "event_type"], rows_per_bucket)
    return m.select("user_id", F.col("_p")[0]["seq"].alias("first_seq"),
                    F.col("_p")[0]["ts"].alias("first_ts"), F.col("_p")[1]["ts"].alias("second_ts"),
                    F.col("ts").alias("third_ts"), "ip_address")


LOGIN_FAIL_ALERT_SQL = """
WITH o AS (SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
                  lag(seq, 2) OVER w AS s2, lag(ts, 2) OVER w AS ts2, lag(ts, 1) OVER w AS ts1
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, s2 AS first_seq, ts2 AS first_ts, ts1 AS second_ts, ts AS third_ts, ip_address
FROM o WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail'"""


def sequence_matches(spark: SparkSession, base: str,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Two failed logins immediately followed by a success, per user."""
    logins = read_table(spark, base, "login_events",
                        ["seq", "user_id", "ip_address", "event_type", "ts"])
    m = adjacent_matches(logins, "user_id", ["ts", "seq"], "event_type",
                         ["fail", "fail", "success"], ["seq", "ts", "event_type"],
                         rows_per_bucket)
    return m.select("user_id", F.col("_p")[0]["seq"].alias("first_seq"),
                    F.col("_p")[0]["ts"].alias("fail1_ts"), F.col("_p")[1]["ts"].alias("fail2_ts"),
                    F.col("ts").alias("success_ts"), F.col("ip_address").alias("success_ip"))


SEQUENCE_MATCHES_SQL = """
WITH o AS (SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
                  lag(seq, 2) OVER w AS s2, lag(ts, 2) OVER w AS ts2, lag(ts, 1) OVER w AS ts1
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, s2 AS first_seq, ts2 AS fail1_ts, ts1 AS fail2_ts, ts AS success_ts,
       ip_address AS success_ip
FROM o WHERE event_type = 'success' AND t1 = 'fail' AND t2 = 'fail'"""


def match_alerts(spark: SparkSession, base: str,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Three failed logins in a row per user, as alerts that carry the record
    texts of the three events."""
    logins = read_table(spark, base, "login_events",
                        ["seq", "user_id", "ip_address", "event_type", "ts"])
    m = adjacent_matches(logins, "user_id", ["ts", "seq"], "event_type", ["fail"] * 3,
                         ["seq", "ts", "event_type", "ip_address"], rows_per_bucket)
    user = F.col("user_id")
    earlier = F.transform("_p", lambda r: login_record(user, r["ip_address"], r["event_type"],
                                                       r["ts"]))
    last = login_record(user, F.col("ip_address"), F.col("event_type"), F.col("ts"))
    return m.select("user_id", F.col("_p")[0]["seq"].alias("first_seq"),
                    F.col("_p")[0]["ts"].alias("first_ts"), F.col("_p")[1]["ts"].alias("second_ts"),
                    F.col("ts").alias("third_ts"), F.concat(earlier, F.array(last)).alias("events"))


MATCH_ALERTS_SQL = """
WITH r AS (SELECT *, 'LoginEvent{userId=''' || coalesce(user_id, 'null') || ''', ipAddress='''
                  || coalesce(ip_address, 'null') || ''', eventType=''' || coalesce(event_type, 'null')
                  || ''', timestamp=' || ts || '}' AS text FROM login_events),
o AS (SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
             lag(seq, 2) OVER w AS s2, lag(ts, 2) OVER w AS ts2, lag(ts, 1) OVER w AS ts1,
             lag(text, 2) OVER w AS x2, lag(text, 1) OVER w AS x1
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq))
SELECT user_id, s2 AS first_seq, ts2 AS first_ts, ts1 AS second_ts, ts AS third_ts,
       [x2, x1, text] AS events
FROM o WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail'"""

FUNNEL_STEPS = ("browse", "cart", "order", "pay")


def purchase_funnel_job(spark: SparkSession, base: str, out: str | None = None,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """When each visit (from a login to the user's next) reached browsing,
    cart, order and payment, in this order; null from the first step missed.

    A bucketed scan tells each row its visit's login.  Each step is then the
    visit's first row with that action after the step before it; all steps
    share one shuffle by visit, so a busy user spreads over many tasks.  The
    number of visits that reach each step goes to ``steps`` under ``out``.
    """
    out = out or run_folder(spark, "purchase_funnel")
    actions = read_table(spark, base, "user_actions", ["seq", "user_id", "action", "ts"])
    at = F.struct("ts", "seq")
    rows = keyed_running(actions, ["user_id"], ["ts", "seq"],
                         {"login": ("max", F.when(F.col("action") == "login", at))},
                         rows_per_bucket).where("login is not null")
    rows = rows.select("user_id", F.col("login.seq").alias("login_seq"), "login", "action",
                       at.alias("at")).where(F.col("action").isin("login", *FUNNEL_STEPS))
    visit = Window.partitionBy("user_id", "login_seq")
    before = "login"
    for step in FUNNEL_STEPS:
        reached = (F.col("action") == step) & (F.col("at") > F.col(before))
        rows = rows.withColumn(step, F.min(F.when(reached, F.col("at"))).over(visit))
        before = step
    visits = rows.where("action = 'login'").select(
        "user_id", "login_seq", *[F.col(s)["ts"].alias(f"{s}_ts") for s in ("login", *FUNNEL_STEPS)])
    visits.write.mode("overwrite").parquet(f"{out}/visits")
    visits = spark.read.schema(visits.schema).parquet(f"{out}/visits")
    visits.agg(*[F.count(f"{s}_ts").alias(s) for s in ("login", *FUNNEL_STEPS)]).write.mode(
        "overwrite").parquet(f"{out}/steps")
    return visits


PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT *, count(*) FILTER (action = 'login') OVER w AS visit, row_number() OVER w AS n
           FROM user_actions WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
b AS (SELECT *, min(n) FILTER (action = 'browse') OVER (PARTITION BY user_id, visit) AS b
      FROM v WHERE visit > 0),
c AS (SELECT *, min(n) FILTER (action = 'cart' AND n > b) OVER (PARTITION BY user_id, visit) AS c FROM b),
o AS (SELECT *, min(n) FILTER (action = 'order' AND n > c) OVER (PARTITION BY user_id, visit) AS o FROM c),
p AS (SELECT *, min(n) FILTER (action = 'pay' AND n > o) OVER (PARTITION BY user_id, visit) AS p FROM o)
SELECT user_id, min(seq) FILTER (action = 'login') AS login_seq,
       min(ts) FILTER (action = 'login') AS login_ts, min(ts) FILTER (n = b) AS browse_ts,
       min(ts) FILTER (n = c) AS cart_ts, min(ts) FILTER (n = o) AS order_ts,
       min(ts) FILTER (n = p) AS pay_ts
FROM p GROUP BY user_id, visit"""
