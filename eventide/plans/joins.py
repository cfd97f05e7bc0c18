"""Two-input jobs: window joins, co-groups, interval joins, full-history
joins, payment reconciliation and rule matching.

Equi-joins always carry a bounded time component in the key when the
semantics allow (window start, or a time bucket for interval joins), so a
hot key is spread over many join partitions; AQE's skew-join split covers
the rest.  Small control tables are broadcast only after their size is
checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import ROWS_PER_BUCKET, global_running, keyed_running, with_previous
from eventide.operators.windows import to_timestamps, tumble
from eventide.plans.rows import DISTINCT_CLICKS_CTE
from eventide.session import python_stage_tasks, ship_package
from eventide.sources.tables import clicks, read_table

# Broadcast a control table only up to this many rows; beyond it, shuffle.
BROADCAST_ROW_LIMIT = 100_000


def _signals(spark: SparkSession, base: str, side: str) -> DataFrame:
    return read_table(spark, base, "keyed_signals", ["seq", "key", "source", "ts"]).where(
        F.col("source") == side).drop("source")


def window_join(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """All left/right pairs sharing a key and a tumbling window."""
    left = tumble(_signals(spark, base, "left"), "ts", size_ms).select(
        "key", "window_start", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"))
    right = tumble(_signals(spark, base, "right"), "ts", size_ms).select(
        "key", "window_start", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"))
    out = left.join(right, ["key", "window_start"]).select(
        "key", "window_start", "left_seq", "right_seq", "left_ts", "right_ts")
    return to_timestamps(out, ["window_start"])


WINDOW_JOIN_SQL = """
WITH s AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM keyed_signals)
SELECT l.key, epoch_ms(l.ws) AS window_start, l.seq AS left_seq, r.seq AS right_seq,
       l.ts AS left_ts, r.ts AS right_ts
FROM s l JOIN s r ON l.key = r.key AND l.ws = r.ws
WHERE l.source = 'left' AND r.source = 'right'"""


def window_cogroup(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Per key and window, both sides' times as sorted lists (either may be empty)."""
    s = read_table(spark, base, "keyed_signals", ["key", "source", "ts"])
    s = tumble(s, "ts", size_ms)
    empty = F.array().cast("array<bigint>")
    out = s.groupBy("key", "window_start").agg(
        F.sort_array(F.collect_list(F.when(F.col("source") == "left", F.col("ts")))).alias(
            "left_ts"),
        F.sort_array(F.collect_list(F.when(F.col("source") == "right", F.col("ts")))).alias(
            "right_ts"))
    out = out.select("key", "window_start",
                     F.coalesce("left_ts", empty).alias("left_ts"),
                     F.coalesce("right_ts", empty).alias("right_ts"))
    out = out.withColumn("left_n", F.size("left_ts").cast("long")).withColumn(
        "right_n", F.size("right_ts").cast("long"))
    return to_timestamps(out, ["window_start"])


WINDOW_COGROUP_SQL = """
WITH s AS (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS ws FROM keyed_signals
           WHERE source IN ('left', 'right'))
SELECT key, epoch_ms(ws) AS window_start,
       coalesce(list_sort(list(ts) FILTER (WHERE source = 'left')), []) AS left_ts,
       coalesce(list_sort(list(ts) FILTER (WHERE source = 'right')), []) AS right_ts,
       count(*) FILTER (WHERE source = 'left') AS left_n,
       count(*) FILTER (WHERE source = 'right') AS right_n
FROM s GROUP BY key, ws"""


def history_join(spark: SparkSession, base: str) -> DataFrame:
    """Every left/right pair with equal keys over all history, once each."""
    left = _signals(spark, base, "left").select(
        "key", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"))
    right = _signals(spark, base, "right").select(
        "key", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"))
    return left.join(right, "key").select("key", "left_seq", "right_seq", "left_ts", "right_ts")


HISTORY_JOIN_SQL = """
SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts
FROM keyed_signals l JOIN keyed_signals r ON l.key = r.key
WHERE l.source = 'left' AND r.source = 'right'"""


def interval_join(orders: DataFrame, events: DataFrame, key: str, lower_ms: int,
                  upper_ms: int) -> DataFrame:
    """Pairs with equal ``key`` and ``order.ts + lower <= event.ts <= order.ts
    + upper`` (both inclusive).

    The join key is ``(key, bucket)`` with buckets as wide as the interval:
    each event sits in one bucket and each order is copied to the (at most
    two) buckets its interval touches, so a hot key is split by time and
    every pair is found exactly once.
    """
    width = max(1, upper_ms - lower_ms + 1)
    ev = events.withColumn("_b", F.call_function("div", F.col("ts"), F.lit(width)))
    lo = F.call_function("div", F.col("ts") + lower_ms, F.lit(width))
    hi = F.call_function("div", F.col("ts") + upper_ms, F.lit(width))
    od = orders.withColumn("_b", F.explode(F.sequence(lo, hi)))
    o, e = od.alias("o"), ev.alias("e")
    cond = [F.col(f"o.{key}") == F.col(f"e.{key}"), F.col("o._b") == F.col("e._b"),
            F.col("e.ts") >= F.col("o.ts") + lower_ms, F.col("e.ts") <= F.col("o.ts") + upper_ms]
    return o.join(e, cond)


def order_click_interval_job(spark: SparkSession, base: str, lower_ms: int = -5000,
                             upper_ms: int = 10000) -> DataFrame:
    """Each purchase order with the same user's clicks from 5 s before to
    10 s after it."""
    orders = read_table(spark, base, "purchase_orders", ["order_id", "user_name", "ts"])
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    j = interval_join(orders, c, "user_name", lower_ms, upper_ms)
    return j.select(F.col("o.order_id").alias("order_id"), F.col("e.seq").alias("seq"),
                    F.col("o.user_name").alias("user_name"), F.col("o.ts").alias("order_ts"),
                    F.col("e.ts").alias("click_ts"), F.col("e.url").alias("url"))


ORDER_CLICK_INTERVAL_SQL = DISTINCT_CLICKS_CTE + """
SELECT o.order_id, c.seq, o.user_name, o.ts AS order_ts, c.ts AS click_ts, c.url
FROM purchase_orders o JOIN c ON o.user_name = c.user_name
 AND c.ts BETWEEN o.ts - 5000 AND o.ts + 10000"""


def order_last_page_job(spark: SparkSession, base: str,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each purchase order with the last page its buyer viewed up to then
    (nulls if there is none), however long ago.

    Orders and clicks are merged and scanned once per user in time order with
    a running latest click; a click sorts before an order of the same time.
    """
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"]).where(F.col("url").isNotNull())
    orders = read_table(spark, base, "purchase_orders", ["order_id", "user_name", "ts"])
    merged = c.withColumn("is_order", F.lit(0)).unionByName(
        orders.withColumn("is_order", F.lit(1)), allowMissingColumns=True)
    click = F.when((F.col("is_order") == 0) & F.col("user_name").isNotNull(),
                   F.struct("ts", "seq", "url"))
    found = keyed_running(merged, ["user_name"], ["ts", "is_order", "seq"],
                          {"page": ("max", click)}, rows_per_bucket).where("is_order = 1")
    return found.select("order_id", "user_name", F.col("ts").alias("order_ts"), "page.seq",
                        F.col("page.ts").alias("click_ts"), "page.url")


ORDER_LAST_PAGE_SQL = DISTINCT_CLICKS_CTE + """
SELECT o.order_id, o.user_name, o.ts AS order_ts, p.seq, p.ts AS click_ts, p.url
FROM purchase_orders o LEFT JOIN LATERAL (
  SELECT seq, ts, url FROM c
  WHERE c.user_name = o.user_name AND c.ts <= o.ts AND url IS NOT NULL
  ORDER BY ts DESC, seq DESC LIMIT 1) p ON true"""

RECONCILE_SCHEMA = ("order_id string, outcome string, app_seq long, provider_seq long, "
                    "app_ts long, provider_ts long")


def reconcile_sorted(batches: Iterator[pd.DataFrame], app_wait_ms: int,
                     provider_wait_ms: int) -> Iterator[pd.DataFrame]:
    """One pass over payment rows sorted by ``(order_id, ts, side, seq)``.

    Per order it keeps at most one pending row per side.  An arriving row
    first expires pending rows whose wait has passed, then matches the other
    side's pending row or becomes (replacing) its own side's pending row.
    State is carried across Arrow batches because one order's rows are
    contiguous.
    """
    out: list[tuple] = []
    current = None
    app = prov = None

    def flush_all():
        if app is not None:
            out.append((current, "provider_missing", app[0], None, app[1], None))
        if prov is not None:
            out.append((current, "app_missing", None, prov[0], None, prov[1]))

    for pdf in batches:
        for order_id, side, seq, ts in zip(pdf["order_id"], pdf["side"], pdf["seq"], pdf["ts"]):
            seq, ts = int(seq), int(ts)
            if order_id != current:
                flush_all()
                current, app, prov = order_id, None, None
            if app is not None and ts > app[1] + app_wait_ms:
                out.append((current, "provider_missing", app[0], None, app[1], None))
                app = None
            if prov is not None and ts > prov[1] + provider_wait_ms:
                out.append((current, "app_missing", None, prov[0], None, prov[1]))
                prov = None
            if side == 0:
                if prov is not None:
                    out.append((current, "matched", seq, prov[0], ts, prov[1]))
                    prov = None
                else:
                    app = (seq, ts)
            else:
                if app is not None:
                    out.append((current, "matched", app[0], seq, app[1], ts))
                    app = None
                else:
                    prov = (seq, ts)
        if len(out) >= 10000:
            yield outcome_frame(out)
            out = []
    flush_all()
    if out:
        yield outcome_frame(out)


def outcome_frame(rows: list[tuple]) -> pd.DataFrame:
    """Outcomes as a frame.  Numbers beside nulls never pass through floats,
    which would cut the last digits of a long ``seq``."""
    df = pd.DataFrame(rows, columns=["order_id", "outcome", "app_seq", "provider_seq", "app_ts",
                                     "provider_ts"], dtype=object)
    for c in ["app_seq", "provider_seq", "app_ts", "provider_ts"]:
        df[c] = df[c].astype("Int64")
    return df


def reconcile(app: DataFrame, provider: DataFrame, app_wait_ms: int = 5000,
              provider_wait_ms: int = 2000) -> DataFrame:
    """One-to-one matching of two payment streams per order.

    The replacement-and-expiry rules are a per-order state machine, which
    no built-in operator expresses; the tagged union is hash partitioned by
    order, sorted within partitions, and walked once by ``mapInPandas`` with
    O(1) state per order.
    """
    ship_package(app.sparkSession)
    tagged = (app.select("order_id", F.lit(0).alias("side"), "seq", "ts")
              .unionByName(provider.select("order_id", F.lit(1).alias("side"), "seq", "ts")))
    tasks = python_stage_tasks(app.sparkSession)
    ordered = tagged.repartition(tasks, "order_id").sortWithinPartitions(
        "order_id", "ts", "side", "seq")
    return ordered.mapInPandas(
        lambda it: reconcile_sorted(it, app_wait_ms, provider_wait_ms), RECONCILE_SCHEMA)


def payment_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Match app and provider payments per order; report missing sides."""
    app = read_table(spark, base, "app_payments", ["seq", "order_id", "ts"])
    provider = read_table(spark, base, "provider_payments", ["seq", "order_id", "ts"])
    return reconcile(app, provider)


def rules_in_force(rules: DataFrame) -> DataFrame:
    """Each rule with the half-open interval ``[valid_from, valid_to)`` in
    which it is the rule in force: the next rule in ``(valid_from, rule_id)``
    order ends it.  ``valid_to`` is the smallest ``valid_from`` among later
    rules, an exclusive running minimum in descending order (bucketed, so
    it holds for any number of rules)."""
    ordered = rules.withColumn("_nf", -F.col("valid_from")).withColumn("_nr", -F.col("rule_id"))
    run = global_running(ordered, ["_nf", "_nr"], {"valid_to": ("min", F.col("valid_from"))},
                         inclusive=False)
    return run.drop("_nf", "_nr")


def action_rule_alert_job(spark: SparkSession, base: str,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Alert when a user's previous and current actions equal the pair of the
    rule in force at the current action."""
    actions = read_table(spark, base, "user_actions", ["seq", "user_id", "action", "ts"])
    pairs = with_previous(actions, ["user_id"], ["seq"], 1, ["action"], "_p", rows_per_bucket)
    pairs = pairs.withColumn("prev_action", F.try_element_at(F.col("_p"), F.lit(1))["action"])
    rules = rules_in_force(read_table(spark, base, "action_rules",
                                      ["rule_id", "action1", "action2", "valid_from"]))
    if rules.count() <= BROADCAST_ROW_LIMIT:
        rules = F.broadcast(rules)
    a, r = pairs.alias("a"), rules.alias("r")
    cond = [F.col("a.prev_action") == F.col("r.action1"), F.col("a.action") == F.col("r.action2"),
            F.col("a.ts") >= F.col("r.valid_from"),
            F.col("r.valid_to").isNull() | (F.col("a.ts") < F.col("r.valid_to"))]
    return a.join(r, cond).select(F.col("a.user_id").alias("user_id"), F.col("a.seq").alias("seq"),
                                  "r.rule_id", "r.action1", "r.action2")


ACTION_RULE_ALERT_SQL = """
WITH p AS (SELECT *, lag(action) OVER (PARTITION BY user_id ORDER BY seq) AS prev FROM user_actions),
r AS (SELECT *, lead(valid_from) OVER (ORDER BY valid_from, rule_id) AS valid_to FROM action_rules)
SELECT p.user_id, p.seq, r.rule_id, r.action1, r.action2 FROM p JOIN r
  ON p.ts >= r.valid_from AND (r.valid_to IS NULL OR p.ts < r.valid_to)
 AND p.prev = r.action1 AND p.action = r.action2"""
