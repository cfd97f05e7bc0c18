"""Two-stream joins: the order/click interval join and payment reconciliation.

The interval join is Spark's stream-stream join on user and time bucket.  Its
state keeps every row, so a match is found however late either side comes.
Reconciliation keeps at most one pending row per side and order.  The orders
are dealt over a fixed number of slots, so that one call of Python serves many
of them; the first deadline in a slot is its event-time timeout.  What is
pending when the input ends is reported then.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.plans.joins import RECONCILE_SCHEMA, interval_join, outcome_frame, reconcile
from eventide.session import run_folder, ship_package
from eventide.streaming.open_state import rows_of_keys, saved_state, whole_result
from eventide.streaming.sources import slot, stream_clicks, stream_table, table_glob, with_timers

#: The orders of a slot: pending rows as seq and time, and the last thing done.
ORDERS_SCHEMA = ("orders array<struct<order_id: string, app: array<bigint>, provider: array<bigint>, "
                 "done: array<bigint>, late: boolean>>")


def order_click_interval_stream(spark: SparkSession, base: str, out: str | None = None,
                                max_files: int | None = None, lower_ms: int = -5000,
                                upper_ms: int = 10000) -> DataFrame:
    """Each purchase order with the same user's clicks from 5 s before to
    10 s after it, joined as two streams."""
    out = out or run_folder(spark, "order_click_interval_stream")
    orders = stream_table(spark, base, "purchase_orders", max_files).select(
        "order_id", "user_name", "ts")
    clicks = stream_clicks(spark, base, max_files).select("seq", "user_name", "ts", "url")
    joined = interval_join(orders, clicks, "user_name", lower_ms, upper_ms).select(
        "o.order_id", "e.seq", "o.user_name", F.col("o.ts").alias("order_ts"),
        F.col("e.ts").alias("click_ts"), "e.url")
    joined.writeStream.format("parquet").option("path", f"{out}/pairs").option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start() \
        .awaitTermination()
    return spark.read.schema("order_id string, seq bigint, user_name string, order_ts bigint, "
                             "click_ts bigint, url string").parquet(f"{out}/pairs")


def _missing(order: str, side: int, seq: int, ts: int) -> tuple:
    """The outcome of a pending row (0 app, 1 provider) that found no match."""
    if side == 0:
        return order, "provider_missing", seq, None, ts, None
    return order, "app_missing", None, seq, None, ts


def reconcile_stream(app: DataFrame, provider: DataFrame, app_wait_ms: int = 5000,
                     provider_wait_ms: int = 2000) -> DataFrame:
    """Per-order matching of two payment streams (append mode).

    Both inputs need ``order_id, seq, ts`` and an event-time watermark on
    ``et``.  Within a micro-batch an order's rows are handled in ``(ts,
    side, seq)`` order; a pending row that no later row resolves expires
    when the watermark passes its deadline.  An order is marked late when a
    row precedes a row or deadline that was handled before it; to notice that,
    the last one (``done``) is kept for every order.
    """
    ship_package(app.sparkSession)
    tagged = (app.select("order_id", F.lit(0).alias("side"), "seq", "ts", "et")
              .unionByName(provider.select("order_id", F.lit(1).alias("side"), "seq", "ts", "et")))
    wait = (app_wait_ms, provider_wait_ms)

    def run(_: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        # order_id: [order_id, pending app row, pending provider row, done, late]
        orders = {kept[0]: list(kept) for kept in state.get[0]} if state.exists else {}
        out: list[tuple] = []

        def expire(order: list, now: int) -> None:
            for side in (0, 1):
                pending = order[1 + side]
                if pending and now > pending[1] + wait[side]:
                    out.append(_missing(order[0], side, *pending))
                    order[1 + side] = None
                    order[3] = max(order[3], [pending[1] + wait[side], 2, 0])

        frames = [b for b in batches if len(b)]
        if frames:
            rows = pd.concat(frames).sort_values(["ts", "side", "seq"])
            for key, side, seq, ts in zip(*(rows[c].tolist() for c in ("order_id", "side", "seq", "ts"))):
                order = orders.setdefault(key, [key, None, None, [], False])
                order[4] = order[4] or [ts, side, seq] < order[3]
                expire(order, ts)
                order[3] = max(order[3], [ts, side, seq])
                other = order[2 - side]
                if other:
                    a, p = ((seq, ts), other) if side == 0 else (other, (seq, ts))
                    out.append((key, "matched", a[0], p[0], a[1], p[1]))
                    order[2 - side] = None
                else:
                    order[1 + side] = [seq, ts]
        watermark = state.getCurrentWatermarkMs()
        for order in orders.values():
            expire(order, watermark)
        state.update(([tuple(order) for order in orders.values()],))
        deadlines = [order[1 + side][1] + wait[side] for order in orders.values() for side in (0, 1) if order[1 + side]]
        if deadlines:
            state.setTimeoutTimestamp(max(min(deadlines), watermark) + 1)
        if out:
            yield outcome_frame(out)

    return tagged.withColumn("slot", slot("order_id")).groupBy("slot").applyInPandasWithState(
        run, RECONCILE_SCHEMA, ORDERS_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def payment_reconciliation_stream(spark: SparkSession, base: str, out: str | None = None,
                                  max_files: int | None = None, delay: str = "4 hours"
                                  ) -> DataFrame:
    """Reconcile the two payment tables read as streams.  Rows still pending
    when the input ends are returned as missing their other side, and orders
    with payments out of order are corrected."""
    out = out or run_folder(spark, "payment_reconciliation_stream")

    def side(name: str) -> DataFrame:
        return with_timers(stream_table(spark, base, name, max_files), delay).select(
            "order_id", "seq", "ts", "et")

    outcomes = reconcile_stream(side("app_payments"), side("provider_payments"))
    outcomes.writeStream.format("parquet").option("path", f"{out}/outcomes").option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start() \
        .awaitTermination()

    def finish(order: str, app, provider, done) -> list[tuple]:
        return [_missing(order, side, *map(int, row)) for side, row in enumerate((app, provider)) if row is not None]

    def correct(late: DataFrame) -> DataFrame:
        return reconcile(*[rows_of_keys(spark.read.parquet(table_glob(base, name)).select(
            "order_id", "seq", "ts"), "order_id", late)
            for name in ("app_payments", "provider_payments")])

    orders = saved_state(spark, f"{out}/checkpoint", "slot").select(F.inline("orders"))
    unfinished = orders.where("late or app is not null or provider is not null")
    return whole_result(spark.read.schema(RECONCILE_SCHEMA).parquet(f"{out}/outcomes"), unfinished, "order_id",
                        finish, correct)
