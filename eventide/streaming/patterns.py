"""Sequence detection on a stream in event-time order.

Rows reach a stream out of event-time order, so each user's rows are held
in state until the watermark passes them and are then released in
``(ts, seq)`` order.  Only the last ``k - 1`` released rows are kept for
matching, and the earliest held row's time is the group's event-time
timeout, so a quiet user's rows are still released.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.plans.patterns import login_fail_alerts
from eventide.session import run_folder, ship_package
from eventide.streaming.open_state import rows_of_keys, saved_state, whole_result
from eventide.streaming.sources import stream_table, table_glob, with_timers

ALERT_SCHEMA = ("user_id string, first_seq long, first_ts long, second_ts long, third_ts long, "
                "ip_address string")


def _release(user: str, held: list, tail: list, steps: Sequence[str], upto: int | None
             ) -> tuple[list, list, list]:
    """Releases the held rows up to a time (all of them for None); returns the
    alerts, the rows still held and the new tail."""
    k, out = len(steps), []
    held = sorted(held, key=lambda r: (r[0], r[1]))
    for row in held if upto is None else [r for r in held if r[0] <= upto]:
        tail = [*tail, row][-k:]
        if len(tail) == k and all(tail[i][2] == steps[i] for i in range(k)):
            out.append((user, tail[0][1], tail[0][0], tail[1][0], tail[2][0], tail[2][3]))
    return out, [] if upto is None else [r for r in held if r[0] > upto], tail[-(k - 1):]


def adjacent_matches_stream(events: DataFrame, key: str, steps: Sequence[str],
                            column: str = "event_type") -> DataFrame:
    """Alerts for ``len(steps)`` adjacent rows of a key (in ``(ts, seq)``
    order) whose ``column`` equals ``steps``.  ``events`` needs ``seq, ts,
    ip_address`` and an event-time watermark; three steps are supported, as
    the alert row carries three times.  A key is marked late when a row
    precedes one that was already released."""
    ship_package(events.sparkSession)
    names = [c.strip().split(" ")[0] for c in ALERT_SCHEMA.split(",")]

    def run(group: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held, tail, late = [], [], False
        if state.exists:
            text, late = state.get
            saved = json.loads(text)
            held, tail = saved["held"], saved["tail"]
        for b in batches:
            for seq, ts, kind, ip in zip(b["seq"], b["ts"], b[column], b["ip_address"]):
                held.append([int(ts), int(seq), kind, None if pd.isna(ip) else ip])
        late = bool(late or (held and tail and min(r[:2] for r in held) < tail[-1][:2]))
        wm = state.getCurrentWatermarkMs()
        out, held, tail = _release(group[0], held, tail, steps, wm)
        state.update((json.dumps({"held": held, "tail": tail}), late))
        if held:
            state.setTimeoutTimestamp(max(held[0][0], wm + 1))
        yield pd.DataFrame(out, columns=names)

    return events.groupBy(key).applyInPandasWithState(
        run, ALERT_SCHEMA, "saved string, late boolean", "append",
        GroupStateTimeout.EventTimeTimeout)


def login_fail_alert_stream(spark: SparkSession, base: str, out: str | None = None,
                            max_files: int | None = None, delay: str = "3 seconds"
                            ) -> DataFrame:
    """Three failed logins in a row per user, detected on the login stream
    with event time from ``ts`` and a ``delay`` watermark.  Alerts are published
    to a Parquet folder; they are returned with those of the last logins, and
    corrected for users whose logins came later than the delay."""
    out = out or run_folder(spark, "login_fail_alert_stream")
    columns = ["user_id", "seq", "ts", "event_type", "ip_address"]
    steps = ["fail", "fail", "fail"]
    logins = with_timers(stream_table(spark, base, "login_events", max_files), delay)
    alerts = adjacent_matches_stream(logins.select(*columns, "et"), "user_id", steps)
    alerts.writeStream.format("parquet").option("path", f"{out}/alerts").option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start() \
        .awaitTermination()

    def finish(user: str, saved: str) -> list[tuple]:
        rows = json.loads(saved)
        return _release(user, rows["held"], rows["tail"], steps, None)[0]

    return whole_result(
        spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts"),
        saved_state(spark, f"{out}/checkpoint", "user_id"), "user_id", finish,
        lambda late: login_fail_alerts(rows_of_keys(
            spark.read.parquet(table_glob(base, "login_events")).select(*columns),
            "user_id", late)))
