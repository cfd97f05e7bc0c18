"""Streaming jobs: stop and restart from the checkpoint, exactly-once sinks,
and equality with their batch forms."""

from __future__ import annotations

import importlib
import os
import tempfile
import time
from functools import partial

import numpy as np
import pandas as pd
import pytest

from eventide.plans import rows, running, words
from eventide.sources.lines import parse_click_lines
from eventide.streaming import jobs

from .compare import assert_same_rows, duck_rows, rows_of
from .conftest import duck_views


def split_into(src: str, name: str, dest: str, parts: int, order: str, first: int) -> None:
    """Writes the first ``first`` of ``parts`` ordered slices of a table as
    part files of ``dest/name`` (the stream input folder)."""
    df = pd.read_parquet(os.path.join(src, f"{name}.parquet")).sort_values(order)
    os.makedirs(os.path.join(dest, name), exist_ok=True)
    bounds = np.linspace(0, len(df), parts + 1).astype(int)
    for i in range(parts):
        chunk = df.iloc[bounds[i]:bounds[i + 1]]
        path = os.path.join(dest, name, f"part-{i:03d}.parquet")
        if i < first and not os.path.exists(path):
            chunk.to_parquet(path, index=False)
            stamp = time.time() - 1000 + i
            os.utime(path, (stamp, stamp))


def newest_first(src: str, *names: str, order: str = "ts") -> str:
    """A folder whose tables come in three part files, the latest event times
    (or largest values of ``order``) first, so that most rows arrive far behind
    the newest one."""
    folder = tempfile.mkdtemp(prefix="late-")
    for name in names:
        df = pd.read_parquet(os.path.join(src, f"{name}.parquet")).sort_values(
            order, ascending=False)
        os.makedirs(os.path.join(folder, name))
        for i, at in enumerate(np.array_split(np.arange(len(df)), 3)):
            path = os.path.join(folder, name, f"part-{i:03d}.parquet")
            df.iloc[at].to_parquet(path, index=False)
            os.utime(path, (time.time() - 1000 + i,) * 2)
    return folder


@pytest.fixture()
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_count_stream_survives_restart(spark, duck, source):
    folder, out = tempfile.mkdtemp(prefix="wc-in-"), tempfile.mkdtemp(prefix="wc-out-")
    split_into(source, "text_lines", folder, 4, "line_no", 2)
    jobs.word_count_stream_job(spark, folder, out=out, max_files=1)
    split_into(source, "text_lines", folder, 4, "line_no", 4)
    got = rows_of(jobs.word_count_stream_job(spark, folder, out=out, max_files=1))
    con = duck_views(duck, source)
    assert_same_rows(got, duck_rows(con, words.RUNNING_WORD_COUNT_SQL), "word count stream")


def test_running_counts_with_the_newest_file_first(spark, duck, source):
    con = duck_views(duck, source)
    folder = newest_first(source, "text_lines", order="line_no")
    got = rows_of(jobs.word_count_stream_job(spark, folder, out=tempfile.mkdtemp(), max_files=1))
    assert_same_rows(got, duck_rows(con, words.RUNNING_WORD_COUNT_SQL), "word count stream")
    folder = newest_first(source, "click_events", order="seq")
    got = rows_of(jobs.user_click_changelog_job(spark, folder, out=tempfile.mkdtemp(), max_files=1))
    assert_same_rows(got, duck_rows(con, running.USER_CLICK_CHANGELOG_SQL), "changelog")


def test_buffered_sink_exactly_once(spark, source):
    folder, out = tempfile.mkdtemp(prefix="buf-in-"), tempfile.mkdtemp(prefix="buf-out-")
    split_into(source, "click_events", folder, 3, "received_at", 2)
    jobs.buffered_click_sink_job(spark, folder, out=out, max_files=1, flush_at_end=False)
    split_into(source, "click_events", folder, 3, "received_at", 3)
    got = jobs.buffered_click_sink_job(spark, folder, out=out, max_files=1)
    exp = pd.read_parquet(os.path.join(source, "click_events.parquet")).drop_duplicates("seq")
    assert_same_rows(rows_of(got), [(r.seq, r.user_name, r.url, r.ts) for r in exp.itertuples()],
                     "buffered sink")
    sizes = jobs.FileGroupSink(f"{out}/sink").write_sizes(spark)
    assert all(s == 10 for s in sizes[:-1]) and 0 < sizes[-1] <= 10


def test_buffered_sink_keeps_many_writes_in_a_file(spark, source, tmp_path):
    clicks = jobs.buffered_click_sink_job(spark, source, out=str(tmp_path)).count()
    sizes = jobs.FileGroupSink(f"{tmp_path}/sink").write_sizes(spark)
    assert sizes == [10] * (clicks // 10) + [clicks % 10] * (clicks % 10 > 0)
    assert len(list(tmp_path.glob("sink/*.json"))) <= 2


def test_buffered_sink_numbers_each_batch_once(spark, tmp_path, monkeypatch):
    """Made-up clicks: some without a user or URL, and each of them twice."""
    clicks = [(i * 7 % 47, None if i % 5 == 0 else f"u{i}", None if i % 3 == 0 else "./a", i) for i in range(47)]
    for i, part in enumerate((clicks[:24], clicks[24:] + clicks)):
        os.makedirs(tmp_path / "click_events", exist_ok=True)
        file = tmp_path / "click_events" / f"{i}.parquet"
        pd.DataFrame(part, columns=["seq", "user_name", "url", "ts"]).to_parquet(file, index=False)
        os.utime(file, (time.time() - 1000 + i,) * 2)
    plans, scans = [], []
    write, scan = jobs.VersionedState.write, partial(jobs.global_running, rows_per_bucket=8)
    monkeypatch.setattr(jobs.VersionedState, "write", lambda self, df, batch_id: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), write(self, df, batch_id)))
    monkeypatch.setattr(jobs, "global_running", lambda *a, **b: (scans.append(b.get("rows")), scan(*a, **b))[1])
    got = jobs.buffered_click_sink_job(spark, str(tmp_path), out=f"{tmp_path}/out", max_files=1)
    assert_same_rows(rows_of(got), clicks, "buffered sink")
    assert jobs.FileGroupSink(f"{tmp_path}/out/sink").write_sizes(spark) == [10, 10, 10, 10, 7]
    assert scans == [24, 27] and len(plans) == 3
    assert not any("Window" in plan for plan in plans)  # the rows left over are found without numbering all


def test_changelog_stream_survives_restart(spark, duck, source):
    folder, out = tempfile.mkdtemp(prefix="cl-in-"), tempfile.mkdtemp(prefix="cl-out-")
    split_into(source, "click_events", folder, 3, "seq", 1)
    jobs.user_click_changelog_job(spark, folder, out=out, max_files=1)
    split_into(source, "click_events", folder, 3, "seq", 3)
    got = rows_of(jobs.user_click_changelog_job(spark, folder, out=out, max_files=1))
    con = duck_views(duck, source)
    assert_same_rows(got, duck_rows(con, running.USER_CLICK_CHANGELOG_SQL), "changelog")


def test_changelog_of_batches_larger_than_a_bucket(spark, duck, source, monkeypatch):
    monkeypatch.setattr(jobs, "keyed_running", partial(jobs.keyed_running, rows_per_bucket=300))
    got = rows_of(jobs.user_click_changelog_job(spark, source))
    assert_same_rows(got, duck_rows(duck_views(duck, source), running.USER_CLICK_CHANGELOG_SQL), "changelog")


def test_topic_etl_restart_equals_batch(spark, source):
    folder, out = tempfile.mkdtemp(prefix="etl-in-"), tempfile.mkdtemp(prefix="etl-out-")
    split_into(source, "click_events", folder, 2, "received_at", 1)
    jobs.click_topic_etl_job(spark, folder, out=out, max_files=1)
    split_into(source, "click_events", folder, 2, "received_at", 2)
    got = rows_of(jobs.click_topic_etl_job(spark, folder, out=out, max_files=1))
    assert_same_rows(got, rows_of(rows.click_topic_values(spark, source)), "click topic")
    sensors = rows_of(jobs.sensor_topic_etl_job(spark, source))
    assert_same_rows(sensors, rows_of(rows.sensor_topic_values(spark, source)), "sensor topic")
    files = rows_of(jobs.click_rolling_file_job(spark, source))
    assert_same_rows(files, [(v,) for _, v in rows_of(rows.click_topic_values(spark, source))],
                     "rolling files")


def test_upsert_rerun_leaves_store_unchanged(spark, source):
    out = tempfile.mkdtemp(prefix="upsert-")
    first = rows_of(jobs.user_latest_url_upsert_job(spark, source, out=out))
    again = rows_of(jobs.user_latest_url_upsert_job(spark, source, out=tempfile.mkdtemp()))
    store = jobs.FileHashStore(f"{out}/store")
    batch_latest = pd.read_parquet(os.path.join(source, "click_events.parquet")).dropna(
        subset=["url"]).sort_values("seq").groupby("user_name").url.last()
    assert sorted(first) == sorted(again) == sorted(batch_latest.items())
    # Re-applying the same upsert to the same store changes nothing.
    before = sorted(rows_of(store.read(spark, "clicks")))
    store.upsert(spark, "clicks", store.entries(spark, "clicks"))
    assert sorted(rows_of(store.read(spark, "clicks"))) == before
    sensors = dict(rows_of(jobs.sensor_latest_upsert_job(spark, source)))
    assert sensors and all(isinstance(v, float) for v in sensors.values())


def test_sliding_top_urls_stream_equals_batch(spark, source):
    from eventide.plans.click_windows import sliding_top_urls_job
    from eventide.streaming.windows import sliding_top_urls_stream

    folder, out = tempfile.mkdtemp(prefix="top-in-"), tempfile.mkdtemp(prefix="top-out-")
    split_into(source, "click_events", folder, 3, "received_at", 3)
    got = rows_of(sliding_top_urls_stream(spark, folder, out=out, max_files=1))
    assert_same_rows(got, rows_of(sliding_top_urls_job(spark, source)), "stream top urls")


def test_sliding_top_urls_stream_counts_clicks_however_late(spark, source):
    from eventide.plans.click_windows import sliding_top_urls_job
    from eventide.streaming.windows import sliding_top_urls_stream

    folder = newest_first(source, "click_events")
    assert_same_rows(rows_of(sliding_top_urls_stream(spark, folder, max_files=1)),
                     rows_of(sliding_top_urls_job(spark, source)), "late clicks")


def _with_closer(source, folder, table, extra):
    """Adds a made-up row far in the future so the watermark passes every
    real row (closing windows, firing timers and expiring pending state)."""
    df = pd.read_parquet(os.path.join(source, f"{table}.parquet"))
    closer = df.iloc[:1].copy()
    for column, value in extra(df).items():
        closer[column] = value
    closer.to_parquet(os.path.join(folder, table, "part-999.parquet"), index=False)


def test_order_click_interval_stream_equals_batch(spark, source):
    from eventide.plans.joins import order_click_interval_job
    from eventide.streaming.joins import order_click_interval_stream

    folder = tempfile.mkdtemp(prefix="oc-in-")
    split_into(source, "click_events", folder, 2, "received_at", 2)
    split_into(source, "purchase_orders", folder, 2, "ts", 2)
    got = rows_of(order_click_interval_stream(spark, folder, out=tempfile.mkdtemp(), max_files=1))
    assert_same_rows(got, rows_of(order_click_interval_job(spark, source)), "interval stream")


def test_reconciliation_stream_equals_batch(spark, source):
    from eventide.plans.joins import payment_reconciliation_job
    from eventide.streaming.joins import payment_reconciliation_stream

    folder = tempfile.mkdtemp(prefix="pay-in-")
    split_into(source, "app_payments", folder, 2, "ts", 2)
    split_into(source, "provider_payments", folder, 2, "ts", 2)
    late = lambda df: {"seq": -1, "order_id": "~closer", "ts": df.ts.max() + 10 * 3600 * 1000}
    _with_closer(source, folder, "app_payments", late)
    _with_closer(source, folder, "provider_payments", late)
    got = [r for r in rows_of(payment_reconciliation_stream(
        spark, folder, out=tempfile.mkdtemp(), max_files=1, delay="5 hours"))
        if r[0] != "~closer"]
    assert_same_rows(got, rows_of(payment_reconciliation_job(spark, source)), "reconcile stream")


def test_login_fail_alert_stream_equals_batch(spark, source):
    from eventide.plans.patterns import login_fail_alert_job
    from eventide.streaming.patterns import login_fail_alert_stream

    folder = tempfile.mkdtemp(prefix="login-in-")
    split_into(source, "login_events", folder, 3, "seq", 3)
    _with_closer(source, folder, "login_events",
                 lambda df: {"seq": -1, "user_id": "~closer", "event_type": "success",
                             "ts": df.ts.max() + 10 * 3600 * 1000})
    got = [r for r in rows_of(login_fail_alert_stream(
        spark, folder, out=tempfile.mkdtemp(), max_files=1, delay="5 hours")) if r[0] != "~closer"]
    assert_same_rows(got, rows_of(login_fail_alert_job(spark, source)), "login stream")


def test_merged_watermark_stream_equals_batch(spark, source):
    from eventide.plans.lateness import merged_stream_watermark_job
    from eventide.streaming.lateness import merged_stream_watermark_stream

    folder = tempfile.mkdtemp(prefix="mw-in-")
    tables = {t: pd.read_parquet(os.path.join(source, f"{t}.parquet"))
              for t in ("click_events", "click_lines")}
    arrivals = pd.concat([t.received_at for t in tables.values()]).sort_values()
    cuts = [arrivals.iloc[int(len(arrivals) * q)] for q in (1 / 3, 2 / 3)]
    for name, df in tables.items():
        os.makedirs(os.path.join(folder, name))
        edges = [arrivals.iloc[0] - pd.Timedelta(1, "s")] + cuts + [arrivals.iloc[-1]]
        for i in range(3):
            part = df[(df.received_at > edges[i]) & (df.received_at <= edges[i + 1])]
            path = os.path.join(folder, name, f"part-{i:03d}.parquet")
            part.to_parquet(path, index=False)
            os.utime(path, (time.time() - 1000 + i, time.time() - 1000 + i))
    got = rows_of(merged_stream_watermark_stream(spark, folder, out=tempfile.mkdtemp(),
                                                 max_files=1))
    assert_same_rows(got, rows_of(merged_stream_watermark_job(spark, source)), "merged stream")


def test_late_url_counts_stream_equals_batch(spark, source):
    from eventide.plans.lateness import late_url_counts_job
    from eventide.streaming.lateness import late_url_counts_stream

    folder = tempfile.mkdtemp(prefix="late-in-")
    split_into(source, "click_lines", folder, 3, "line_no", 3)
    got = rows_of(late_url_counts_stream(spark, folder, out=tempfile.mkdtemp(), max_files=1))
    assert_same_rows(got, rows_of(late_url_counts_job(spark, source)), "late counts stream")


def reversed_parts(source: str, name: str, order: str) -> str:
    """A folder with table ``name`` as a folder of six part files whose file
    times run against row order."""
    folder = tempfile.mkdtemp(prefix="parts-")
    df = pd.read_parquet(os.path.join(source, f"{name}.parquet")).sort_values(order)
    os.makedirs(os.path.join(folder, f"{name}.parquet"))
    for i, at in enumerate(np.array_split(np.arange(len(df)), 6)):
        path = os.path.join(folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        df.iloc[at].to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (time.time() - 1000 - i,) * 2)
    return folder


def test_folder_table_out_of_order_loses_no_click(spark, source):
    folder = reversed_parts(source, "click_events", "received_at")
    got = rows_of(jobs.click_topic_etl_job(spark, folder, max_files=1))
    assert_same_rows(got, rows_of(jobs.click_topic_etl_job(spark, source)), "clicks")
    clicks = pd.read_parquet(os.path.join(source, "click_events.parquet"))
    assert sorted(r[0] for r in got) == sorted(clicks.seq.unique())


def test_upserts_keep_the_latest_row_out_of_order(spark, source):
    folder = reversed_parts(source, "sensor_lines", "line_no")
    assert_same_rows(rows_of(jobs.sensor_latest_upsert_job(spark, folder, max_files=1)),
                     rows_of(jobs.sensor_latest_upsert_job(spark, source)), "sensors")


def test_parsed_topic_records_and_quarantine_hold_every_record(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    got = jobs.topic_source_parse(spark, base, out=str(tmp_path))
    parsed = parse_click_lines(spark.read.parquet(f"{base}/click_lines.parquet"))
    expected = parsed.where("valid").select("line_no", "user_name", "url", "ts")
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    assert got.count() + spark.read.parquet(f"{tmp_path}/quarantine").count() == parsed.count()
