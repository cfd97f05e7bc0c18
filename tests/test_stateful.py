"""Streams with timers and keyed state: late rows correct what was reported,
and the result does not depend on how the input is cut."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.plans import joins, running
from eventide.streaming import reports, rules, timers
from eventide.streaming.joins import payment_reconciliation_stream

from .compare import assert_same_rows, duck_rows, rows_of
from .conftest import duck_views
from .test_streaming import newest_first, source, split_into


@pytest.mark.parametrize(("job", "sql", "tables"), [
    (reports.click_windows_stream_job, reports.CLICK_WINDOWS_STREAM_SQL, ["click_events"]),
    (rules.rule_alert_stream_job, joins.ACTION_RULE_ALERT_SQL, ["user_actions"]),
    (timers.event_timers_stream, running.EVENT_TIMERS_SQL, ["click_events"]),
    (timers.processing_timers_stream, running.PROCESSING_TIMERS_SQL, ["click_events"]),
])
def test_newest_rows_first(spark, duck, source, job, sql, tables):
    folder = newest_first(source, *tables)
    if job is rules.rule_alert_stream_job:
        later = pd.read_parquet(os.path.join(source, "action_rules.parquet")).sort_values("valid_from", ascending=False)
        os.makedirs(f"{folder}/action_rules")
        for i in range(len(later)):  # one more rule with every micro-batch
            later.iloc[i:i + 1].to_parquet(f"{folder}/action_rules/{i}.parquet", index=False)
    assert_same_rows(rows_of(job(spark, folder, max_files=1)), duck_rows(duck_views(duck, source), sql), job.__name__)


def test_reports_go_on_after_a_restart(spark, duck, source):
    folder, out = tempfile.mkdtemp(prefix="windows-in-"), tempfile.mkdtemp(prefix="windows-out-")
    split_into(source, "click_events", folder, 2, "received_at", 1)
    before = reports.click_windows_stream_job(spark, folder, out=out).count()
    split_into(source, "click_events", folder, 2, "received_at", 2)
    got = rows_of(reports.click_windows_stream_job(spark, folder, out=out))
    assert before < len(got)
    assert_same_rows(got, duck_rows(duck_views(duck, source), reports.CLICK_WINDOWS_STREAM_SQL), "restarted")


def test_windows_are_reported_before_the_input_ends(spark, tmp_path):
    """Made-up clicks: the second file closes two sessions, and the last one fills the gap between them."""
    for i, times in enumerate([[1_000, 2_500, 6_000], [900_000], [900_500], [4_400, 1_800_000]]):
        frame = pd.DataFrame({"seq": np.arange(len(times)) + 10 * i, "user_name": "x", "url": None, "ts": times})
        os.makedirs(tmp_path / "click_events", exist_ok=True)
        frame.to_parquet(tmp_path / f"click_events/{i}.parquet", index=False)
        os.utime(tmp_path / f"click_events/{i}.parquet", (1_000 + i,) * 2)
    out = f"{tmp_path}/out"
    got = reports.click_windows_stream_job(spark, str(tmp_path), out=out, max_files=1).where("report = 'session'")
    spans = got.select(F.unix_millis("window_start"), F.unix_millis("window_end"), "views").collect()
    assert sorted(map(tuple, spans)) == [(1_000, 8_000, 4), (900_000, 902_500, 2), (1_800_000, 1_802_000, 1)]
    told = spark.read.parquet(f"{out}/rows/report=session").orderBy("version", "first").select("first", "end", "views").collect()
    assert [tuple(r) for r in told][:2] == [(1_000, 4_500, 2), (6_000, 8_000, 1)]
    assert (6_000, 8_000, 0) in [tuple(r) for r in told]


@pytest.mark.parametrize("job", [timers.event_timers_stream, timers.processing_timers_stream])
def test_timers_of_many_users_share_state(spark, tmp_path, job):
    """Made-up clicks: one busy user, and many who click once."""
    users = ["busy"] * 2_000 + [f"u{i}" for i in range(2_000)]
    frame = pd.DataFrame({"seq": np.arange(4_000), "user_name": users, "url": None, "ts": np.arange(4_000) // 2})
    frame["received_at"] = pd.to_datetime(frame["ts"], unit="ms", utc=True).astype("datetime64[us, UTC]")
    frame.to_parquet(tmp_path / "click_events.parquet", index=False)
    out = f"{tmp_path}/out"
    got = job(spark, str(tmp_path), out=out).groupBy("kind").count().collect()
    assert dict(map(tuple, got)) == {"arrival": 4_000, "timer": 3_000}
    assert timers.state_of(spark, out, "waiting").count() <= timers.SLOTS


def test_reports_of_many_users_share_state(spark, tmp_path):
    """Made-up clicks: each user clicks twice, 2 s apart."""
    frame = pd.DataFrame({"seq": np.arange(2_000), "url": None, "user_name": [f"u{i % 1_000}" for i in range(2_000)]})
    frame["ts"] = frame["seq"] // 1_000 * 2_000
    frame.to_parquet(tmp_path / "click_events.parquet", index=False)
    out = f"{tmp_path}/out"
    got = reports.click_windows_stream_job(spark, str(tmp_path), out=out).groupBy("report").agg(F.count("*"), F.sum("views")).collect()
    assert sorted(map(tuple, got)) == [("session", 1_000, 2_000), ("user", 1_000, 2_000), ("visitors", 6, 10_000)]
    assert reports.state_of(spark, out, "windows").count() <= timers.SLOTS


def test_payments_of_many_orders_share_state(spark, tmp_path):
    """Made-up payments: every third order lacks its provider's side."""
    app = pd.DataFrame({"seq": np.arange(3_000), "order_id": [f"o{i}" for i in range(3_000)], "ts": np.arange(3_000) * 10})
    app.to_parquet(tmp_path / "app_payments.parquet", index=False)
    paid = app[app["seq"] % 3 > 0]
    paid.assign(seq=paid["seq"] + 5_000, ts=paid["ts"] + 1_000).to_parquet(tmp_path / "provider_payments.parquet", index=False)
    out = f"{tmp_path}/out"
    got = payment_reconciliation_stream(spark, str(tmp_path), out=out).groupBy("outcome").count().collect()
    assert dict(map(tuple, got)) == {"matched": 2_000, "provider_missing": 1_000}
    assert spark.read.format("statestore").load(f"{out}/checkpoint").count() <= timers.SLOTS


def test_payment_numbers_keep_all_digits():
    """Made-up outcomes: one side of each is missing."""
    seq = 2 ** 60 + 1
    frame = joins.outcome_frame([("a", "provider_missing", seq, None, 1, None), ("b", "app_missing", None, seq, None, 1)])
    assert frame["app_seq"][0] == seq and frame["provider_seq"][1] == seq


def test_joined_windows():
    keys = np.array([1, 0, 0, 1, 0])
    windows = np.array([[5, 9, 1], [0, 4, 2], [4, 6, 3], [5, 7, 4], [7, 8, 5]])
    at, found = reports.joined(keys, windows, True)
    assert keys[at].tolist() == [0, 0, 1] and found.tolist() == [[0, 6, 5], [7, 8, 5], [5, 9, 5]]
    at, found = reports.joined(keys, windows, False)
    assert found.tolist() == [[0, 4, 2], [4, 6, 3], [7, 8, 5], [5, 9, 5]]
    assert len(reports.joined(keys[:0], windows[:0], True)[1]) == 0


def test_action_pairs_in_any_order_of_arrival(monkeypatch):
    """Made-up actions, some without a user or an action and some sent twice, stored in small blocks."""
    class Stored(dict):
        exists, containsKey, getValue, updateValue = dict.__len__, dict.__contains__, dict.__getitem__, dict.__setitem__
        get, update = (lambda self: self[0]), (lambda self, value: self.__setitem__(0, value))

    monkeypatch.setattr(rules, "BLOCK", 3)
    rng = np.random.default_rng(3)
    users, actions = np.array([None, "", "a", "b", "busy", "busy", "busy"], object), np.array([None, "x", "y", "z"], object)
    for _ in range(40):
        seq = rng.choice(10 ** 9, 60, replace=False)
        frame = pd.DataFrame({"user_id": rng.choice(users, 60), "seq": seq, "action": rng.choice(actions, 60), "ts": seq * 2})
        sent = frame.iloc[rng.permutation(np.append(np.arange(60), rng.integers(0, 60, 10)))]
        slot, blocks, pairs = Stored(), Stored(), rules.ActionPairs()
        pairs.slot, pairs.blocks = slot, blocks
        cuts = np.sort(rng.integers(1, 70, 6))
        frames = [sent.iloc[a:b] for a, b in zip([0, *cuts], [*cuts, 70]) if a < b]
        told = pd.concat(pairs.handleInputRows((0,), iter(frames), None))
        assert not told.duplicated(["seq", "version"]).any()
        last = told.sort_values("version").drop_duplicates("seq", keep="last").set_index("seq")
        frame = frame.sort_values("seq")
        frame["before"] = frame.groupby("user_id", dropna=False)["action"].shift()
        want = {r.seq: (r.user_id, r.ts, r.before, r.action) for r in frame.itertuples()}
        got = {r.Index: (r.user_id, r.ts, r.action1, r.action2) for r in last.itertuples()}
        plain = lambda rows: {seq: tuple(None if pd.isna(v) else v for v in row) for seq, row in rows.items()}
        assert plain(got) == plain(want)
        assert len(blocks) < 30


def test_actions_of_many_users_share_state(spark, tmp_path):
    """Made-up actions far apart in ``seq``: each user logs in and pays."""
    frame = pd.DataFrame({"seq": np.arange(4_000) * 10 ** 6, "user_id": [f"u{i % 2_000}" for i in range(4_000)]})
    frame["action"], frame["ts"] = np.where(np.arange(4_000) < 2_000, "login", "pay"), np.arange(4_000)
    frame.to_parquet(tmp_path / "user_actions.parquet", index=False)
    pd.DataFrame({"rule_id": [1], "action1": "login", "action2": "pay", "valid_from": 3_000}).to_parquet(tmp_path / "action_rules.parquet", index=False)
    out = f"{tmp_path}/out"
    assert rules.rule_alert_stream_job(spark, str(tmp_path), out=out).count() == 1_000
    assert timers.state_of(spark, out, "slot").count() <= timers.SLOTS
