"""Queries without reference SQL, checked against plain-Python versions of
their rules on the small tables (including the odd copy)."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from eventide.plans import click_windows as cw
from eventide.plans import joins, lateness, rows, running, sensors, sql_jobs

from .compare import _norm, assert_same_rows, rows_of
from .test_functions import java_hash

FOLDERS = ["sf0.001", "odd"]
CTRL = "".join(map(chr, range(33)))
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def clicks(base):
    return table(base, "click_events").drop_duplicates("seq")


def ms(ts):
    return int(pd.Timestamp(ts).value // 1_000_000)


def at_us(us):
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(us))


def parse_sensor(line):
    parts = [p.strip(CTRL) for p in line.split(",")]
    if len(parts) != 3 or not parts[0] or not INT.match(parts[1]) or not DEC.match(parts[2]):
        return None
    value = int(parts[1])
    if not -(1 << 63) <= value < (1 << 63):
        return None
    return parts[0], value, float(parts[2])


def readings(base):
    out = []
    for r in table(base, "sensor_lines").itertuples():
        p = parse_sensor(r.line)
        if p:
            out.append((r.line_no, *p, r.received_at))
    return pd.DataFrame(out, columns=["line_no", "sensor_id", "reading_ts", "temperature",
                                      "received_at"]).sort_values("line_no")


@pytest.fixture(params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_casts(spark, base):
    exp = []
    for r in table(base, "sensor_lines").itertuples():
        parts = [p.strip(CTRL) for p in r.line.split(",")]
        piece2 = parts[1] if len(parts) > 1 else None
        piece3 = parts[2] if len(parts) > 2 else None
        ts = int(piece2) if piece2 and INT.match(piece2) and abs(int(piece2)) < (1 << 63) else None
        temp = float(piece3) if piece3 and DEC.match(piece3) else None
        exp.append((r.line_no, ts, None if temp is None else round(temp, 6),
                    None if ts is None else str(ts)))
    assert_same_rows(rows_of(rows.casts(spark, base)), exp, "casts")


def test_format_time(spark, base):
    exp = []
    for r in clicks(base).itertuples():
        d = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=r.ts)
        frac = f"{r.ts % 1000:03d}".rstrip("0") or "0"
        exp.append((r.seq, r.ts, d.strftime("%Y-%m-%d %H:%M:%S") + "." + frac))
    assert_same_rows(rows_of(rows.format_time(spark, base)), exp, "format_time")


def test_conditional_emit_and_routes(spark, base):
    got = rows_of(rows.conditional_emit(spark, base))
    per_seq = defaultdict(list)
    for seq, pos, value in got:
        per_seq[seq].append((pos, value))
    for r in clicks(base).itertuples():
        items = [v for _, v in sorted(per_seq[r.seq])]
        assert items[-1].startswith("Event{user='")
        if r.user_name == "rennick.vale":
            assert items[0] == f"rennick.vale clicks {r.url if r.url is not None else 'null'}"
        elif r.user_name == "odessa.quill":
            assert items[:2] == [r.user_name, r.user_name] and len(items) == 3
        else:
            assert items[0] == r.user_name and len(items) == 2


def test_layout_laws(spark, base):
    by_key = rows_of(rows.layout_by_key(spark, base))
    parts = defaultdict(set)
    for seq, user, url, ts, part in by_key:
        parts[user].add(part)
    assert all(len(p) == 1 for p in parts.values())
    balanced = Counter(r[-1] for r in rows_of(rows.layout_balanced(spark, base)))
    sizes = [balanced.get(i, 0) for i in range(4)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == clicks(base).shape[0]
    custom = rows_of(rows.layout_custom(spark, base))
    assert all(part == seq % 2 for seq, _, _, _, part in custom)


def test_connect_and_union(spark, base):
    rd = readings(base)
    logins = table(base, "login_events")
    got = rows_of(rows.connect_map(spark, base))
    exp = [("sensor", r.line_no, f"Double: {r.temperature!r}") for r in rd.itertuples()] + \
          [("login", r.seq, f"Long: {r.ts}") for r in logins.itertuples()]
    assert_same_rows(got, exp, "connect_map")
    union = rows_of(rows.union_all(spark, base))
    counts = Counter(r[0] for r in union)
    assert counts["events"] == clicks(base).shape[0]


def test_window_collections(spark, base):
    c = clicks(base)
    c["ws"] = c.ts - c.ts % 10000
    exp = []
    for ws, g in c.groupby("ws"):
        users = sorted(set(g.user_name), key=lambda s: s.encode("utf-8"))
        urls = Counter(u for u in g.url if u is not None)
        exp.append((ws, len(users), tuple(sorted(urls.items())), tuple(users), users[0]))
    got = [(a, b, c_, d, e) for a, b, c_, d, e in rows_of(cw.window_collections(spark, base))]
    assert_same_rows(got, exp, "window_collections")


def test_hop_report_matches_ranking(spark, base):
    ranked = defaultdict(list)
    for ws, we, rn, url, cnt in rows_of(cw.sliding_top_urls_job(spark, base)):
        ranked[(ws, we)].append((rn, url, cnt))
    exp = [(ws, we, tuple((u, c) for _, u, c in sorted(v))) for (ws, we), v in ranked.items()]
    assert_same_rows(rows_of(cw.hop_top_n_report(spark, base)), exp, "hop_top_n_report")


def test_approx_distinct_within_bound(spark, base):
    exact = {r[0]: r[2] for r in rows_of(cw.tumble_unique_visitors(spark, base))}
    approx = dict(rows_of(cw.approx_unique_visitors_window(spark, base)))
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    hop = {r[0]: (r[2], r[4]) for r in rows_of(cw.hop_views_per_visitor(spark, base))}
    for ws, pv, ratio in rows_of(cw.approx_views_per_visitor_hop(spark, base)):
        assert pv == hop[ws][0] and abs(ratio - hop[ws][1]) <= 0.1 * hop[ws][1]


def test_merged_watermark(spark, base):
    c = clicks(base)
    merged = [(ms(r.received_at), 0, r.seq, r.ts, "events") for r in c.itertuples()]
    for r in table(base, "click_lines").itertuples():
        parts = [p.strip(CTRL) for p in r.line.split(",")]
        if len(parts) == 3 and parts[0] and parts[1] and INT.match(parts[2]):
            merged.append((ms(r.received_at), 1, r.line_no, int(parts[2]), "lines"))
    arrival = {}
    for r in c.itertuples():
        arrival[("events", r.seq)] = pd.Timestamp(r.received_at).value // 1000
    for r in table(base, "click_lines").itertuples():
        arrival[("lines", r.line_no)] = pd.Timestamp(r.received_at).value // 1000
    merged.sort(key=lambda x: (arrival[(x[4], x[2])], x[1], x[2]))
    best = {"events": None, "lines": None}
    exp = {}
    for _, _, ident, ts, source in merged:
        e, l_ = best["events"], best["lines"]
        exp[(source, ident)] = None if e is None or l_ is None else min(e, l_) - 2001
        best[source] = ts if best[source] is None else max(best[source], ts)
    got = {(r[0], r[1]): r[5] for r in rows_of(lateness.merged_stream_watermark_job(spark, base))}
    assert got == exp


def test_sensor_jobs(spark, base):
    rd = readings(base)
    # running maximum with the current reading's time, and the whole best reading
    best, exp_reduce, exp_roll = {}, [], []
    for r in rd.itertuples():
        b = best.get(r.sensor_id)
        if b is None or r.temperature > b[0]:
            best[r.sensor_id] = b = (r.temperature, r.reading_ts)
        exp_reduce.append((r.line_no, r.sensor_id, r.reading_ts, round(b[0], 6)))
        exp_roll.append((r.line_no, r.sensor_id, b[1], round(b[0], 6)))
    assert_same_rows(rows_of(running.running_reduce(spark, base)), exp_reduce, "running_reduce")
    assert_same_rows(rows_of(running.sensor_rolling_max_job(spark, base)), exp_roll, "rolling")
    # count-window mean on every second reading
    hist, exp_mean = defaultdict(list), []
    for r in rd.itertuples():
        h = hist[r.sensor_id]
        h.append(r.temperature)
        if len(h) % 2 == 0:
            last = h[-10:]
            exp_mean.append((r.sensor_id, len(h), round(sum(last) / len(last), 6)))
    assert_same_rows(rows_of(sensors.sensor_count_window_mean_job(spark, base)), exp_mean, "mean")
    # arrival-time windows of 15 s
    groups = defaultdict(lambda: [0, 0.0])
    for r in rd.itertuples():
        us = pd.Timestamp(r.received_at).value // 1000
        start = us - us % 15_000_000
        g = groups[(r.sensor_id, start)]
        g[0] += 1
        g[1] += r.temperature
    exp_win = [(s, ms(at_us(st)), ms(at_us(st + 15_000_000)), n, round(t, 6))
               for (s, st), (n, t) in groups.items()]
    got_win = [(a, b, c_, d, round(e, 6)) for a, b, c_, d, e in
               rows_of(sensors.sensor_proctime_window_job(spark, base))]
    assert_same_rows(got_win, exp_win, "proctime windows")
    # arrival-time sessions with a 5 s gap
    sessions_exp = []
    for sid, g in rd.assign(us=rd.received_at.map(lambda t: pd.Timestamp(t).value // 1000)) \
            .sort_values(["us", "line_no"]).groupby("sensor_id"):
        start = last = None
        n = 0
        for us in g.us:
            if start is None or us - last > 5_000_000:
                if start is not None:
                    sessions_exp.append((sid, at_us(start), at_us(last + 5_000_000), n))
                start, n = us, 0
            last, n = us, n + 1
        sessions_exp.append((sid, at_us(start), at_us(last + 5_000_000), n))
    sessions_exp = [tuple(_norm(v) for v in row) for row in sessions_exp]
    assert_same_rows(rows_of(sensors.proctime_session_count(spark, base)), sessions_exp, "sessions")


def reconcile_brute(app, provider, app_wait=5000, provider_wait=2000):
    events = defaultdict(list)
    for seq, order, ts in app:
        events[order].append((ts, 0, seq))
    for seq, order, ts in provider:
        events[order].append((ts, 1, seq))
    out = []
    for order, evs in events.items():
        pend = {0: None, 1: None}
        for ts, side, seq in sorted(evs):
            if pend[0] and ts > pend[0][1] + app_wait:
                out.append((order, "provider_missing", pend[0][0], None, pend[0][1], None))
                pend[0] = None
            if pend[1] and ts > pend[1][1] + provider_wait:
                out.append((order, "app_missing", None, pend[1][0], None, pend[1][1]))
                pend[1] = None
            other = pend[1 - side]
            if other:
                a, p = ((seq, ts), other) if side == 0 else (other, (seq, ts))
                out.append((order, "matched", a[0], p[0], a[1], p[1]))
                pend[1 - side] = None
            else:
                pend[side] = (seq, ts)
        if pend[0]:
            out.append((order, "provider_missing", pend[0][0], None, pend[0][1], None))
        if pend[1]:
            out.append((order, "app_missing", None, pend[1][0], None, pend[1][1]))
    return out


def test_payment_reconciliation(spark, base):
    app = [(r.seq, r.order_id, r.ts) for r in table(base, "app_payments").itertuples()]
    prov = [(r.seq, r.order_id, r.ts) for r in table(base, "provider_payments").itertuples()]
    got = rows_of(joins.payment_reconciliation_job(spark, base))
    assert_same_rows(got, reconcile_brute(app, prov), "reconcile")


def test_reconciliation_example(spark):
    # Made-up orders: either side may come first, and each may be alone.
    app = spark.createDataFrame([(1, "tea", 10_000), (2, "jam", 21_500), (3, "oat", 40_000)],
                                "seq long, order_id string, ts long")
    prov = spark.createDataFrame([(1, "tea", 12_000), (2, "jam", 20_000), (3, "rye", 55_000)],
                                 "seq long, order_id string, ts long")
    got = {(r.order_id, r.outcome) for r in joins.reconcile(app, prov).collect()}
    assert got == {("tea", "matched"), ("jam", "matched"), ("oat", "provider_missing"),
                   ("rye", "app_missing")}


def test_udf_string_hash(spark, base):
    names = set(table(base, "click_events").user_name.dropna())
    exp = [(n, java_hash(n)) for n in names]
    assert_same_rows(rows_of(sql_jobs.udf_string_hash(spark, base)), exp, "hash")


def test_state_history(spark, base):
    c = clicks(base).sort_values("seq")
    seen, exp = defaultdict(list), []
    for r in c.itertuples():
        seen[r.user_name].append(r.seq)
        exp.append((r.seq, r.user_name, tuple(seen[r.user_name])))
    assert_same_rows(rows_of(running.state_history(spark, base)), exp, "history")


def test_custom_layout_writes_every_partition(spark, data_root):
    import tempfile

    from eventide.sources.tables import read_table

    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "logins")
    logins = read_table(spark, os.path.join(data_root, "sf0.001"), "login_events",
                        ["seq", "user_id", "event_type", "ts"])
    got = rows.layout(logins, 4, "custom", "CAST(pmod(seq, 2) AS INT)", out=out)
    assert sorted(d for d in os.listdir(out) if d.startswith("part=")) == [
        f"part={i}" for i in range(4)]
    assert Counter(r[-1] for r in rows_of(got)).keys() <= {0, 1}
