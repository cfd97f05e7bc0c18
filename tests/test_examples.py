"""Small worked examples with results derived by hand.  All rows here are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pandas as pd
import pytest

from eventide.plans import click_windows as cw
from eventide.plans import lateness, patterns, running, sql_jobs

from .compare import rows_of

T0 = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)

# (seq, user, url, ts): made-up clicks; the sixth arrives three seconds late,
# and the fifth falls on a window border.
CLICKS = [(1, "pia", "./tea", 500), (2, "otto", "./jam", 2500), (3, "pia", "./tea", 4500),
          (4, "otto", "./tea", 9500), (5, "ines", "./jam", 10000), (6, "mo", "./jam", 7000),
          (7, "otto", "./jam", 12000), (8, "pia", "./tea", 22000)]


def write_tables(**tables: pd.DataFrame) -> str:
    folder = tempfile.mkdtemp(prefix="examples-")
    for name, df in tables.items():
        df.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False,
                      coerce_timestamps="us")
    return folder


def click_table(rows):
    return pd.DataFrame({
        "seq": [r[0] for r in rows], "user_name": [r[1] for r in rows],
        "url": [r[2] for r in rows], "ts": [r[3] for r in rows],
        "received_at": [T0 + dt.timedelta(seconds=r[0]) for r in rows]})


def line_table(lines):
    return pd.DataFrame({"line_no": list(range(len(lines))), "line": lines,
                         "received_at": [T0 + dt.timedelta(seconds=i) for i in range(len(lines))]})


@pytest.fixture(scope="module")
def click_folder():
    return write_tables(click_events=click_table(CLICKS))


def test_group_counts_and_weighted_average(spark, click_folder):
    assert sorted(rows_of(cw.group_count(spark, click_folder))) == [
        ("ines", 1, 1), ("mo", 1, 1), ("otto", 3, 3), ("pia", 3, 3)]
    assert sorted(rows_of(sql_jobs.udaf_weighted_average(spark, click_folder))) == [
        ("ines", 10000), ("mo", 7000), ("otto", 8000), ("pia", 9000)]


def test_moving_average(spark, click_folder):
    got = defaultdict(list)
    for seq, user, ts, avg in sorted(rows_of(running.moving_average(spark, click_folder))):
        got[user].append(avg)
    assert got == {"pia": [500, 2500, 9000], "otto": [2500, 6000, 8000], "ines": [10000], "mo": [7000]}


def test_sliding_top_urls(spark, click_folder):
    got = defaultdict(list)
    for ws, we, rn, url, cnt in sorted(rows_of(cw.sliding_top_urls_job(spark, click_folder))):
        got[we // 1000].append((url, cnt))
    assert dict(got) == {5: [("./tea", 2), ("./jam", 1)], 10: [("./tea", 3), ("./jam", 2)],
                         15: [("./jam", 3), ("./tea", 1)], 20: [("./jam", 2)], 25: [("./tea", 1)],
                         30: [("./tea", 1)]}


def test_tumbling_views_and_visitors(spark, click_folder):
    views = defaultdict(dict)
    for url, cnt, ws, we in rows_of(cw.tumble_url_views(spark, click_folder)):
        views[we // 1000][url] = cnt
    assert views == {10: {"./tea": 3, "./jam": 2}, 20: {"./jam": 2}, 30: {"./tea": 1}}
    visitors = {we // 1000: uv for ws, we, uv in
                rows_of(cw.tumble_unique_visitors(spark, click_folder))}
    assert visitors == {10: 3, 20: 2, 30: 1}


def test_leader_sequence(spark):
    # On a tie, the user who clicked last leads.
    folder = write_tables(click_events=click_table(
        [(i + 1, u, "./x", 700 * (i + 1)) for i, u in enumerate("xxyzyyzzz")]))
    got = [f"{leader}{cnt}" for seq, leader, cnt in
           sorted(rows_of(running.running_leader(spark, folder)))]
    assert got == "x1 x2 x2 x2 y2 y3 y3 z3 z4".split()


def test_late_data_sequence(spark):
    # The third click updates a window that has fired; the last comes after a
    # minute of lateness has passed.
    folder = write_tables(click_lines=line_table(
        [f"pia, ./tea, {t}" for t in (2500, 13000, 6000, 90000, 7500)]))
    firings = sorted((ws, firing, cnt) for url, ws, we, firing, cnt in
                     rows_of(lateness.late_url_counts_job(spark, folder)))
    assert firings[:2] == [(0, 1, 1), (0, 2, 2)]
    assert [r[0] for r in rows_of(lateness.late_rows(spark, folder))] == [4]


def test_window_close_sequence(spark):
    # The watermark is 5 s and 1 ms behind: 16200 moves it to 11199, past the
    # first window's end; the second stays open.
    folder = write_tables(click_lines=line_table(
        [f"otto, ./jam, {t}" for t in (3000, 11000, 9000, 6000, 16200)]))
    got = sorted(rows_of(lateness.tumble_close_report(spark, folder)))
    assert got == [("otto", 0, 10000, 3, 11199), ("otto", 10000, 20000, 2, None)]


def test_login_failures(spark):
    # kit fails, succeeds, then fails three times in a row; lou fails twice.
    rows = [(1, "kit", "fail", 1000), (2, "lou", "fail", 4000), (3, "kit", "fail", 3000),
            (4, "kit", "success", 2000), (5, "lou", "fail", 5000), (6, "kit", "fail", 6500),
            (7, "kit", "fail", 9000)]
    logins = pd.DataFrame(rows, columns=["seq", "user_id", "event_type", "ts"])
    logins["ip_address"] = [f"198.51.100.{s}" for s in logins.seq]
    folder = write_tables(login_events=logins)
    assert rows_of(patterns.login_fail_alert_job(spark, folder)) == [
        ("kit", 3, 3000, 6500, 9000, "198.51.100.7")]
