"""Results do not depend on the session time zone: times are instants and
text is always UTC."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eventide.plans import click_windows, rows, sensors, sql_jobs


def snapshot(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
            else F.col(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_session_time_zone_does_not_change_results(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    jobs = (rows.format_time, rows.click_time_arithmetic, sql_jobs.sql_group_window,
            sql_jobs.sql_cumulate, sensors.sensor_proctime_window_job,
            click_windows.sliding_top_urls_job)
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [snapshot(job(spark, base)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results["UTC"] == results["America/Los_Angeles"] == results["Asia/Kolkata"]
