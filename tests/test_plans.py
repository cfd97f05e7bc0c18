"""Physical plan shapes: no Cartesian products or nested-loop joins, and
Python execution only where a job runs caller or state-machine logic."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from eventide.plans import (click_windows, joins, patterns, rows,
                             words)

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "ArrowAggregatePython", "PythonMapInArrow")
ALLOWED_PYTHON = {"payment_reconciliation_job", "udaf_weighted_average", "partition_map_job",
                  "keyed_process_job"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_and_pushes_filters(spark, data_root):
    text = plan_text(click_windows.sliding_top_urls_job(spark, os.path.join(data_root, "sf0.001")))
    assert "IsNotNull(url)" in text and "user_name" not in text.split("ReadSchema")[1][:200]


def test_sliding_visitors_keep_no_map_of_users_and_windows(spark, data_root):
    df = click_windows.hop_views_per_visitor(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", plan)
    assert grouped and not [keys for keys in grouped if "user_name" in keys and "window_start" in keys]


def test_periodic_views_keep_users_with_equal_ticks_together(spark):
    clicks = [(i, f"user{i}", 1_000 * (i % 4)) for i in range(120)]
    df = click_windows.periodic_views(spark.createDataFrame(clicks, "seq long, user_name string, ts long"), 95_000, 10_000)
    rows = df.select(F.spark_partition_id(), F.col("tick") % 10_000).collect()
    assert len(rows) == 120 * 9
    assert sum(a != b for a, b in zip(rows, rows[1:])) < 4 + spark.sparkContext.defaultParallelism
