"""The bucketed scans give the same result as one plain window, whatever
the bucket count, on small built rows with ties, nulls and a hot key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import (add_bucket, global_running, keyed_history, keyed_running,
                                     smallest_at_or_above, with_previous)
from eventide.operators.windows import hop, hop_counts
from eventide.plans import joins, patterns

from .compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def events(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "c", None, "é", "𝔘"])
        value = rnd.choice([None, rnd.randint(-5, 50)])
        rows.append((i * 3 + rnd.randint(0, 2) * 1000, key, value, rnd.randint(0, 30)))
    return spark.createDataFrame(rows, "seq long, key string, value long, ts long")


def test_buckets_hold_equal_numbers_of_rows_despite_far_values(spark):
    times = [None, -5, 10 ** 15, *range(20_000), *(40_000 + i * i for i in range(20_000))]
    df = spark.createDataFrame([(t,) for t in times], "ts long")
    data, buckets = add_bucket(df, "ts", rows_per_bucket=1_000)
    ranges = data.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"),
                                         F.max("ts").alias("hi")).orderBy("_bucket").collect()
    assert len(ranges) == buckets == 41
    assert max(r.n for r in ranges) < 1_500 and sum(r.n for r in ranges) == len(times)
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))


@pytest.mark.parametrize("rows_per_bucket", [7, 50, 1 << 20])
def test_keyed_running_matches_window(events, rows_per_bucket):
    got = keyed_running(events, ["key"], ["seq"], {
        "n": ("count", F.lit(1)), "s": ("sum", F.col("value")), "m": ("max", F.col("value")),
        "lo": ("min", F.struct("value", "seq"))}, rows_per_bucket)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    exp = events.select("*", F.count(F.lit(1)).over(w).alias("n"), F.sum("value").over(w).alias("s"),
                        F.max("value").over(w).alias("m"),
                        F.min(F.struct("value", "seq")).over(w).alias("lo"))
    assert_same_rows(rows_of(got.select(*exp.columns)), rows_of(exp), "keyed_running")


@pytest.mark.parametrize("rows_per_bucket", [5, 40, 1 << 20])
def test_with_previous_matches_lag(events, rows_per_bucket):
    got = with_previous(events, ["key"], ["ts", "seq"], 3, ["seq", "value"], "p", rows_per_bucket)
    w = Window.partitionBy("key").orderBy("ts", "seq")
    lags = [F.lag(F.struct("seq", "value"), i).over(w) for i in (3, 2, 1)]
    exp = events.select("*", F.filter(F.array(*lags), lambda x: x.isNotNull()).alias("p"))
    assert_same_rows(rows_of(got.select(*exp.columns)), rows_of(exp), "with_previous")


@pytest.mark.parametrize("rows_per_bucket", [9, 1 << 20])
@pytest.mark.parametrize("inclusive", [True, False])
def test_global_running_matches_window(events, rows_per_bucket, inclusive):
    got = global_running(events, ["seq"], {"m": ("max", F.col("value"))}, inclusive,
                         rows_per_bucket)
    upper = 0 if inclusive else -1
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, upper)
    exp = events.select("*", F.max("value").over(w).alias("m"))
    assert_same_rows(rows_of(got.select(*exp.columns)), rows_of(exp), "global_running")


def test_known_number_of_rows_spares_the_sizing_pass(spark, events):
    spark.sparkContext.setJobGroup("known rows", "")
    got = global_running(events, ["seq"], {"n": ("count", F.lit(1))}, rows=600)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("known rows")
    assert sorted(r.n for r in got.collect()) == list(range(1, 601))


def test_keyed_history_matches_window(events):
    got = keyed_history(events, ["key"], "seq", "seq", "h", rows_per_bucket=11)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    exp = events.select("*", F.collect_list("seq").over(w).alias("h"))
    assert_same_rows(rows_of(got.select(*exp.columns)), rows_of(exp), "keyed_history")


def test_smallest_at_or_above_brute_force(spark):
    rnd = random.Random(3)
    values = [rnd.randint(0, 1000) for _ in range(300)]
    thresholds = [rnd.randint(-10, 1100) for _ in range(100)]
    vdf = spark.createDataFrame([(v,) for v in values], "v long")
    tdf = spark.createDataFrame([(t,) for t in thresholds], "t long")
    got = smallest_at_or_above(vdf, "v", tdf, "t", "best", rows_per_bucket=13)
    exp = [(t, min((v for v in values if v >= t), default=None)) for t in set(thresholds)]
    assert_same_rows(rows_of(got), exp, "smallest_at_or_above")


@pytest.mark.parametrize("rows_per_bucket", [5, 1 << 20])
def test_with_previous_position(events, rows_per_bucket):
    got = with_previous(events, ["key"], ["seq"], 2, ["value"], "p", rows_per_bucket,
                        position="n")
    w = Window.partitionBy("key").orderBy("seq")
    exp = events.select("*", F.row_number().over(w).cast("long").alias("n"))
    assert_same_rows(rows_of(got.select(*exp.columns)), rows_of(exp), "position")


def test_last_pages_and_funnels_do_not_depend_on_bucket_size(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    assert_same_rows(rows_of(joins.order_last_page_job(spark, base, rows_per_bucket=30)),
                     rows_of(joins.order_last_page_job(spark, base)), "last page")
    small = patterns.purchase_funnel_job(spark, base, str(tmp_path), rows_per_bucket=30)
    assert_same_rows(rows_of(small), rows_of(patterns.purchase_funnel_job(spark, base)), "funnel")


@pytest.mark.parametrize("size,slide", [(10, 5), (10, 4), (7, 7), (3, 5)])
def test_counts_by_slice_equal_counts_of_copied_rows(spark, size, slide):
    rows = spark.range(-40, 60, 3).selectExpr("id AS ts", "id % 2 AS k")
    copied = hop(rows, "ts", size, slide).groupBy("k", "window_start", "window_end").count()
    assert sorted(copied.collect()) == sorted(hop_counts(rows, ["k"], "ts", size, slide).collect())


def test_histories_of_one_large_key_are_made_by_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("id AS seq", "'k' AS key")
    found = keyed_history(rows, ["key"], "seq", "seq", "h")
    found = found.select("seq", F.size("h").alias("n"), F.element_at("h", -1).alias("last"), F.spark_partition_id().alias("task"))
    found = found.agg(F.count_if(F.expr("n = seq + 1 AND last = seq")), F.count_distinct("task")).first()
    assert found[0] == 20_000 and found[1] > 1
