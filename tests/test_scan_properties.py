"""Property test: for random small inputs and random bucket sizes, the
bucketed scans equal plain windows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.scan import keyed_running, with_previous

from .compare import assert_same_rows, rows_of

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
              st.one_of(st.none(), st.integers(-20, 20)),
              st.integers(0, 50)),
    min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, rows_per_bucket=st.integers(1, 40))
def test_bucketed_scans_equal_plain_windows(spark, rows, rows_per_bucket):
    df = spark.createDataFrame([(i, k, v, t) for i, (k, v, t) in enumerate(rows)],
                               "seq long, key string, value long, ts long")
    got = keyed_running(df, ["key"], ["seq"], {"s": ("sum", F.col("value")),
                                               "m": ("max", F.col("value"))}, rows_per_bucket)
    w = Window.partitionBy("key").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("*", F.sum("value").over(run).alias("s"), F.max("value").over(run).alias("m"))
    assert_same_rows(rows_of(got.select(*exp.columns)), rows_of(exp), "running")
    prev = with_previous(df, ["key"], ["ts", "seq"], 2, ["seq"], "p", rows_per_bucket,
                         position="n")
    w2 = Window.partitionBy("key").orderBy("ts", "seq")
    lags = F.filter(F.array(F.lag(F.struct("seq"), 2).over(w2), F.lag(F.struct("seq"), 1).over(w2)),
                    lambda x: x.isNotNull())
    exp2 = df.select("*", lags.alias("p"), F.row_number().over(w2).cast("long").alias("n"))
    assert_same_rows(rows_of(prev.select(*exp2.columns)), rows_of(exp2), "previous")
