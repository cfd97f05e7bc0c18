"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a user holding a third of the clicks becomes a single-task
bottleneck.  The helpers here cut the order column into ranges ("buckets")
of bounded size and scan in three steps:

1. within each ``(key, bucket)``, a window computes local running values;
2. a per-``(key, bucket)`` summary, tiny next to the data, is scanned over
   the buckets of each key to get what all earlier buckets contribute;
3. that carry is joined back on ``(key, bucket)`` and combined.

Every task then holds at most one bucket of one key.  The ranges end at
quantiles of the order column, so buckets hold about ``rows_per_bucket`` rows
however unevenly its values lie, with at most ``max_buckets`` buckets.  Global
scans (no key) broadcast their per-bucket summary, whose size is bounded by
``max_buckets``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import python_stage_tasks

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 16
#: Rows per bucket whose order values decide where the buckets end.
SAMPLED = 200
#: Rows of a key whose histories are cut from one array.
HISTORY_ROWS = 4096
BUCKET = "_bucket"

_AGG = {
    "count": lambda c: F.count(c),
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
}
# How per-bucket totals combine into a carry, and how a carry meets a local value.
_CARRY = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def add_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
               max_buckets: int = MAX_BUCKETS, order: Sequence[str] | None = None,
               rows: int | None = None) -> tuple[DataFrame, int]:
    """Adds ``_bucket``, ranges of the whole-numbered ``order_col`` with about
    equal numbers of rows, and returns the number of buckets.  One bucket means
    the data is small enough for a plain window.

    The sizing pass counts distinct values of the full ``order`` key, which is
    unique per row.  Catalyst therefore drops an upstream ``distinct`` (such
    as replay removal) from this pass, which shuffles only the order key.  A
    caller that knows the number of ``rows`` spares the pass.
    Larger data take a second pass for the ends of the ranges: quantiles of
    the rows that a hash of the key picks, about ``SAMPLED`` for each bucket.
    They only shape the ranges; every row is scanned.  Rows with equal
    ``order_col`` share a bucket, and nulls fall into the first.
    """
    key = [F.col(c) for c in (order or [order_col])]
    n = df.agg(F.count_distinct(*key)).first()[0] if rows is None else rows
    buckets = min(max_buckets, max(1, math.ceil(n / max(1, rows_per_bucket))))
    if buckets == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("long")), 1
    one_in = max(1, n // (buckets * SAMPLED))
    picked = df.where(F.pmod(F.xxhash64(*key), F.lit(one_in)) == 0)
    shares = [i / buckets for i in range(1, buckets)]
    ends = picked.agg(F.percentile_approx(order_col, shares, max(10_000, 4 * buckets))).first()[0]
    ends = sorted({int(e) for e in ends or []})
    return df.withColumn(BUCKET, _ends_below(F.col(order_col), ends)), len(ends) + 1


def _ends_below(value: Column, ends: Sequence[int]) -> Column:
    """How many of the sorted ``ends`` are smaller than ``value``, by halving.

    The value is named outside the function of the steps too.  Otherwise Spark
    does not see that the expression needs that column, and may copy it as a
    filter to the other side of a join on the bucket, where the column is
    missing."""
    table = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) < value, at + step).otherwise(at))
    return F.when(value.isNull(), F.lit(0)).otherwise(found).cast("long")


def _with_join_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Adds non-null stand-ins for ``keys``: the key as text (empty when
    null) and a null flag.  Equality on the pair is null-safe equality on the
    key, and because windows, summaries and joins all use these same plain
    columns, a sort-merge join reuses the window's hash partitioning instead
    of shuffling the large side again."""
    names = []
    for i, k in enumerate(keys):
        text = F.col(k) if dict(df.dtypes)[k] == "string" else F.col(k).cast("string")
        df = df.withColumn(f"_jk{i}", F.coalesce(text, F.lit(""))).withColumn(
            f"_jn{i}", F.col(k).isNull())
        names += [f"_jk{i}", f"_jn{i}"]
    return df, names


def keyed_running(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  aggs: Mapping[str, tuple[str, Column]],
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running aggregates per key in ``order``, up to and including each row.

    ``aggs`` maps an output name to ``(kind, expression)`` with kind one of
    ``count``, ``sum``, ``max``, ``min``; nulls are skipped as in SQL.
    ``max``/``min`` accept structs, which gives arg-max style results.
    """
    keys, order = list(keys), list(order)
    data, buckets = add_bucket(df, order[0], rows_per_bucket, order=order)
    if buckets == 1:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        for name, (kind, expr) in aggs.items():
            data = data.withColumn(name, _AGG[kind](expr).over(w))
        return data.drop(BUCKET)
    data, jkeys = _with_join_keys(data, keys)
    part = jkeys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = data
    for name, (kind, expr) in aggs.items():
        local = local.withColumn(f"_loc_{name}", _AGG[kind](expr).over(w))
    totals = data.groupBy(*part).agg(
        *[_AGG[kind](expr).alias(f"_tot_{name}") for name, (kind, expr) in aggs.items()])
    earlier = Window.partitionBy(*jkeys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[
        _CARRY[kind](f"_tot_{name}").over(earlier).alias(f"_car_{name}")
        for name, (kind, _) in aggs.items()])
    out = local.join(carry, part, "left")
    for name, (kind, _) in aggs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_car_{name}"), F.col(f"_loc_{name}")))
    return out.drop(BUCKET, *jkeys, *[f"_loc_{n}" for n in aggs], *[f"_car_{n}" for n in aggs])


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int,
                  payload: Sequence[str], out: str = "prev",
                  rows_per_bucket: int = ROWS_PER_BUCKET,
                  position: str | None = None) -> DataFrame:
    """Adds ``out``: an array of up to ``k`` structs (``payload`` fields) of the
    rows just before each row of its key in ``order``, oldest first.  With
    ``position`` set, also adds that column: the row's 1-based position in
    its key, from the same scan."""
    keys, order, payload = list(keys), list(order), list(payload)
    data, buckets = add_bucket(df, order[0], rows_per_bucket, order=order)
    data = data.withColumn("_rec", F.struct(*[F.col(c) for c in payload]))
    if buckets == 1:
        w = Window.partitionBy(*keys).orderBy(*order)
        data = data.withColumn(out, F.collect_list("_rec").over(w.rowsBetween(-k, -1)))
        if position:
            data = data.withColumn(position, F.row_number().over(w).cast("long"))
        return data.drop(BUCKET, "_rec")
    data, jkeys = _with_join_keys(data, keys)
    part = jkeys + [BUCKET]
    w = Window.partitionBy(*part).orderBy(*order)
    local = data.withColumn("_lprev", F.collect_list("_rec").over(w.rowsBetween(-k, -1))) \
        .withColumn("_lpos", F.row_number().over(w))
    last_first = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
    ordered = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       F.col("_rec").alias("_r"))
    tails = (data.withColumn("_rd", F.row_number().over(last_first))
                 .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*part)))
                 .where(F.col("_rd") <= k)
                 .groupBy(*part)
                 .agg(F.transform(F.sort_array(F.collect_list(ordered)),
                                  lambda x: x["_r"]).alias("_tail"),
                      F.first("_size").alias("_size")))
    earlier = Window.partitionBy(*jkeys).orderBy(BUCKET)
    carry = tails.select(
        *part, F.flatten(F.collect_list("_tail").over(earlier.rowsBetween(-k, -1))).alias("_ctail"),
        F.sum("_size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_cpos"))
    joined = local.join(carry, part, "left")
    full = F.concat(F.coalesce(F.col("_ctail"), F.array().cast(joined.schema["_lprev"].dataType)),
                    F.col("_lprev"))
    start = F.greatest(F.size(full) - F.lit(k) + 1, F.lit(1))
    joined = joined.withColumn(out, F.slice(full, start, F.lit(k)))
    if position:
        joined = joined.withColumn(position, (F.col("_lpos") + F.coalesce(
            F.col("_cpos"), F.lit(0))).cast("long"))
    return joined.drop(BUCKET, *jkeys, "_rec", "_lprev", "_ctail", "_lpos", "_cpos")


def global_running(df: DataFrame, order: Sequence[str], aggs: Mapping[str, tuple[str, Column]],
                   inclusive: bool = True, rows_per_bucket: int = ROWS_PER_BUCKET,
                   rows: int | None = None) -> DataFrame:
    """Running aggregates over all rows in ``order`` (no key).

    With ``inclusive=False`` a row sees only the rows strictly before it.
    ``rows`` is the number of rows, where it is known already.
    """
    order = list(order)
    data, buckets = add_bucket(df, order[0], rows_per_bucket, order=order, rows=rows)
    upper = 0 if inclusive else -1
    if buckets == 1:
        # Bounded by rows_per_bucket rows, so one ordered task is fine.
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
        for name, (kind, expr) in aggs.items():
            data = data.withColumn(name, _AGG[kind](expr).over(w))
        return data.drop(BUCKET)
    w = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = data
    for name, (kind, expr) in aggs.items():
        local = local.withColumn(f"_loc_{name}", _AGG[kind](expr).over(w))
    totals = data.groupBy(BUCKET).agg(
        *[_AGG[kind](expr).alias(f"_tot_{name}") for name, (kind, expr) in aggs.items()])
    # The summary has one row per bucket (at most MAX_BUCKETS), so this
    # unpartitioned window runs on a tiny table and the result is broadcast.
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(BUCKET, *[
        _CARRY[kind](f"_tot_{name}").over(earlier).alias(f"_car_{name}")
        for name, (kind, _) in aggs.items()])
    out = local.join(F.broadcast(carry), BUCKET, "left")
    for name, (kind, _) in aggs.items():
        out = out.withColumn(name, _combine(kind, F.col(f"_car_{name}"), F.col(f"_loc_{name}")))
    return out.drop(BUCKET, *[f"_loc_{n}" for n in aggs], *[f"_car_{n}" for n in aggs])


def keyed_history(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  out: str = "history", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``out``: every ``value`` of the key up to and including the row,
    in ``order`` (the output itself grows quadratically with a key's rows).

    A key's rows are cut into blocks of up to ``HISTORY_ROWS``.  Each block is
    one row with the key's values up to its end, and the histories of its rows
    are slices of them, cut while the rows are returned.  So the blocks of a
    large key are spread over all tasks, and none holds more than the key's
    values and one history.
    """
    keys, size = list(keys), min(HISTORY_ROWS, rows_per_bucket)
    numbered = keyed_running(df, keys, [order], {"_n": ("count", F.lit(1))}, rows_per_bucket)
    row = F.struct("_n", *[F.col(c) for c in df.columns])
    block = F.call_function("div", F.col("_n") - 1, F.lit(size)).alias(BUCKET)
    blocks = numbered.groupBy(*keys, block).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    so_far = Window.partitionBy(*keys).orderBy(BUCKET)
    blocks = blocks.withColumn("_values", F.flatten(F.collect_list(F.col("_rows")[value]).over(so_far)))
    # Small blocks grow into large results, so their number of tasks is fixed.
    tasks = python_stage_tasks(df.sparkSession)
    spread = blocks.select(BUCKET, "_values", "_rows", *keys).repartition(tasks, *keys, BUCKET)
    rows = spread.select("_values", F.explode("_rows").alias("_row"))
    return rows.select("_row.*", F.slice("_values", F.lit(1), F.col("_row._n").cast("int")).alias(out)).drop("_n")


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  out: str) -> DataFrame:
    """Per key, ``value`` of the row with the smallest ``order`` (may be null).

    A partial/final aggregate, so a hot key is combined map-side.
    """
    first = df.groupBy(*keys).agg(
        F.min(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))["v"].alias(out))
    return first


def smallest_at_or_above(values: DataFrame, value: str, thresholds: DataFrame,
                         threshold: str, out: str,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each distinct ``threshold``, the smallest ``value`` that is at or
    above it (null if none): an as-of lookup done as one ordered scan.

    Values and thresholds are merged and scanned in descending order with a
    running minimum over values; a value sorts before an equal threshold.
    The scan is the bucketed global scan, so no task sees more than one
    bucket of the merged data.
    """
    merged = (values.select(F.col(value).cast("long").alias("_v"), F.lit(0).alias("_kind"))
              .distinct()
              .unionByName(thresholds.select(F.col(threshold).cast("long").alias("_v"),
                                             F.lit(1).alias("_kind")).distinct())
              .withColumn("_neg", -F.col("_v")))
    scanned = global_running(merged, ["_neg", "_kind"],
                             {"_best": ("min", F.when(F.col("_kind") == 0, F.col("_v")))},
                             rows_per_bucket=rows_per_bucket)
    return scanned.where(F.col("_kind") == 1).select(F.col("_v").alias(threshold),
                                                     F.col("_best").alias(out))
