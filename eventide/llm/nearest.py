"""Exact top-k search by inner product with a pivot table.

Every vector's distances to the pivots are computed once.  The triangle
inequality turns them into the highest score that a query and any candidate of
a tile can reach; a tile holds candidates that are near the same pivot.  The tile
of the highest bound is evaluated first, then all whose bound reaches the k-th
best score found there, so nothing is missed.  The scores of a tile and several
queries come from one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.graph import saved
from eventide.session import ship_package

PIVOTS = 16
#: Vectors that meet in one task: candidates, and queries.
CANDIDATES = 8192
QUERIES = 512
#: Candidates that are ruled out or evaluated together, and queries.
TILE = 256
TOGETHER = 16
_NONE = np.iinfo(np.int64).max  # stands for a null id


def best(queries: dict[str, np.ndarray], others: dict[str, np.ndarray], k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best of ``others`` for each query: places of the queries and of
    the others, and their scores.  Sorted by pivot, more are ruled out."""
    far, starts = others["vector"], np.arange(0, len(others["row"]), TILE)
    nearest, farthest = np.minimum.reduceat(others["pivots"], starts), np.maximum.reduceat(others["pivots"], starts)
    square = np.maximum.reduceat((far ** 2).sum(axis=1), starts)
    for at in range(0, len(queries["row"]), TOGETHER):
        row, own, distance = (queries[name][at:at + TOGETHER] for name in ("row", "vector", "pivots"))
        apart = np.maximum(nearest - distance[:, None], distance[:, None] - farthest).max(axis=2)
        bound = ((own ** 2).sum(axis=1)[:, None] + square - np.maximum(0, apart * (1 - 1e-5) - 1e-2) ** 2) / 2
        score, enough = np.full((len(own), len(far)), -np.inf), np.full(len(own), -np.inf)
        for n, i in enumerate(np.argsort(-bound.max(axis=0))):
            if (bound[:, i] >= enough).any():
                tile = slice(starts[i], starts[i] + TILE)
                score[:, tile] = np.where(row[:, None] == others["row"][tile], -np.inf, own @ far[tile].T)
                if n == 0:
                    enough = _kth(score[:, tile], k)
        one, other = np.nonzero((score >= _kth(score, k)[:, None]) & (score > -np.inf))
        top = np.lexsort([others["vec_id"][other], -score[one, other], one])
        one, other = one[top], other[top]
        first = np.arange(len(one)) - np.searchsorted(one, one) < k
        one, other = one[first], other[first]
        yield at + one, other, score[one, other]


def _kth(score: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th best score of each query, if it has that many."""
    return np.partition(score, -k, axis=1)[:, -k] if score.shape[1] >= k else np.full(len(score), -np.inf)


def _arrays(vectors: pa.Scalar, dim: int) -> dict[str, np.ndarray]:
    table = vectors.values
    read = lambda name, kind: np.frombuffer(b"".join(table.field(name).to_pylist()), kind).reshape(len(table), -1)
    return {"row": table.field("row").to_numpy(), "vec_id": table.field("vec_id").to_numpy(),
            "vector": read("vector", np.float64).reshape(-1, dim), "pivots": read("pivots", np.float32)}


def _by_pivot(vectors: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The vectors near the same pivot together, by their distance from it."""
    order = np.lexsort([vectors["pivots"].min(axis=1), vectors["pivots"].argmin(axis=1)])
    return {name: column[order] for name, column in vectors.items()}


def _prepare(dim: int, pivots: np.ndarray | None):
    """Whole-number vectors padded to ``dim``, with their pivot distances."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            values = np.asarray(lists.flatten()).astype(np.float64)
            sizes = np.asarray(lists.value_lengths()).astype(np.int64)
            vectors = np.zeros((len(lists), dim))
            vectors[np.arange(dim) < sizes[:, None]] = np.floor(64 * values)
            apart = np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1).astype(np.float32) if pivots is not None else vectors
            pack = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vec_id"], pack(vectors), pack(apart)], ["row", "vec_id", "vector", "pivots"])

    return run


def top_scores(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` highest scores of each row whose ``vec_id`` is divisible by
    ``every``, against every other row: ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``.

    A score is the inner product of ``floor(64 * x)`` of both vectors, exact
    below 2**53; ties go to the smaller ``vec_id``.  Vectors that are null or
    hold a null or non-finite component take no part; a shorter one counts as
    ending in zeros.  Rows that share an id are different rows, and each is a
    query of its own.  With fewer than ``k`` others, all are returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = saved(vectors.where(good).select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("vec_id").cast("long"), F.lit(_NONE)).alias("vec_id"),
                                            F.col("embedding").cast("array<double>").alias("embedding")), "vectors")
    count, dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dim = max(1, dim or 0)
    schema = "row long, vec_id long, vector binary, pivots binary"
    chosen = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).mapInArrow(_prepare(dim, None), schema).collect()
    pivots = np.array([np.frombuffer(r.vector, np.float64) for r in chosen]).reshape(-1, dim)
    ready = rows.mapInArrow(_prepare(dim, pivots), schema)
    ready = saved(ready, "pivot_table")

    groups = max(1, math.ceil(count / CANDIDATES))
    packed = F.collect_list(F.struct("row", "vec_id", "vector", "pivots"))
    others = ready.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group")).agg(packed.alias("others"))
    blocks = max(1, math.ceil(count / every / QUERIES))
    asked = ready.where((F.col("vec_id") % every == 0) & (F.col("vec_id") != _NONE))
    asked = asked.groupBy(F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).alias("block")).agg(packed.alias("queries"))
    asked = asked.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(batch["queries"], batch["others"], strict=True):
                own, far = _by_pivot(_arrays(queries, dim)), _by_pivot(_arrays(candidates, dim))
                asker, at, score = map(np.concatenate, zip(*best(own, far, k), strict=True))
                columns = own["row"][asker], own["vec_id"][asker], far["vec_id"][at], score.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "query_id", "vec_id", "score"])

    pairs = asked.join(others, "group").select("queries", "others").repartition(groups * blocks)
    found = pairs.mapInArrow(run, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", F.nullif(F.col("vec_id"), F.lit(_NONE)).alias("vec_id"), "score")
