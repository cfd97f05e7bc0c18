"""Exact k-means over vectors that lie in the order of a Hilbert curve.

Neighbours on the curve share a block, and each block keeps the smallest and
largest value of every component.  A centroid that is farther from this box
than another one can be is nobody's nearest there, so only the remaining
centroids are compared with the block's vectors.  Vectors are compared as
integers: no result depends on the order in which they are summed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import fixed_rows, matrix, summed
from eventide.llm.graph import saved
from eventide.llm.token_files import binary_rows
from eventide.session import ship_package

#: Vectors in a block.
BLOCK = 256
#: Levels of the curve's grid, as bits of each component.
BITS = 2
#: Squared distances of 64 integers up to here fit into 64 bits.
LARGEST = 1 << 28


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of the grid ``cells`` (one row each, values
    below ``2 ** bits``), as rows of bytes that sort like the places."""
    axes = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for axis in axes:  # turn each cube as the curve passes through it
            turned = (axis >> np.uint32(level) & np.uint32(1)).astype(bool)
            swap = np.where(turned, 0, (axes[0] ^ axis) & low).astype(np.uint32)
            axes[0] ^= np.where(turned, low, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip = np.zeros(axes.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= flip
    levels = [(axes >> np.uint32(level) & np.uint32(1)).T for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(levels, axis=1).astype(np.uint8), axis=1)


def _integers(size: int, scale: int):
    """An Arrow function from ``vec_id`` and ``embedding`` to ``vec_id`` and
    ``v``, the integer components of complete vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["embedding"]), size), False))
            x = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
            whole = np.isfinite(x).all(axis=1)
            x = np.floor(x[whole] * scale)
            if len(x) and np.abs(x).max() > LARGEST:
                raise ValueError("a component is too large: squared distances would not fit into 64 bits")
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(whole)), fixed_rows(x.astype(np.int32))], ["vec_id", "v"])

    return run


def _extents(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(size, LARGEST), np.full(size, -LARGEST)
        for batch in batches:
            x = matrix(batch["v"], np.int32, size)
            low, high = np.vstack([low, x]).min(axis=0), np.vstack([high, x]).max(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(low, pa.int64()), pa.array(high, pa.int64())], ["axis", "low", "high"])

    return run


def _places(low: np.ndarray, high: np.ndarray):
    """An Arrow function that adds ``place`` on the curve; the components that
    spread most come first, as the curve separates them best."""
    order = np.argsort(low - high, kind="stable")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["v"], np.int32, len(low)).astype(np.int64)
            cells = ((x - low) << BITS) // (high - low + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, fixed_rows(hilbert_keys(cells[:, order], BITS))], ["vec_id", "v", "place"])

    return run


def _blocks(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["v"], np.int32, size)
            starts = np.arange(0, len(x), BLOCK)
            if len(starts):
                ends = np.append(starts, len(x)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(ends), batch["vec_id"]), binary_rows(ends.astype(np.int64) * size * 4, x),
                     fixed_rows(np.minimum.reduceat(x, starts)), fixed_rows(np.maximum.reduceat(x, starts))], ["ids", "v", "low", "high"])

    return run


def possible(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box (row) and centroid (column), whether a vector in the box can be nearest to it."""
    below, above = low[:, None] - centroids, centroids - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``centroids`` to each row of ``x``, the first on a tie, and its squared distance."""
    if 4 * x.shape[1] * max(np.abs(x).max(), np.abs(centroids).max()) ** 2 < 1 << 53:  # exact in doubles
        y, c = x.astype(np.float64), centroids.astype(np.float64)
        far = (y * y).sum(axis=1, keepdims=True) - 2 * (y @ c.T) + (c * c).sum(axis=1)
    else:
        far = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    best = far.argmin(axis=1)
    return best, far[np.arange(len(x)), best].astype(np.int64)


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, nearest centroids and squared distances of each block."""
    size = centroids.shape[1]
    may = possible(*(matrix(batch[c], np.int32, size).astype(np.int64) for c in ("low", "high")), centroids)
    for i, some in enumerate(may):
        x = np.frombuffer(batch["v"][i].as_buffer(), np.int32).reshape(-1, size).astype(np.int64)
        some = np.flatnonzero(some)
        best, far = nearest(x, centroids[some])
        yield batch["ids"][i].values, x, some[best], far


def totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """For each centroid its vectors' componentwise sum, then their number and
    the sum of their squared distances.  Tasks send one row per value."""
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((k, size + 2), np.int64)
        for batch in batches:
            for _, x, best, far in assigned(batch, centroids):
                for c in np.unique(best):
                    own = best == c
                    found[c] += np.append(x[own].sum(axis=0), [own.sum(), far[own].sum()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["at", "value"])

    return summed(blocks.mapInArrow(run, "at long, value long"), k * (size + 2)).reshape(k, size + 2)


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Clusters of the rows of ``vectors`` (``vec_id``, ``embedding``) whose
    vector has ``size`` components, none null or non-finite; other rows are left
    out.  Components count as ``floor(scale * x)``.

    The first centroids are the ``k`` vectors whose ids have the smallest
    SHA-256 after ``seed:``; null ids come last, and equal ones by content.
    Each of ``rounds`` assigns every vector to its nearest centroid (ties: the
    smaller number) and moves the centroids to the floored means; an empty one
    stays.  Returns one row per vector: ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (sums of it over the cluster
    and over all), and ``centroid_sha256`` of the final centroid's components
    joined by commas.  Repeated rows stay repeated.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(_integers(size, scale), "vec_id long, v binary")
    extents = rows.mapInArrow(_extents(size), "axis long, low long, high long").groupBy("axis").agg(F.min("low"), F.max("high"))
    low, high = np.array(sorted(extents.collect())).reshape(-1, 3).T[1:] if not rows.isEmpty() else np.zeros((2, size), np.int64)
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256).asc_nulls_last(), "v").limit(k)
    centroids = np.array([np.frombuffer(r["v"], np.int32) for r in first.collect()], np.int64).reshape(-1, size)
    # Equal vectors may be very many: their ids spread them over several tasks.
    ordered = rows.mapInArrow(_places(low, high), "vec_id long, v binary, place binary")
    ordered = ordered.repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place")
    blocks = saved(ordered.mapInArrow(_blocks(size), "ids array<long>, v binary, low binary, high binary"), "vector_blocks")
    for _ in range(rounds if len(centroids) else 0):
        found = totals(blocks, centroids)
        some = found[:, size] > 0
        moved = np.where(some[:, None], found[:, :size] // np.maximum(found[:, size:size + 1], 1), centroids)
        if (moved == centroids).all():
            break  # all later rounds would repeat this one
        centroids = moved
    inertia = totals(blocks, centroids)[:, -1] if len(centroids) else np.zeros(0, np.int64)
    digests = pa.array([hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], pa.string())
    names = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, best, far in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(best, pa.int32()), pa.array(far), pa.array(inertia[best]), pa.array(np.full(len(best), inertia.sum())), digests.take(pa.array(best))], names)

    return blocks.mapInArrow(run, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
