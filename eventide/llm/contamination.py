"""Benchmark items that documents contain, by MinHash containment search.

Items are partitioned by size.  An item's sketch is the smallest hashes of its
shingle set, just so many that a document holding the asked share of the item
must hold one of them; so short items are found in texts of any length, and no
leak is missed.  A hit is confirmed on full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.words import Lookup, shingles, slices
from eventide.session import ship_package

#: Shingles of the items that are sent to all tasks at a time, about 32 MB.
BLOCK_SHINGLES = 4_000_000


def sketch_size(n: int, share: float) -> int:
    """Hashes to keep of an item with ``n`` shingles.  All items of a size
    class, the powers of two, keep as many as its largest needs."""
    top = (1 << n.bit_length()) - 1
    return min(n, top - math.ceil(share * top) + 1)


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end, data, offsets in slices(batch["text"]):
            hashes, own = shingles(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"][at:end], pa.array(np.diff(own), pa.int64()),
                 pa.array([hashes[own[i]:own[i + 1]].tobytes() for i in range(end - at)], pa.binary())],
                ["item_id", "n", "hashes"])


def _search(ids: list[int], sets: list[np.ndarray], share: float):
    sketches = [s[:sketch_size(len(s), share)] for s in sets]  # sets are sorted by hash
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
    keys, first, count = np.unique(np.concatenate(sketches), return_index=True, return_counts=True)
    owner = owner[np.argsort(np.concatenate(sketches), kind="stable")]
    first = np.cumsum(count) - count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(keys)
        for batch in batches:
            found = []
            for at, _, data, offsets in slices(batch["text"]):
                hashes, own = shingles(data, offsets)
                hits, key = lookup(hashes)
                rows = np.searchsorted(own, hits, "right") - 1
                for row in np.unique(rows):
                    text = hashes[own[row]:own[row + 1]]
                    near = {i for k in key[rows == row] for i in owner[first[k]:first[k] + count[k]].tolist()}
                    for i in sorted(near):
                        shared = len(np.intersect1d(text, sets[i], assume_unique=True))
                        if shared >= share * len(sets[i]):
                            found.append((at + row, ids[i], shared, len(sets[i])))
            columns = list(zip(*found, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(columns[0], pa.int64())) for c in ("doc_id", "text_hash")), *(pa.array(c, pa.int64()) for c in columns[1:])],
                ["doc_id", "text_hash", "item_id", "n_shared", "n_shingles"])

    return run


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item of which the document
    holds at least ``share`` of the distinct 5-word shingles: ``doc_id``,
    ``text_hash`` (``xxhash64`` of the document's text), ``item_id``, ``n_shared``, ``n_shingles`` (of the item), ``containment``.

    An item of fewer than five words is found only in texts of the same words
    and no more.  Null and empty texts and items match nothing; repeated
    documents or items give repeated rows; no items give no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    sets = items.select(F.col("item_id").cast("long"), "text").mapInArrow(_item_sets, "item_id long, n long, hashes binary").where("n > 0")
    total = sets.agg(F.sum("n")).first()[0] or 0
    blocks = math.ceil(total / BLOCK_SHINGLES)
    found = []
    for block in range(blocks):  # one pass over the documents for each block of items
        rows = sets.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            search = _search([r.item_id for r in rows], [np.frombuffer(r.hashes, np.uint64) for r in rows], share)
            found.append(docs.mapInArrow(search, "doc_id long, text_hash long, item_id long, n_shared long, n_shingles long"))
    if not found:
        found = [docs.select("doc_id", "text_hash", *(F.lit(0).cast("long").alias(c) for c in ("item_id", "n_shared", "n_shingles"))).where("false")]
    return reduce(DataFrame.union, found).withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
