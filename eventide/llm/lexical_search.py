"""Ranked search for many queries in one pass over the documents.

Queries share words, so they share sums of word scores.  Sets of terms that
occur together in several queries are found first, and each becomes a node
that adds two smaller ones.  For a slice of documents every node's scores are
computed once, level by level, and every query reads its own from one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.arrays import summed
from eventide.llm.words import LOWER, Lookup, Ranges, slices, utf8, word_bounds
from eventide.session import ship_package

#: Byte values between terms: all but digits, letters and those of non-ASCII characters.
OUTSIDE = np.ones(256, dtype=bool)
OUTSIDE[48:58] = OUTSIDE[65:91] = OUTSIDE[97:123] = OUTSIDE[128:] = False
#: Items and distinct terms that one pass over the documents searches for.
ITEMS = 1_000
TERMS = 4_000
#: Scores held at a time, as nodes times documents.
CELLS = 1 << 21
#: Pairs looked at for each node in one round of pairing.
PAIRS = 20
#: Parts that rank an item's documents before they are ranked as a whole.
PARTS = 32


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all terms of the rows, and each row's offsets in them."""
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, offsets, OUTSIDE)
    return Ranges(data)(starts, ends), rows


def blocks(items: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and distinct terms of the items, in blocks of bounded size; an item
    with more than ``TERMS`` terms is a block of its own."""
    ids, sets, seen = [], [], np.zeros(0, np.uint64)
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        own = np.unique(terms(*utf8(pa.array([row["text"]], pa.string())))[0])
        both = np.union1d(seen, own)
        if ids and (len(ids) == ITEMS or len(both) > TERMS):
            yield ids, sets
            ids, sets, both = [], [], own
        ids.append(row["item_id"])
        sets.append(own)
        seen = both
    if ids:
        yield ids, sets


class SharedSums:
    """The nodes that lead from terms to items.

    ``node`` has each term's first node: terms of the same items share one.
    Each of ``levels`` holds the nodes that two earlier ones add up to, and
    ``last`` has the node of each item (-1: it has no term).
    """

    def __init__(self, sets: list[np.ndarray]):
        self.terms = np.unique(np.concatenate(sets))
        uses = np.zeros((len(self.terms), len(sets)), bool)
        for i, own in enumerate(sets):
            uses[np.searchsorted(self.terms, own), i] = True
        uses, self.node = np.unique(uses, axis=0, return_inverse=True)
        self.first, self.levels = len(uses), []
        while len(pairs := self.pairs(uses)):
            a, b = pairs.T
            both = uses[a] & uses[b]
            self.levels.append((a, b))
            uses[a] &= ~both
            uses[b] &= ~both
            uses = np.concatenate([uses, both])
        self.size = len(uses)
        self.last = np.where(uses.any(axis=0), uses.argmax(axis=0), -1) if len(uses) else np.full(len(sets), -1)

    @staticmethod
    def pairs(uses: np.ndarray) -> np.ndarray:
        """Disjoint pairs of nodes that items still need together, those of the most items first."""
        live = np.flatnonzero(uses.any(axis=1))
        some = uses[live].astype(np.float32)
        together = np.triu(some @ some.T, 1).ravel()
        most = min(PAIRS * len(live), len(together))
        best = np.argpartition(-together, most - 1)[:most] if most else np.zeros(0, np.int64)
        best = best[together[best] > 0]
        taken, found = set(), []
        for at in best[np.lexsort([best, -together[best]])].tolist():
            a, b = divmod(at, len(live))
            if a not in taken and b not in taken:
                taken |= {a, b}
                found.append((live[a], live[b]))
        return np.array(found, np.int64).reshape(-1, 2)

    def __call__(self, values: np.ndarray, term: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Scores of all items (rows) in ``rows`` documents (columns), from the value of each term in each document."""
        sums = np.zeros((self.size + 1, rows), np.int64)  # the last stays 0, for items without terms
        sums[:self.first] = np.bincount(self.node[term] * rows + row, values, self.first * rows).reshape(-1, rows)
        at = self.first
        for a, b in self.levels:
            sums[at:at + len(a)] = sums[a] + sums[b]
            at += len(a)
        return sums[self.last]


class Best:
    """The highest-scoring documents of each item so far."""

    def __init__(self, items: int, most: int):
        self.most = most
        self.least = np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        self.item, self.doc = np.append(self.item, item), np.append(self.doc, docs[at])
        self.score = np.append(self.score, scores[item, at])
        if len(self.item) > 4 * self.most * len(self.least):
            self.prune()

    def prune(self) -> None:
        order = np.lexsort([self.doc, -self.score, self.item])
        item = self.item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[place < self.most]
        self.least[item[place == self.most - 1]] = self.score[order][place[place < self.most] == self.most - 1]
        self.item, self.doc, self.score = self.item[order], self.doc[order], self.score[order]


def _count(wanted: Lookup):
    """An Arrow function that counts documents with terms, all terms, and the documents of each wanted term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2 + len(wanted.keys), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                hashes, rows = terms(data, offsets)
                found[:2] += np.count_nonzero(np.diff(rows)), len(hashes)
                at, term = wanted(hashes)
                pairs = np.unique((np.searchsorted(rows, at, "right") - 1) * len(wanted.keys) + term)
                found[2:] += np.bincount(pairs % max(1, len(wanted.keys)), minlength=len(wanted.keys))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["at", "value"])

    return run


def _search(wanted: Lookup, sums: SharedSums, weights: np.ndarray, docs: int, total: int, most: int):
    """An Arrow function from documents to the best ones of each item."""
    last = np.iinfo(np.int64).max  # stands for a null id

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(sums.last), most)
        step = max(1, CELLS // (sums.size + len(weights)))
        for batch in batches:
            ids = batch["doc_id"].fill_null(last).to_numpy()
            for first, end, data, offsets in slices(batch["text"]):
                hashes, rows = terms(data, offsets)
                length = 50 + 50 * np.diff(rows) * docs // total
                at, term = wanted(hashes)
                row = np.searchsorted(rows, at, "right") - 1
                for begin in range(0, end - first, step):
                    n = min(step, end - first - begin)
                    own = slice(*np.searchsorted(row, [begin, begin + n]))
                    times = np.bincount(term[own] * n + row[own] - begin, minlength=len(weights) * n)
                    some = np.flatnonzero(times)
                    times, (kind, place) = times[some], np.divmod(some, n)
                    values = weights[kind] * (1_000_000_000 * times // (1000 * times + 20 * length[begin + place]))
                    best.add(sums(values, kind, place, n), ids[first + begin:first + begin + n])
        best.prune()
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.doc, mask=best.doc == last), pa.array(best.score)], ["item", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` highest-scoring rows of ``docs`` (``doc_id``, ``text``) for
    every row of ``items`` (``item_id``, ``text``): ``item_id``, ``rank`` (from
    1), ``doc_id``, ``score`` (above 0).  Equal scores rank by ``doc_id``, null
    ids last.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case.  An item's term adds more the rarer it is among the documents
    and the larger its share of the text.  Null and empty texts have no terms:
    such items return nothing, and such documents are never returned.  Repeated
    documents are ranked side by side, and each repeated item on its own.
    Each block of items is one search over all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, sets in blocks(items):
        sums = SharedSums(sets)
        wanted = Lookup(sums.terms)
        n, total, *found = summed(docs.select("text").mapInArrow(_count(wanted), "at long, value long"), 2 + len(sums.terms)).tolist()
        if not total or not found:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in found])
        ranked = docs.mapInArrow(_search(wanted, sums, weights, n, total, most), "item long, doc_id long, score long").withColumn("part", F.spark_partition_id() % PARTS)
        for keys in (["item", "part"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
            ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
        results = results.union(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results
