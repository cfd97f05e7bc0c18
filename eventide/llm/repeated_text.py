"""Passages that an earlier document already holds, removed byte by byte.

Positions are ranked by growing prefixes, as in prefix doubling of a suffix
array, and drop out as soon as their prefix is unique.  The first rank covers
25 bytes and is needed only at anchors: the smallest hash in every window of a
50-byte string, so equal strings have equal anchors.  The second rank covers
the 75 bytes around an anchor.  Where that still differs between documents,
each 50-byte string holds the anchor and 13 bytes on one side of it, so only
sides that several documents share go on.  For these both 25-byte halves of
each string decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import discard, saved
from eventide.llm.words import Ranges, mix, slices
from eventide.session import ship_package

#: Bytes of a repeated string, and of a first-rank prefix.
LENGTH = 50
HALF = LENGTH // 2
#: Bytes on one side of an anchor that a 50-byte string around it holds at least.
SIDE = (LENGTH - HALF + 1) // 2
#: Bits per value, and most bits, of the filters that keep unique positions out
#: of a shuffle; a fuller filter lets more rows through and changes no result.
BITS_EACH, MOST_BITS = 16, 1 << 29


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


class Anchors:
    """Anchors of the rows of a slice: places, rows and first ranks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.ranges, self.offsets, n = Ranges(data), offsets, len(data)
        self.place = self.row = np.zeros(0, np.int64)
        self.rank = np.zeros(0, np.uint64)
        if n < LENGTH:
            return
        sums = self.ranges.sums
        ranks = (sums[HALF:] - sums[:-HALF]) * self.ranges.shift[:n - HALF + 1] * np.uint64(0x9FB21C651E98DF25)
        ranks ^= ranks >> np.uint64(32)
        least = sliding(ranks, LENGTH - HALF + 1, np.minimum)  # of the 50 bytes from each place
        over = (offsets[1:-1, None] - np.arange(1, LENGTH)).ravel()
        least[over[(over >= 0) & (over < len(least))]] = 0  # they would span two rows
        pad = np.zeros(LENGTH - HALF, np.uint64)
        most = sliding(np.concatenate([pad, least, pad]), LENGTH - HALF + 1, np.maximum)
        self.place = np.flatnonzero((ranks == most) & (most > 0))
        self.row = np.searchsorted(offsets, self.place, "right") - 1
        self.rank = ranks[self.place]

    def around(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and rank of the up to 75 bytes around chosen anchors."""
        place, row = self.place[chosen], self.row[chosen]
        start = np.maximum(place - HALF, self.offsets[row])
        end = np.minimum(place + LENGTH, self.offsets[row + 1])
        return start, end, mix(self.ranges(start, end) + (place - start).astype(np.uint64))

    def sides(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of chosen anchors with the bytes before them, and with those
        after them; 0 where the row is too short."""
        place, row = self.place[chosen], self.row[chosen]
        start, end = place - SIDE, place + HALF + SIDE
        left, right = start >= self.offsets[row], end <= self.offsets[row + 1]
        before, after = np.zeros(len(place), np.uint64), np.zeros(len(place), np.uint64)
        before[left] = self.ranges(start[left], place[left] + HALF)
        after[right] = mix(self.ranges(place[right], end[right]))
        return before, after


def spot(row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One 64-bit name for a place in a row."""
    return mix(row.astype(np.int64).view(np.uint64) + mix(place.astype(np.uint64)))


def _filter(names: DataFrame, n: int) -> np.ndarray:
    """Bits set for the ``n`` 64-bit values in the only column of ``names``."""
    size = min(MOST_BITS, max(1 << 20, 1 << (BITS_EACH * n - 1).bit_length()))
    bit = F.col(names.columns[0]).bitwiseAND(size - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    words = names.select(F.shiftright(bit, 6).alias("word"), one.alias("bits"))
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(size // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def _passes(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_among(bits, names))


def _among(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = names & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def _each(work, names: list[str]):
    """An Arrow function that calls ``work(doc, row, data, offsets)`` for each slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row = batch["doc"].to_numpy(), batch["row"].to_numpy()
            for at, end, data, offsets in slices(batch["text"]):
                yield _batch(names, *work(doc[at:end], row[at:end], data, offsets))

    return run


def _extremes(rank, doc):
    """Each distinct rank with its smallest and largest document."""
    if not len(rank):
        return rank, doc, doc
    order = np.argsort(rank, kind="stable")
    rank, doc = rank[order], doc[order]
    begins = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    return rank[begins], np.minimum.reduceat(doc, begins), np.maximum.reduceat(doc, begins)


def _first_ranks(doc, row, data, offsets):
    anchors = Anchors(data, offsets)
    return _extremes(anchors.rank, doc[anchors.row])


def _second_ranks(bits: np.ndarray):
    def work(doc, row, data, offsets):
        anchors = Anchors(data, offsets)
        chosen = _passes(bits, anchors.rank)
        start, end, around = anchors.around(chosen)
        own = anchors.row[chosen]
        return anchors.rank[chosen], around, doc[own], row[own], anchors.place[chosen] - offsets[own], anchors.place[chosen] - start, end - anchors.place[chosen]

    return work


def _at_spots(bits: np.ndarray, row, offsets, anchors: Anchors) -> np.ndarray:
    return _passes(bits, spot(row[anchors.row], anchors.place - offsets[anchors.row]))


def _sides(bits: np.ndarray):
    """Both sides of chosen anchors, with the documents of each."""
    def work(doc, row, data, offsets):
        anchors = Anchors(data, offsets)
        chosen = _at_spots(bits, row, offsets, anchors)
        ranks, docs = np.concatenate(anchors.sides(chosen)), np.tile(doc[anchors.row[chosen]], 2)
        return _extremes(ranks[ranks > 0], docs[ranks > 0])

    return work


def _halves(bits: np.ndarray, sides: np.ndarray, strings: np.ndarray | None = None):
    """Ranks of the 50-byte strings that hold a side in the filter ``sides`` of
    chosen anchors, from the ranks of both halves: the documents of each, or,
    for those that pass the filter ``strings``, every place."""
    def work(doc, row, data, offsets):
        anchors = Anchors(data, offsets)
        chosen = _at_spots(bits, row, offsets, anchors)
        start, end, _ = anchors.around(chosen)
        before, after = ((ranks > 0) & _among(sides, ranks) for ranks in anchors.sides(chosen))
        back = np.arange(LENGTH - HALF + 1)
        starts = anchors.place[chosen][:, None] - back
        held = np.where(back < SIDE, after[:, None], before[:, None])
        starts = np.unique(starts[held & (starts >= start[:, None]) & (starts + LENGTH <= end[:, None])])
        string = mix(anchors.ranges(starts, starts + HALF) + mix(anchors.ranges(starts + HALF, starts + LENGTH)))
        if strings is None:
            return _extremes(string, doc[np.searchsorted(offsets, starts, "right") - 1])
        kept = _passes(strings, string)
        own = np.searchsorted(offsets, starts[kept], "right") - 1
        return string[kept], doc[own], row[own], starts[kept] - offsets[own]

    return work


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            edge = np.zeros(len(data) + 1, np.int32)
            if spans.is_valid:
                start, end = (np.asarray(spans.values.field(k)) for k in (0, 1))
                np.add.at(edge, start, 1)
                np.subtract.at(edge, end, 1)
            gone = np.cumsum(edge)[:-1] > 0
            runs = int((gone & ~np.append(False, gone[:-1])).sum())
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        columns = list(zip(*out, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _longs(*names: str) -> str:
    return ", ".join(f"`{n}` long" for n in names)


def _shared(texts: DataFrame, work, name: str) -> DataFrame:
    """Ranks that ``work`` finds in more than one document, with the ``first`` of these."""
    ranks = texts.mapInArrow(_each(work, ["rank", "low", "high"]), _longs("rank", "low", "high"))
    found = ranks.groupBy("rank").agg(F.min("low").alias("first"), F.max("high").alias("last"))
    return saved(found.where("first < last").drop("last"), name)


def _shared_anchors(texts: DataFrame, ranks: DataFrame) -> DataFrame:
    """Anchors with a shared first rank: those whose surroundings an earlier
    document holds (``covered``), and the first of each surroundings where
    there are several kinds."""
    names = ["rank", "around", "doc", "row", "place", "before", "after"]
    near = saved(texts.mapInArrow(_each(_second_ranks(_filter(ranks.select("rank"), ranks.count())), names), _longs(*names)), "around")
    first = saved(near.groupBy("rank", "around").agg(F.min("doc").alias("first")), "first")
    varied = first.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank", F.lit(True).alias("varied"))
    kinds = saved(first.join(saved(varied, "varied"), "rank", "left").drop("rank"), "kinds")
    found = near.drop("rank").join(kinds, "around").where("first < doc or varied")
    found = saved(found.select("row", "place", "before", "after", (F.col("first") < F.col("doc")).alias("covered")), "anchors")
    discard(near, first, kinds)
    return found


def _shared_strings(texts: DataFrame, spots: DataFrame) -> DataFrame:
    """Starts of the 50-byte strings at ``spots`` that an earlier document
    holds.  Most strings are unique, so only their hashes are compared first,
    and only on sides of an anchor that several documents share."""
    at = _filter(spots.select("row", "place").mapInArrow(_spots, "spot long"), spots.count())
    sides = _shared(texts, _sides(at), "sides")
    shared = _filter(sides.select("rank"), sides.count())
    discard(sides)
    first = _shared(texts, _halves(at, shared), "strings")
    names = ["rank", "doc", "row", "start"]
    again = texts.mapInArrow(_each(_halves(at, shared, _filter(first.select("rank"), first.count())), names), _longs(*names))
    return again.join(first, "rank").where("first < doc").select("row", "start")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from every text each byte covered by a 50-byte string that also
    starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining UTF-8 bytes) for every row.
    Strings are judged on the input, overlaps count, and none crosses
    documents.  Null texts count as empty.  Rows with the same id do not take
    from each other; rows without an id lose and take nothing.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row"))
    texts = docs.where("doc_id is not null and octet_length(text) >= 50").select(F.col("doc_id").alias("doc"), "row", "text")
    anchors = _shared_anchors(texts, _shared(texts, _first_ranks, "ranks"))
    whole = anchors.where("covered").select("row", (F.col("place") - F.col("before")).alias("start"), (F.col("place") + F.col("after")).alias("end"))
    parts = _shared_strings(texts, anchors.where("not covered")).select("row", "start", (F.col("start") + LENGTH).alias("end"))
    spans = whole.union(parts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    # Written before the texts are shuffled, so that both shuffles never fill the disk together.
    spans = saved(spans, "spans")
    discard(anchors)
    rows = docs.join(spans, "row", "left").select("doc_id", F.col("text").cast("binary").alias("text"), "spans")
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch(["spot"], spot(batch["row"].to_numpy(), batch["place"].to_numpy()))
