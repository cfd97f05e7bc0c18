"""Token-id files for training.

Ids are renumbered by falling frequency over all documents, so common ones
need one byte.  Each value takes one to four whole bytes; its length stands
apart in two bits of a control byte, four values to a control byte.  A table
of the 256 control bytes decodes them in bulk.

A folder holds ``tokens`` (Parquet, one row per document in ascending
``doc_id``: ``part``, ``place`` (rises through the folder), ``doc_id``,
``n_tokens``, ``control``, ``data``) and ``ranks`` (``rank``, ``id``, ``count``).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.graph import discard, saved
from eventide.llm.segments import SegmentEncoder
from eventide.llm.words import slices, utf8
from eventide.session import ship_package

#: Bytes of text or ids handled at a time.
SLICE = 1 << 22
#: Appended to every document.
END = 0
#: The four value lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def binary_rows(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """A binary value for each range of bytes between ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of each row of unsigned 32-bit values."""
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    count = np.diff(offsets)
    control = np.append(0, np.cumsum(-(-count // 4)))  # each row fills its last control byte
    padded = np.zeros(control[-1] * 4, np.uint8)
    padded[np.arange(len(values)) + np.repeat(4 * control[:-1] - offsets[:-1], count)] = size - 1
    codes = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    ends = np.append(0, np.cumsum(size))[offsets]
    return binary_rows(control, codes), binary_rows(ends, data)


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` gave."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    padded = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.uint32)
    at = np.cumsum(size) - size
    value = padded[at]
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        value[more] |= padded[at[more] + k] << np.uint32(8 * k)
    return value


@cache
def encoder(tokenizer: str) -> SegmentEncoder:
    """One encoder for each tokenizer file's text and worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(tokenizer)
    own.encode_special_tokens = True  # their strings in a text are ordinary text
    return SegmentEncoder(lambda texts: [e.ids for e in own.encode_batch_fast(texts, add_special_tokens=False)])


def _encode(tokenizer: str, width: np.dtype):
    """An Arrow function from ``doc_id`` and ``text`` to ``doc_id`` and ``ids``, integers of ``width``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in slices(batch["text"], SLICE):
                ids, own, _, _ = encoder(tokenizer)(data, offsets)
                ids = np.insert(ids, own[1:], END).astype(width)
                ends = width.itemsize * (own + np.arange(len(own)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][at:end], binary_rows(ends, ids)], ["doc_id", "ids"])

    return run


def _count(width: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(utf8(batch["ids"])[0].view(width), minlength=len(total))
            own[:len(total)] += total
            total = own
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some], pa.int64())], ["id", "count"])

    return run


def _pack(ranks: np.ndarray, width: np.dtype):
    """An Arrow function that renumbers and packs ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in slices(batch["ids"], SLICE):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][at:end], pa.array(np.diff(offsets) // width.itemsize, pa.int64()),
                     *pack(ranks[data.view(width)], offsets // width.itemsize)],
                    ["doc_id", "n_tokens", "control", "data"])

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Encode every whole text (null: empty) with ``tokenizer`` (the text of a
    tokenizer file), append the end id, and write the files to ``folder``, a
    new folder that all executors share.  Rows with equal ``doc_id`` follow
    each other by content; null ids come first."""
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Ids are saved and shuffled in as few bytes as the vocabulary needs.
    largest = max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)
    width = np.dtype("<u2" if largest < 1 << 16 else "<u4")
    coded = saved(docs.mapInArrow(_encode(tokenizer, width), "doc_id long, ids binary"), "token_ids")
    counts = coded.select("ids").mapInArrow(_count(width), "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    counts = counts.toArrow().to_pandas().sort_values(["count", "id"], ascending=[False, True])  # at most one row per vocabulary entry
    ranks = np.zeros(int(counts["id"].max() if len(counts) else 0) + 1, np.uint32)
    ranks[counts["id"]] = np.arange(len(counts), dtype=np.uint32)
    spark.createDataFrame([(r, int(i), int(n)) for r, (i, n) in enumerate(zip(counts["id"], counts["count"], strict=True))],
                          "rank long, id long, count long").coalesce(1).write.parquet(f"{folder}/ranks")
    packed = coded.repartitionByRange("doc_id").mapInArrow(_pack(ranks, width), "doc_id long, n_tokens long, control binary, data binary")
    packed = packed.sortWithinPartitions("doc_id", "n_tokens", "data")
    packed.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
                 "doc_id", "n_tokens", "control", "data").write.parquet(f"{folder}/tokens")
    discard(coded)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files at ``folder``: ``part``, ``place``,
    ``doc_id``, ``n_tokens`` (with the end id) and ``ids`` as little-endian
    unsigned 32-bit integers."""
    ship_package(spark)
    ids = spark.read.parquet(f"{folder}/ranks").orderBy("rank").toArrow().to_pandas()["id"].to_numpy(np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ids[unpack(c, d, n)].astype("<u4").tobytes() for c, d, n in zip(
                *(batch[k].to_pylist() for k in ("control", "data", "n_tokens")), strict=True)]
            kept = ["part", "place", "doc_id", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in kept), pa.array(found, pa.binary())], [*kept, "ids"])

    table = spark.read.parquet(f"{folder}/tokens")
    return table.mapInArrow(run, "part int, place long, doc_id long, n_tokens long, ids binary")


def with_starts(tokens: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before this one, to
    rows with ``part``, ``place`` and ``n_tokens``.  Sums of the parts are
    accumulated first, so each part's rows are scanned on their own."""
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))
    own = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("place")) - F.col("n_tokens")
    return tokens.withColumn("own", own).join(parts, "part").withColumn("start", F.col("before") + F.col("own")).drop("own", "before")
