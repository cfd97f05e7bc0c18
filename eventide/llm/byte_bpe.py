"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into overlapping chunks that are split and encoded in
parallel.  Two neighbours are stitched at the first place in their overlap
where both start a segment: from there on they agree.  Decoding concatenates
the bytes of the ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.segments import SegmentEncoder, ragged
from eventide.llm.token_files import binary_rows
from eventide.llm.words import slices, utf8
from eventide.session import ship_package

#: How the vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk without its overlap, and of the overlap.
CHUNK = 65_536
OVERLAP = 1_024


class Codec:
    """Encoder and decoder for the ranks in one vocabulary file.  The encoder
    is built on first use, so workers that only decode never hold one."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        table = self.table()
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        self.size = np.array([len(t) for t in tokens])
        self.first = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def table(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())}

    @cached_property
    def encode(self) -> SegmentEncoder:
        import tiktoken

        bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.table(), special_tokens={})
        return SegmentEncoder(lambda texts: [bpe.encode_ordinary(t) for t in texts])

    def decode(self, ids: np.ndarray) -> bytes:
        return ragged(self.bytes, self.first[ids], self.size[ids]).tobytes()


@cache
def codec(ranks: bytes) -> Codec:
    """One codec for each vocabulary and worker."""
    return Codec(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default ``byte_bpe_50k.tiktoken`` in the
    folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _whole(ranks: bytes, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            for at, end, data, offsets in slices(batch["text"]):
                ids, ends, _, _ = own.encode(data, offsets)
                columns = {"doc_id": batch["doc_id"][at:end], "ids": binary_rows(ends * 4, ids)}
                if decoded:
                    sizes = np.append(0, np.cumsum(own.size[ids]))
                    columns["decoded"] = binary_rows(sizes[ends], np.frombuffer(own.decode(ids), np.uint8))
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _chunks(ranks: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(ranks).encode
        for batch in batches:
            out = []
            for i, begin in enumerate(batch["begin"].to_pylist()):
                data, offsets = utf8(batch["text"].slice(i, 1))
                ids, _, starts, sizes = encode(data, offsets)
                place = begin + np.cumsum((data & 0xC0) != 0x80)[starts] - 1
                out.append((ids.tobytes(), place.astype(np.int64).tobytes(), sizes.astype(np.int64).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], batch["begin"], *(pa.array([x[k] for x in out], pa.binary()) for k in range(3))],
                ["doc_id", "row", "begin", "ids", "starts", "sizes"])

    return run


def joined(run: list[tuple[np.ndarray, np.ndarray, np.ndarray]], own: Codec) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One chunk for neighbours whose overlaps are each filled by one segment,
    encoded once as one text."""
    texts = [own.decode(ids).decode() for ids, _, _ in run]
    heads = [text[:int(after[1][0] - chunk[1][0])] for text, (chunk, after) in zip(texts, pairwise(run))]
    data = np.frombuffer("".join([*heads, texts[-1]]).encode(), np.uint8)
    ids, _, at, sizes = own.encode(data, np.array([0, len(data)]))
    return ids, run[0][1][0] + np.cumsum((data & 0xC0) != 0x80)[at] - 1, sizes


def stitched(chunks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], own: Codec) -> np.ndarray:
    """Ids of a text from those of its chunks in order; a chunk is its ids,
    the places in the text where its segments start, and their numbers of ids."""
    runs = [chunks[:1]]
    for left, right in pairwise(chunks):
        if len(np.intersect1d(left[1], right[1][1:])):
            runs.append([right])
        else:
            runs[-1].append(right)
    chunks = [run[0] if len(run) == 1 else joined(run, own) for run in runs]
    done = []
    ids, starts, sizes = chunks[0]
    for after, places, counts in chunks[1:]:
        both = np.intersect1d(starts, places[1:])
        if len(both):
            cut = int(sizes[:np.searchsorted(starts, both[0])].sum())
            done.append(ids[:cut])
            k = np.searchsorted(places, both[0])
            ids, starts, sizes = after[int(counts[:k].sum()):], places[k:], counts[k:]
        else:
            ids, starts, sizes = joined([(ids, starts, sizes), (after, places, counts)], own)
    return np.concatenate([*done, ids])


def _stitch(ranks: bytes, decoded: bool):
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["begin"])
        parts = [(np.frombuffer(r["ids"], np.uint32), np.frombuffer(r["starts"], np.int64), np.frombuffer(r["sizes"], np.int64)) for r in rows]
        ids = stitched(parts, codec(ranks))
        columns = {"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "ids": pa.array([ids.tobytes()], pa.binary())}
        return pa.table(columns | ({"decoded": pa.array([codec(ranks).decode(ids)], pa.binary())} if decoded else {}))

    return run


def encode(docs: DataFrame, ranks: bytes, chunk: int = CHUNK, overlap: int = OVERLAP, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``: the ids of its whole text
    as little-endian unsigned 32-bit integers.  A null text counts as empty,
    and an empty text has no ids; repeated rows stay repeated.  With
    ``decoded``, the worker that encodes a text also decodes its ids, as
    ``decode`` does in a pass of its own."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk + overlap
    schema = "doc_id long, ids binary" + ", decoded binary" * decoded
    whole = docs.where(~long).mapInArrow(_whole(ranks, decoded), schema)
    begins = F.sequence(F.lit(0), F.length("text") - overlap - 1, F.lit(chunk))
    parts = docs.where(long).withColumn("row", F.monotonically_increasing_id()).withColumn("begin", F.explode(begins))
    parts = parts.select("doc_id", "row", F.col("begin").cast("long"),
                         F.substring("text", F.col("begin") + 1, F.lit(chunk + overlap)).alias("text"))
    coded = parts.repartition("row", "begin").mapInArrow(
        _chunks(ranks), "doc_id long, row long, begin long, ids binary, starts binary, sizes binary")
    return whole.union(coded.groupBy("row").applyInArrow(_stitch(ranks, decoded), schema))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks)
        for batch in batches:
            texts = [own.decode(np.frombuffer(x.as_buffer(), np.uint32)) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    ship_package(encoded.sparkSession)
    return encoded.mapInArrow(run, f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary")
