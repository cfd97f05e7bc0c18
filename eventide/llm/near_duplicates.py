"""Near-duplicate documents by MinHash with tensored banding.

Two collections of half keys are computed per text, each half key from a few
minimum hashes.  Every pair of one half key from either collection is the key
of one hash table, so ``halves`` squared tables cost only ``2 * halves`` half
keys.  Texts that meet in a table form a candidate group; inside a group, full
shingle sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import components, saved
from eventide.llm.words import mix, shingles, slices
from eventide.session import ship_package

#: Half keys per collection, and minimum hashes in each.  At a similarity of
#: 0.85, two texts miss each other in all 256 tables once in 70,000 pairs.
HALVES = 16
ROWS = 4
#: Texts compared in one block of a large candidate group: at least, at most.
BLOCK = (128, 2048)

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 2 * HALVES * ROWS, dtype=np.uint64) | np.uint64(1)
_DIGEST = np.uint64(0xD6E8FEB86659FD93)


def half_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The half keys of each row with shingles: first those of one collection,
    then those of the other."""
    keys = np.zeros((len(offsets) - 1, 2 * HALVES), np.uint64)
    for i, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat(hashes * seed, offsets[:-1])
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + least + np.uint64(i))
    return keys


def digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """16 bytes that name each row's shingle set."""
    one = np.add.reduceat(mix(hashes ^ _DIGEST), offsets[:-1])
    two = np.add.reduceat(mix(hashes * _DIGEST), offsets[:-1])
    both = np.stack([one, two], axis=1).tobytes()
    return [both[i:i + 16] for i in range(0, len(both), 16)]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end, data, offsets in slices(batch["text"]):
            hashes, own = shingles(data, offsets)
            sizes = np.diff(own)
            some = np.flatnonzero(sizes)
            node = np.full(end - at, None, object)
            halves = np.full(end - at, None, object)
            if len(some):
                begins = np.append(own[:-1][some], own[-1])
                node[some] = digests(hashes, begins)
                keys = half_keys(hashes, begins).view(np.int64)
                for i, row in zip(some, keys, strict=True):
                    halves[i] = row
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][at:end], batch["text_hash"][at:end], pa.array(sizes, pa.int64()),
                 pa.array(node, pa.binary()), pa.array(halves, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "halves"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts, each beside its digest."""
    for batch in batches:
        for at, end, data, offsets in slices(batch["text"]):
            hashes, own = shingles(data, offsets)
            keep = np.flatnonzero(np.diff(own))
            if not len(keep):
                continue
            names = digests(hashes, np.append(own[:-1][keep], own[-1]))
            same = [n == w for n, w in zip(names, batch["node"][at:end].take(pa.array(keep)).to_pylist(), strict=True)]
            rows = pa.array(keep[same] + at)
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(rows), batch["component"].take(rows), batch["members"].take(rows),
                 pa.array([hashes[own[k]:own[k + 1]].tobytes() for k in keep[same]], pa.binary())],
                ["node", "component", "members", "hashes"])


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all pairs of sets with
    ``100 * intersection >= percent * union`` connect."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((n, n), np.float32)
    shared = np.flatnonzero(count > 1)
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, len(shared), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((n, min(4096, len(shared) - low)), np.float32)
        block[owner[a:b], column[a:b] - low] = 1
        common += block @ block.T
    total = sizes[:, None] + sizes[None, :] - common
    left, right = np.nonzero(np.triu(100 * common.astype(np.int64) >= percent * total.astype(np.int64), 1))
    parent = list(range(n))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        if (x := top(a)) != (y := top(b)):
            parent[y] = x
            links.append((a, b))
    return links


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(key, nodes: list[bytes], sets: list[bytes]):
            return [(nodes[a], nodes[b]) for a, b in linked([np.frombuffer(s, np.uint64) for s in sets], percent)]

        key, nodes, sets = None, [], []
        for batch in batches:
            found = []
            for cell, node, own in zip(batch["cell"].to_pylist(), batch["node"].to_pylist(),
                                       batch["hashes"].to_pylist(), strict=True):
                if cell != key:
                    found += links(key, nodes, sets) if len(nodes) > 1 else []
                    key, nodes, sets = cell, [], []
                nodes.append(node)
                sets.append(own)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["a", "b"])
        if len(nodes) > 1:
            found = links(key, nodes, sets)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between texts whose distinct
    5-word shingles satisfy ``100 * intersection >= percent * union``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the
    set), ``component_id`` (smallest ``doc_id`` reachable, itself included),
    ``kept`` (``doc_id = component_id``), ``group`` (names the component even
    if no row of it has an id) and ``text_hash`` (``xxhash64`` of the text).
    Texts that are null, empty or without words have no shingle and no link.
    Rows with a null ``doc_id`` take part, but name no component: theirs is
    null if no other row of the group has an id.  Repeated rows stay repeated.

    ``percent`` may be 80 or more; below, the hash tables miss more links.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = saved(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _signatures, "doc_id long, text_hash long, n_shingles long, node binary, halves array<long>"), "signatures")

    # One node for each distinct set, whatever the number of its copies.
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    halves = signed.where("node is not null").select("node", F.posexplode("halves").alias("i", "half")).distinct()
    met = halves.groupBy("i", "half").agg(F.count("*").alias("n")).where("n > 1").select("i", "half")
    met = saved(halves.join(saved(met, "shared"), ["i", "half"]), "halves")
    one = met.where(F.col("i") < HALVES)
    two = met.where(F.col("i") >= HALVES).select("node", F.col("i").alias("j"), F.col("half").alias("other"))
    keyed = one.join(two, "node").select("node", F.xxhash64("i", "half", "j", "other").alias("table_key"))
    least = keyed.groupBy("table_key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    candidates = keyed.join(saved(least, "tables"), "table_key").select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = components(candidates)

    # Compare all texts of a group, in blocks that spread a large group over tasks.
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = saved(groups.join(sizes, "component").join(nodes, "node"), "members")
    texts = signed.where("node is not null").select("doc_id", "node").distinct()
    texts = members.join(texts, "node").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts = docs.select("doc_id", "text").join(texts.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
    sets = texts.select("text", "node", "component", "members").mapInArrow(
        _sets, "node binary, component binary, members long, hashes binary").dropDuplicates(["node"])
    blocks = F.ceil(F.col("members") / F.least(F.lit(BLOCK[1]), F.greatest(F.lit(BLOCK[0]), F.col("members") / 16)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = sets.withColumn("blocks", blocks).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.select("node", "hashes", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_compare(percent), "a binary, b binary")

    # The smallest id of a group of linked sets is that of all their copies.
    joined = components(links).join(nodes, "node")
    joined = joined.join(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    names = nodes.join(joined.select("node", "component", "component_id"), "node", "left")
    names = names.select("node", F.coalesce("component", "node").alias("group"), F.coalesce("component_id", "first_id").alias("component_id"))
    found = signed.join(saved(names, "names"), "node", "left")
    named = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", named.alias("component_id"),
                        F.coalesce(F.col("doc_id") == named, F.lit(False)).alias("kept"), "group", "text_hash")
