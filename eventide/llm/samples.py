"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int) -> Column:
    """Whether a document is never learned from: one in ``folds``, by the
    checksum of its id.  Rows without an id are held out as well."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))


def labelled_sample(docs: DataFrame, label: str, most: int) -> pd.DataFrame:
    """About ``most`` rows of each value of ``label``, with ``label`` and
    ``text``, or all where there are fewer.  A hash of the id chooses them
    while the table is scanned, so no row is shuffled."""
    docs = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = docs.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == row[label], min(1.0, most / row["count"])).otherwise(share)
    chosen = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000)) < share * 1_000_000
    return docs.where(chosen).select(label, "text").toArrow().to_pandas().sort_values([label, "text"], ignore_index=True)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pd.DataFrame:
    """``label`` and ``text`` of about ``most`` documents for each value of
    ``label``, or of all where there are fewer.  A hash of the id chooses among
    the rows of ``labels`` (``doc_id`` and ``label``, neither null); only their texts are then fetched,
    in one scan of ``docs``.  Of rows with equal ids the largest label and the first text count."""
    chosen = F.lit(0.0)
    for row in labels.groupBy(label).count().collect():
        chosen = F.when(F.col(label) == row[label], min(1.0, most / row["count"])).otherwise(chosen)
    ids = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chosen * 1_000_000).groupBy("doc_id").agg(F.max(label).alias(label))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(ids), "doc_id")
    rows = rows.groupBy("doc_id", label).agg(F.min("text").alias("text"))
    return rows.select(label, "text").toArrow().to_pandas().sort_values([label, "text"], ignore_index=True)
