"""Clean a documents table for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents that go
on; the last returns them as token ids.  Every result is written before the
next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe
from eventide.llm.contamination import contained_items
from eventide.llm.graph import saved
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.personal_data import find_personal_data
from eventide.llm.toxicity import score_toxicity


def _without_text(docs: DataFrame) -> Column:
    return F.struct(*(docs[c] for c in docs.columns if c != "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar, learned from ``labels``, lets pass."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = score_toxicity(docs, labels, carry=_without_text(docs), with_text=True).where("predicted = 0")
    return found.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group at a similarity of 0.8, that with the
    smallest id; all documents without words."""
    found = near_duplicates(docs, 80)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    stay = found.where("group is not null").groupBy("group").agg(first).select(
        F.col("first.doc_id").alias("stay_id"), F.col("first.text_hash").alias("stay_hash"))
    hashed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), F.col("text").alias("body"))
    worded = F.coalesce(F.col("body").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = hashed.where(worded).join(stay, F.col("id").eqNullSafe(F.col("stay_id")) & (F.col("hash") == F.col("stay_hash")))
    return kept.dropDuplicates(["id", "hash"]).select("row.*").union(hashed.where(~worded).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold less than 0.8 of every benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = saved(leaks.select(F.col("doc_id").alias("leak_id"), "text_hash").distinct(), "leaks")
    same = docs["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(docs["text"]) == leaks["text_hash"])
    return docs.join(leaks, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the names of the kinds in place of personal data."""
    found = find_personal_data(docs, carry=_without_text(docs), mask=True)
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``text``, decoded from the ids."""
    found = byte_bpe.encode(docs, byte_bpe.read_ranks(), decoded=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
