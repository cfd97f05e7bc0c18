"""Jobs over the tables of a folder; each takes ``(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, token_files
from eventide.llm.centroids import cluster
from eventide.llm.contamination import contained_items
from eventide.llm.graph import saved
from eventide.llm.language_id import identify_languages
from eventide.llm.lattice_lm import read_pieces, score_texts
from eventide.llm.lexical_search import search
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.nearest import top_scores
from eventide.llm.page_text import extract_text
from eventide.llm.personal_data import KINDS, find_personal_data, written
from eventide.llm.repeated_text import remove_repeats
from eventide.llm.toxicity import score_toxicity
from eventide.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: size of its shingle set, its near-duplicate group at a
    similarity of 0.85, and whether it is the one that stays."""
    return near_duplicates(_table(spark, folder, "documents"), 85).drop("group", "text_hash")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files, read them back, and return each
    document's place and checksum: ``doc_id``, ``start``, ``n_tokens``,
    ``ids_crc32``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    out = run_folder(spark, "token_files")
    token_files.write_tokens(_table(spark, folder, "documents"), out, tokenizer)
    found = token_files.read_tokens(spark, out).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(saved(found, "token_digests")).select("doc_id", "start", "n_tokens", "ids_crc32")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the documents, decode the ids, and return digests of both:
    ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``."""
    found = byte_bpe.encode(_table(spark, folder, "documents"), byte_bpe.read_ranks(), decoded=True)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: one row for each pair."""
    return contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_hash")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels")).withColumnRenamed("row", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-byte strings of earlier ones: sizes, and a
    digest of what remains of each."""
    found = remove_repeats(_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring other embeddings of one in twenty, exactly."""
    return top_scores(_table(spark, folder, "embeddings"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice model,
    beside that of smoothed word frequencies."""
    return score_texts(_table(spark, folder, "documents"), read_pieces())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain
    forms, and all spans."""
    docs = _table(spark, folder, "documents")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select(F.col("row").alias("doc_id"), *counts, F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                                           written(F.col("spans")).alias("spans"))


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in eight clusters around their means."""
    return cluster(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))
