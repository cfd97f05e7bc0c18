"""Word counts over text lines.

Words are cut at single spaces after trailing spaces are removed, so runs
of spaces give empty words and tabs or punctuation stay inside words.  The
batch count is an explode followed by a partially aggregated group-by, so
frequent words are pre-combined in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import words
from eventide.operators.scan import ROWS_PER_BUCKET, keyed_running
from eventide.session import run_folder
from eventide.sources.tables import read_table


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: ``line_no, pos, word``."""
    return lines.select("line_no", F.posexplode(words(F.col("value"))).alias("pos", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_batch_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Count every word of the text lines and write the counts as a Parquet
    table; returns the table as read back."""
    out = out or run_folder(spark, "word_count_batch")
    counts = word_counts(read_table(spark, base, "text_lines", ["line_no", "value"]))
    counts.write.mode("overwrite").parquet(f"{out}/word_counts")
    return spark.read.parquet(f"{out}/word_counts")


WORD_COUNT_SQL = r"""
WITH w AS (SELECT unnest(string_split(regexp_replace(value, ' +$', ''), ' ')) AS word
           FROM text_lines WHERE regexp_replace(value, ' +$', '') <> '')
SELECT word, count(*) AS n FROM w GROUP BY word"""


def running_word_count(spark: SparkSession, base: str,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Count so far of each word at each occurrence, in ``(line_no, pos)``
    order (the batch form of the streaming word count)."""
    occ = word_occurrences(read_table(spark, base, "text_lines", ["line_no", "value"]))
    return keyed_running(occ, ["word"], ["line_no", "pos"], {"n": ("count", F.lit(1))},
                         rows_per_bucket).select("line_no", "pos", "word", "n")


RUNNING_WORD_COUNT_SQL = r"""
WITH s AS (SELECT line_no, string_split(regexp_replace(value, ' +$', ''), ' ') AS parts
           FROM text_lines WHERE regexp_replace(value, ' +$', '') <> ''),
w AS (SELECT line_no, (generate_subscripts(parts, 1) - 1)::INTEGER AS pos, unnest(parts) AS word FROM s)
SELECT line_no, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_no, pos) AS n FROM w"""
