"""File sources: plain text lines and declared CSV tables.

Schemas are always declared, never inferred, so a malformed file fails the
read (``FAILFAST``) or, with ``mode="PERMISSIVE"``, yields nulls that the
caller can quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``file`` and ``value``."""
    return spark.read.text(path).withColumn("file", F.input_file_name()).select("file", "value")


def stream_text(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The same as a stream over a folder that receives new files."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(path)


def declare_csv_table(spark: SparkSession, path: str, schema: str, name: str,
                      mode: str = "FAILFAST", streaming: bool = False) -> DataFrame:
    """Registers the header-less CSV files at ``path`` as the temporary view
    ``name`` with the declared ``schema``; returns the DataFrame."""
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(schema).option("header", "false").option("mode", mode).csv(path)
    df.createOrReplaceTempView(name)
    return df


def append_csv_table(df: DataFrame, path: str) -> None:
    """Appends rows to a header-less CSV table folder."""
    df.write.mode("append").option("header", "false").option("escape", '"').csv(path)
