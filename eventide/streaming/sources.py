"""Structured Streaming readers over the event tables.

A table folder is read as a file stream; ``max_files`` bounds the size of
each micro-batch.  Replayed clicks (same ``seq``) are removed by remembering
every ``seq``, so a first copy is never dropped however late it comes.  The
state holds one key per click; on a cluster, keep it in the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import distinct_clicks


# The column metadata by which Spark finds the event time of a stateful operator.
WATERMARK_KEY = "spark.watermarkDelayMs"
#: Groups over which keys with state are dealt.  Each is one call of Python per micro-batch.
SLOTS = 256


def slot(*columns: str) -> Column:
    """The slot of a row, by the hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(SLOTS))


def table_glob(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{{{name},{name}.parquet}}"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                 schema=None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``folder``: a single
    file or a folder of part files that may grow, called ``name`` or
    ``name.parquet``, in any store that Spark reads."""
    path = table_glob(folder, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def with_timers(s: DataFrame, delay: str) -> DataFrame:
    """Adds ``et``, which lets a watermark ``delay`` behind the largest ``ts``
    fire event-time timers without dropping any row.

    Stateful operators drop rows whose event time is behind the watermark.
    The watermark follows ``ts``, while the event time they see is never
    behind it, so late rows reach them too.
    """
    marked = s.withColumn("_at", F.timestamp_millis("ts")).withWatermark("_at", delay)
    never_late = F.greatest("_at", F.lit("2250-01-01").cast("timestamp"))
    return marked.withColumn("et", never_late.alias("et", metadata={WATERMARK_KEY: 0})).drop("_at")


def stream_clicks(spark: SparkSession, folder: str, max_files: int | None = None,
                  event_time_delay: str | None = None) -> DataFrame:
    """``click_events`` as a stream, one row per ``seq``.

    With ``event_time_delay``, ``et`` carries a watermark for jobs with
    event-time timers; clicks later than the delay still reach them.
    """
    s = stream_table(spark, folder, "click_events", max_files)
    if event_time_delay:
        s = with_timers(s, event_time_delay)
    return s.dropDuplicates(["seq"])


def clicks_read(spark: SparkSession, folder: str) -> DataFrame:
    """The clicks of ``stream_clicks`` as a batch table (``seq, user_name, ts``)."""
    return distinct_clicks(spark.read.parquet(table_glob(folder, "click_events")).select(
        "seq", "user_name", "ts"))
