"""Readers for the event tables.

Every reader takes the folder that holds the Parquet tables and returns a
DataFrame; nothing is collected.  Column selection happens before any
shuffle so the Parquet scan reads only the columns a job needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import millis_to_ts, ts_to_millis


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def distinct_clicks(df: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed clicks are exact copies of one click.

    Because copies are equal in every column, ``distinct`` over the selected
    columns (which always include ``seq``) is the same as de-duplicating on
    ``seq``, and it plans as a hash aggregate with map-side partial
    de-duplication instead of a sort.  Filters on the selected columns are
    pushed below it into the Parquet scan.  The shuffle is keyed by every
    column, including the unique ``seq``, so it stays even however skewed
    users are.
    """
    return df.distinct()


def clicks(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``click_events`` with replays removed (``seq, user_name, url, ts, received_at``)."""
    cols = list(columns) if columns else ["seq", "user_name", "url", "ts", "received_at"]
    if "seq" not in cols:
        cols = ["seq"] + cols
    return distinct_clicks(read_table(spark, base, "click_events", cols))


def with_event_time(df: DataFrame, ts: str = "ts", out: str = "et") -> DataFrame:
    """Adds ``et``, the epoch-ms column ``ts`` as a timestamp instant."""
    return df.withColumn(out, millis_to_ts(F.col(ts)))


def with_arrival_millis(df: DataFrame, col: str = "received_at", out: str = "arrival_ms") -> DataFrame:
    return df.withColumn(out, ts_to_millis(F.col(col)))
