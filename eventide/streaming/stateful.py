"""Running Spark's own stateful processors over a bounded or live input.

Processors keep typed state per key and register timers; Spark stores both in
its RocksDB state store and restores them after a restart.  The watermark
follows an event-time column that is dropped before the first stateful
operator, so timers fire with it and yet no late row is discarded.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from eventide.session import ship_package
from eventide.streaming.sources import stream_table

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def watched(rows: DataFrame, delay: str, ts: str = "ts") -> DataFrame:
    """``rows`` whose times move a watermark ``delay`` behind the newest one."""
    return rows.withColumn("_et", F.timestamp_millis(ts)).withWatermark("_et", delay).drop("_et")


def watched_clicks(spark: SparkSession, base: str, delay: str, max_files: int | None = None,
                   columns: tuple = ("seq", "user_name", "ts")) -> DataFrame:
    """``click_events`` as a stream that moves the watermark, one row per ``seq``."""
    ship_package(spark)  # before a function of the package is applied to the rows
    clicks = stream_table(spark, base, "click_events", max_files).select(*columns)
    return watched(clicks, delay).dropDuplicates(["seq"])


def processed(rows: DataFrame, key: str | list[str], processor: StatefulProcessor, schema: str,
              time: str = "eventTime") -> DataFrame:
    """The output rows of ``processor``, which sees each key's rows.

    Spark first loads a processor in a process beside the driver, where shipped
    packages are unknown.  So its module travels with it, and it may use only
    what that module defines or finds installed."""
    ship_package(rows.sparkSession)
    cloudpickle.register_pickle_by_value(sys.modules[type(processor).__module__])
    return rows.groupBy(key).transformWithStateInPandas(processor, schema, "append", time)


def start(rows: DataFrame, out: str, write=None, folders: tuple = ()) -> StreamingQuery:
    """Append ``rows`` to the Parquet folder ``out``/rows, with a folder for
    each value of the columns ``folders``, or hand each micro-batch to
    ``write(batch, batch_id)``, until the input is drained."""
    spark = rows.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        writer = rows.writeStream.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True)
        writer = writer.foreachBatch(write) if write else writer.format("parquet").partitionBy(*folders).option("path", f"{out}/rows")
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def state_of(spark: SparkSession, out: str, name: str) -> DataFrame:
    """``key`` and ``value`` of every entry of a value state when the run ended."""
    return spark.read.format("statestore").option("stateVarName", name).load(f"{out}/checkpoint")


def timers_of(spark: SparkSession, out: str) -> DataFrame:
    """``key`` and ``expiration_timestamp_ms`` of the timers that have not fired."""
    return spark.read.format("statestore").option("readRegisteredTimers", True).load(f"{out}/checkpoint")
