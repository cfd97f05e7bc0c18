"""Sensor jobs over parsed sensor lines: arrival-time windows and sessions,
count windows, and the latest value per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import ROWS_PER_BUCKET, with_previous
from eventide.operators.windows import sessions
from eventide.session import run_folder
from eventide.sources.lines import sensor_readings


def sensor_proctime_window_job(spark: SparkSession, base: str,
                               size: str = "15 seconds") -> DataFrame:
    """Readings and temperature sum per sensor in tumbling windows of
    arrival time (``received_at``), epoch-aligned."""
    r = sensor_readings(spark, base, with_arrival=True,
                        quarantine=f"{run_folder(spark, 'sensor_proctime_window')}/quarantine")
    out = r.groupBy("sensor_id", F.window("received_at", size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("temperature").alias("temp_sum"))
    return out.select("sensor_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "cnt", "temp_sum")


def proctime_session_count(spark: SparkSession, base: str, gap_ms: int = 5000,
                           rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Readings per sensor session of arrival time; a silence longer than
    ``gap_ms`` starts a new session."""
    r = sensor_readings(spark, base, with_arrival=True).withColumn(
        "_arr", F.unix_micros("received_at"))
    s = sessions(r, ["sensor_id"], "_arr", gap_ms * 1000, order=["_arr", "line_no"],
                 rows_per_bucket=rows_per_bucket)
    out = s.groupBy("sensor_id", "session_start").agg(
        F.max("_arr").alias("_last"), F.count(F.lit(1)).alias("cnt"))
    return out.select("sensor_id", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros(F.col("_last") + gap_ms * 1000).alias("session_end"),
                      "cnt")


def sensor_count_window_mean_job(spark: SparkSession, base: str, size: int = 10,
                                 slide: int = 2,
                                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean temperature of its
    last ``size`` readings (fewer at the start)."""
    r = sensor_readings(spark, base,
                        quarantine=f"{run_folder(spark, 'sensor_count_window_mean')}/quarantine")
    p = with_previous(r, ["sensor_id"], ["line_no"], size - 1, ["temperature"], "_p",
                      rows_per_bucket, position="n")
    total = F.aggregate(F.col("_p"), F.lit(0.0), lambda acc, x: acc + x["temperature"]) \
        + F.col("temperature")
    return p.where(F.pmod(F.col("n"), F.lit(slide)) == 0).select(
        "sensor_id", "n", (total / (F.size("_p") + 1)).alias("avg_temp"))


def latest_per_key(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Per key, ``value`` of the row with the largest ``order`` (partial
    aggregation, so a hot key is combined map-side)."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))
