"""Parsers for comma-separated text lines: clicks and sensor readings.

A line is valid when it splits at commas into exactly three fields that,
after trimming characters up to U+0020, have the right shape.  Parsing adds
a boolean ``valid`` column; ``valid_rows`` and ``invalid_rows`` split the
result so jobs can quarantine bad lines instead of failing on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.casts import to_double, to_long
from eventide.functions.text import split_all, trim_control
from eventide.sources.tables import read_table


def parse_click_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``user_name, url, ts, valid`` parsed from ``user, url, ts`` lines."""
    parts = split_all(F.col(line), ",")
    user = trim_control(F.try_element_at(parts, F.lit(1)))
    url = trim_control(F.try_element_at(parts, F.lit(2)))
    ts = to_long(trim_control(F.try_element_at(parts, F.lit(3))))
    valid = (F.size(parts) == 3) & (user != "") & (url != "") & ts.isNotNull()
    return (df.withColumn("_parts", parts)
              .withColumn("valid", F.coalesce(valid, F.lit(False)))
              .withColumn("user_name", F.when(F.col("valid"), user))
              .withColumn("url", F.when(F.col("valid"), url))
              .withColumn("ts", F.when(F.col("valid"), ts))
              .drop("_parts"))


def parse_sensor_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``sensor_id, reading_ts, temperature, valid`` from
    ``id,epoch_seconds,temperature`` lines.  The time unit stays as written
    (seconds in the sensor files)."""
    parts = split_all(F.col(line), ",")
    sensor = trim_control(F.try_element_at(parts, F.lit(1)))
    seconds = to_long(trim_control(F.try_element_at(parts, F.lit(2))))
    temperature = to_double(trim_control(F.try_element_at(parts, F.lit(3))))
    valid = ((F.size(parts) == 3) & (sensor != "") & seconds.isNotNull()
             & temperature.isNotNull())
    return (df.withColumn("valid", F.coalesce(valid, F.lit(False)))
              .withColumn("sensor_id", F.when(F.col("valid"), sensor))
              .withColumn("reading_ts", F.when(F.col("valid"), seconds))
              .withColumn("temperature", F.when(F.col("valid"), temperature)))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid")).drop("valid")


def invalid_rows(parsed: DataFrame, keep: tuple[str, ...] = ("line_no", "line")) -> DataFrame:
    return parsed.where(~F.col("valid")).select(*keep)


def click_lines(spark: SparkSession, base: str, with_arrival: bool = False,
                quarantine: str | None = None) -> DataFrame:
    """Valid click lines: ``line_no, user_name, url, ts`` (and ``received_at``).
    With ``quarantine`` set, invalid lines are written there first."""
    cols = ["line_no", "line"] + (["received_at"] if with_arrival else [])
    parsed = parse_click_lines(read_table(spark, base, "click_lines", cols))
    if quarantine:
        invalid_rows(parsed).write.mode("overwrite").parquet(quarantine)
    out = ["line_no", "user_name", "url", "ts"] + (["received_at"] if with_arrival else [])
    return valid_rows(parsed).select(*out)


def sensor_readings(spark: SparkSession, base: str, with_arrival: bool = False,
                    quarantine: str | None = None) -> DataFrame:
    """Valid sensor lines: ``line_no, sensor_id, reading_ts, temperature``.
    With ``quarantine`` set, invalid lines are written there first."""
    cols = ["line_no", "line"] + (["received_at"] if with_arrival else [])
    parsed = parse_sensor_lines(read_table(spark, base, "sensor_lines", cols))
    if quarantine:
        invalid_rows(parsed).write.mode("overwrite").parquet(quarantine)
    out = ["line_no", "sensor_id", "reading_ts", "temperature"] + (
        ["received_at"] if with_arrival else [])
    return valid_rows(parsed).select(*out)
