"""Row-level jobs: projections, filters, explodes, routing, casts and text.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables, and returns a DataFrame.  None of them shuffles except the
replay de-duplication of ``click_events`` (a hash aggregate on ``seq``).
``*_SQL`` constants state the same results in plain SQL over the tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.casts import double_text, to_double, to_long
from eventide.functions.records import click_record, sensor_record
from eventide.functions.text import code_points, split_all, trim_control
from eventide.functions.timefmt import millis_to_ts, minimal_fraction_text, ts_to_millis
from eventide.operators.scan import global_running
from eventide.session import run_folder
from eventide.sources.lines import click_lines, sensor_readings
from eventide.sources.tables import clicks, distinct_clicks, read_table

HOT_USER = "rennick.vale"
SECOND_USER = "odessa.quill"

DISTINCT_CLICKS_CTE = ("WITH c AS (SELECT DISTINCT seq, user_name, url, ts, received_at "
                       "FROM click_events)")


def project_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each click as a ``(user, 1)`` pair, the input of a per-user count."""
    return clicks(spark, base, ["seq", "user_name"]).select(
        "seq", "user_name", F.lit(1).cast("long").alias("one"))


PROJECT_FIELDS_SQL = DISTINCT_CLICKS_CTE + " SELECT seq, user_name, 1::BIGINT AS one FROM c"


def filter_user(spark: SparkSession, base: str, user: str = HOT_USER) -> DataFrame:
    """Clicks of one user, compared exactly.  The filter is pushed into the
    Parquet scan before de-duplication."""
    df = read_table(spark, base, "click_events", ["seq", "user_name", "url", "ts"])
    return distinct_clicks(df.where(F.col("user_name") == user))


FILTER_USER_SQL = (DISTINCT_CLICKS_CTE +
                   f" SELECT seq, user_name, url, ts FROM c WHERE user_name = '{HOT_USER}'")


def explode_fields(spark: SparkSession, base: str) -> DataFrame:
    """Three string rows per click: user (pos 0), url (1), time in digits (2)."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    return c.select("seq", F.posexplode(F.array(
        F.col("user_name"), F.col("url"), F.col("ts").cast("string"))).alias("pos", "value"))


EXPLODE_FIELDS_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, 0 AS pos, user_name AS value FROM c
UNION ALL SELECT seq, 1, url FROM c
UNION ALL SELECT seq, 2, CAST(ts AS VARCHAR) FROM c"""


def conditional_emit(spark: SparkSession, base: str, first: str = HOT_USER,
                     second: str = SECOND_USER) -> DataFrame:
    """Per click, strings that depend on the user, then the rendered record."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    record = click_record(F.col("user_name"), F.col("url"), F.col("ts"))
    url_text = F.coalesce(F.col("url"), F.lit("null"))
    head = (F.when(F.col("user_name") == first,
                   F.array(F.concat(F.col("user_name"), F.lit(" clicks "), url_text)))
             .when(F.col("user_name") == second, F.array(F.col("user_name"), F.col("user_name")))
             .otherwise(F.array(F.col("user_name"))))
    return c.select("seq", F.posexplode(F.concat(head, F.array(record))).alias("pos", "value"))


def user_route_split(clicks_df: DataFrame, first: str = HOT_USER,
                     second: str = SECOND_USER) -> DataFrame:
    """Adds ``route``: exclusive, first match wins, else ``main``."""
    return clicks_df.withColumn(
        "route", F.when(F.col("user_name") == first, F.lit(first))
                  .when(F.col("user_name") == second, F.lit(second))
                  .otherwise(F.lit("main")))


def user_route_split_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Routes two named users to their own outputs and the rest to ``main``:
    one pass writes a folder per route (``route=<name>``); returns every
    click with its route, read back from those folders."""
    out = out or run_folder(spark, "user_route_split")
    routed = user_route_split(clicks(spark, base, ["seq", "user_name", "url", "ts"]))
    routed.write.mode("overwrite").partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("seq", "route", "user_name", "url", "ts")


USER_ROUTE_SPLIT_SQL = DISTINCT_CLICKS_CTE + f"""
SELECT seq, CASE WHEN user_name = '{HOT_USER}' THEN '{HOT_USER}'
                 WHEN user_name = '{SECOND_USER}' THEN '{SECOND_USER}' ELSE 'main' END AS route,
       user_name, url, ts FROM c"""


def format_time(spark: SparkSession, base: str) -> DataFrame:
    """Click times as UTC text with a minimal fraction of a second."""
    c = clicks(spark, base, ["seq", "ts"])
    return c.select("seq", "ts", minimal_fraction_text(F.col("ts")).alias("text"))


def click_time_arithmetic(spark: SparkSession, base: str) -> DataFrame:
    """10 s bucket bounds, time minus one second, and arrival delay."""
    c = clicks(spark, base, ["seq", "ts", "received_at"])
    start = F.col("ts") - F.pmod(F.col("ts"), F.lit(10000))
    return c.select(
        "seq", start.alias("bucket_start"), (start + 10000).alias("bucket_end"),
        millis_to_ts(F.col("ts") - 1000).alias("et_minus_1s"),
        (ts_to_millis(F.col("received_at")) - F.col("ts")).alias("delay_ms"))


CLICK_TIME_ARITHMETIC_SQL = DISTINCT_CLICKS_CTE + """
SELECT seq, ts - ((ts % 10000) + 10000) % 10000 AS bucket_start,
       ts - ((ts % 10000) + 10000) % 10000 + 10000 AS bucket_end,
       epoch_ms(ts - 1000) AS et_minus_1s,
       epoch_us(received_at) // 1000 - ts AS delay_ms FROM c"""


def rowtime_column(spark: SparkSession, base: str) -> DataFrame:
    """The event time exposed as a timestamp column, ``user_name`` renamed."""
    c = clicks(spark, base, ["seq", "user_name", "url", "ts"])
    return c.select("seq", F.col("user_name").alias("user"), "url",
                    millis_to_ts(F.col("ts")).alias("et"))


ROWTIME_COLUMN_SQL = (DISTINCT_CLICKS_CTE +
                      " SELECT seq, user_name AS \"user\", url, epoch_ms(ts) AS et FROM c")


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """The typed clicks and the parsed click lines as one stream; keeps duplicates."""
    events = clicks(spark, base, ["seq", "user_name", "url", "ts"]).select(
        F.lit("events").alias("source"), F.col("seq").alias("id"), "user_name", "url", "ts")
    lines = click_lines(spark, base).select(
        F.lit("lines").alias("source"), F.col("line_no").alias("id"), "user_name", "url", "ts")
    return events.unionByName(lines)


def place(df: DataFrame, parts: int, how: str, key: str | None = None) -> DataFrame:
    """Adds ``part``, the output partition (``0 .. parts - 1``) of each row.

    * ``by_key``: ``pmod(hash(key), parts)``, the same Murmur3 assignment
      that hash partitioning uses, so equal keys share a part.
    * ``balanced``: rows are numbered in ``key`` order by a bucketed global
      scan and row ``i`` goes to part ``i mod parts``, so part sizes differ
      by at most one row.
    * ``custom``: ``key`` is an expression giving the part directly.
    """
    if how == "by_key":
        part = F.pmod(F.hash(F.col(key)), F.lit(parts))
    elif how == "balanced":
        df = global_running(df, [key], {"_i": ("count", F.lit(1))})
        part = F.pmod(F.col("_i") - 1, F.lit(parts))
    elif how == "custom":
        part = F.expr(key)
    else:
        raise ValueError(how)
    return df.withColumn("part", part.cast("int")).drop("_i")


def layout(df: DataFrame, parts: int, how: str, key: str | None = None,
           out: str | None = None) -> DataFrame:
    """Places rows into ``parts`` output partitions (see ``place``).

    With ``out`` set, every task writes its rows into the folder of their
    part (``part=<i>``), so each part is one file group however large the
    table is and the write keeps full parallelism; parts that receive no
    rows are written as empty file groups.  The result is read back from
    ``out``.  Without ``out``, the rows are also physically placed in
    ``parts`` partitions, for callers that act per partition.
    """
    placed = place(df, parts, how, key)
    if not out:
        return placed.repartitionById(parts, F.col("part"))
    placed.write.mode("overwrite").partitionBy("part").parquet(out)
    spark = df.sparkSession
    filled = {r[0] for r in spark.read.parquet(out).select("part").distinct().collect()}
    for i in range(parts):
        if i not in filled:
            spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(
                f"{out}/part={i}")
    return spark.read.parquet(out).select(*df.columns, "part")


def layout_by_key(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """Clicks written so that all of a user's rows land in one of ``parts``
    output partitions."""
    return layout(clicks(spark, base, ["seq", "user_name", "url", "ts"]), parts, "by_key",
                  "user_name", out=run_folder(spark, "layout_by_key"))


def layout_balanced(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """Clicks spread evenly over ``parts`` output partitions."""
    return layout(clicks(spark, base, ["seq", "user_name", "url", "ts"]), parts, "balanced",
                  "seq", out=run_folder(spark, "layout_balanced"))


def layout_custom(spark: SparkSession, base: str, parts: int = 4) -> DataFrame:
    """Login events placed by the caller's function ``seq mod 2`` out of
    ``parts`` partitions; the unused partitions are written empty."""
    logins = read_table(spark, base, "login_events", ["seq", "user_id", "event_type", "ts"])
    return layout(logins, parts, "custom", "CAST(pmod(seq, 2) AS INT)",
                  out=run_folder(spark, "layout_custom"))


def casts(spark: SparkSession, base: str) -> DataFrame:
    """Sensor line fields as numbers, and the reading time back to text."""
    lines = read_table(spark, base, "sensor_lines", ["line_no", "line"])
    parts = split_all(F.col("line"), ",")
    reading_ts = to_long(trim_control(F.try_element_at(parts, F.lit(2))))
    temperature = to_double(trim_control(F.try_element_at(parts, F.lit(3))))
    return lines.select("line_no", reading_ts.alias("reading_ts"),
                        temperature.alias("temperature")).withColumn(
        "ts_text", F.col("reading_ts").cast("string"))


def split_trim(spark: SparkSession, base: str) -> DataFrame:
    """Every raw click line cut at each comma, every piece trimmed and kept."""
    lines = read_table(spark, base, "click_lines", ["line_no", "line"])
    return lines.select("line_no", F.posexplode(split_all(F.col("line"), ",")).alias(
        "pos", "field")).withColumn("field", trim_control(F.col("field")))


SPLIT_TRIM_SQL = r"""
SELECT line_no, (pos - 1)::INTEGER AS pos,
       regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
FROM (SELECT line_no, unnest(string_split(line, ',')) AS field,
             generate_subscripts(string_split(line, ','), 1) AS pos FROM click_lines)"""


def string_length(spark: SparkSession, base: str) -> DataFrame:
    """Length of each text line in code points."""
    lines = read_table(spark, base, "text_lines", ["line_no", "value"])
    return lines.select("line_no", code_points(F.col("value")).alias("n_chars"))


STRING_LENGTH_SQL = "SELECT line_no, length(value)::INTEGER AS n_chars FROM text_lines"


def filter_prefix(spark: SparkSession, base: str, prefix: str = "sensor_1") -> DataFrame:
    """Raw sensor lines starting with ``prefix``, untrimmed (``sensor_1``
    also matches ``sensor_10``)."""
    lines = read_table(spark, base, "sensor_lines", ["line_no", "line"])
    return lines.where(F.col("line").startswith(prefix))


FILTER_PREFIX_SQL = "SELECT line_no, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')"


def connect_map(spark: SparkSession, base: str) -> DataFrame:
    """Temperatures and login times mapped into one stream of labelled strings."""
    sensors = sensor_readings(spark, base).select(
        F.lit("sensor").alias("source"), F.col("line_no").alias("id"),
        F.concat(F.lit("Double: "), double_text(F.col("temperature"))).alias("value"))
    logins = read_table(spark, base, "login_events", ["seq", "ts"]).select(
        F.lit("login").alias("source"), F.col("seq").alias("id"),
        F.concat(F.lit("Long: "), F.col("ts").cast("string")).alias("value"))
    return sensors.unionByName(logins)


def sensor_topic_values(spark: SparkSession, base: str) -> DataFrame:
    """Valid sensor lines rendered as ``SensorReading{...}`` records."""
    return sensor_readings(spark, base).select(
        "line_no", sensor_record(F.col("sensor_id"), F.col("reading_ts"),
                                 F.col("temperature")).alias("value"))


def click_topic_values(spark: SparkSession, base: str) -> DataFrame:
    """Clicks rendered as ``Event{...}`` records."""
    return clicks(spark, base, ["seq", "user_name", "url", "ts"]).select(
        "seq", click_record(F.col("user_name"), F.col("url"), F.col("ts")).alias("value"))
