"""SQL jobs over declared click tables, and SQL-callable user functions.

``declare_click_table`` parses the raw click lines with a fixed schema,
quarantines invalid lines, adds the computed event time ``et`` (cut to
whole seconds) with a 1 s watermark and registers a temporary view.  The
queries below are plain Spark SQL over that view, so Catalyst plans them
like any DataFrame job (partial aggregation, window group limits).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import register_string_hash
from eventide.plans.rows import DISTINCT_CLICKS_CTE, HOT_USER
from eventide.session import python_stage_tasks, run_folder, ship_package
from eventide.sources.lines import invalid_rows, parse_click_lines, valid_rows
from eventide.sources.tables import clicks, read_table

CLICK_TABLE = "click_table"

# The same parse in SQL, for checking: valid lines, et in whole seconds.
VALID_LINES_CTE = r"""WITH p AS (SELECT line_no, string_split(line, ',') AS parts FROM click_lines),
t AS (SELECT line_no, len(parts) AS n,
  regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
  regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
  TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                '[+-]?[0-9]+') THEN regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
           END AS BIGINT) AS ts FROM p),
v AS (SELECT line_no, user_name, url, ts, floor(ts / 1000)::BIGINT AS es FROM t
      WHERE n = 3 AND user_name <> '' AND url <> '' AND ts IS NOT NULL)"""


def declare_click_table(spark: SparkSession, base: str, name: str = CLICK_TABLE,
                        quarantine: str | None = None) -> DataFrame:
    """Registers ``name`` over the valid click lines: ``line_no, user_name,
    url, ts, et`` with ``et = ts div 1000`` seconds and a 1 s watermark.

    With ``quarantine`` set, invalid lines are written there with their
    ``line_no``.
    """
    parsed = parse_click_lines(read_table(spark, base, "click_lines", ["line_no", "line"]))
    if quarantine:
        invalid_rows(parsed).write.mode("overwrite").parquet(quarantine)
    table = (valid_rows(parsed).select("line_no", "user_name", "url", "ts")
             .withColumn("et", F.timestamp_seconds(F.floor(F.col("ts") / F.lit(1000))))
             .withWatermark("et", "1 second"))
    table.createOrReplaceTempView(name)
    return table


def sql_group_window(spark: SparkSession, base: str) -> DataFrame:
    """Count per user per 10 s group window, with the window end."""
    declare_click_table(spark, base)
    return spark.sql(f"""
        SELECT user_name, window.end AS window_end, count(*) AS cnt
        FROM {CLICK_TABLE} GROUP BY user_name, window(et, '10 seconds')""")


SQL_GROUP_WINDOW_SQL = VALID_LINES_CTE + """
SELECT user_name, to_timestamp((es - (es % 10)) + 10) AS window_end, count(*) AS cnt
FROM v GROUP BY ALL"""


def sql_tumble(spark: SparkSession, base: str) -> DataFrame:
    """Window bounds attached to each row first, then a count per user and window."""
    declare_click_table(spark, base)
    return spark.sql(f"""
        WITH windowed AS (
          SELECT user_name, window(et, '10 seconds') AS w FROM {CLICK_TABLE})
        SELECT user_name, w.start AS window_start, w.end AS window_end, count(*) AS cnt
        FROM windowed GROUP BY user_name, w.start, w.end""")


SQL_TUMBLE_SQL = VALID_LINES_CTE + """
SELECT user_name, to_timestamp(es - (es % 10)) AS window_start,
       to_timestamp(es - (es % 10) + 10) AS window_end, count(*) AS cnt FROM v GROUP BY ALL"""


def sql_hop(spark: SparkSession, base: str) -> DataFrame:
    """Count per user in 10 s windows starting every 5 s (Spark's ``window``
    takes the size before the slide)."""
    declare_click_table(spark, base)
    return spark.sql(f"""
        SELECT user_name, window.start AS window_start, window.end AS window_end,
               count(*) AS cnt
        FROM {CLICK_TABLE} GROUP BY user_name, window(et, '10 seconds', '5 seconds')""")


SQL_HOP_SQL = VALID_LINES_CTE + """,
h AS (SELECT user_name, es - (es % 5) - 5 * k AS ws FROM v, range(0, 2) r(k))
SELECT user_name, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS cnt FROM h GROUP BY ALL"""


def sql_cumulate(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative windows: within each 10 s period, counts over its first
    5 s and over the whole 10 s.  Each row is expanded to the step windows
    that contain it, then counted."""
    declare_click_table(spark, base)
    return spark.sql(f"""
        WITH s AS (SELECT user_name, unix_seconds(et) AS es FROM {CLICK_TABLE}),
        expanded AS (
          SELECT user_name, es - pmod(es, 10) AS ps,
                 explode(sequence(es - pmod(es, 5) + 5, es - pmod(es, 10) + 10, 5)) AS we
          FROM s)
        SELECT user_name, timestamp_seconds(ps) AS window_start,
               timestamp_seconds(we) AS window_end, count(*) AS cnt
        FROM expanded GROUP BY user_name, ps, we""")


SQL_CUMULATE_SQL = VALID_LINES_CTE + """,
e AS (SELECT user_name, es - (es % 10) AS ps, we FROM v,
      unnest(range(es - (es % 5) + 5, es - (es % 10) + 11, 5)) u(we))
SELECT user_name, to_timestamp(ps) AS window_start, to_timestamp(we) AS window_end,
       count(*) AS cnt FROM e GROUP BY ALL"""


def windowed_top_users_sql_job(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The ``n`` most active users per 10 s tumbling window, ranked in SQL;
    invalid lines are quarantined."""
    declare_click_table(spark, base,
                        quarantine=f"{run_folder(spark, 'windowed_top_users')}/quarantine")
    return spark.sql(f"""
        WITH counts AS (
          SELECT window.start AS window_start, window.end AS window_end, user_name,
                 count(*) AS cnt
          FROM {CLICK_TABLE} GROUP BY user_name, window(et, '10 seconds')),
        ranked AS (
          SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                                       ORDER BY cnt DESC, user_name) AS rn FROM counts)
        SELECT window_start, window_end, CAST(rn AS BIGINT) AS rn, user_name, cnt
        FROM ranked WHERE rn <= {int(n)}""")


WINDOWED_TOP_USERS_SQL = VALID_LINES_CTE + """,
c AS (SELECT es - (es % 10) AS ws, user_name, count(*) AS cnt FROM v GROUP BY ALL)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end, rn, user_name, cnt
FROM (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_name) AS rn FROM c)
WHERE rn <= 2"""


def click_csv_table_job(spark: SparkSession, base: str, user: str = HOT_USER,
                        out: str | None = None) -> DataFrame:
    """Select one user's clicks with SQL from the declared click table and
    append them to a header-less CSV table folder; the row count per user
    goes to a second output.  Returns the CSV table as read back."""
    out = out or run_folder(spark, "click_csv_table")
    declare_click_table(spark, base, quarantine=f"{out}/quarantine")
    selected = spark.sql(f"SELECT url, user_name FROM {CLICK_TABLE} WHERE user_name = :user",
                         args={"user": user})
    schema = "url string, user_name string"
    selected.write.mode("append").option("header", "false").option("escape", '"') \
        .csv(f"{out}/table")
    written = spark.read.schema(schema).option("header", "false").option("escape", '"') \
        .option("multiLine", "true").csv(f"{out}/table")
    written.groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt")) \
        .write.mode("overwrite").parquet(f"{out}/counts")
    return written


CLICK_CSV_TABLE_SQL = VALID_LINES_CTE + f"""
SELECT url, user_name FROM v WHERE user_name = '{HOT_USER}'"""


def udf_string_hash(spark: SparkSession, base: str) -> DataFrame:
    """Java's 32-bit string hash of each user name, through a SQL-registered
    function."""
    name = register_string_hash(spark)
    read_table(spark, base, "click_events", ["user_name"]).createOrReplaceTempView("click_users")
    return spark.sql(f"SELECT user_name, {name}(user_name) AS h "
                     f"FROM (SELECT DISTINCT user_name FROM click_users)")


SPLIT_URL_FUNCTION = "split_url_parts"


def register_split_url(spark: SparkSession, name: str = SPLIT_URL_FUNCTION) -> str:
    """Registers a SQL table function giving ``(pos, word, length)`` for each
    '?'-separated part of a URL.  Trailing '?' are removed first and a URL
    of only '?' gives no rows (the empty URL gives one empty part)."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(u STRING)
        RETURNS TABLE (pos INT, word STRING, length INT)
        RETURN SELECT pos, word, char_length(word) FROM (
          SELECT posexplode(CASE
            WHEN u = '' THEN array('')
            WHEN trim(TRAILING '?' FROM u) = '' THEN CAST(array() AS ARRAY<STRING>)
            ELSE split(trim(TRAILING '?' FROM u), '[?]', -1) END) AS (pos, word))""")
    return name


def udtf_split_url(spark: SparkSession, base: str) -> DataFrame:
    """Each '?'-separated URL part with its length, by a lateral join of the
    registered table function."""
    name = register_split_url(spark)
    clicks(spark, base, ["seq", "user_name", "url"]).createOrReplaceTempView("url_clicks")
    return spark.sql(f"""
        SELECT c.seq, c.user_name, p.pos, p.word, p.length
        FROM url_clicks c, LATERAL {name}(c.url) p WHERE c.url IS NOT NULL""")


UDTF_SPLIT_URL_SQL = DISTINCT_CLICKS_CTE + r""",
s AS (SELECT seq, user_name, CASE WHEN url = '' THEN [''] WHEN regexp_replace(url, '\?+$', '') = ''
             THEN []::VARCHAR[] ELSE string_split(regexp_replace(url, '\?+$', ''), '?') END AS parts
      FROM c WHERE url IS NOT NULL)
SELECT seq, user_name, (generate_subscripts(parts, 1) - 1)::INTEGER AS pos, unnest(parts) AS word,
       length(unnest(parts))::INTEGER AS length FROM s"""

WEIGHTED_AVERAGE_FUNCTION = "weighted_avg"


def register_weighted_average(spark: SparkSession, name: str = WEIGHTED_AVERAGE_FUNCTION,
                              divisor: str = "rows") -> str:
    """Registers the aggregate ``name(value, weight)``: the sum of
    ``value * weight`` over the row count (or over the sum of the weights with
    ``divisor="weights"``), rounded down, and null for an empty group.  Rows
    with a null value or weight do not count."""
    ship_package(spark)
    by_rows = _checked(divisor) == "rows"

    @F.pandas_udf("long")
    def average(value: pd.Series, weight: pd.Series) -> int | None:
        rows = [(int(v), int(w)) for v, w in zip(value, weight) if not (pd.isna(v) or pd.isna(w))]
        parts = len(rows) if by_rows else sum(w for _, w in rows)
        return sum(v * w for v, w in rows) // parts if parts else None

    spark.udf.register(name, average)
    return name


def register_weighted_merge(spark: SparkSession, name: str = "merge_weighted_avg") -> str:
    """Registers ``name(weighted_sum, divisor_part)``, which merges partial sums
    into the same average.  Callers sum ``value * weight`` and the divisor per
    key and a fixed number of slices first, so each call sees at most that many
    rows however hot the key is."""
    ship_package(spark)

    @F.pandas_udf("long")
    def merge(weighted: pd.Series, parts: pd.Series) -> int | None:
        total = sum(int(x) for x in weighted if x is not None)
        count = sum(int(x) for x in parts if x is not None)
        return None if count == 0 else total // count

    spark.udf.register(name, merge)
    return name


def _checked(divisor: str) -> str:
    if divisor not in ("rows", "weights"):
        raise ValueError(divisor)
    return divisor


def udaf_weighted_average(spark: SparkSession, base: str, slices: int = 16,
                          divisor: str = "rows") -> DataFrame:
    """Weighted average click time per user (weight 1), dividing by the row
    count, truncated.  ``weighted_avg`` is registered for use in SQL; the job
    itself sums per slice of a user first and merges the partial sums."""
    _checked(divisor)
    register_weighted_average(spark, divisor=divisor)
    name = register_weighted_merge(spark)
    c = clicks(spark, base, ["seq", "user_name", "ts"]).withColumn("weight", F.lit(1))
    c.createOrReplaceTempView("weighted_clicks")
    part = "count(*)" if divisor == "rows" else "sum(weight)"
    # The partial sums are small; an explicit repartition keeps the Python
    # stage on every core instead of letting AQE coalesce it into one task.
    tasks = python_stage_tasks(spark)
    return spark.sql(f"""
        WITH partials AS (
          SELECT user_name, pmod(xxhash64(seq), {int(slices)}) AS slice,
                 sum(CAST(ts AS DECIMAL(38,0)) * weight) AS weighted, {part} AS parts
          FROM weighted_clicks GROUP BY user_name, pmod(xxhash64(seq), {int(slices)})),
        spread AS (SELECT /*+ REPARTITION({tasks}, user_name) */ * FROM partials)
        SELECT user_name, {name}(weighted, parts) AS w_avg FROM spread GROUP BY user_name""")


UDAF_WEIGHTED_AVERAGE_SQL = DISTINCT_CLICKS_CTE + """
SELECT user_name, floor(sum(ts::HUGEINT) / count(*))::BIGINT AS w_avg FROM c GROUP BY 1"""
