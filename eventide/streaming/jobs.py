"""Streaming jobs: topic ETL, rolling files, buffered delivery, running word
counts, changelogs and keyed upserts.

Every job reads its table folder as a file stream, keeps a checkpoint under
its run folder, runs with ``availableNow`` (process what exists, then stop)
and returns what its sink holds afterwards, read back as a DataFrame.
Restarting a job with the same ``out`` folder resumes from its checkpoint.

Cross-batch state that Spark's built-in operators cannot express (running
counts with one output row per input row, pending groups) is kept as small
versioned tables keyed by batch id, written from ``foreachBatch``.  A
replayed batch reads the state version before it and overwrites its own
outputs, so replays neither lose nor repeat rows, and all per-batch work is
plain DataFrame code (bucketed scans, joins) with no Python in the row path.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.casts import double_text
from eventide.functions.records import click_record, sensor_record, url_count_record
from eventide.functions.text import words
from eventide.functions.timefmt import floor_to
from eventide.operators.scan import global_running, keyed_running
from eventide.plans.rows import DISTINCT_CLICKS_CTE
from eventide.plans.running import click_changelog
from eventide.session import python_stage_tasks, run_folder, ship_package
from eventide.sources.lines import parse_click_lines, parse_sensor_lines
from eventide.sources.topics import read_topic
from eventide.streaming.open_state import rows_of_keys
from eventide.streaming.sinks import (FileGroupSink, FileHashStore, Topic, VersionedState,
                                      header_text, header_value, id_header)
from eventide.streaming.sources import stream_clicks, stream_table


def _run(query) -> None:
    query.awaitTermination()


def click_topic_etl_job(spark: SparkSession, base: str, out: str | None = None,
                        max_files: int | None = None, bootstrap_servers: str | None = None
                        ) -> DataFrame:
    """Stream clicks, render each as an ``Event{...}`` record and publish it,
    unkeyed, to the ``clicks`` topic (the ``seq`` travels as a header)."""
    out = out or run_folder(spark, "click_topic_etl")
    topic = Topic("clicks", f"{out}/topics", bootstrap_servers)
    records = stream_clicks(spark, base, max_files).select(
        click_record(F.col("user_name"), F.col("url"), F.col("ts")).alias("value"),
        id_header("seq", "seq").alias("headers"))
    _run(topic.write_stream(records, f"{out}/checkpoint"))
    return topic.read(spark).select(header_value("seq").alias("seq"), "value")


def sensor_topic_etl_job(spark: SparkSession, base: str, out: str | None = None,
                         max_files: int | None = None, bootstrap_servers: str | None = None
                         ) -> DataFrame:
    """Stream sensor lines, parse them, publish each valid reading as a
    ``SensorReading{...}`` record to the ``sensors`` topic and quarantine
    invalid lines with their ``line_no``."""
    out = out or run_folder(spark, "sensor_topic_etl")
    topic = Topic("sensors", f"{out}/topics", bootstrap_servers)
    lines = stream_table(spark, base, "sensor_lines", max_files).select("line_no", "line")

    def publish(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_sensor_lines(batch).persist()
        topic.write_batch(parsed.where("valid").select(
            sensor_record(F.col("sensor_id"), F.col("reading_ts"), F.col("temperature")).alias(
                "value"), id_header("line_no", "line_no").alias("headers")), batch_id)
        parsed.where(~F.col("valid")).select("line_no", "line").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(publish).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    return topic.read(spark).select(header_value("line_no").alias("line_no"), "value")


def topic_source_parse(spark: SparkSession, base: str, out: str | None = None,
                       max_files: int | None = None, bootstrap_servers: str | None = None
                       ) -> DataFrame:
    """Read click records as strings, parse them into typed clicks and
    quarantine malformed values, unchanged, with their ``line_no``.

    With ``bootstrap_servers``, records come from the ``click_lines`` topic
    (from the latest offset if none is stored; ``line_no`` is a header);
    otherwise each line of the table is one record.
    """
    out = out or run_folder(spark, "topic_source_parse")
    if bootstrap_servers:
        records = read_topic(spark, bootstrap_servers, "click_lines").select(
            header_value("line_no").alias("line_no"), F.col("value").cast("string").alias("line"))
    else:
        records = stream_table(spark, base, "click_lines", max_files).select("line_no", "line")

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_click_lines(batch).persist()
        parsed.where("valid").select("line_no", "user_name", "url", "ts").write.mode(
            "overwrite").parquet(f"{out}/clicks/batch={batch_id}")
        parsed.where("not valid").select("line_no", "line").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    _run(records.writeStream.foreachBatch(split).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    return spark.read.schema("line_no bigint, user_name string, url string, ts bigint").parquet(
        f"{out}/clicks").select("line_no", "user_name", "url", "ts")


def url_views_topic_job(spark: SparkSession, base: str, out: str | None = None,
                        max_files: int | None = None, size_ms: int = 10_000) -> DataFrame:
    """Count views per URL and 10 s window of the click stream and publish
    each count as a ``UrlCountView{...}`` record to the ``url_views`` topic.

    Counts never expire, so a click counts however late it comes: its window
    is published again.  Counts only grow, so the largest is the last one.
    """
    out = out or run_folder(spark, "url_views_topic")
    topic = Topic("url_views", f"{out}/topics")
    views = stream_clicks(spark, base, max_files).where("url is not null").groupBy(
        "url", floor_to(F.col("ts"), size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("views"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        start = F.col("window_start")
        topic.write_batch(batch.select(
            url_count_record(F.col("url"), F.col("views"), start, start + size_ms).alias("value"),
            F.concat(*[id_header(c, c) for c in batch.columns]).alias("headers")), batch_id)

    _run(views.writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    return topic.read(spark).groupBy(
        header_text("url").alias("url"), header_value("window_start").alias("window_start")).agg(
        F.max_by("value", header_value("views")).alias("value"))


URL_VIEWS_TOPIC_SQL = DISTINCT_CLICKS_CTE + """,
w AS (SELECT url, ts - ((ts % 10000) + 10000) % 10000 AS s, count(*) AS n
      FROM c WHERE url IS NOT NULL GROUP BY ALL)
SELECT url, s AS window_start, 'UrlCountView{url=''' || url || ''', count=' || n || ', startTime='
       || strftime(epoch_ms(s), '%Y-%m-%d %H:%M:%S') || '.0, endTime='
       || strftime(epoch_ms(s + 10000), '%Y-%m-%d %H:%M:%S') || '.0}' AS value
FROM w"""


def click_rolling_file_job(spark: SparkSession, base: str, out: str | None = None,
                           max_files: int | None = None, roll_records: int = 10_000_000,
                           roll_interval: str | None = None) -> DataFrame:
    """Write every click as a UTF-8 text line into rolling part files.

    A part rolls after ``roll_records`` lines (about 1 GiB of records) and
    at each trigger; with ``roll_interval`` (say ``"15 minutes"``) the job
    keeps running and rolls on that clock instead of stopping when the input
    is drained.  The file sink's metadata log makes restarts exactly-once.
    """
    out = out or run_folder(spark, "click_rolling_file")
    lines = stream_clicks(spark, base, max_files).select(
        click_record(F.col("user_name"), F.col("url"), F.col("ts")).alias("value"))
    writer = lines.writeStream.format("text").option("path", f"{out}/parts").option(
        "checkpointLocation", f"{out}/checkpoint").option("maxRecordsPerFile", roll_records)
    if roll_interval:
        return writer.trigger(processingTime=roll_interval).start()
    _run(writer.trigger(availableNow=True).start())
    return spark.read.text(f"{out}/parts")


def buffered_click_sink_job(spark: SparkSession, base: str, out: str | None = None,
                            max_files: int | None = None, group_size: int = 10,
                            flush_at_end: bool = True) -> DataFrame:
    """Deliver clicks to an external sink in writes of ``group_size`` rows,
    exactly once across restarts, flushing the last short group.

    Per batch, the pending rows left by the previous batch and the new rows
    are numbered in ``seq`` order (bucketed global scan); full groups are
    written by the executors, one sink write per group and many writes to a
    file.  The remainder, which is the last few rows by ``seq``, becomes the
    new pending state.  When the input is drained the remainder
    is written as a final short group and the pending state is cleared;
    ``flush_at_end=False`` stops without flushing, as a stop before the end
    of the input would.
    """
    out = out or run_folder(spark, "buffered_click_sink")
    ship_package(spark)
    sink = FileGroupSink(f"{out}/sink")
    schema = "seq bigint, user_name string, url string, ts bigint"
    pending = VersionedState(f"{out}/pending", schema)
    source = stream_clicks(spark, base, max_files).select("seq", "user_name", "url", "ts")

    def deliver(rows: DataFrame, batch_id: int, label: str) -> None:
        def write_groups(it):
            for file, own in groupby(it, key=itemgetter("_file")):
                with sink.open_file(batch_id, f"{label}{file:08d}") as write:
                    for _, group in groupby(own, key=itemgetter("_g")):
                        write({k: r[k] for k in ("seq", "user_name", "url", "ts")} for r in group)

        file = F.call_function("div", F.col("_g"), F.lit(sink.WRITES_PER_FILE))
        rows.withColumn("_file", file).repartition(
            python_stage_tasks(spark), "_file").sortWithinPartitions(
            "_g", "seq").foreachPartition(write_groups)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        both = pending.before(spark, batch_id).unionByName(batch).persist()
        total = both.count()
        full = (total // group_size) * group_size
        numbered = global_running(both, ["seq"], {"_i": ("count", F.lit(1))}, rows=total)
        numbered = numbered.withColumn("_g", F.call_function("div", F.col("_i") - 1,
                                                             F.lit(group_size)))
        deliver(numbered.where(F.col("_i") <= full), batch_id, "full")
        pending.write(both.orderBy(F.desc("seq")).limit(total - full), batch_id)
        both.unpersist()

    _run(source.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    versions = pending.versions(spark)
    if flush_at_end and versions:
        last = versions[-1]
        rest = pending.before(spark, last + 1).withColumn("_g", F.lit(0)).persist()
        if rest.limit(1).count():
            deliver(rest, last, "rest")
            pending.write(spark.createDataFrame([], schema), last)
        rest.unpersist()
    return sink.read(spark, schema)


def _counted_so_far(rows: DataFrame, key: str, order: list[str], out: str) -> DataFrame:
    """The rows of a stream, each with ``n``: how many rows its ``key`` has up
    to it in ``order``, once the input is drained.

    Within a batch the count is a bucketed keyed scan; a versioned table holds
    each key's total and last place in earlier batches.  A key with a row that
    belongs before that place is marked ``late``, and its written rows are
    counted again when the result is read, so files may come in any order.
    """
    spark, place = rows.sparkSession, F.struct(*order)
    place_type = rows.select(place.alias("p")).schema["p"].dataType.simpleString()
    state = VersionedState(f"{out}/totals",
                           f"{key} string, total bigint, last {place_type}, late boolean")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = state.before(spark, batch_id)
        counted = keyed_running(batch, [key], order, {"_k": ("count", F.lit(1))})
        known = before.select(F.col(key).alias("_known"), "total")
        counted.join(known, F.col(key).eqNullSafe(F.col("_known")), "left").select(
            *rows.columns, (F.col("_k") + F.coalesce("total", F.lit(0))).alias("n")
        ).write.mode("overwrite").parquet(f"{out}/counted/batch={batch_id}")
        added = batch.groupBy(key).agg(F.count(F.lit(1)).alias("total"), F.max(place).alias("last"),
                                       F.lit(False).alias("late"), F.min(place).alias("_first"))
        both = before.withColumn("_end", F.col("last")).unionByName(added, allowMissingColumns=True)
        state.write(both.groupBy(key).agg(
            F.sum("total").alias("total"), F.max("last").alias("last"),
            (F.max("late") | F.coalesce(F.min("_first") < F.max("_end"), F.lit(False))).alias("late")),
            batch_id)
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    written = spark.read.schema(f"{', '.join(f'{c} {t}' for c, t in rows.dtypes)}, n bigint").parquet(
        f"{out}/counted").select(*rows.columns, "n")
    late = state.latest(spark).where("late").select(key)
    if late.isEmpty():
        return written
    again = keyed_running(rows_of_keys(written, key, late).drop("n"), [key], order,
                          {"n": ("count", F.lit(1))})
    return rows_of_keys(written, key, late, "left_anti").unionByName(again)


def word_count_stream_job(spark: SparkSession, base: str, out: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Running count of each word over text lines read as a stream: one row
    per occurrence with the word's count so far in ``(line_no, pos)`` order."""
    occurrences = stream_table(spark, base, "text_lines", max_files).select(
        "line_no", F.posexplode(words(F.col("value"))).alias("pos", "word"))
    return _counted_so_far(occurrences, "word", ["line_no", "pos"],
                           out or run_folder(spark, "word_count_stream"))


def user_click_changelog_job(spark: SparkSession, base: str, out: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Expose the click stream as a SQL view, count each user's clicks in
    ``seq`` order, and return the count's changelog (``+I``, then ``-U``/``+U``
    pairs)."""
    stream_clicks(spark, base, max_files).createOrReplaceTempView("click_stream")
    selected = spark.sql("SELECT seq, user_name FROM click_stream")
    counted = _counted_so_far(selected, "user_name", ["seq"],
                              out or run_folder(spark, "user_click_changelog"))
    return click_changelog(counted)


def _upsert_stream(spark: SparkSession, stream: DataFrame, store, hash_name: str, key: str,
                   order: str, value, checkpoint: str) -> None:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(key).agg(F.max_by(value, order).alias("value"), F.max(order).alias("position"))
        store.upsert(spark, hash_name, latest.select(F.col(key).alias("field"), "value", "position"))

    _run(stream.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start())


def sensor_latest_upsert_job(spark: SparkSession, base: str, out: str | None = None,
                             store=None, max_files: int | None = None) -> DataFrame:
    """Upsert each sensor's last-arriving valid temperature into the hash
    ``sensor_temperature``; re-running over the same input changes nothing."""
    out = out or run_folder(spark, "sensor_latest_upsert")
    store = store or FileHashStore(f"{out}/store")
    lines = stream_table(spark, base, "sensor_lines", max_files).select("line_no", "line")
    valid = parse_sensor_lines(lines).where("valid")
    _upsert_stream(spark, valid, store, "sensor_temperature", "sensor_id", "line_no",
                   double_text(F.col("temperature")), f"{out}/checkpoint")
    return store.read(spark, "sensor_temperature").select(
        F.col("field").alias("sensor_id"), F.col("value").cast("double").alias("temperature"))


def user_latest_url_upsert_job(spark: SparkSession, base: str, out: str | None = None,
                               store=None, max_files: int | None = None) -> DataFrame:
    """Upsert each user's last-arriving URL (null URLs skipped) into the hash
    ``clicks``; re-running over the same input changes nothing."""
    out = out or run_folder(spark, "user_latest_url_upsert")
    store = store or FileHashStore(f"{out}/store")
    c = stream_clicks(spark, base, max_files).where(F.col("url").isNotNull())
    _upsert_stream(spark, c, store, "clicks", "user_name", "seq", F.col("url"),
                   f"{out}/checkpoint")
    return store.read(spark, "clicks").select(F.col("field").alias("user_name"),
                                              F.col("value").alias("url"))
