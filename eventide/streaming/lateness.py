"""Per-row watermarks and late-data handling on streams.

Spark advances its own watermark once per micro-batch, but these jobs need
the watermark in force before every row.  Each micro-batch is therefore
scanned in arrival order (bucketed global scan) and combined with the
largest times carried from earlier batches, which are kept in a one-row
versioned state table.  Late-data counting also carries, per URL and
window, the on-time count and the number of accepted late lines, and drops
a window's state once its allowed lateness has passed.  Batches must arrive
in arrival order, as a file stream read oldest first does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import global_running, keyed_running
from eventide.operators.windows import tumble
from eventide.session import run_folder
from eventide.sources.lines import parse_click_lines
from eventide.streaming.sinks import VersionedState
from eventide.streaming.sources import stream_clicks, stream_table


def _click_lines_stream(spark: SparkSession, base: str, max_files: int | None) -> DataFrame:
    lines = stream_table(spark, base, "click_lines", max_files).select("line_no", "line",
                                                                         "received_at")
    return parse_click_lines(lines).where("valid").drop("valid", "line")


def merged_stream_watermark_stream(spark: SparkSession, base: str, out: str | None = None,
                                   max_files: int | None = None, delay_ms: int = 2000
                                   ) -> DataFrame:
    """Both click inputs read as streams and merged; each row gets the merged
    watermark in force when it arrived."""
    out = out or run_folder(spark, "merged_stream_watermark_stream")
    events = stream_clicks(spark, base, max_files).select(
        F.lit("events").alias("source"), F.lit(0).alias("_rank"), F.col("seq").alias("id"),
        "user_name", "url", "ts", "received_at")
    lines = _click_lines_stream(spark, base, max_files).select(
        F.lit("lines").alias("source"), F.lit(1).alias("_rank"), F.col("line_no").alias("id"),
        "user_name", "url", "ts", "received_at")
    carried = VersionedState(f"{out}/maxima", "me bigint, ml bigint")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_arr", F.unix_micros("received_at")).persist()
        before = carried.before(spark, batch_id).first()
        me0, ml0 = (before["me"], before["ml"]) if before else (None, None)
        run = global_running(batch, ["_arr", "_rank", "id"], {
            "_me": ("max", F.when(F.col("_rank") == 0, F.col("ts"))),
            "_ml": ("max", F.when(F.col("_rank") == 1, F.col("ts")))}, inclusive=False)
        me = F.greatest(F.col("_me"), F.lit(me0).cast("long"))
        ml = F.greatest(F.col("_ml"), F.lit(ml0).cast("long"))
        wm = F.when(me.isNotNull() & ml.isNotNull(), F.least(me, ml) - F.lit(delay_ms + 1))
        run.select("source", "id", "user_name", "url", "ts", wm.alias("wm")).write.mode(
            "overwrite").parquet(f"{out}/rows/batch={batch_id}")
        totals = batch.agg(F.max(F.when(F.col("_rank") == 0, F.col("ts"))).alias("me"),
                           F.max(F.when(F.col("_rank") == 1, F.col("ts"))).alias("ml")).first()
        new = [max(x for x in (a, b) if x is not None) if (a, b) != (None, None) else None
               for a, b in ((me0, totals["me"]), (ml0, totals["ml"]))]
        carried.write(spark.createDataFrame([tuple(new)], "me bigint, ml bigint"), batch_id)
        batch.unpersist()

    events.unionByName(lines).writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start() \
        .awaitTermination()
    return spark.read.schema("source string, id bigint, user_name string, url string, "
                             "ts bigint, wm bigint").parquet(f"{out}/rows").select(
        "source", "id", "user_name", "url", "ts", "wm")


def late_url_counts_stream(spark: SparkSession, base: str, out: str | None = None,
                           max_files: int | None = None, size_ms: int = 10000,
                           delay_ms: int = 2000, lateness_ms: int = 60000) -> DataFrame:
    """URL counts per window on the click-line stream, with a firing when a
    window closes and one more per accepted late line; too-late lines go to
    ``late/``.  A window's state is kept until its lateness has passed.  Windows
    still open when the input ends are reported with their counts so far, and
    stay open for a later run."""
    out = out or run_folder(spark, "late_url_counts_stream")
    progress = VersionedState(f"{out}/progress", "m bigint")
    windows = VersionedState(f"{out}/windows",
                             "url string, window_start bigint, c0 bigint, j bigint, fired boolean")
    keys = ["url", "window_start"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = progress.before(spark, batch_id).first()
        m0 = before["m"] if before else None
        run = global_running(batch, ["line_no"], {"_m": ("max", F.col("ts"))}, inclusive=False)
        run = tumble(run.withColumn("_mb", F.greatest(F.col("_m"), F.lit(m0).cast("long"))),
                     "ts", size_ms)
        wm = F.col("_mb") - F.lit(delay_ms)
        cls = (F.when(F.col("_mb").isNull() | (wm < F.col("window_end")), F.lit("on_time"))
                .when(wm < F.col("window_end") + lateness_ms, F.lit("accepted"))
                .otherwise(F.lit("too_late")))
        run = run.withColumn("_cls", cls).persist()
        run.where(F.col("_cls") == "too_late").select("line_no", "user_name", "url", "ts") \
            .write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        m_after = batch.agg(F.max("ts")).first()[0]
        m_after = m0 if m_after is None else (m_after if m0 is None else max(m0, m_after))
        old = windows.before(spark, batch_id)
        on_time = run.where(F.col("_cls") == "on_time").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_c"))
        accepted = keyed_running(run.where(F.col("_cls") == "accepted"), keys, ["line_no"],
                                 {"_jl": ("count", F.lit(1))})
        added = accepted.groupBy(*keys).agg(F.max("_jl").alias("_ja"))
        state = (old.join(on_time, keys, "full").join(added, keys, "full").select(
            *keys, (F.coalesce("c0", F.lit(0)) + F.coalesce("_c", F.lit(0))).alias("c0"),
            F.coalesce("j", F.lit(0)).alias("_j0"),
            (F.coalesce("j", F.lit(0)) + F.coalesce("_ja", F.lit(0))).alias("j"),
            F.coalesce("fired", F.lit(False)).alias("fired"))).persist()
        closed = F.lit(m_after).cast("long") - delay_ms >= F.col("window_start") + size_ms
        first = state.where((F.col("c0") > 0) & ~F.col("fired") & closed).select(
            *keys, F.lit(1).alias("firing"), F.col("c0").alias("cnt"))
        later = accepted.join(state.select(*keys, "c0", "_j0"), keys).select(
            *keys, (F.col("_j0") + F.col("_jl") + F.when(F.col("c0") > 0, 1).otherwise(0))
            .alias("firing"), (F.col("c0") + F.col("_j0") + F.col("_jl")).alias("cnt"))
        first.unionByName(later).withColumn("firing", F.col("firing").cast("int")) \
            .write.mode("overwrite").parquet(f"{out}/firings/batch={batch_id}")
        expired = F.lit(m_after).cast("long") - delay_ms >= \
            F.col("window_start") + size_ms + lateness_ms
        windows.write(state.withColumn("fired", F.col("fired") | ((F.col("c0") > 0) & closed))
                      .where(~expired).select(*keys, "c0", "j", "fired"), batch_id)
        progress.write(spark.createDataFrame([(m_after,)], "m bigint"), batch_id)
        for df in (state, run, batch):
            df.unpersist()

    _click_lines_stream(spark, base, max_files).writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start() \
        .awaitTermination()
    firings = spark.read.schema("url string, window_start bigint, firing int, cnt bigint") \
        .parquet(f"{out}/firings").drop("batch")
    still_open = windows.latest(spark).where((F.col("c0") > 0) & ~F.col("fired"))
    firings = firings.unionByName(still_open.select(*keys, F.lit(1).alias("firing"),
                                                    F.col("c0").alias("cnt")))
    return firings.select("url", F.timestamp_millis("window_start").alias("window_start"),
                          F.timestamp_millis(F.col("window_start") + size_ms).alias("window_end"),
                          "firing", "cnt")
