"""Message-topic sources: string records read from Kafka and parsed.

``read_topic`` starts from the latest offset when the consumer group has no
committed position, as a live feed should.  ``topic_click_lines`` works on
any DataFrame shaped like Spark's Kafka source (binary ``value``,
``partition``, ``offset``), so the parsing is the same for a live topic and
for recorded records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.lines import parse_click_lines


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", max_offsets: int | None = None) -> DataFrame:
    """A stream of the topic's records (needs Spark's Kafka connector)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("includeHeaders", "true")
              .option("startingOffsets", starting_offsets))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load()


def topic_click_lines(records: DataFrame) -> DataFrame:
    """Topic records as parsed click lines: ``partition, offset, line,
    user_name, url, ts, valid``; invalid values keep ``valid = false`` so the
    caller can quarantine them with their position."""
    lines = records.select("partition", "offset", F.col("value").cast("string").alias("line"))
    return parse_click_lines(lines)
