"""Topic records in the Kafka source's shape parse like click lines."""

from __future__ import annotations

from eventide.sources.topics import topic_click_lines


def test_topic_records_parse(spark):
    # Made-up records, including malformed values.
    values = [b"Ines, ./shoes, 1700", b"Tarek,./bag,2300\r", b"broken", b"Ann, ./x, 12a", b""]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                                    "partition int, offset long, value binary")
    got = {r["offset"]: (r["valid"], r["user_name"], r["url"], r["ts"])
           for r in topic_click_lines(records).collect()}
    assert got[0] == (True, "Ines", "./shoes", 1700)
    assert got[1] == (True, "Tarek", "./bag", 2300)
    assert all(not got[i][0] for i in (2, 3, 4))
