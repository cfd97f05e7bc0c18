"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.functions.casts import double_text, to_double, to_long
from eventide.functions.hashing import register_string_hash, string_hash
from eventide.functions.records import click_record, sensor_record
from eventide.functions.text import split_all, split_java, trim_control, words
from eventide.functions.timefmt import minimal_fraction_text


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_string_hash_matches_java_rule(spark):
    names = ["", "Mary", "Bob", "Alice", "rennick.vale", "Zoë", "𝔘ser", "a b\tc", "ÅÄÖ" * 20]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "s string")
    register_string_hash(spark, "test_hash")
    got = df.select("s", string_hash(F.col("s")).alias("h"),
                    F.expr("test_hash(s)").alias("h2")).collect()
    for row in got:
        expected = None if row["s"] is None else java_hash(row["s"])
        assert row["h"] == expected and row["h2"] == expected, row
    assert java_hash("Mary") == 2390779 and java_hash("Alice") == 63350368


def test_double_text_reads_back_and_is_plain(spark):
    rnd = random.Random(1)
    values = [46.0, 14.4, 14.4123, -1000000.0, 1e7, 123456789.125, 0.0001, 0.001, -0.5, 0.0,
              35.8, 1e-5, 2.5e-3, 12345678.9] + [round(rnd.uniform(-50, 60), 4) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", double_text(F.col("x")).alias("t")).collect():
        text = row["t"]
        assert float(text) == row["x"], (row["x"], text)
        assert "E" not in text and "e" not in text and "." in text, text
        assert text == repr(row["x"]) or "e" in repr(row["x"]), (row["x"], text)


def test_minimal_fraction_text(spark):
    samples = [0, 5, 500, 250, 1, 1714953605000, 1714953605500, 1714953605250, 1714953605001,
               1714953599999]
    df = spark.createDataFrame([(v,) for v in samples], "ms long")
    for row in df.select("ms", minimal_fraction_text(F.col("ms")).alias("t")).collect():
        d = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=row["ms"])
        frac = f"{row['ms'] % 1000:03d}".rstrip("0") or "0"
        assert row["t"] == d.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def test_records(spark):
    df = spark.createDataFrame([("Ines", "./shoes", 61000), ("Tarek", None, 2500)],
                               "u string, url string, ts long")
    got = [r[0] for r in df.select(click_record(F.col("u"), F.col("url"), F.col("ts"))).collect()]
    assert got == ["Event{user='Ines', url='./shoes', timestamp=1970-01-01 00:01:01.0}",
                   "Event{user='Tarek', url='null', timestamp=1970-01-01 00:00:02.5}"]
    s = spark.createDataFrame([("sensor_3", 1714953617, 14.5), ("sensor_7", 1, 46.0)],
                              "i string, t long, v double")
    got = [r[0] for r in s.select(sensor_record(F.col("i"), F.col("t"), F.col("v"))).collect()]
    assert got == ["SensorReading{id='sensor_3', timestamp=1714953617, temperature=14.5}",
                   "SensorReading{id='sensor_7', timestamp=1, temperature=46.0}"]


def test_trim_split_and_words(spark):
    # Made-up lines with tabs, carriage returns and repeated separators.
    lines = [" a, b ,\tc\r", "", ",,", "x", "  lead  double  space  ", "tab\tinside word", "   "]
    df = spark.createDataFrame([(s,) for s in lines], "s string")
    got = df.select("s", F.transform(split_all(F.col("s"), ","), trim_control).alias("p"),
                    words(F.col("s")).alias("w")).collect()
    for row in got:
        assert row["p"] == [piece.strip("".join(map(chr, range(33)))) for piece in row["s"].split(",")]
        stripped = row["s"].rstrip(" ")
        assert row["w"] == ([] if stripped == "" else stripped.split(" "))


def test_split_java_semantics(spark):
    cases = {"./prod?id=7": ["./prod", "id=7"], "?": [], "??a?": ["", "", "a"], "": [""],
             "a??": ["a"], "a??b": ["a", "", "b"]}
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    for row in df.select("u", split_java(F.col("u"), "?").alias("p")).collect():
        assert row["p"] == cases[row["u"]], row


def test_casts_are_strict(spark):
    cases = [("12", 12, 12.0), ("+7", 7, 7.0), ("-3", -3, -3.0), ("1.5", None, 1.5),
             ("1e3", None, 1000.0), ("14.4C", None, None), ("", None, None),
             ("99999999999999999999", None, 1e20), (".5", None, 0.5), ("abc", None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = {r["s"]: (r["l"], r["d"]) for r in
           df.select("s", to_long(F.col("s")).alias("l"), to_double(F.col("s")).alias("d")).collect()}
    for text, lval, dval in cases:
        assert got[text] == (lval, dval), text


def test_weighted_average_aggregate_with_weights(spark):
    from eventide.plans.sql_jobs import register_weighted_average, register_weighted_merge

    rows = [("a", 10, 1), ("a", 20, 3), ("a", 35, 2), ("b", 7, 5), ("b", -3, 2), ("c", 10, 3), ("c", 20, 1)]
    spark.createDataFrame(rows, "k string, v long, w long").createOrReplaceTempView("weighted")
    merge = register_weighted_merge(spark)
    for divisor, part in (("rows", "count(*)"), ("weights", "sum(w)")):
        name = register_weighted_average(spark, f"wavg_{divisor}", divisor=divisor)
        plain = dict(spark.sql(f"SELECT k, {name}(v, w) FROM weighted GROUP BY k").collect())
        merged = dict(spark.sql(f"""
            WITH p AS (SELECT k, pmod(xxhash64(v), 4) AS s, sum(CAST(v AS DECIMAL(38,0)) * w) AS vw,
                              {part} AS d FROM weighted GROUP BY k, pmod(xxhash64(v), 4))
            SELECT k, {merge}(vw, d) FROM p GROUP BY k""").collect())
        for key in ("a", "b", "c"):
            vw = sum(v * w for k, v, w in rows if k == key)
            d = sum(1 if divisor == "rows" else w for k, v, w in rows if k == key)
            assert plain[key] == merged[key] == vw // d, (divisor, key)
    assert dict(spark.sql("SELECT k, wavg_rows(v, w) FROM weighted GROUP BY k").collect())["c"] == 25


def test_trailing_characters_before_line_ends(spark):
    from eventide.functions.text import split_java, trim_control, words

    df = spark.createDataFrame([("foo \r",), ("foo\u2028 ",), ("a?\n",)], "s string")
    got = df.select(words(F.col("s")), split_java(F.col("s"), "?"), trim_control(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(["foo", "\r"], ["foo \r"], "foo"),
                                       (["foo\u2028"], ["foo\u2028 "], "foo\u2028"),
                                       (["a?\n"], ["a", "\n"], "a?")]
