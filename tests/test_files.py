"""Text scans and declared CSV tables round-trip exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.sources.files import append_csv_table, declare_csv_table, scan_text


def test_text_scan_and_csv_table(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    # Made-up click lines in the headerless CSV layout.
    with open(os.path.join(folder, "clicks.txt"), "w", encoding="utf-8") as fh:
        fh.write("Ines,./shoes,1700\nTarek,./bag,2300\nZoë,\"./a,b\",3000")
    lines = scan_text(spark, os.path.join(folder, "clicks.txt")).collect()
    assert [r.value for r in lines][:2] == ["Ines,./shoes,1700", "Tarek,./bag,2300"]
    table = declare_csv_table(spark, os.path.join(folder, "clicks.txt"),
                              "user_name string, url string, ts long", "declared_clicks")
    rows = spark.sql("SELECT url, user_name FROM declared_clicks WHERE ts >= 2000").collect()
    assert sorted(map(tuple, rows)) == [("./a,b", "Zoë"), ("./bag", "Tarek")]
    out = os.path.join(folder, "out")
    append_csv_table(table.select("url", "user_name"), out)
    back = declare_csv_table(spark, out, "url string, user_name string", "written")
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, table.select("url", "user_name").collect()))


def test_failfast_rejects_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    with open(os.path.join(folder, "bad.csv"), "w", encoding="utf-8") as fh:
        fh.write("Ines,./shoes,notanumber\n")
    with pytest.raises(Exception):
        declare_csv_table(spark, folder, "user_name string, url string, ts long", "bad").collect()
