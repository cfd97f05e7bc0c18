"""The CSV click table reads back what was written."""

from __future__ import annotations

import datetime as dt

from eventide.plans.sql_jobs import click_csv_table_job


def test_line_breaks_and_quotes_survive(spark, tmp_path):
    """Made-up lines whose URLs hold what CSV must quote."""
    urls = ["./a\nb", './say?q="x"', "./plain", "./c\\d"]
    rows = [(i, f"rennick.vale, {url}, 5", dt.datetime(2024, 5, 6)) for i, url in enumerate(urls)]
    spark.createDataFrame(rows, "line_no long, line string, received_at timestamp").write.parquet(f"{tmp_path}/click_lines.parquet")
    got = click_csv_table_job(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted((url, "rennick.vale") for url in urls)
