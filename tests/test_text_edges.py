"""Unusual dates, numbers and quoted text in the log and its extracts; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_time


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",), ("01/02/2024 03:04\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_invoice_time(F.col("t"))).collect()] == [False, True, True]
