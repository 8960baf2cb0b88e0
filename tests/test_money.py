"""Exact ratios of large and small amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions.money import ratio


def test_ratios_round_half_away_from_zero_at_any_size(spark):
    rows = [("20000000000", 1), ("1", 8), ("-1", 8), ("123456789012345678", 1), ("5", 0)]
    df = spark.createDataFrame([(Decimal(a), b) for a, b in rows], "a decimal(24,4), b long")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 9)).collect()]
    assert got == [Decimal("20000000000"), Decimal("0.125"), Decimal("-0.125"), Decimal("123456789012345678"), None]
    assert df.select(ratio(F.col("a"), F.col("b"))).collect()[1][0] == Decimal("0.13")
