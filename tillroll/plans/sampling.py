"""A reproducible per-month sample of whole invoices, for manual review of the raw log.

Each invoice gets a draw in [0, 1) from a seeded 64-bit hash of its number, so the same
seed picks the same invoices on any cluster and any partitioning. An invoice's month is
that of its earliest line. Per month, the ``per_month`` invoices with the smallest draws
are kept, and every raw line of a kept invoice is returned, rejected lines included.

Ranking stops early: Spark keeps at most ``per_month`` invoices of a month in each task before
the months are brought together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_UNIT = 1 << 53


def invoice_draws(typed: DataFrame, seed: int = 17) -> DataFrame:
    """``(invoice_no, month, draw)`` per invoice; the month is that of its earliest line."""
    invoices = (
        typed.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min("invoice_date").alias("first_seen"))
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("invoice_no")), F.lit(_UNIT)).cast("double") / _UNIT
    return invoices.select(
        "invoice_no", F.date_format("first_seen", "yyyy-MM").alias("month"), draw.alias("draw")
    )


def stratified_invoice_sample(typed: DataFrame, per_month: int = 20, seed: int = 17) -> DataFrame:
    """All lines of up to ``per_month`` seeded-random invoices from every month."""
    draws = invoice_draws(typed, seed)
    sizes = draws.groupBy(F.col("month").alias("size_month")).agg(F.count(F.lit(1)).alias("invoices"))
    candidates = (
        draws.join(sizes, F.col("month").eqNullSafe(F.col("size_month")))
        .drop("size_month")
    )
    ranked = candidates.withColumn(
        "sample_rank", F.row_number().over(Window.partitionBy("month").orderBy("draw", "invoice_no"))
    ).filter(F.col("sample_rank") <= per_month)
    picked = ranked.select("invoice_no", "month", "sample_rank", "draw", "invoices")
    lines = typed.join(picked, "invoice_no")
    return lines.select(
        "month", "sample_rank", "invoice_no", "draw",
        F.col("invoices").alias("month_invoices"),
        *[c for c in typed.columns if c != "invoice_no"],
    )
