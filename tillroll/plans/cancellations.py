"""Cancellation reports: per-product line cancellation rates and their lift over the overall rate.

Rates count accepted lines of both statuses; a line's status follows from its invoice prefix,
so no header join is needed and the per-code counts combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import classify as C
from tillroll.functions.money import percent, ratio
from tillroll.operators.model import Model
from tillroll.operators.model_sql import sql_percent, sql_ratio, with_model


def _cancelled(m: Model) -> F.Column:
    return C.is_cancellation(F.col("invoice_no"), m.rules)


def product_line_status(m: Model) -> DataFrame:
    """Per code: accepted lines and those on cancellation invoices."""
    return m.order_lines.groupBy("stock_code").agg(
        F.count(F.when(_cancelled(m), F.lit(1))).alias("cancelled_lines"),
        F.count(F.lit(1)).alias("total_lines"),
    )


def cancellation_rates(m: Model, min_lines: int = 30, n: int = 15) -> DataFrame:
    """Described codes with at least ``min_lines`` lines, ranked by rounded cancelled-line share."""
    per = (
        product_line_status(m)
        .filter(F.col("total_lines") >= min_lines)
        .join(m.products.select("stock_code", "description"), "stock_code")
    )
    return (
        per.select(
            "description",
            "stock_code",
            F.col("cancelled_lines").cast("bigint"),
            F.col("total_lines").cast("bigint"),
            percent(F.col("cancelled_lines"), F.col("total_lines")).alias("cancel_rate_pct"),
        )
        .orderBy(F.col("cancel_rate_pct").desc(), F.col("stock_code").asc())
        .limit(n)
    )


def cancellation_lift(m: Model, min_lines: int = 30, n: int = 15) -> DataFrame:
    """``cancellation_rates`` with the overall line cancellation rate and each code's rate relative to it."""
    overall = m.order_lines.agg(
        F.count(F.when(_cancelled(m), F.lit(1))).alias("c"), F.count(F.lit(1)).alias("t")
    )
    all_cancelled = overall.select("c").scalar()
    all_lines = overall.select("t").scalar()
    rates = cancellation_rates(m, min_lines, n)
    # (c / t) / (C / T) = c * T / (t * C), exact.
    wide = lambda count: count.cast("decimal(38,0)")
    lift = ratio(wide(F.col("cancelled_lines")) * all_lines, wide(F.col("total_lines")) * all_cancelled)
    return rates.select(
        "*",
        percent(all_cancelled, all_lines).alias("baseline_pct"),
        lift.alias("lift"),
    ).orderBy(F.col("cancel_rate_pct").desc(), F.col("stock_code").asc())


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

_RATES = f"""rates AS (
    SELECT p.description, l.stock_code, count(*) FILTER (WHERE l.is_cancel) AS cancelled_lines,
        count(*) AS total_lines,
        {sql_percent("count(*) FILTER (WHERE l.is_cancel)", "count(*)")} AS cancel_rate_pct
    FROM m_order_lines l JOIN m_products p ON p.stock_code = l.stock_code
    GROUP BY p.description, l.stock_code HAVING count(*) >= 30
    ORDER BY cancel_rate_pct DESC, l.stock_code ASC LIMIT 15
)"""

CANCELLATION_RATES_SQL = with_model(
    "SELECT description, stock_code, cancelled_lines, total_lines, cancel_rate_pct FROM rates", _RATES
)

CANCELLATION_LIFT_SQL = with_model(
    f"""SELECT r.description, r.stock_code, r.cancelled_lines, r.total_lines, r.cancel_rate_pct,
    {sql_percent("b.c", "b.t")} AS baseline_pct,
    {sql_ratio("r.cancelled_lines * b.t", "r.total_lines * b.c")} AS lift
FROM rates r CROSS JOIN (SELECT count(*) FILTER (WHERE is_cancel) AS c, count(*) AS t FROM m_order_lines) b""",
    _RATES,
)
