"""Monthly closing: each month as its books showed it on the last day, and as the log shows it today.

Lines keep arriving after a month has ended. They add revenue to it, and the earliest line of an order
sets the order's date, so they can also move an order to another month. Both views come from one
pass over the log: lines are summed per order, invoice month and month of arrival, and an order has
only as many of these sums as months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions import classify as C
from tillroll.functions.dates import month_label
from tillroll.functions.money import round_half_up
from tillroll.operators.model_sql import MODEL_CTES, sql_money

#: Sorts after every month: the view over all lines.
TODAY = "today"


def _sums(typed: DataFrame, rules: Rules) -> DataFrame:
    """Per completed order, invoice month and month of arrival: earliest time, revenue and accepted lines."""
    invoice, keep = F.col("invoice_no"), C.keep_line(rules)
    lines = typed.filter(invoice.isNotNull() & ~C.is_adjustment(invoice, rules) & ~C.is_cancellation(invoice, rules))
    return lines.groupBy(
        "invoice_no", month_label(F.col("invoice_date")).alias("month"), month_label(F.col("received_at")).alias("arrived")
    ).agg(
        F.min("invoice_date").alias("first"),
        F.coalesce(F.sum(F.when(keep, C.line_revenue(F.col("quantity"), F.col("unit_price")))), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.count(F.when(keep, 1)).alias("lines"),
    )


def monthly_close_restatement(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Completed revenue and orders per month at its close and today, by month.

    The closing figures know only the lines received before the next month began, for the orders'
    dates too. Months without sales in either view are left out, as are undated orders.
    """
    per_order = _sums(typed, rules).groupBy("invoice_no").agg(
        F.collect_list(F.struct("arrived", "first", "revenue", "lines")).alias("sums"), F.collect_set("month").alias("months")
    )
    views = per_order.select("sums", F.explode(F.concat("months", F.array(F.lit(TODAY)))).alias("view"))
    known = F.filter("sums", lambda s: s["arrived"] <= F.col("view"))
    seen = views.withColumn("known", known).select(
        "view",
        month_label(F.array_min(F.transform("known", lambda s: s["first"]))).alias("year_month"),
        F.aggregate("known", F.lit(0).cast("decimal(38,4)"), lambda a, s: (a + s["revenue"]).cast("decimal(38,4)")).alias("revenue"),
        F.aggregate("known", F.lit(0).cast("bigint"), lambda a, s: a + s["lines"]).alias("lines"),
    )
    today = F.col("view") == TODAY
    figures = seen.filter((F.col("lines") > 0) & F.col("year_month").isNotNull() & (today | (F.col("view") == F.col("year_month"))))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast("decimal(38,4)")
    return (
        figures.groupBy("year_month")
        .agg(total(~today).alias("closed"), total(today).alias("current"), F.count(F.when(~today, 1)).alias("closed_orders"), F.count(F.when(today, 1)).alias("current_orders"))
        .select(
            "year_month",
            round_half_up(F.col("closed")).alias("closed_revenue"),
            round_half_up(F.col("current")).alias("current_revenue"),
            round_half_up(F.col("current") - F.col("closed")).alias("revenue_change"),
            "closed_orders",
            "current_orders",
        )
        .orderBy("year_month")
    )


MONTHLY_CLOSE_RESTATEMENT_SQL = f"""WITH {MODEL_CTES},
views AS (
    SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS view, date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS until
    FROM typed WHERE invoice_date IS NOT NULL
    UNION ALL SELECT 'today', NULL
),
seen AS (
    SELECT v.view, l.invoice_no, strftime(min(l.invoice_date), '%Y-%m') AS year_month,
        sum(CASE WHEN l.keep THEN l.quantity * l.unit_price END) AS revenue, count(*) FILTER (WHERE l.keep) AS n
    FROM views v JOIN o_lines l ON (v.until IS NULL OR l.received_at < v.until) AND NOT l.is_cancel
    GROUP BY v.view, l.invoice_no
),
per_month AS (
    SELECT year_month, COALESCE(sum(revenue) FILTER (WHERE view <> 'today'), 0) AS closed,
        COALESCE(sum(revenue) FILTER (WHERE view = 'today'), 0) AS today,
        count(*) FILTER (WHERE view <> 'today') AS closed_orders, count(*) FILTER (WHERE view = 'today') AS current_orders
    FROM seen WHERE n > 0 AND year_month IS NOT NULL AND view IN ('today', year_month) GROUP BY year_month
)
SELECT year_month, {sql_money("closed")} AS closed_revenue, {sql_money("today")} AS current_revenue,
    {sql_money("today - closed")} AS revenue_change, closed_orders, current_orders
FROM per_month ORDER BY year_month"""
