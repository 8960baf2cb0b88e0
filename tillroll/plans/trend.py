"""Sales trend reports: revenue, orders and order value over calendar periods.

All of them start from ``completed_orders`` (one row per completed order with its accepted-line
revenue), so the line-level work is the model's per-invoice aggregation and every report
here groups invoice-level rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, quarter_label
from tillroll.functions.money import percent, ratio, round_half_up, rounded_quotient, to_units
from tillroll.operators.model import Model, completed_orders
from tillroll.operators.model_sql import sql_money, sql_percent, sql_ratio, with_model


def _period_sales(orders: DataFrame, period: Column, name: str) -> DataFrame:
    return orders.groupBy(period.alias(name)).agg(
        F.sum("revenue").alias("revenue_exact"), F.count(F.lit(1)).alias("orders")
    )


def _with_money(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key,
        round_half_up(F.col("revenue_exact")).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
        ratio(F.col("revenue_exact"), F.col("orders")).alias("aov"),
    )


def monthly_trend(m: Model) -> DataFrame:
    """Completed revenue, orders and average order value per ``yyyy-MM``; undated orders form a NULL month."""
    per = _period_sales(completed_orders(m), month_label(F.col("invoice_date")), "year_month")
    return _with_money(per, "year_month").orderBy(F.col("year_month").asc_nulls_last())


def quarterly_trend(m: Model) -> DataFrame:
    """As ``monthly_trend`` per ``yyyy-Qq`` quarter."""
    per = _period_sales(completed_orders(m), quarter_label(F.col("invoice_date")), "quarter")
    return _with_money(per, "quarter").orderBy(F.col("quarter").asc_nulls_last())


def daily_trend(m: Model) -> DataFrame:
    """As ``monthly_trend`` per calendar day; undated orders are left out, empty days absent."""
    dated = completed_orders(m).filter(F.col("invoice_date").isNotNull())
    per = _period_sales(dated, F.to_date("invoice_date"), "invoice_day")
    return _with_money(per, "invoice_day").orderBy("invoice_day")


def period_comparison(m: Model, typed: DataFrame) -> DataFrame:
    """Monthly trend with change on the previous observed month, ranks and partial-month flags.

    ``typed`` supplies the log's first and last invoice time (over all typed lines). The
    window runs over one row per month, a table bounded by the calendar, not by the data.
    """
    per = _period_sales(
        completed_orders(m).filter(F.col("invoice_date").isNotNull()),
        month_label(F.col("invoice_date")),
        "period",
    ).withColumn("aov_key", rounded_quotient(to_units(F.col("revenue_exact")), to_units(F.col("orders")), 9))
    span = typed.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    lo = span.select(F.col("lo")).scalar()
    hi = span.select(F.col("hi")).scalar()

    w = Window.orderBy("period")
    prev_rev = F.lag("revenue_exact").over(w)
    prev_orders = F.lag("orders").over(w)
    # Order value change compares exact ratios: (r/o - pr/po) / (pr/po) = (r*po - pr*o) / (pr*o).
    aov_num = F.col("revenue_exact") * prev_orders - prev_rev * F.col("orders")
    aov_den = prev_rev * F.col("orders")
    rev_rank = F.rank().over(Window.orderBy(F.col("revenue_exact").desc()))
    # Order values are ranked on their quotient to nine places.
    aov_rank = F.rank().over(Window.orderBy(F.col("aov_key").desc()))
    first_day = F.to_date(F.concat(F.col("period"), F.lit("-01")))
    partial = (
        (month_label(lo) == F.col("period")) & (F.to_date(lo) != first_day)
    ) | ((month_label(hi) == F.col("period")) & (F.to_date(hi) != F.last_day(first_day)))
    return (
        per.select(
            "*",
            prev_rev.alias("prev_rev"),
            prev_orders.alias("prev_orders"),
            aov_num.alias("aov_num"),
            aov_den.alias("aov_den"),
            rev_rank.alias("revenue_rank"),
            aov_rank.alias("aov_rank"),
            F.coalesce(partial, F.lit(False)).alias("is_partial"),
        )
        .select(
            "period",
            round_half_up(F.col("revenue_exact")).alias("revenue"),
            F.col("orders").cast("bigint").alias("orders"),
            ratio(F.col("revenue_exact"), F.col("orders")).alias("aov"),
            percent(F.col("revenue_exact") - F.col("prev_rev"), F.col("prev_rev")).alias("revenue_change_pct"),
            percent(F.col("orders") - F.col("prev_orders"), F.col("prev_orders")).alias("orders_change_pct"),
            percent(F.col("aov_num"), F.col("aov_den")).alias("aov_change_pct"),
            F.col("revenue_rank").cast("int").alias("revenue_rank"),
            F.col("aov_rank").cast("int").alias("aov_rank"),
            "is_partial",
        )
        .orderBy("period")
    )


def rolling_7day_revenue(m: Model) -> DataFrame:
    """Daily revenue with a trailing seven-day revenue and order count over a gap-free calendar.

    An order belongs to exactly one day, so distinct orders over seven days is the sum of the
    daily counts. The calendar and the window hold one row per day between the first and
    last sale day, which is bounded by the calendar span, not by the data volume.
    """
    dated = completed_orders(m).filter(F.col("invoice_date").isNotNull())
    daily = dated.groupBy(F.to_date("invoice_date").alias("sale_day")).agg(
        F.sum("revenue").alias("day_rev"), F.count(F.lit(1)).alias("day_orders")
    )
    calendar = daily.agg(F.min("sale_day").alias("lo"), F.max("sale_day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("sale_day")
    )
    filled = calendar.join(daily, "sale_day", "left").select(
        "sale_day",
        F.coalesce("day_rev", F.lit(0).cast("decimal(38,4)")).alias("day_rev"),
        F.coalesce("day_orders", F.lit(0).cast("bigint")).alias("day_orders"),
    )
    w = Window.orderBy(F.unix_date("sale_day")).rangeBetween(-6, 0)
    return filled.select(
        "sale_day",
        round_half_up(F.col("day_rev")).alias("day_revenue"),
        round_half_up(F.sum("day_rev").over(w)).alias("rolling_7d_revenue"),
        F.sum("day_orders").over(w).cast("bigint").alias("rolling_7d_orders"),
    ).orderBy("sale_day")


def basket_size_profile(m: Model) -> DataFrame:
    """Per month: completed orders, mean lines and units per order, largest basket, single-line orders."""
    return (
        completed_orders(m)
        .groupBy(month_label(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            (F.sum("n_lines") / F.count(F.lit(1))).cast("double").alias("avg_lines_per_order"),
            (F.sum("units") / F.count(F.lit(1))).cast("double").alias("avg_units_per_order"),
            F.max("n_lines").cast("bigint").alias("max_lines_per_order"),
            F.count(F.when(F.col("n_lines") == 1, F.lit(1))).alias("single_line_orders"),
        )
        .orderBy(F.col("year_month").asc_nulls_last())
    )


def weekday_hour_profile(m: Model) -> DataFrame:
    """Completed sales by ISO weekday (1 = Monday) and hour of the order time."""
    ts = F.col("invoice_date")
    weekday = (F.dayofweek(ts) + 5) % 7 + 1
    return (
        completed_orders(m)
        .filter(ts.isNotNull())
        .groupBy(weekday.cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
        .agg(
            F.sum("revenue").alias("rev"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("n_lines").alias("lines"),
        )
        .select(
            "weekday",
            "hour",
            round_half_up(F.col("rev")).alias("revenue"),
            F.col("orders").cast("bigint"),
            F.col("lines").cast("bigint"),
        )
        .orderBy("weekday", "hour")
    )


def headline_kpis(m: Model) -> DataFrame:
    """One row: completed revenue and orders, all invoices, cancelled invoices and their share."""
    facts = m.order_facts()
    sold = (F.col("status_id") == 1) & (F.col("n_lines") > 0)
    agg = facts.agg(
        F.sum(F.when(sold, F.col("revenue"))).alias("rev"),
        F.count(F.when(sold, F.lit(1))).alias("completed_orders"),
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("status_id") == 2, F.lit(1))).alias("cancelled_invoices"),
    )
    return agg.select(
        round_half_up(F.col("rev")).alias("revenue"),
        F.col("completed_orders").cast("bigint"),
        F.col("invoices").cast("bigint"),
        F.col("cancelled_invoices").cast("bigint"),
        percent(F.col("cancelled_invoices"), F.col("invoices")).alias("invoice_cancel_pct"),
    )


def cancellation_monthly_trend(m: Model) -> DataFrame:
    """Per month: invoices, cancellations, their share, and lines and value of cancelled accepted lines."""
    facts = m.order_facts().filter(F.col("invoice_date").isNotNull())
    cancelled = F.col("status_id") == 2
    return (
        facts.groupBy(month_label(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count(F.when(cancelled, F.lit(1))).alias("cancelled_invoices"),
            F.sum(F.when(cancelled, F.col("n_lines")).otherwise(F.lit(0))).alias("cancelled_lines"),
            F.sum(F.when(cancelled, F.col("revenue")).otherwise(F.lit(0))).alias("cancelled_rev"),
        )
        .select(
            "year_month",
            F.col("invoices").cast("bigint"),
            F.col("cancelled_invoices").cast("bigint"),
            percent(F.col("cancelled_invoices"), F.col("invoices")).alias("cancel_pct"),
            F.col("cancelled_lines").cast("bigint"),
            round_half_up(-F.col("cancelled_rev")).alias("cancelled_value"),
        )
        .orderBy("year_month")
    )


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

_AOV = sql_ratio("sum(rev_units)", "count(*) * 10000")

MONTHLY_TREND_SQL = with_model(
    f"""SELECT strftime(invoice_date, '%Y-%m') AS year_month, {sql_money("sum(revenue)")} AS revenue,
    count(*) AS orders, {_AOV} AS aov
FROM order_sales GROUP BY 1 ORDER BY 1 NULLS LAST"""
)

QUARTERLY_TREND_SQL = with_model(
    f"""SELECT CAST(year(invoice_date) AS VARCHAR) || '-Q' || CAST(quarter(invoice_date) AS VARCHAR) AS quarter,
    {sql_money("sum(revenue)")} AS revenue, count(*) AS orders, {_AOV} AS aov
FROM order_sales GROUP BY 1 ORDER BY 1 NULLS LAST"""
)

DAILY_TREND_SQL = with_model(
    f"""SELECT CAST(invoice_date AS DATE) AS invoice_day, {sql_money("sum(revenue)")} AS revenue,
    count(*) AS orders, {_AOV} AS aov
FROM order_sales WHERE invoice_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)

BASKET_SIZE_PROFILE_SQL = with_model(
    """SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS orders,
    CAST(sum(n_lines) AS DOUBLE) / count(*) AS avg_lines_per_order,
    CAST(sum(units) AS DOUBLE) / count(*) AS avg_units_per_order,
    CAST(max(n_lines) AS BIGINT) AS max_lines_per_order,
    count(*) FILTER (WHERE n_lines = 1) AS single_line_orders
FROM order_sales GROUP BY 1 ORDER BY 1 NULLS LAST"""
)

WEEKDAY_HOUR_PROFILE_SQL = with_model(
    f"""SELECT CAST(isodow(invoice_date) AS INTEGER) AS weekday, CAST(hour(invoice_date) AS INTEGER) AS hour,
    {sql_money("sum(revenue)")} AS revenue, count(*) AS orders, CAST(sum(n_lines) AS BIGINT) AS lines
FROM order_sales WHERE invoice_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
)

HEADLINE_KPIS_SQL = with_model(
    f"""SELECT (SELECT {sql_money("sum(revenue)")} FROM order_sales) AS revenue,
    (SELECT count(*) FROM order_sales) AS completed_orders,
    count(*) AS invoices,
    count(*) FILTER (WHERE status_id = 2) AS cancelled_invoices,
    {sql_percent("count(*) FILTER (WHERE status_id = 2)", "count(*)")} AS invoice_cancel_pct
FROM m_orders"""
)

CANCELLATION_MONTHLY_TREND_SQL = with_model(
    f"""SELECT o.year_month, o.invoices, o.cancelled_invoices,
    {sql_percent("o.cancelled_invoices", "o.invoices")} AS cancel_pct,
    CAST(COALESCE(l.cancelled_lines, 0) AS BIGINT) AS cancelled_lines,
    {sql_money("COALESCE(-l.cancelled_rev, 0)")} AS cancelled_value
FROM (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS invoices,
        count(*) FILTER (WHERE status_id = 2) AS cancelled_invoices
    FROM m_orders WHERE invoice_date IS NOT NULL GROUP BY 1
) o LEFT JOIN (
    SELECT strftime(m.invoice_date, '%Y-%m') AS year_month, count(*) AS cancelled_lines,
        sum(l.line_revenue) AS cancelled_rev
    FROM m_order_lines l JOIN m_orders m ON m.invoice_no = l.invoice_no
    WHERE m.status_id = 2 AND m.invoice_date IS NOT NULL GROUP BY 1
) l ON l.year_month = o.year_month
ORDER BY 1"""
)

ROLLING_7DAY_REVENUE_SQL = with_model(
    f"""SELECT d.sale_day,
    {sql_money("COALESCE(s.rev, 0)")} AS day_revenue,
    {sql_money("(SELECT COALESCE(sum(s2.rev), 0) FROM daily s2 WHERE s2.sale_day BETWEEN d.sale_day - 6 AND d.sale_day)")}
        AS rolling_7d_revenue,
    CAST((SELECT COALESCE(sum(s2.orders), 0) FROM daily s2 WHERE s2.sale_day BETWEEN d.sale_day - 6 AND d.sale_day)
        AS BIGINT) AS rolling_7d_orders
FROM (
    SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS sale_day FROM daily
) d LEFT JOIN daily s ON s.sale_day = d.sale_day
ORDER BY 1""",
    """daily AS (
    SELECT CAST(invoice_date AS DATE) AS sale_day, sum(revenue) AS rev, count(*) AS orders
    FROM order_sales WHERE invoice_date IS NOT NULL GROUP BY 1
)""",
)

PERIOD_COMPARISON_SQL = with_model(
    f"""SELECT period, {sql_money("rev")} AS revenue, orders, {sql_ratio("rev_units", "orders * 10000")} AS aov,
    {sql_percent("rev_units - prev_units", "prev_units")} AS revenue_change_pct,
    {sql_percent("orders - prev_orders", "prev_orders")} AS orders_change_pct,
    {sql_percent("rev_units * prev_orders - prev_units * orders", "prev_units * orders")} AS aov_change_pct,
    CAST(rank() OVER (ORDER BY rev DESC) AS INTEGER) AS revenue_rank,
    CAST(rank() OVER (ORDER BY aov_key DESC) AS INTEGER) AS aov_rank,
    COALESCE((period = strftime(lo, '%Y-%m') AND CAST(lo AS DATE) <> CAST(date_trunc('month', lo) AS DATE))
        OR (period = strftime(hi, '%Y-%m') AND CAST(hi AS DATE) <> last_day(hi)), false) AS is_partial
FROM (
    SELECT *, lag(rev_units) OVER (ORDER BY period) AS prev_units, lag(orders) OVER (ORDER BY period) AS prev_orders,
        (2 * abs(rev_units) * 1000000000 + orders * 10000) // (2 * orders * 10000) * sign(rev_units) AS aov_key
    FROM (
        SELECT strftime(invoice_date, '%Y-%m') AS period, sum(revenue) AS rev, sum(rev_units) AS rev_units,
            count(*) AS orders
        FROM order_sales WHERE invoice_date IS NOT NULL GROUP BY 1
    )
) CROSS JOIN (SELECT min(invoice_date) AS lo, max(invoice_date) AS hi FROM typed)
ORDER BY 1"""
)
