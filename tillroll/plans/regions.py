"""Regional and country reports.

The region lookup maps country spellings to regions; it is a list of countries, bounded by
the number of countries in the world, so it is broadcast. Invoice-level reports start from
``completed_orders`` and never join line-level data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.functions.money import percent, round_half_up
from tillroll.operators.model import Model, completed_orders
from tillroll.operators.model_sql import sql_money, sql_percent, with_model
from tillroll.operators.ranking import top_n_per_group


def _regions(m: Model) -> DataFrame:
    return F.broadcast(m.geo_lookup.select("country", "region"))


def region_revenue(m: Model) -> DataFrame:
    """Completed sales per region of the order's country, with each region's share of all sales.

    Orders whose country matches no lookup row leave the rows but stay in the denominator,
    so shares may sum below 100.
    """
    by_country = completed_orders(m).groupBy("country").agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("orders"))
    # one row per country is left here, so a window over all of them is small
    with_total = by_country.withColumn("total", F.sum("rev").over(Window.partitionBy()))
    per = (
        with_total.join(_regions(m), "country")
        .groupBy("region")
        .agg(F.sum("rev").alias("rev"), F.sum("orders").alias("orders"), F.first("total").alias("total"))
    )
    return per.select(
        "region",
        round_half_up(F.col("rev")).alias("revenue"),
        F.col("orders").cast("bigint"),
        percent(F.col("rev"), F.col("total")).alias("pct_of_total"),
        F.col("rev").alias("_rev"),
    ).orderBy(F.col("_rev").desc(), "region").drop("_rev")


def non_home_region_revenue(m: Model, home: str = "UK") -> DataFrame:
    """``region_revenue`` without the home region; shares stay relative to all sales."""
    return region_revenue(m).filter(~F.col("region").eqNullSafe(F.lit(home)))


def region_top_countries(m: Model, n: int = 3) -> DataFrame:
    """The ``n`` largest countries by completed revenue in each region (no shared ranks)."""
    per = (
        completed_orders(m)
        .join(_regions(m), "country")
        .groupBy("region", "country")
        .agg(F.sum("revenue").alias("rev"))
    )
    ranked = top_n_per_group(per, ["region"], [F.col("rev").desc(), F.col("country").asc()], n)
    return ranked.select(
        "region",
        "country",
        round_half_up(F.col("rev")).alias("revenue"),
        F.col("rank").cast("int"),
    )


def country_revenue(m: Model) -> DataFrame:
    """Completed revenue, orders and registered buyers per order country, with its region or NULL."""
    cust = F.col("customer_id")
    per = completed_orders(m).groupBy("country").agg(
        F.sum("revenue").alias("rev"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(F.when(cust != 0, cust)).alias("customers"),
    )
    return (
        per.join(_regions(m), "country", "left")
        .select(
            "country",
            "region",
            round_half_up(F.col("rev")).alias("revenue"),
            F.col("orders").cast("bigint"),
            F.col("customers").cast("bigint"),
            F.col("rev").alias("_rev"),
        )
        .orderBy(F.col("_rev").desc(), F.col("country").asc_nulls_last())
        .drop("_rev")
    )


def region_monthly_trend(m: Model) -> DataFrame:
    """Completed revenue and orders per region and ``yyyy-MM`` (matched countries, dated orders)."""
    return (
        completed_orders(m)
        .filter(F.col("invoice_date").isNotNull())
        .join(_regions(m), "country")
        .groupBy("region", month_label(F.col("invoice_date")).alias("year_month"))
        .agg(F.sum("revenue").alias("rev"), F.count(F.lit(1)).alias("orders"))
        .select(
            "region",
            "year_month",
            round_half_up(F.col("rev")).alias("revenue"),
            F.col("orders").cast("bigint"),
        )
        .orderBy("region", "year_month")
    )


def country_cancellation_rates(m: Model) -> DataFrame:
    """Invoice-level cancellation rate per order country (all headers), with the country's region."""
    per = m.orders.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("status_id") == 2, F.lit(1))).alias("cancelled_invoices"),
    )
    return (
        per.join(_regions(m), "country", "left")
        .select(
            "country",
            "region",
            F.col("invoices").cast("bigint"),
            F.col("cancelled_invoices").cast("bigint"),
            percent(F.col("cancelled_invoices"), F.col("invoices")).alias("cancel_pct"),
        )
        .orderBy(F.col("cancel_pct").desc(), F.col("country").asc_nulls_last())
    )



# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

_REGION_REVENUE = f"""region_rows AS (
    SELECT g.region, {sql_money("sum(s.revenue)")} AS revenue, count(*) AS orders,
        {sql_percent("sum(s.rev_units)", "(SELECT sum(rev_units) FROM order_sales)")} AS pct_of_total,
        sum(s.revenue) AS rev
    FROM order_sales s JOIN country_regions g ON g.country = s.country GROUP BY g.region
)"""

REGION_REVENUE_SQL = with_model(
    "SELECT region, revenue, orders, pct_of_total FROM region_rows ORDER BY rev DESC, region", _REGION_REVENUE
)

NON_HOME_REGION_REVENUE_SQL = with_model(
    "SELECT region, revenue, orders, pct_of_total FROM region_rows WHERE region <> 'UK' ORDER BY rev DESC, region",
    _REGION_REVENUE,
)

REGION_TOP_COUNTRIES_SQL = with_model(
    f"""SELECT region, country, revenue, rank FROM (
    SELECT g.region, s.country, {sql_money("sum(s.revenue)")} AS revenue,
        CAST(row_number() OVER (PARTITION BY g.region ORDER BY sum(s.revenue) DESC, s.country ASC) AS INTEGER) AS rank
    FROM order_sales s JOIN country_regions g ON g.country = s.country GROUP BY g.region, s.country
) WHERE rank <= 3"""
)

COUNTRY_REVENUE_SQL = with_model(
    f"""SELECT s.country, g.region, {sql_money("sum(s.revenue)")} AS revenue, count(*) AS orders,
    count(DISTINCT s.customer_id) FILTER (WHERE s.customer_id <> 0) AS customers
FROM order_sales s LEFT JOIN country_regions g ON g.country = s.country
GROUP BY s.country, g.region ORDER BY sum(s.revenue) DESC, s.country NULLS LAST"""
)

REGION_MONTHLY_TREND_SQL = with_model(
    f"""SELECT g.region, strftime(s.invoice_date, '%Y-%m') AS year_month, {sql_money("sum(s.revenue)")} AS revenue,
    count(*) AS orders
FROM order_sales s JOIN country_regions g ON g.country = s.country
WHERE s.invoice_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
)

COUNTRY_CANCELLATION_RATES_SQL = with_model(
    f"""SELECT o.country, g.region, count(*) AS invoices, count(*) FILTER (WHERE o.status_id = 2) AS cancelled_invoices,
    {sql_percent("count(*) FILTER (WHERE o.status_id = 2)", "count(*)")} AS cancel_pct
FROM m_orders o LEFT JOIN country_regions g ON g.country = o.country
GROUP BY o.country, g.region ORDER BY cancel_pct DESC, o.country NULLS LAST"""
)
