"""Buying habits of registered customers: what is due again, and which first purchases lead to more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_units, percent, rounded_quotient
from tillroll.operators.model import Model, completed_orders, sales
from tillroll.operators.model_sql import sql_percent, sql_ratio, with_model
from tillroll.plans.customers import registered


def purchase_days(m: Model) -> DataFrame:
    """Each ``day`` on which a registered customer bought a product, once."""
    bought = sales(m, ("customer_id", "invoice_date")).filter(registered() & F.col("invoice_date").isNotNull() & (F.col("quantity") > 0))
    return bought.select("customer_id", "stock_code", F.to_date("invoice_date").alias("day")).distinct()


def _latest_day(m: Model) -> DataFrame:
    """The date of the latest order with sales, guests included: one row, ``latest``."""
    return F.broadcast(completed_orders(m).agg(F.to_date(F.max("invoice_date")).alias("latest")))


def replenishment_reminders(m: Model) -> DataFrame:
    """Products that a customer has bought on several days and is now due to buy again.

    One is due when the days since its last purchase reach the mean gap between its purchases.
    """
    pairs = purchase_days(m).groupBy("customer_id", "stock_code").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("day").alias("first"), F.max("day").alias("last_purchase")
    )
    span, gaps = F.datediff("last_purchase", "first"), F.col("purchase_days") - 1
    since = F.datediff("latest", "last_purchase").cast("bigint")
    due = pairs.filter("purchase_days > 1").crossJoin(_latest_day(m)).filter(since * gaps >= span)
    return due.join(m.products.select("stock_code", "description"), "stock_code", "left").select(
        "customer_id", "stock_code", "description", "purchase_days", "last_purchase",
        (span / gaps).alias("avg_gap_days"), since.alias("days_since"),
    )


def first_order_products(m: Model, window_days: int = 90) -> DataFrame:
    """For each product bought on a customer's first day, how many of its buyers came back.

    Coming back means buying on a later day, at most ``window_days`` after the first. Customers
    whose window has not passed by the latest order are left out.
    """
    bought = purchase_days(m)
    # a customer's set of days is bounded by the calendar
    days = F.array_sort(F.collect_set("day"))
    customers = (
        bought.groupBy("customer_id").agg(days.alias("days"))
        .select("customer_id", F.get("days", F.lit(0)).alias("day"), F.get("days", F.lit(1)).alias("next"))
        .crossJoin(_latest_day(m)).filter(F.datediff("latest", "day") >= window_days)
        .select("customer_id", "day", F.coalesce(F.datediff("next", "day") <= window_days, F.lit(False)).cast("bigint").alias("returned"))
    )
    overall = F.broadcast(customers.agg(F.count(F.lit(1)).alias("all_n"), F.sum("returned").alias("all_returned")))
    per_code = bought.join(customers, ["customer_id", "day"]).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("first_buyers"), F.sum("returned").alias("returned_buyers")
    )
    n, r, all_n, all_r = (F.col(c).cast("decimal(19,0)") for c in ("first_buyers", "returned_buyers", "all_n", "all_returned"))
    lift = rounded_quotient((r * all_n).cast("decimal(38,0)"), (n * all_r).cast("decimal(38,0)"), 2)
    return per_code.crossJoin(overall).join(m.products.select("stock_code", "description"), "stock_code", "left").select(
        "stock_code", "description", "first_buyers", "returned_buyers", percent(r, n).alias("return_pct"), from_units(lift, 2).alias("lift")
    )


_BOUGHT = """bought AS (
    SELECT DISTINCT customer_id, stock_code, CAST(invoice_date AS DATE) AS day FROM m_sales
    WHERE quantity > 0 AND customer_id <> 0 AND invoice_date IS NOT NULL
),
latest AS (SELECT CAST(max(invoice_date) AS DATE) AS latest FROM m_sales)"""

REPLENISHMENT_REMINDERS_SQL = with_model(
    """SELECT b.customer_id, b.stock_code, p.description, b.n AS purchase_days, b.last_purchase,
    (b.last_purchase - b.first) / (b.n - 1) AS avg_gap_days, latest - b.last_purchase AS days_since
FROM (
    SELECT customer_id, stock_code, count(*) AS n, min(day) AS first, max(day) AS last_purchase FROM bought GROUP BY 1, 2
) b CROSS JOIN latest LEFT JOIN m_products p ON p.stock_code = b.stock_code
WHERE b.n > 1 AND (latest - b.last_purchase) * (b.n - 1) >= b.last_purchase - b.first""",
    _BOUGHT,
)

FIRST_ORDER_PRODUCTS_SQL = with_model(
    f"""SELECT s.stock_code, p.description, s.n AS first_buyers, s.r AS returned_buyers,
    {sql_percent("s.r", "s.n")} AS return_pct, {sql_ratio("s.r * t.n", "s.n * t.r")} AS lift
FROM (
    SELECT b.stock_code, count(*) AS n, count(*) FILTER (WHERE c.returned) AS r
    FROM counted c JOIN bought b ON b.customer_id = c.customer_id AND b.day = c.first GROUP BY 1
) s CROSS JOIN (SELECT count(*) AS n, count(*) FILTER (WHERE returned) AS r FROM counted) t
LEFT JOIN m_products p ON p.stock_code = s.stock_code""",
    _BOUGHT + """,
counted AS (
    SELECT f.customer_id, f.first, EXISTS (
        SELECT 1 FROM bought b WHERE b.customer_id = f.customer_id AND b.day > f.first AND b.day <= f.first + 90
    ) AS returned
    FROM (SELECT customer_id, min(day) AS first FROM bought GROUP BY 1) f CROSS JOIN latest WHERE latest - f.first >= 90
)""",
)
