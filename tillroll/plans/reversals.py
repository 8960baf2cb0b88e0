"""Same-day reversals: completed sales lines cancelled in full on the same day.

A sale line and a cancellation line match on registered customer, stock code, unit price,
absolute quantity and calendar day of their orders. Inside each match group both sides are
numbered by order time then invoice number, equal numbers pair, and a pair is kept when
the cancellation is not earlier than the sale. Identical repeated lines pair one to one.

The numbering window is partitioned by the full match key, which includes the day, the
code, the price and the quantity, so a group only grows when one customer repeats the same
line many times in one day. The sale side is first reduced to keys that have a cancellation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import classify as C
from tillroll.plans.customers import registered
from tillroll.plans.products import _ranked_products, completed_lines
from tillroll.operators.model import Model
from tillroll.operators.model_sql import sql_money, with_model

MATCH_KEY = ("customer_id", "stock_code", "unit_price", "abs_quantity", "day")


def _side(m: Model, status: int, min_units: int = 1) -> DataFrame:
    """Dated lines of at least ``min_units`` units: sales (status 1) or cancelled ones (status 2)."""
    sold = status == 1
    units = F.col("quantity") if sold else -F.col("quantity")
    cancelled = C.is_cancellation(F.col("invoice_no"), m.rules)
    lines = m.order_lines.filter((units >= min_units) & (~cancelled if sold else cancelled))
    heads = m.orders.filter((F.col("status_id") == status) & F.col("invoice_date").isNotNull())
    if sold:
        heads = heads.filter(registered())
    return lines.join(heads.select("invoice_no", "customer_id", "invoice_date"), "invoice_no").select(
        "invoice_no",
        "customer_id",
        "stock_code",
        "unit_price",
        "quantity",
        "line_revenue",
        "invoice_date",
        units.alias("abs_quantity"),
        F.to_date("invoice_date").alias("day"),
    )


def _numbered(df: DataFrame) -> DataFrame:
    # lines of one invoice that share a match key are equal in every column, so ties do not matter
    w = Window.partitionBy(*MATCH_KEY).orderBy("invoice_date", "invoice_no")
    return df.withColumn("seq", F.row_number().over(w))


def same_day_reversals(m: Model, min_units: int = 1) -> DataFrame:
    """Completed sales lines paired with the cancellation lines that reverse them the same day."""
    cancel = _side(m, 2, min_units)
    sale = _side(m, 1, min_units).join(cancel.select(*MATCH_KEY).distinct(), list(MATCH_KEY), "left_semi")
    numbered = _numbered(cancel).select(
        *MATCH_KEY, "seq", F.col("invoice_no").alias("cancel_invoice_no"), F.col("invoice_date").alias("cancelled_at")
    )
    return (
        _numbered(sale)
        .join(numbered, [*MATCH_KEY, "seq"])
        .filter(F.col("cancelled_at") >= F.col("invoice_date"))
        .select("invoice_no", "cancel_invoice_no", "customer_id", "stock_code", "quantity", "line_revenue")
    )


def top_products_without_reversals(m: Model, n: int = 10) -> DataFrame:
    """``top_products`` after removing each sale line occurrence that was reversed the same day.

    Reversed lines are taken off the sums of their order and code, and an order counts for a
    code while lines of it remain.
    """
    columns = ("stock_code", "invoice_no", "line_revenue", "quantity")
    sold = completed_lines(m).select(*columns, F.lit(1).alias("lines"))
    taken_off = same_day_reversals(m).select(
        "stock_code", "invoice_no", (-F.col("line_revenue")).alias("line_revenue"), (-F.col("quantity")).alias("quantity"),
        F.lit(-1).alias("lines"),
    )
    per_order = sold.unionByName(taken_off).groupBy("stock_code", "invoice_no").agg(
        F.sum("line_revenue").alias("revenue"), F.sum("quantity").alias("units"), F.sum("lines").alias("lines")
    )
    per_code = per_order.filter("lines > 0").groupBy("stock_code").agg(
        F.sum("revenue").alias("revenue_exact"), F.sum("units").alias("total_units"), F.count(F.lit(1)).alias("orders")
    )
    return _ranked_products(per_code, m, n, ascending=False)


def bulk_order_outliers(m: Model, min_units: int = 10_000) -> DataFrame:
    """Completed sales lines of at least ``min_units`` units, flagged when reversed the same day.

    A reversal cancels the same quantity, so only lines of that size are matched.
    """
    key = ["invoice_no", "stock_code", "quantity", "line_revenue"]
    order = Window.partitionBy(*key).orderBy(F.lit(1))
    big = completed_lines(m).filter(F.col("quantity") >= min_units).select(*key)
    heads = m.orders.filter(F.col("status_id") == 1).select("invoice_no", "customer_id", "invoice_date")
    taken_back = same_day_reversals(m, min_units).groupBy(*key).agg(F.count(F.lit(1)).alias("n_reversed"))
    return (
        big.withColumn("copy", F.row_number().over(order))
        .join(heads, "invoice_no")
        .join(taken_back, key, "left")
        .select(*key, "customer_id", "invoice_date", (F.col("copy") <= F.coalesce("n_reversed", F.lit(0))).alias("reversed"))
    )


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

_PAIRS = """lines_h AS (
    SELECT row_number() OVER () AS rid, l.*, o.customer_id, o.invoice_date, o.status_id
    FROM m_order_lines l JOIN m_orders o ON o.invoice_no = l.invoice_no
),
sale_side AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code, unit_price, abs(quantity), CAST(invoice_date AS DATE)
        ORDER BY invoice_date, invoice_no, rid) AS seq
    FROM lines_h
    WHERE status_id = 1 AND quantity > 0 AND customer_id IS NOT NULL AND customer_id <> 0 AND invoice_date IS NOT NULL
),
cancel_side AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, stock_code, unit_price, abs(quantity), CAST(invoice_date AS DATE)
        ORDER BY invoice_date, invoice_no, rid) AS seq
    FROM lines_h WHERE status_id = 2 AND quantity < 0 AND invoice_date IS NOT NULL
),
pairs AS (
    SELECT s.rid, s.invoice_no, c.invoice_no AS cancel_invoice_no, s.customer_id, s.stock_code, s.quantity,
        s.line_revenue, s.invoice_date
    FROM sale_side s JOIN cancel_side c
        ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.unit_price = c.unit_price
        AND s.quantity = -c.quantity AND CAST(s.invoice_date AS DATE) = CAST(c.invoice_date AS DATE)
        AND s.seq = c.seq
    WHERE c.invoice_date >= s.invoice_date
)"""

SAME_DAY_REVERSALS_SQL = with_model(
    "SELECT invoice_no, cancel_invoice_no, customer_id, stock_code, quantity, line_revenue FROM pairs", _PAIRS
)

TOP_PRODUCTS_WITHOUT_REVERSALS_SQL = with_model(
    f"""SELECT p.description, s.stock_code, {sql_money("s.rev")} AS total_revenue,
    CAST(s.total_units AS BIGINT) AS total_units, s.orders
FROM (
    SELECT stock_code, sum(line_revenue) AS rev, sum(quantity) AS total_units, count(DISTINCT invoice_no) AS orders
    FROM lines_h WHERE status_id = 1 AND rid NOT IN (SELECT rid FROM pairs) GROUP BY stock_code
) s JOIN m_products p ON p.stock_code = s.stock_code
ORDER BY round(s.rev, 2) DESC, s.stock_code ASC LIMIT 10""",
    _PAIRS,
)

BULK_ORDER_OUTLIERS_SQL = with_model(
    """SELECT l.invoice_no, l.stock_code, l.quantity, l.line_revenue, l.customer_id, l.invoice_date,
    l.rid IN (SELECT rid FROM pairs) AS reversed
FROM lines_h l WHERE l.status_id = 1 AND l.quantity >= 10000""",
    _PAIRS,
)
