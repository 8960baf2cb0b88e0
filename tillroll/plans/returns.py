"""Returns: which sale each cancelled line takes back, and how long after it.

A return belongs to the latest sale of the same customer and product that was large enough. Sales are
set against the sizes of the returns they could serve, so that for one size "the latest large enough
sale" is simply the last one before the return, found by one pass over lines in order of time. A
customer with very many lines is spread over products and sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import classify as C
from tillroll.operators.model import Model, sales
from tillroll.operators.model_sql import with_model
from tillroll.plans.customers import registered

ITEM = ("customer_id", "stock_code", "returned_units")


def cancelled_lines(m: Model) -> DataFrame:
    """Lines of registered customers' cancellation orders that take units back."""
    lines = m.order_lines.filter((F.col("quantity") < 0) & C.is_cancellation(F.col("invoice_no"), m.rules))
    heads = m.orders.filter((F.col("status_id") == 2) & registered()).select("invoice_no", "customer_id", "invoice_date")
    return lines.join(heads, "invoice_no").select(
        F.col("invoice_no").alias("cancel_invoice_no"), "customer_id", "stock_code",
        (-F.col("quantity")).alias("returned_units"), F.col("invoice_date").alias("cancel_date"),
    )


def product_return_reasons(m: Model) -> DataFrame:
    """Each cancelled line with the sale it returns, the days between them, and ``return_kind``.

    The sale is the latest one up to the cancellation with at least as many units (ties go to the
    smallest invoice number); one sale may serve several cancellations. The kind is ``same_day``,
    ``late``, or ``unmatched`` where there is no such sale.
    """
    returned = cancelled_lines(m)
    sold = sales(m, ("customer_id", "invoice_date")).filter(registered() & F.col("invoice_date").isNotNull() & (F.col("quantity") > 0))
    # each sold line once for every size of return that it is large enough for; tasks hold the returns, not the sales
    wanted = returned.select(*ITEM).distinct().hint("shuffle_hash")
    serving = sold.join(wanted, ["customer_id", "stock_code"]).filter("quantity >= returned_units")
    sale = F.struct(F.col("invoice_no").alias("no"), F.col("invoice_date").alias("at"))
    rows = returned.select(*ITEM, "cancel_invoice_no", F.col("cancel_date").alias("at"), F.lit(None).cast("struct<no:string,at:timestamp_ntz>").alias("sale")).unionByName(
        serving.groupBy(*ITEM, "invoice_date").agg(F.min("invoice_no").alias("invoice_no")).select(
            *ITEM, F.lit(None).cast("string").alias("cancel_invoice_no"), F.col("invoice_date").alias("at"), sale.alias("sale")
        )
    )
    # a sale at the very time of the cancellation still counts
    so_far = Window.partitionBy(*ITEM).orderBy("at", F.col("sale").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.withColumn("last", F.last("sale", ignorenulls=True).over(so_far)).filter("sale IS NULL")
    gap = F.datediff("at", "last.at")
    return matched.select(
        "cancel_invoice_no", "customer_id", "stock_code", "returned_units", F.col("at").alias("cancel_date"),
        F.col("last.no").alias("sale_invoice_no"), F.col("last.at").alias("sale_date"), gap.cast("bigint").alias("gap_days"),
        F.when(gap.isNull(), "unmatched").when(gap == 0, "same_day").otherwise("late").alias("return_kind"),
    )


PRODUCT_RETURN_REASONS_SQL = with_model(
    """SELECT c.cancel_invoice_no, c.customer_id, c.stock_code, c.returned_units, c.cancel_date,
    s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date,
    date_diff('day', CAST(s.invoice_date AS DATE), CAST(c.cancel_date AS DATE)) AS gap_days,
    CASE WHEN s.invoice_no IS NULL THEN 'unmatched'
         WHEN CAST(s.invoice_date AS DATE) = CAST(c.cancel_date AS DATE) THEN 'same_day' ELSE 'late' END AS return_kind
FROM cancelled c LEFT JOIN (
    SELECT c.rid, s.invoice_no, s.invoice_date,
        row_number() OVER (PARTITION BY c.rid ORDER BY s.invoice_date DESC, s.invoice_no) AS place
    FROM cancelled c JOIN m_sales s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
        AND s.invoice_date <= c.cancel_date AND s.quantity >= c.returned_units
) s ON s.rid = c.rid AND s.place = 1""",
    """cancelled AS (
    SELECT row_number() OVER () AS rid, l.invoice_no AS cancel_invoice_no, o.customer_id, l.stock_code,
        -l.quantity AS returned_units, o.invoice_date AS cancel_date
    FROM m_order_lines l JOIN m_orders o ON o.invoice_no = l.invoice_no
    WHERE l.quantity < 0 AND o.status_id = 2 AND o.customer_id <> 0
)""",
)
