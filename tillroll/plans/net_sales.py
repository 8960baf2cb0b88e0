"""Net sales: what is left of every sales line after the returns that take units back.

A return takes its units from the customer's latest sales of the product first, so each customer and
product keep a stack of sold units: sales put units on top, returns take them off. The height of the
stack over time tells everything. A line's units lie between its height before and after the sale,
and what the stack never sinks below later on is left of them. Running sums and minima find this
without matching single lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.model import Model, sales
from tillroll.plans.customers import registered
from tillroll.plans.returns import cancelled_lines

LINE = ("invoice_no", "customer_id", "invoice_date", "stock_code", "quantity", "unit_price", "line_revenue")


def net_sales_after_returns(m: Model) -> DataFrame:
    """Every sales line with ``returned_units``, ``net_quantity`` and ``net_revenue``.

    Only registered customers' lines with a time and a positive quantity give units back. Returned
    units without an earlier sale are dropped; prices of sale and return may differ.
    """
    gives = F.coalesce(registered() & F.col("invoice_date").isNotNull() & (F.col("quantity") > 0), F.lit(False))
    # lines that give nothing back are spread by invoice: guests' lines of a product have no common stack
    sold = sales(m, ("customer_id", "invoice_date")).select(
        *LINE, F.when(gives, F.col("quantity")).otherwise(0).alias("step"), F.when(~gives, F.col("invoice_no")).alias("apart")
    )
    taken = cancelled_lines(m).filter("cancel_date IS NOT NULL").select(
        "customer_id", F.col("cancel_date").alias("invoice_date"), "stock_code", (-F.col("returned_units")).alias("step")
    )
    stack = Window.partitionBy("customer_id", "stock_code", "apart")
    # a sale at the very time of the return still counts
    in_time = stack.orderBy("invoice_date", F.col("step") < 0, "invoice_no", "unit_price", "quantity")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = stack.orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    heights = (
        sold.unionByName(taken, allowMissingColumns=True)
        .withColumns({"place": F.row_number().over(in_time), "total": F.sum("step").over(so_far)})
        # an empty stack stays empty, whatever else is returned
        .withColumn("height", F.col("total") - F.least(F.lit(0), F.min("total").over(so_far)))
        .withColumn("lowest", F.min("height").over(from_here))
    )
    left = F.greatest(F.col("lowest") - (F.col("height") - F.col("step")), F.lit(0))
    returned = F.when(F.col("step") > 0, F.col("step") - left).otherwise(0).cast("bigint")
    return heights.filter("invoice_no IS NOT NULL").withColumn("returned_units", returned).select(
        *LINE, "returned_units", (F.col("quantity") - F.col("returned_units")).alias("net_quantity"),
        (F.col("line_revenue") - F.col("returned_units") * F.col("unit_price")).cast("decimal(24,4)").alias("net_revenue"),
    )
