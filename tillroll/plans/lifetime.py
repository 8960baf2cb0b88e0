"""Customer lifetime value: expected orders and spend of each registered customer in the time to come.

A customer's own order rate is a noisy guess when it rests on a few orders, so it is drawn towards the
mean rate of all customers. How far follows from the data: purchases at random alone would spread
the order counts as wide as their mean; the wider they really spread, the more a customer's own
rate says (the credibility of a gamma-Poisson model). Order values are drawn to the overall mean in
the same spirit, with the weight of a few orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.model import Model, completed_orders
from tillroll.plans.customers import registered

#: Orders whose weight the overall mean order value has beside a customer's own.
VALUE_WEIGHT = 3


def expected_purchases(orders: DataFrame, horizon_days: int) -> DataFrame:
    """Expected orders and spend per registered customer of ``orders`` in the next ``horizon_days``.

    ``orders`` holds one row per completed order (``customer_id``, ``invoice_date``, ``revenue``). Summed
    over all customers, orders keep coming at the rate of the time that ``orders`` covers.
    """
    buyers = orders.filter(registered()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").cast("decimal(38,4)").alias("total_spend")
    )
    days = orders.agg(F.datediff(F.max("invoice_date"), F.min("invoice_date")) + 1).first()[0] or 1
    mean, variance, value = buyers.agg(
        F.avg("n_orders"), F.var_pop("n_orders"), F.sum("total_spend").cast("double") / F.sum("n_orders")
    ).first()
    mean, value = mean or 0.0, value or 0.0
    own = max(0.0, 1 - mean / variance) if variance else 0.0
    per_order = (F.col("total_spend").cast("double") + VALUE_WEIGHT * value) / (F.col("n_orders") + VALUE_WEIGHT)
    expected = (mean + own * (F.col("n_orders") - mean)) * horizon_days / days
    return buyers.select(
        "customer_id", "n_orders", "total_spend", expected.alias("expected_orders"), (expected * per_order).alias("expected_spend")
    )


def customer_lifetime_value(m: Model, horizon_days: int = 365) -> DataFrame:
    """Each registered customer's orders and spend so far, and those expected in ``horizon_days``."""
    return expected_purchases(completed_orders(m), horizon_days)


def lifetime_value_backtest(m: Model, days: int = 90) -> DataFrame:
    """How well the method predicts the last ``days`` from the time before, in one row.

    Mean absolute errors per customer known by then, for orders and for spend: of the method, and of
    giving every customer the true mean.
    """
    orders = completed_orders(m).filter(F.col("invoice_date").isNotNull())
    last = orders.agg(F.max("invoice_date")).first()[0]
    until = F.lit(last).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    came = orders.filter((F.col("invoice_date") > until) & registered()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("came"), F.sum("revenue").cast("double").alias("spent")
    )
    known = expected_purchases(orders.filter(F.col("invoice_date") <= until), days).join(came, "customer_id", "left").fillna(0, ["came", "spent"])
    mean = known.agg(F.avg("came").alias("mean_came"), F.avg("spent").alias("mean_spent"))
    error = lambda x, y: F.avg(F.abs(F.col(x) - F.col(y)))
    return known.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("customers"),
        error("expected_orders", "came").alias("orders_error"), error("mean_came", "came").alias("orders_error_of_mean"),
        error("expected_spend", "spent").alias("spend_error"), error("mean_spent", "spent").alias("spend_error_of_mean"),
    )
