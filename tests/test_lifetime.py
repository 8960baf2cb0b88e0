"""Expected purchases: totals that fit the past, and a backtest against the plain mean."""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.plans.customers import customer_value
from tillroll.plans.lifetime import customer_lifetime_value, expected_purchases, lifetime_value_backtest


def test_totals_and_backtest(spark, tiny):
    m = jobs.model_from_source(spark, tiny)
    found = {r.customer_id: r for r in customer_lifetime_value(m).collect()}
    value = {r.customer_id: r for r in customer_value(m).collect()}
    assert {k: (r.n_orders, r.total_spend) for k, r in found.items()} == {k: (r.n_orders, r.total_spend) for k, r in value.items()}
    assert all(r.expected_orders >= 0 and r.expected_spend >= 0 for r in found.values())
    test = lifetime_value_backtest(m).first()
    assert test.orders_error < test.orders_error_of_mean and test.spend_error < test.spend_error_of_mean


def test_orders_keep_their_rate(spark):
    rows = [(c, f"2024-01-{d:02d} 00:00:00", "10.0") for c in (1, 2, 2, 3, 3, 3, 3, 0) for d in (1, 10)]
    orders = spark.createDataFrame(rows, "customer_id long, invoice_date string, revenue string").selectExpr(
        "customer_id", "cast(invoice_date AS timestamp_ntz) AS invoice_date", "cast(revenue AS decimal(38,4)) AS revenue"
    )
    found = expected_purchases(orders, 20).collect()
    assert sum(r.expected_orders for r in found) == pytest.approx(14 * 20 / 10)
    assert sum(r.expected_spend for r in found) == pytest.approx(280)
    assert expected_purchases(orders.limit(0), 20).count() == 0
