"""Net sales checked against taking every return from the latest sales, one by one."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tillroll.jobs import model_from_source
from tillroll.operators.model import sales
from tillroll.plans.net_sales import net_sales_after_returns
from tillroll.plans.returns import cancelled_lines


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_returns_take_the_latest_units_first(spark, request, folder):
    m = model_from_source(spark, request.getfixturevalue(folder))
    stacks, expected = defaultdict(list), Counter()
    for r in sales(m, ("customer_id", "invoice_date")).collect():
        line = [r.invoice_date, r.invoice_no, r.unit_price, r.quantity, 0]
        if r.customer_id and r.invoice_date and r.quantity > 0:
            stacks[r.customer_id, r.stock_code].append(line)
        else:
            expected[r.invoice_no, r.stock_code, r.quantity, r.unit_price, 0] += 1
    for r in sorted((r for r in cancelled_lines(m).collect() if r.cancel_date), key=lambda r: r.cancel_date):
        units = r.returned_units
        for line in sorted(stacks.get((r.customer_id, r.stock_code), []), key=lambda x: x[:4], reverse=True):
            if line[0] <= r.cancel_date:
                given = min(units, line[3] - line[4])
                line[4] += given
                units -= given
    for (_, code), lines in stacks.items():
        for _, no, price, quantity, given in lines:
            expected[no, code, quantity, price, given] += 1

    found = net_sales_after_returns(m).collect()
    assert Counter((r.invoice_no, r.stock_code, r.quantity, r.unit_price, r.returned_units) for r in found) == expected
    assert any(0 < r.returned_units for r in found)
    assert all(r.net_quantity == r.quantity - r.returned_units and r.net_revenue == r.net_quantity * r.unit_price for r in found)
