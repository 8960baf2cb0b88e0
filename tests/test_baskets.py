"""Basket jobs checked against brute-force counting in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import classify as C
from tillroll.operators.model import build_model
from tillroll.plans import baskets
from tillroll.sources.tables import default_regions, default_status_codes, type_lines
from tillroll.jobs import model_from_source

T0 = dt.datetime(2024, 3, 1, 9, 0)


def _line(inv, code, qty=1, price=1.25, cust=12345.0, desc="ITEM", when="2024-03-01 09:00:00"):
    return (inv, code, desc, qty, when, price, cust, "United Kingdom", T0)


def _small_model(spark):
    # Invented invoice lines: five completed orders, a cancellation, a repeated row, a NULL
    # description, a carriage line and a line with an unparseable time.
    rows = [
        _line("500001", "10001"), _line("500001", "10002"), _line("500001", "10003"),
        _line("500001", "10003"),
        _line("500002", "10001"), _line("500002", "10002"), _line("500002", "POST"),
        _line("500003", "10001"), _line("500003", "10002"), _line("500003", "10003", desc=None),
        _line("500004", "10002"), _line("500004", "10003"),
        _line("500005", "10001", when="not a time"), _line("500005", "10004"),
        _line("C500006", "10001", qty=-1), _line("C500006", "10004", qty=-1),
        _line("500007", "10004", qty=0),
    ]
    raw = spark.createDataFrame(rows, schema.RAW_LINES)
    return build_model(type_lines(raw), default_regions(spark), default_status_codes(spark))


def _python_baskets(m) -> list[frozenset]:
    lines = m.order_lines.filter(~C.is_cancellation(F.col("invoice_no"), m.rules))
    groups: dict[str, set] = {}
    for r in lines.select("invoice_no", "stock_code").collect():
        groups.setdefault(r.invoice_no, set()).add(r.stock_code)
    return [frozenset(s) for s in groups.values()]


def _all_subsets_counts(bs: list[frozenset]) -> Counter:
    counts: Counter = Counter()
    for b in bs:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return counts


def test_frequent_itemsets_equal_every_subset_count(spark):
    m = _small_model(spark)
    bs = _python_baskets(m)
    for support in (0.2, 0.4, 0.6, 1.0):
        threshold = baskets.support_threshold(support, len(bs))
        expected = {k: v for k, v in _all_subsets_counts(bs).items() if v >= threshold}
        got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(m, support).collect()}
        assert got == expected, support


def test_pair_affinity_equals_python_pair_counts(spark):
    m = _small_model(spark)
    bs = _python_baskets(m)
    singles = Counter(code for b in bs for code in b)
    pairs = Counter(p for b in bs for p in itertools.combinations(sorted(b), 2))
    expected = {
        (a, b): (n, singles[a], singles[b], n * len(bs) / (singles[a] * singles[b]))
        for (a, b), n in pairs.items() if n >= 2
    }
    got = {
        (r.code_a, r.code_b): (r.pair_orders, r.orders_a, r.orders_b, r.lift)
        for r in baskets.product_pair_affinity(m, min_orders=2).collect()
    }
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        assert got[key][:3] == want[:3]
        assert abs(got[key][3] - want[3]) < 1e-12


def test_frequent_itemsets_complete_on_small_tables(spark, tiny):
    """Every returned set has its exact count, and no frequent one-item extension is missing."""
    m = model_from_source(spark, tiny)
    bs = _python_baskets(m)
    support = 0.03
    threshold = baskets.support_threshold(support, len(bs))
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(m, support).collect()}

    def count(items):
        s = set(items)
        return sum(1 for b in bs if s <= b)

    singles = Counter(code for b in bs for code in b)
    frequent_items = sorted(c for c, n in singles.items() if n >= threshold)
    assert {k for k in got if len(k) == 1} == {(c,) for c in frequent_items}
    for items, freq in got.items():
        assert list(items) == sorted(set(items))
        assert freq == count(items) >= threshold
        for extra in frequent_items:
            if extra not in items:
                bigger = tuple(sorted(items + (extra,)))
                if count(bigger) >= threshold:
                    assert bigger in got, bigger


def test_a_wide_order_is_counted_once_per_pair_and_in_many_groups(spark):
    from tillroll.plans.baskets import _pair_blocks, _pair_counts

    wide = [("wide", f"c{i:04d}") for i in range(700)]
    items = spark.createDataFrame([*wide, ("small", "c0000"), ("small", "c0001")], "invoice_no string, stock_code string")
    pairs = _pair_counts(items)
    assert pairs.count() == 700 * 699 // 2
    assert [tuple(r) for r in pairs.where("pair_orders <> 1").collect()] == [("c0000", "c0001", 2)]
    assert _pair_blocks(items).where("invoice_no = 'wide'").select("low", "high").distinct().count() == 6


def test_rules_match_brute_force(spark, tiny):
    m = model_from_source(spark, tiny)
    held = {}
    for r in baskets.baskets(m).collect():
        held.setdefault(r.invoice_no, set()).add(r.stock_code)
    count = lambda codes: sum(set(codes) <= b for b in held.values())
    rules = baskets.basket_rules(m, min_support=0.0, min_orders=25).collect()
    pairs = {frozenset(p) for b in held.values() for p in itertools.combinations(b, 2)}
    assert {frozenset((*r.antecedent, r.consequent)) for r in rules if len(r.antecedent) == 1} == {p for p in pairs if count(p) >= 25}
    for r in rules[:300]:
        orders = count([*r.antecedent, r.consequent])
        confidence = orders / count(r.antecedent)
        assert r.orders == orders and r.antecedent == sorted(r.antecedent)
        assert r.confidence == pytest.approx(confidence) and r.lift == pytest.approx(confidence * len(held) / count([r.consequent]))
