"""The per-month invoice sample against a brute-force pick of the smallest draws."""

from __future__ import annotations

from collections import Counter, defaultdict

from tillroll.jobs import typed_lines
from tillroll.plans import sampling


def _brute_force(draw_rows, per_month):
    by_month = defaultdict(list)
    for r in draw_rows:
        by_month[r["month"]].append((r["draw"], r["invoice_no"]))
    return {
        inv for rows in by_month.values() for _, inv in sorted(rows)[:per_month]
    }


def test_sample_keeps_smallest_draws_per_month_with_all_lines(spark, odd):
    typed = typed_lines(spark, odd)
    per_month = 3
    got = sampling.stratified_invoice_sample(typed, per_month=per_month).collect()
    expected = _brute_force(sampling.invoice_draws(typed).collect(), per_month)
    assert {r["invoice_no"] for r in got} == expected
    lines = Counter(r["invoice_no"] for r in typed.collect() if r["invoice_no"] in expected)
    assert Counter(r["invoice_no"] for r in got) == lines
    ranks = defaultdict(set)
    for r in got:
        ranks[r["month"]].add(r["sample_rank"])
    assert all(v == set(range(1, len(v) + 1)) and len(v) <= per_month for v in ranks.values())


def test_sample_is_reproducible_across_partitionings(spark, tiny):
    typed = typed_lines(spark, tiny)
    first = {r["invoice_no"] for r in sampling.stratified_invoice_sample(typed, 5, seed=3).collect()}
    again = {
        r["invoice_no"]
        for r in sampling.stratified_invoice_sample(typed.repartition(7), 5, seed=3).collect()
    }
    other_seed = {r["invoice_no"] for r in sampling.stratified_invoice_sample(typed, 5, seed=4).collect()}
    assert first == again
    assert first != other_seed
    assert first == _brute_force(sampling.invoice_draws(typed, seed=3).collect(), 5)
