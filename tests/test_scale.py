"""Jobs over a large log do bounded work per line, task and batch."""

from __future__ import annotations

import datetime as dt
import re

from tillroll import jobs, schema
from tillroll.operators import model
from tillroll.plans import baskets, products, quality, trend
from tillroll.sources import tables

#: Java leaves methods of more bytes uncompiled.
LARGEST_COMPILED = 8000


def largest_method(df, capsys) -> int:
    df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_lifetime_value_reads_stored_orders(spark, tiny):
    assert not any("invoice_lines" in name for name in jobs.customer_lifetime_value(spark, tiny).inputFiles())


def test_repeated_lines_are_found_by_their_hash(spark, tiny, capsys):
    quality.duplicate_line_audit(tables.read_raw_lines(spark, tiny)).explain()
    assert "HashAggregate(keys=[line_hash" in capsys.readouterr().out


def test_pairs_are_counted_in_tasks_of_bounded_size(spark, tiny, monkeypatch, capsys):
    monkeypatch.setattr(baskets, "ITEMS_PER_TASK", 50)
    m = jobs.model_from_source(spark, tiny)
    baskets.product_pair_affinity(m).explain()
    assert f", {-(-baskets.baskets(m).count() // 50)}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_region_report_holds_a_bounded_number_of_lines_in_a_task(spark, tiny, monkeypatch, capsys):
    monkeypatch.setattr(model, "LINES_PER_TASK", 50)
    m = jobs.model_from_source(spark, tiny)
    products.region_top_products(m).explain()
    assert capsys.readouterr().out.count(f", {-(-m.order_lines.count() // 50)}), REPARTITION_BY_NUM") == 2


def test_returns_are_matched_without_sorting_or_holding_sales(spark, tiny, capsys):
    jobs.product_return_reasons(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "max(quantity" not in plan


def test_exported_reports_start_from_stored_orders(spark, tiny, monkeypatch):
    seen, report = [], trend.monthly_trend
    monkeypatch.setattr(trend, "monthly_trend", lambda m: seen.append(m) or report(m))
    jobs.export_reports(spark, tiny)
    assert not any("invoice_lines" in name for name in seen[0].order_facts().inputFiles())
