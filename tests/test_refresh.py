"""Incremental refresh of order lines over several batches."""

from __future__ import annotations

import datetime as dt
import threading

import pytest

from tillroll import schema
from tillroll.operators.model import order_facts, order_lines, products
from tillroll.sources.tables import read_raw_lines, type_lines
from tillroll.streaming.refresh import ORDERS, PRODUCTS, DimensionRefresh


def test_line_ids_stay_unique_over_batches_of_many_partitions(spark, tiny, tmp_path):
    refresh = DimensionRefresh(spark, str(tmp_path / "orders"), ORDERS)
    raw = read_raw_lines(spark, tiny).limit(400).repartition(150)
    refresh.process_batch(raw, 0)
    refresh.process_batch(raw, 1)
    refresh.process_batch(raw, 1)  # a replayed batch adds nothing
    lines_schema = order_lines(spark.createDataFrame([], schema.TYPED_LINES)).schema
    lines = refresh.appended("order_lines", lines_schema)
    expected = 2 * order_lines(type_lines(raw)).count()
    assert lines.count() == lines.select("line_id").distinct().count() == expected > 0


def test_outputs_of_a_batch_are_written_side_by_side(spark, tiny, tmp_path):
    refresh = DimensionRefresh(spark, str(tmp_path / "orders"), ORDERS)
    write, all_three = refresh.ledger.write, threading.Barrier(3)

    def write_together(table, *rest):
        if table != "changes":
            all_three.wait(timeout=60)
        return write(table, *rest)

    refresh.ledger.write = write_together
    refresh.process_batch(read_raw_lines(spark, tiny), 0)
    assert refresh.current().count() > 0


def test_a_batch_counts_only_when_all_its_outputs_are_written(spark, tiny, tmp_path):
    refresh = DimensionRefresh(spark, str(tmp_path / "orders"), ORDERS)
    raw, write = read_raw_lines(spark, tiny), refresh.ledger.write

    def fail_on_rejected(table, *rest):
        if table == "excluded_lines":
            raise OSError("disk full")
        return write(table, *rest)

    refresh.ledger.write = fail_on_rejected
    with pytest.raises(OSError):
        refresh.process_batch(raw, 0)
    assert not refresh.ledger.is_committed(0) and refresh.current().count() == 0
    refresh.ledger.write = write
    refresh.process_batch(raw, 0)
    assert refresh.current().count() == order_facts(type_lines(raw)).count()


# invented lines: codes and invoices that come again or not, lines without code, invoice or description
EARLY = [("1", "10001", "MUG"), ("1", None, "NO CODE"), ("2", "10002", "CUP"), ("2", "10003", None), (None, "10003", None)]
LATE = [("2", "10001", "BIG MUG"), ("3", "10001", "BIG MUG"), ("3", None, "NO CODE"), ("3", "10003", "JUG"), (None, "10004", "JUG")]


@pytest.fixture
def batches(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    line = lambda x: (*x, 2, "2024-03-01 09:00:00", 2.5, None, "EIRE", dt.datetime(2024, 3, 1))
    yield [spark.createDataFrame([line(x) for x in lines], schema.RAW_LINES) for lines in (EARLY, LATE)]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("dim, whole", [(PRODUCTS, products), (ORDERS, order_facts)])
@pytest.mark.parametrize("few, join", [(0, "ShuffledHashJoin"), (100, "BroadcastHashJoin")])
def test_a_batch_does_not_sort_earlier_ones(spark, tmp_path, monkeypatch, capsys, batches, dim, whole, few, join):
    monkeypatch.setattr("tillroll.streaming.refresh.KEYS_TO_BROADCAST", few)
    job = DimensionRefresh(spark, str(tmp_path / dim.name), dim)
    write = job.ledger.write

    def explained(table, attempt, batch_id, df):
        if table == "changes":
            df.explain()
        return write(table, attempt, batch_id, df)

    job.ledger.write = explained
    for i, lines in enumerate(batches):
        job.process_batch(lines, i)
    plans = capsys.readouterr().out
    assert join in plans and "SortMergeJoin" not in plans
    assert sorted(map(str, job.current().collect())) == sorted(map(str, whole(type_lines(batches[0].union(batches[1]))).collect()))


def test_newest_versions_are_found_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch, capsys, batches):
    monkeypatch.setattr("tillroll.streaming.refresh.ROWS_PER_TASK", 2)
    job = DimensionRefresh(spark, str(tmp_path / "orders"), ORDERS)
    assert job.current().count() == 0
    for i, lines in enumerate(batches):
        job.process_batch(lines, i)
    job.current().explain()
    plan = capsys.readouterr().out
    # two orders are stored by the first batch, two by the second, one of them again
    assert "invoice_no" in plan and ", 2), REPARTITION_BY_NUM" in plan and plan.count("Sort [") == 1
    assert sorted((r.invoice_no, r.n_lines) for r in job.current().collect()) == [("1", 1), ("2", 3), ("3", 2)]
