"""Headed CSV files: odd fields over many splits, rejected records, and the run from files to reports."""

from __future__ import annotations

import csv
import random

import pytest
from tillroll import  schema
from tillroll.sources import tables
from tillroll.sources.headed_csv import read_headed_csv, rejected_records


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 200 bytes, so that many quoted fields reach over a border."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write_rows(path, rows, line_end):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows([schema.CSV_HEADER, *rows])


def test_any_text_comes_back_from_any_split(spark, small_splits, tmp_path):
    # invented lines, some deliberately cut short or with an unreadable number
    rnd, good, bad = random.Random(3), [], 0
    for n, line_end in enumerate(["\n", "\r\n"]):
        rows = []
        for i in range(200):
            text = "".join(rnd.choices(["a", '"', ",", "\n", "\r", " ", "NA", "é"], k=rnd.choice([0, 3, 6, 150])))
            row = [str(i), f"c{n}", text, "2", "2024-01-02 03:04:05", "1.5", "12.0", "UK"]
            kind = rnd.random()
            if kind < 0.1:
                row, bad = (row[:5] if kind < 0.05 else [*row[:3], "x", *row[4:]]), bad + 1
            else:
                good.append((row[0], row[1], text or None))
            rows.append(row)
        write_rows(tmp_path / f"{n}.csv", rows, line_end)
    found = [(r.invoice_no, r.stock_code, r.description) for r in read_headed_csv(spark, str(tmp_path)).collect()]
    order = lambda r: (r[0], r[1], r[2] or "")
    assert sorted(found, key=order) == sorted(good, key=order)
    assert rejected_records(spark, str(tmp_path)).count() == bad
    one = read_headed_csv(spark, str(tmp_path / "1.csv")).count()
    assert one == sum(r[1] == "c1" for r in good)


def test_quote_that_is_never_closed_stops_nothing(spark, tmp_path):
    line = '1,a,b,2,2024-01-02 03:04:05,1.5,12.0,UK\n'
    (tmp_path / "cut.csv").write_text(",".join(schema.CSV_HEADER) + "\n" + line + '2,a,"b\n\n' + line)
    (tmp_path / "none.csv").write_text(",".join(schema.CSV_HEADER) + "\n")
    (tmp_path / "whole.csv").write_text(",".join(schema.CSV_HEADER) + "\n\n" + line)
    assert read_headed_csv(spark, str(tmp_path)).count() == 2
    assert sorted(r.reason for r in rejected_records(spark, str(tmp_path)).collect()) == ["empty", "malformed"]
