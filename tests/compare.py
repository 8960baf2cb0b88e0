"""Compare a Spark result with DuckDB reference SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("invoice_lines", "country_regions", "status_codes", "csv_extracts")


def run_reference(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v != 0 else Decimal(0))
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", Decimal(repr(round(v, 9))).normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df, sql: str, source_dir: str, ordered: bool = False) -> None:
    """Assert the DataFrame equals the reference query: same columns, same rows as a multiset."""
    ref_cols, ref_rows = run_reference(sql, source_dir)
    assert df.columns == ref_cols, (df.columns, ref_cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in ref_rows]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} reference rows"
    bad = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
