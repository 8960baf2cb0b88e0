"""The six published reports together: run on one model, with parameters, and listed figure by figure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.model import ORDER_COLUMNS, Model
from tillroll.plans import cancellations, customers, products, regions, trend
from tillroll.session import stored

#: Each published report with the column that names its rows.
PUBLISHED = {
    "monthly_trend": (trend.monthly_trend, "year_month"),
    "top_products": (products.top_products, "stock_code"),
    "cancellation_rates": (cancellations.cancellation_rates, "stock_code"),
    "region_revenue": (regions.region_revenue, "region"),
    "customer_segments": (customers.customer_segments, "segment"),
    "guest_vs_registered": (customers.guest_vs_registered, "seg"),
}
NUMBERS = ("decimal", "bigint", "int")


def with_stored_facts(m: Model) -> Model:
    """``m`` with the figures of each order worked out once and stored, since most reports start from them."""
    facts = stored(m.order_facts(), "order_facts")
    return m.with_tables(facts=facts, orders=facts.select(*ORDER_COLUMNS))


def published_reports(m: Model, parameters: dict[str, dict] | None = None) -> dict[str, DataFrame]:
    """The published reports by name; ``parameters`` maps a report's name to its keyword arguments."""
    parameters = parameters or {}
    unknown = set(parameters) - set(PUBLISHED)
    if unknown:
        raise ValueError(f"not published reports: {sorted(unknown)}")
    return {name: report(m, **parameters.get(name, {})) for name, (report, _) in PUBLISHED.items()}


def report_figures(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per number in the published ``reports``: ``report_name``, ``label`` of its row, ``measure``, ``value``."""
    parts = []
    for name, df in reports.items():
        key = PUBLISHED[name][1]
        measures = [c for c, kind in df.dtypes if c != key and kind.startswith(NUMBERS)]
        figures = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(38,2)").alias("value")) for c in measures))
        parts.append(df.select(F.lit(name).alias("report_name"), F.col(key).alias("label"), F.explode(figures).alias("f")))
    return reduce(DataFrame.unionByName, parts).select("report_name", "label", "f.measure", "f.value")
