"""The normalized sales model built from typed invoice lines.

Tables: ``geo_lookup``, ``order_status``, ``customers``, ``products``, ``orders``,
``order_lines`` and ``excluded_lines``. Every dimension is built from the typed lines of every
invoice kind, not from accepted lines only.

Scale notes
-----------
Every "most frequent value" pick runs on rows already counted per (key, value), so the
line-level work is a hash aggregation with a map-side combine; a key holding a third of
all lines (the guest id, a wholesale account) becomes one row per map partition before any
shuffle. Order headers and the per-invoice sales measures come out of the same two-level
aggregation, so reports that need one row per order never join line-level data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions import classify as C
from tillroll.functions.dates import ntz_micros
from tillroll.functions.money import MEAN_PRICE_TYPE, ratio

#: Accepted lines whose orders one task takes where a report holds them.
LINES_PER_TASK = 500_000

_LONG_OFFSET = 2**63
_FLAG_SCALE = 2 * 10**19
_TIME_SCALE = 10**20


def _big(value: int) -> F.Column:
    return F.lit(Decimal(value)).cast("decimal(38,0)")


def _earliest_customer_key(invoice_date, customer) -> F.Column:
    """Order key for "earliest line, then a non-zero customer, then the lowest id" as one decimal.

    ``min`` over this key is a plain hash aggregation (no sort-based struct minimum) and
    ``_decode_customer`` recovers the chosen customer id. NULL when the line has no time.
    """
    micros = ntz_micros(invoice_date).cast("decimal(38,0)")
    flag = F.when(customer == 0, F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,0)")
    shifted = customer.cast("decimal(38,0)") + _big(_LONG_OFFSET)
    key = micros * _big(_TIME_SCALE) + flag * _big(_FLAG_SCALE) + shifted
    return F.when(invoice_date.isNotNull(), key.cast("decimal(38,0)"))


def _decode_customer(key) -> F.Column:
    rest = F.pmod(key, _big(_FLAG_SCALE))
    return (rest - _big(_LONG_OFFSET)).cast("bigint")


def product_partials(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mergeable per (code, description) counts and positive-price sums of merchandise lines."""
    merch = typed.filter(C.is_merchandise(F.col("stock_code"), rules))
    positive = F.col("unit_price") > 0
    return merch.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(positive, F.col("unit_price"))).cast("decimal(38,4)").alias("price_sum"),
        F.count(F.when(positive, F.lit(1))).alias("price_n"),
    )


def merge_product_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("stock_code", "description").agg(
        F.sum("n").alias("n"),
        F.sum("price_sum").cast("decimal(38,4)").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )


def products_from_partials(partials: DataFrame) -> DataFrame:
    """Pick each code's most frequent non-NULL description and its mean positive price."""
    per_code = partials.groupBy("stock_code").agg(
        F.min(
            F.struct(
                F.col("description").isNull().alias("undescribed"),
                (-F.col("n")).alias("neg_n"),
                F.col("description").alias("description"),
            )
        ).alias("best"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_n").alias("price_n"),
    )
    return per_code.filter(~F.col("best.undescribed")).select(
        "stock_code",
        F.col("best.description").alias("description"),
        ratio(F.col("price_sum"), F.col("price_n"), 8).cast(MEAN_PRICE_TYPE).alias("avg_unit_price"),
    )


def products(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per described merchandise code: most frequent description and mean positive price.

    Codes compare exactly. The description is the non-NULL one on most lines (ties to the
    smallest); ``avg_unit_price`` is the plain mean of prices above zero, NULL if none.
    """
    return products_from_partials(product_partials(typed, rules))


def customer_partials(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mergeable per (customer, country) line counts, first time and guest flag."""
    return (
        typed.withColumn("customer_id_key", C.customer_key(F.col("customer_id"), rules))
        .groupBy("customer_id_key", "country")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("invoice_date").alias("first_invoice"),
            F.max(F.col("customer_id").isNull().cast("int")).alias("is_guest"),
        )
    )


def merge_customer_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("customer_id_key", "country").agg(
        F.sum("n").alias("n"), F.min("first_invoice").alias("first_invoice"), F.max("is_guest").alias("is_guest")
    )


def customers_from_partials(partials: DataFrame) -> DataFrame:
    """Pick each customer's most frequent country (NULL can win, ties to the smallest, NULL last)."""
    return (
        partials.groupBy("customer_id_key")
        .agg(
            F.min(
                F.struct(
                    (-F.col("n")).alias("neg_n"),
                    F.col("country").isNull().alias("no_country"),
                    F.col("country").alias("country"),
                )
            ).alias("best"),
            F.min("first_invoice").alias("first_invoice"),
            F.max("is_guest").alias("is_guest"),
        )
        .select(
            F.col("customer_id_key").alias("customer_id"),
            F.col("best.country").alias("country"),
            F.col("first_invoice").cast("timestamp_ntz").alias("first_invoice"),
            F.col("is_guest").cast("int").alias("is_guest"),
        )
    )


def customers(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per customer id (NULL read as the guest id): main country, first time, guest flag."""
    return customers_from_partials(customer_partials(typed, rules))


def order_partials(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mergeable per (invoice, country) partial aggregates of non-adjustment invoice lines."""
    inv = F.col("invoice_no")
    keep = C.keep_line(rules)
    key = C.customer_key(F.col("customer_id"), rules)
    revenue = C.line_revenue(F.col("quantity"), F.col("unit_price"))
    lines = typed.filter(inv.isNotNull() & ~C.is_adjustment(inv, rules))
    return lines.groupBy("invoice_no", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("invoice_date").alias("invoice_date"),
        F.min(_earliest_customer_key(F.col("invoice_date"), key)).alias("pick"),
        F.sum(F.when(keep, revenue)).cast("decimal(38,4)").alias("revenue"),
        F.count(F.when(keep, F.lit(1))).alias("n_lines"),
        F.sum(F.when(keep, F.col("quantity"))).alias("units"),
    )


def merge_order_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("invoice_no", "country").agg(
        F.sum("n").alias("n"),
        F.min("invoice_date").alias("invoice_date"),
        F.min("pick").alias("pick"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").alias("units"),
    )


def orders_from_partials(partials: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order headers plus accepted-line measures from per (invoice, country) partials."""
    per_invoice = partials.groupBy("invoice_no").agg(
        F.min(
            F.struct(
                (-F.col("n")).alias("neg_n"),
                F.col("country").isNull().alias("no_country"),
                F.col("country").alias("country"),
            )
        ).alias("best"),
        F.min("invoice_date").alias("invoice_date"),
        F.min("pick").alias("pick"),
        F.sum("revenue").alias("revenue"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("units").alias("units"),
    )
    return per_invoice.select(
        "invoice_no",
        _decode_customer(F.col("pick")).alias("customer_id"),
        F.col("invoice_date").cast("timestamp_ntz").alias("invoice_date"),
        F.col("best.country").alias("country"),
        C.status_id(F.col("invoice_no"), rules).alias("status_id"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)").alias("revenue"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def order_facts(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Order headers plus each order's accepted-line measures, in one two-level aggregation.

    Columns: the five ``orders`` columns, then ``revenue`` (exact sum of accepted line revenue),
    ``n_lines`` and ``units`` over the order's accepted lines (0 lines means no sales).
    """
    return orders_from_partials(order_partials(typed, rules), rules)


ORDER_COLUMNS = ("invoice_no", "customer_id", "invoice_date", "country", "status_id")


def orders(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One header per non-adjustment invoice, whether or not any of its lines is accepted."""
    return order_facts(typed, rules).select(*ORDER_COLUMNS)


def order_lines(typed: DataFrame, rules: Rules = DEFAULT_RULES, with_id: bool = True) -> DataFrame:
    """Accepted merchandise lines with signed ``line_revenue``; a pure filter, no shuffle.

    ``line_id`` is unique but not consecutive, and stable only once the table is stored.
    """
    kept = typed.filter(C.keep_line(rules)).select(
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        C.line_revenue(F.col("quantity"), F.col("unit_price")).alias("line_revenue"),
    )
    if not with_id:
        return kept
    return kept.select(F.monotonically_increasing_id().alias("line_id"), "*")


def excluded_lines(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Audit trail: each rejected line with the first exclusion reason that holds."""
    return (
        typed.withColumn("exclusion_reason", C.exclusion_reason(rules))
        .filter(F.col("exclusion_reason").isNotNull())
        .select(
            "invoice_no",
            "stock_code",
            "description",
            "quantity",
            "unit_price",
            "customer_id",
            "exclusion_reason",
        )
    )


def cleaned_transactions(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Flat log of accepted lines: the eight typed columns plus revenue and status."""
    return typed.filter(C.keep_line(rules)).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        C.line_revenue(F.col("quantity"), F.col("unit_price")).alias("line_revenue"),
        C.status_id(F.col("invoice_no"), rules).alias("status_id"),
    )


@dataclass(frozen=True)
class Model:
    """The seven model tables as DataFrames (lazy plans or stored tables)."""

    geo_lookup: DataFrame
    order_status: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    excluded_lines: DataFrame
    facts: DataFrame | None = None
    rules: Rules = DEFAULT_RULES

    TABLES = (
        "geo_lookup",
        "order_status",
        "customers",
        "products",
        "orders",
        "order_lines",
        "excluded_lines",
    )

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.TABLES}

    def order_facts(self) -> DataFrame:
        """Orders with per-order accepted-line measures (``revenue``, ``n_lines``, ``units``)."""
        if self.facts is not None:
            return self.facts
        per_invoice = self.order_lines.groupBy("invoice_no").agg(
            F.sum("line_revenue").cast("decimal(38,4)").alias("revenue"),
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        return (
            self.orders.join(per_invoice, "invoice_no", "left")
            .select(
                *ORDER_COLUMNS,
                F.coalesce("revenue", F.lit(0).cast("decimal(38,4)")).alias("revenue"),
                F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
                F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
            )
        )

    def with_tables(self, **tables: DataFrame) -> "Model":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(tables)
        return Model(**values)


def build_model(
    typed: DataFrame,
    regions: DataFrame,
    status_codes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> Model:
    """Lazy model over typed lines; nothing runs until a table or report is acted on."""
    facts = order_facts(typed, rules)
    return Model(
        geo_lookup=regions.select("country", "region"),
        order_status=status_codes.select("status_id", "status_name"),
        customers=customers(typed, rules),
        products=products(typed, rules),
        orders=facts.select(*ORDER_COLUMNS),
        order_lines=order_lines(typed, rules),
        excluded_lines=excluded_lines(typed, rules),
        facts=facts,
        rules=rules,
    )


def completed_orders(m: Model) -> DataFrame:
    """Completed orders that have at least one accepted line, with their sales measures."""
    return m.order_facts().filter((F.col("status_id") == 1) & (F.col("n_lines") > 0))


def tasks_for_lines(m: Model) -> int:
    """So many tasks that none meets more than about ``LINES_PER_TASK`` accepted lines; counts them first."""
    least = int(m.spark.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(m.order_lines.count() / LINES_PER_TASK))


def sales(
    m: Model, header: tuple[str, ...] = ("customer_id", "invoice_date", "country"), tasks: int | None = None
) -> DataFrame:
    """Accepted lines of completed orders, with the requested order-header columns.

    Cancellation lines are dropped before the join (the prefix decides the status), so only
    completed lines are shuffled; the join is on ``invoice_no`` and AQE splits a hot invoice.
    A task holds its order headers and lets the lines pass by, so lines are never sorted. ``tasks``
    deals the orders over so many tasks, for reports that go on to hold the lines of whole orders.
    """
    lines = m.order_lines.filter(~C.is_cancellation(F.col("invoice_no"), m.rules))
    heads = m.orders.filter(F.col("status_id") == 1).select("invoice_no", *header)
    if tasks:
        lines, heads = (side.repartition(tasks, "invoice_no") for side in (lines, heads))
    return lines.join(heads.hint("shuffle_hash"), "invoice_no")


def lines_with_header(m: Model, header: tuple[str, ...] = ("status_id", "invoice_date")) -> DataFrame:
    """Accepted lines of both statuses with the requested order-header columns."""
    return m.order_lines.join(m.orders.select("invoice_no", *header), "invoice_no")
