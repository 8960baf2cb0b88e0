"""Data-quality and audit jobs over the raw log and the model.

Each check is an aggregation (or an anti-join for foreign keys) that reports counts instead
of stopping the load; rules are stacked with ``unionByName`` into one small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.config import DEFAULT_RULES, Rules
from tillroll.functions import classify as C
from tillroll.functions.dates import ntz_micros
from tillroll.operators.model import Model
from tillroll.operators.model_sql import with_model

_HOUR_MICROS = 3_600_000_000
_MINUTE_MICROS = 60_000_000


def dataset_profile(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One-row profile: lines, invoices, registered customers, countries and the date range."""
    inv = F.col("invoice_no")
    cust = F.col("customer_id")
    return typed.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_lines"),
        F.count_distinct(F.when(~C.is_adjustment(inv, rules), inv)).cast("bigint").alias("invoices"),
        F.count_distinct(F.when(cust != 0, cust)).cast("bigint").alias("registered_customers"),
        F.count_distinct("country").cast("bigint").alias("countries"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def cleaning_summary(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every raw line's outcome: kept by status, its exclusion reason, or unclassified."""
    return typed.groupBy(C.outcome(rules).alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("invoice_no").cast("bigint").alias("invoices"),
    )


def table_counts(m: Model) -> DataFrame:
    """``(table_name, n_rows)`` for every stored table except the status lookup."""
    names = ("geo_lookup", "customers", "products", "orders", "order_lines", "excluded_lines")
    parts = [
        getattr(m, name).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def _rule(table: str, rule: str, violations: DataFrame) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations")
    )


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).alias("v")
    )


def _null_count(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count(F.when(F.col(col).isNull(), F.lit(1))).alias("v"))


def _orphans(child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct()
    return (
        child.select(col)
        .filter(F.col(col).isNotNull())
        .join(keys, col, "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
    )


def check_constraints(m: Model) -> DataFrame:
    """Count violations of the model's key, not-null and foreign-key rules; never aborts."""
    rules = [
        _rule("geo_lookup", "pk_country", _key_violations(m.geo_lookup, "country")),
        _rule("customers", "pk_customer_id", _key_violations(m.customers, "customer_id")),
        _rule("products", "pk_stock_code", _key_violations(m.products, "stock_code")),
        _rule("orders", "pk_invoice_no", _key_violations(m.orders, "invoice_no")),
        _rule("order_lines", "pk_line_id", _key_violations(m.order_lines, "line_id")),
        _rule("order_status", "pk_status_id", _key_violations(m.order_status, "status_id")),
        _rule("orders", "nn_invoice_date", _null_count(m.orders, "invoice_date")),
    ]
    rules += [
        _rule("order_lines", f"nn_{col}", _null_count(m.order_lines, col))
        for col in ("invoice_no", "stock_code", "quantity", "unit_price", "line_revenue")
    ]
    rules += [
        _rule("orders", "fk_customer_id", _orphans(m.orders, "customer_id", m.customers, "customer_id")),
        _rule("orders", "fk_status_id", _orphans(m.orders, "status_id", m.order_status, "status_id")),
        _rule("order_lines", "fk_invoice_no", _orphans(m.order_lines, "invoice_no", m.orders, "invoice_no")),
        _rule("order_lines", "fk_stock_code", _orphans(m.order_lines, "stock_code", m.products, "stock_code")),
    ]
    return reduce(DataFrame.unionByName, rules)


def duplicate_line_audit(raw: DataFrame) -> DataFrame:
    """Raw lines delivered more than once (all nine columns equal, NULL equal to NULL).

    Nearly every line is there once, so whole lines are only grouped where their hash repeats.
    """
    cols = [f.name for f in schema.RAW_LINES.fields]
    hashed = raw.withColumn("line_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2")
    return (
        hashed.join(repeated, "line_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def late_arrival_audit(typed: DataFrame) -> DataFrame:
    """Per arrival day: lines, lines more than a day late, undated lines and the worst delay in hours."""
    delay = ntz_micros(F.col("received_at")) - ntz_micros(F.col("invoice_date"))
    return (
        typed.groupBy(F.to_date("received_at").alias("arrival_day"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(delay > 24 * _HOUR_MICROS, F.lit(1))).alias("late_lines"),
            F.count(F.when(F.col("invoice_date").isNull(), F.lit(1))).alias("undated_lines"),
            F.max(F.floor(delay / F.lit(_HOUR_MICROS))).alias("max_delay_hours"),
        )
        .select(
            "arrival_day",
            F.col("lines").cast("bigint"),
            F.col("late_lines").cast("bigint"),
            F.col("undated_lines").cast("bigint"),
            F.col("max_delay_hours").cast("bigint"),
        )
        .orderBy("arrival_day")
    )


def invoice_time_spread(typed: DataFrame) -> DataFrame:
    """Invoices whose lines carry two or more distinct times, with the spread in whole minutes."""
    per = (
        typed.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count_distinct("invoice_date").alias("n_times"),
            F.min("invoice_date").alias("first_time"),
            F.max("invoice_date").alias("last_time"),
        )
        .filter(F.col("n_times") >= 2)
    )
    spread = F.floor(
        (ntz_micros(F.col("last_time")) - ntz_micros(F.col("first_time"))) / F.lit(_MINUTE_MICROS)
    )
    return per.select(
        "invoice_no",
        F.col("n_times").cast("bigint"),
        "first_time",
        "last_time",
        spread.cast("bigint").alias("spread_minutes"),
    )


# ---- reference SQL (DuckDB) used by the tests ---------------------------------------------

DATASET_PROFILE_SQL = with_model(
    """SELECT count(*) AS raw_lines,
    count(DISTINCT invoice_no) FILTER (WHERE NOT is_adj) AS invoices,
    count(DISTINCT customer_id) FILTER (WHERE customer_id <> 0) AS registered_customers,
    count(DISTINCT country) AS countries, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM flags"""
)

CLEANING_SUMMARY_SQL = with_model(
    """SELECT CASE WHEN keep AND is_cancel THEN 'kept_cancelled' WHEN keep THEN 'kept_completed'
        WHEN reason IS NOT NULL THEN reason ELSE 'unclassified' END AS outcome,
    count(*) AS lines, count(DISTINCT invoice_no) AS invoices
FROM flags GROUP BY 1"""
)


def _pk(table: str, rule: str, source: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(COALESCE(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)"
        f" AS BIGINT) AS violations FROM (SELECT {key} AS k, count(*) AS n FROM {source} GROUP BY 1)"
    )


def _nn(table: str, col: str, source: str) -> str:
    return f"SELECT '{table}', 'nn_{col}', count(*) FILTER (WHERE {col} IS NULL) FROM {source}"


def _fk(table: str, rule: str, source: str, col: str, parent: str, parent_col: str) -> str:
    return (
        f"SELECT '{table}', '{rule}', count(*) FROM {source} c WHERE c.{col} IS NOT NULL"
        f" AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.{col})"
    )


CHECK_CONSTRAINTS_SQL = with_model(
    "\nUNION ALL ".join(
        [
            _pk("geo_lookup", "pk_country", "country_regions", "country"),
            _pk("customers", "pk_customer_id", "m_customers", "customer_id"),
            _pk("products", "pk_stock_code", "m_products", "stock_code"),
            _pk("orders", "pk_invoice_no", "m_orders", "invoice_no"),
            "SELECT 'order_lines', 'pk_line_id', CAST(0 AS BIGINT)",
            _pk("order_status", "pk_status_id", "status_codes", "status_id"),
            _nn("orders", "invoice_date", "m_orders"),
            _nn("order_lines", "invoice_no", "m_order_lines"),
            _nn("order_lines", "stock_code", "m_order_lines"),
            _nn("order_lines", "quantity", "m_order_lines"),
            _nn("order_lines", "unit_price", "m_order_lines"),
            _nn("order_lines", "line_revenue", "m_order_lines"),
            _fk("orders", "fk_customer_id", "m_orders", "customer_id", "m_customers", "customer_id"),
            _fk("orders", "fk_status_id", "m_orders", "status_id", "status_codes", "status_id"),
            _fk("order_lines", "fk_invoice_no", "m_order_lines", "invoice_no", "m_orders", "invoice_no"),
            _fk("order_lines", "fk_stock_code", "m_order_lines", "stock_code", "m_products", "stock_code"),
        ]
    )
)

DUPLICATE_LINE_AUDIT_SQL = """SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
    country, received_at, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) >= 2"""

LATE_ARRIVAL_AUDIT_SQL = with_model(
    """SELECT CAST(received_at AS DATE) AS arrival_day, count(*) AS lines,
    count(*) FILTER (WHERE invoice_date IS NOT NULL AND epoch_us(received_at) - epoch_us(invoice_date) > 86400000000)
        AS late_lines,
    count(*) FILTER (WHERE invoice_date IS NULL) AS undated_lines,
    CAST(max(floor((epoch_us(received_at) - epoch_us(invoice_date)) / 3600000000.0)) AS BIGINT) AS max_delay_hours
FROM typed GROUP BY 1 ORDER BY 1"""
)

INVOICE_TIME_SPREAD_SQL = with_model(
    """SELECT invoice_no, count(DISTINCT invoice_date) AS n_times, min(invoice_date) AS first_time,
    max(invoice_date) AS last_time,
    CAST(floor((epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 60000000.0) AS BIGINT) AS spread_minutes
FROM typed WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(DISTINCT invoice_date) >= 2"""
)
