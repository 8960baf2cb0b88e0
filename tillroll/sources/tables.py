"""Reading the source tables and typing the raw sales log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import config, schema
from tillroll.functions.dates import parse_invoice_time


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales log with its fixed schema (the file's own schema is not trusted)."""
    return spark.read.schema(schema.RAW_LINES).parquet(table_path(source_dir, "invoice_lines"))


def type_lines(raw: DataFrame) -> DataFrame:
    """Type the raw log: parse invoice times, fix prices to four places, make ids whole.

    Text columns pass through untouched (no trimming, case folding or normalization).
    Unparseable times become NULL; prices are rounded half away from zero to four places.
    """
    return raw.select(
        F.col("invoice_no").cast("string").alias("invoice_no"),
        F.col("stock_code").cast("string").alias("stock_code"),
        F.col("description").cast("string").alias("description"),
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_invoice_time(F.col("invoice_date").cast("string")).alias("invoice_date"),
        F.col("unit_price").cast("double").try_cast("decimal(14,4)").alias("unit_price"),
        F.col("customer_id").cast("double").try_cast("bigint").alias("customer_id"),
        F.col("country").cast("string").alias("country"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def read_typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines straight from the raw Parquet log (typing is fused into the scan's stage)."""
    return type_lines(read_raw_lines(spark, source_dir))


def read_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-to-region lookup; one row per exact country spelling."""
    return read_table(spark, source_dir, "country_regions").select(
        F.col("country").cast("string"), F.col("region").cast("string")
    )


def read_status_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "status_codes").select(
        F.col("status_id").cast("int"), F.col("status_name").cast("string")
    )


def default_regions(spark: SparkSession) -> DataFrame:
    """The built-in 39-row region map, for callers without a lookup table."""
    return spark.createDataFrame(list(config.DEFAULT_REGIONS), schema.GEO_LOOKUP)


def default_status_codes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(config.STATUS_NAMES), schema.ORDER_STATUS)
