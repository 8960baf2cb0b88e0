"""Fixed schemas of the raw sales log, the typed log and the model tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The sales log as delivered: text times, float prices and float customer numbers.
RAW_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Header of a delivered CSV extract, in file order.
CSV_HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# The typed log every model and report job reads.
TYPED_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(14, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TYPED_COLUMNS = tuple(f.name for f in TYPED_LINES.fields)
EIGHT_COLUMNS = TYPED_COLUMNS[:8]

GEO_LOOKUP = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("region", T.StringType())]
)
ORDER_STATUS = T.StructType(
    [T.StructField("status_id", T.IntegerType()), T.StructField("status_name", T.StringType())]
)

EXTRACT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line_text", T.StringType()),
    ]
)

# The flat export of accepted lines.
CLEANED_TRANSACTIONS = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(14, 4)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("line_revenue", T.DecimalType(24, 4)),
        T.StructField("status_id", T.IntegerType()),
    ]
)
