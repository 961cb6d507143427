"""Column names and schemas of the retail data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Source extract headers and the snake-case names they are renamed to.
SOURCE_HEADER_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_datetime",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

SOURCE_COLUMNS = list(SOURCE_HEADER_NAMES)

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])

# Normalized invoice lines, as produced by the ingest transform.
NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("invoice_datetime", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("line_revenue", T.DoubleType()),
    ]
)

NORMALIZED_COLUMNS = [f.name for f in NORMALIZED_SCHEMA.fields]

# Landed invoice lines carry their landing file and arrival time as well.
LANDED_SCHEMA = T.StructType(
    NORMALIZED_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Columns the daily aggregate needs once derived columns are added.
REQUIRED_LINE_COLUMNS = ["invoice_no", "invoice_date", "country", "quantity", "line_revenue"]

# The curated per-country daily aggregate.
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("line_count", T.LongType()),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# Warehouse table declaration: country is bounded text.
WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("country", T.VarcharType(128))] + CURATED_SCHEMA.fields[1:]
)

WEB_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
