"""Declared schemas and column sets for the order tables.

The landed feed is read with these schemas, never inferred, so a file that
drifts from them fails the run instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns as the landing system stores them.
ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CUSTOMER_ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("home_region", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRICE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

# Columns a line needs before it can be attributed and priced.
REQUIRED = ("customer_id", "unit_price", "region")

# Two lines equal on these columns are the same transaction delivered again.
DUP_KEY = ("order_id", "customer_id", "product", "quantity", "unit_price")

# The typed order line: calendar date, NaN prices already turned into nulls.
ORDER_COLUMNS = (
    "row_seq",
    "order_id",
    "order_date",
    "customer_id",
    "product",
    "region",
    "quantity",
    "unit_price",
    "discount",
    "status",
)

# The typed raw table written by ingestion.
RAW_COLUMNS = ORDER_COLUMNS + ("ingested_at", "source_file", "revenue", "month")

# The clean table.
CLEAN_COLUMNS = ORDER_COLUMNS + ("revenue", "month")

# Column order of the raw and clean exports handed to BI tools.
EXPORT_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product",
    "region",
    "quantity",
    "unit_price",
    "discount",
    "status",
    "revenue",
    "month",
)
