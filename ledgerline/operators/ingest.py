"""Turning landed feed rows into the typed raw table.

Nothing is dropped or repaired here: repeated deliveries, nulls, negative
values and odd spellings are audit evidence and stay as stored. Only the
representation changes: the order timestamp becomes its calendar date, a NaN
price becomes null, and revenue and month are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_key, nan_to_null, revenue
from ledgerline.schema import RAW_COLUMNS


def normalise(feed: DataFrame) -> DataFrame:
    """Calendar order date and NaN prices as null, every other column as stored.

    The stored order timestamp is wall-clock time without a zone, so taking
    its date never shifts across a month boundary.
    """
    return feed.withColumns(
        {
            "order_date": F.to_date(F.col("order_date")),
            "unit_price": nan_to_null("unit_price"),
        }
    )


def with_revenue(df: DataFrame) -> DataFrame:
    """Net line revenue: quantity x unit_price x (1 - discount), null without a price.

    Bad lines get a value too (a negative quantity times a negative price is
    positive); the audit, not this column, judges them.
    """
    return df.withColumn("revenue", revenue())


def with_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar-month key 'yyyy-MM'."""
    return df.withColumn("month", month_key(date_col))


def derive_columns(df: DataFrame) -> DataFrame:
    return with_month(with_revenue(df))


def typed_raw(feed: DataFrame) -> DataFrame:
    """The typed raw order table: every stored row, normalised, with revenue and month."""
    return derive_columns(normalise(feed)).select(*RAW_COLUMNS)
