"""Cleaning: drop incomplete lines, drop invalid ones, keep the first line per key.

The steps run in that order and deduplication sees only the survivors of the
two filters. So when a key group's first line lacks a region, a later copy is
kept. Deriving the clean table from the audit's duplicate flags would give a
different answer, which is why cleaning has its own deduplication.

Status and discount are never filtered: cancelled and pending lines stay in
revenue. Callers who want otherwise filter first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_missing, is_valid_for_sale
from ledgerline.operators.ingest import derive_columns
from ledgerline.schema import CLEAN_COLUMNS, DUP_KEY, ORDER_COLUMNS, REQUIRED


def drop_incomplete(df: DataFrame, required=REQUIRED) -> DataFrame:
    """Keep lines whose required columns are all present (a NaN price is absent)."""
    return df.filter(~is_missing(required))


def keep_valid(df: DataFrame) -> DataFrame:
    """Keep lines with quantity > 0 and unit_price > 0.

    This is stricter than the audit's invalid rule: a price of exactly 0 passes
    the audit but is not a sale.
    """
    return df.filter(is_valid_for_sale())


def dedupe_first(df: DataFrame, keys=DUP_KEY, order_by: str = "row_seq") -> DataFrame:
    """One line per key value: the whole line with the smallest `order_by`.

    Nulls in the key equal each other. Lines that tie on `order_by` must be
    identical copies, so which one survives does not matter.

    Plan: Spark turns `row_number() == 1` into a group limit that runs once
    before the shuffle, so each task sends at most one line per key. A key held
    by a large share of the table therefore reaches its reducer as a handful of
    lines, not as the whole group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return (
        df.withColumn("_first_rank", F.row_number().over(w))
        .filter(F.col("_first_rank") == 1)
        .drop("_first_rank")
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean order table from the typed raw table.

    Drop incomplete, keep valid, keep the first line per duplicate key, then
    derive revenue and month. Idempotent, and independent of partitioning.
    """
    kept = dedupe_first(keep_valid(drop_incomplete(raw.select(*ORDER_COLUMNS))))
    return derive_columns(kept).select(*CLEAN_COLUMNS)
