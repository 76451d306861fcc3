"""Display strings for the KPI tiles: the scorecard, the clean summary and the headline KPIs.

Formatting is a separate projection over the numeric reports, so the numbers
stay typed everywhere else. Money shows '$' and a grouped whole number
rounded half-to-even, the score one decimal and '%', the line count of the
headline tile grouped digits, other counts plain digits, and a missing value
an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.audit import quality_scorecard
from ledgerline.operators.reports import clean_totals


def money_text(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(F.bround(c, 0), 0))


def count_text(c: Column) -> Column:
    return c.cast("string")


def grouped_count_text(c: Column) -> Column:
    return F.format_number(c, 0)


def pct_text(c: Column) -> Column:
    # format_string renders a null argument as the text "null", so guard it.
    return F.when(c.isNotNull(), F.format_string("%.1f%%", c))


def date_range_text(first: Column, last: Column) -> Column:
    return F.concat(F.date_format(first, "yyyy-MM-dd"), F.lit(" → "), F.date_format(last, "yyyy-MM-dd"))


def kpi_display(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One (metric, value) row per tile: the raw table's scorecard, as a scalar subquery, beside the clean totals."""
    card = quality_scorecard(raw)
    card_row = card.select(F.struct(*card.columns)).scalar()
    s = F.col
    tiles = [
        ("Total Records", count_text(card_row["total_records"])),
        ("Missing Values", count_text(card_row["missing_rows"])),
        ("Invalid Orders", count_text(card_row["invalid_rows"])),
        ("Duplicate Rows", count_text(card_row["duplicate_rows"])),
        ("Clean Records", count_text(card_row["clean_records"])),
        ("Quality Score", pct_text(card_row["quality_score"])),
        ("Clean Record Count", count_text(s("clean_rows"))),
        ("Unique Customers", count_text(s("unique_customers"))),
        ("Total Revenue", money_text(s("total_revenue"))),
        ("Avg Order Value", money_text(s("avg_order_value"))),
        ("Date Range", date_range_text(s("first_date"), s("last_date"))),
        ("Total Orders", grouped_count_text(s("clean_rows"))),
        ("Top Region", s("top_region")),
    ]
    structs = [
        F.struct(F.lit(name).alias("metric"), F.coalesce(value, F.lit("")).alias("value")) for name, value in tiles
    ]
    return clean_totals(clean).select(F.inline(F.array(*structs)))
