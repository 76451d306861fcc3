"""The audit's rule catalogue: what each check tests, how severe it is, and what to do.

Checks are plain data holding a Column predicate, so new rules need no UDF;
catalogue_rows turns one aggregated row into one output row per check with
inline(array(struct...)), which stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MissingCheck:
    column: str
    severity: str
    impact: str
    action: str


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Callable[[], Column]
    severity: str
    action: str


@dataclass(frozen=True)
class DuplicateCheck:
    name: str
    scope: str  # "key" for the duplicate key, "order_id" for order ids alone
    severity: str
    action: str


# Required columns with the business impact of a gap and the recommended remedy.
MISSING_CHECKS = (
    MissingCheck("customer_id", "HIGH", "Revenue attribution lost", "Lookup from CRM / flag for review"),
    MissingCheck("unit_price", "HIGH", "Revenue calc impossible", "Impute median or exclude"),
    MissingCheck("region", "HIGH", "Regional analysis skewed", "Geo-code from customer address"),
)

# Validity rules. "Negative Quantity" tests <= 0, so a zero quantity counts
# under it and again under "Zero Quantity". A missing price breaks no rule.
INVALID_RULES = (
    Rule("Negative Quantity", lambda: F.col("quantity") <= 0, "HIGH", "Remove or reclassify as returns"),
    Rule("Zero Quantity", lambda: F.col("quantity") == 0, "MEDIUM", "Verify if sample/gift; remove if error"),
    Rule("Negative Unit Price", lambda: F.col("unit_price") < 0, "HIGH", "Correct pricing data or remove"),
)

# Duplicate checks and their recommended actions.
DUPLICATE_CHECKS = (
    DuplicateCheck("Exact Row Duplicates", "key", "MEDIUM", "Remove duplicates; keep first occurrence"),
    DuplicateCheck("Duplicate Order IDs", "order_id", "MEDIUM", "Investigate – possible double-billing"),
)


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def catalogue_rows(one_row: DataFrame, entries: list[dict], keep: list[str] | None = None) -> DataFrame:
    """Reshape a one-row aggregate into one row per catalogue entry.

    Each entry maps output column names to literals or to Columns over
    `one_row`. Columns named in `keep`, plus `_total` when present, are carried
    to every output row.
    """
    keep = list(keep or [])
    if "_total" in one_row.columns and "_total" not in keep:
        keep.append("_total")
    names = list(entries[0].keys())
    structs = [
        F.struct(*[_as_column(e[n]).alias(n) for n in names]) for e in entries
    ]
    return one_row.select(*keep, F.inline(F.array(*structs)))
