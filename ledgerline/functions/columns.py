"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.

Money is computed exactly: prices and discounts have two decimal places, so a
line's revenue has at most four, and sums are taken as decimals. The result
of a sum is then the same whatever the partitioning or summation order, and
is cast to DOUBLE only at the end.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.rules import INVALID_RULES
from ledgerline.schema import REQUIRED

# Exact types used for money arithmetic.
PRICE_DECIMAL = "decimal(18,2)"
DISCOUNT_DECIMAL = "decimal(7,2)"
REVENUE_DECIMAL = "decimal(30,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A NaN double means "missing", just like null."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def price_missing(price: str | Column = "unit_price") -> Column:
    p = col(price)
    return p.isNull() | F.isnan(p)


def is_missing(cols=REQUIRED) -> Column:
    """True when any required column is null (a NaN price counts as null)."""
    flags = [price_missing(c) if c == "unit_price" else F.col(c).isNull() for c in cols]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def is_invalid() -> Column:
    """True when a line breaks any validity rule; an unknown operand does not break a rule."""
    return reduce(or_, (F.coalesce(rule.predicate(), F.lit(False)) for rule in INVALID_RULES))


def is_valid_for_sale() -> Column:
    """quantity > 0 and unit_price > 0; null or NaN prices fail."""
    p = F.col("unit_price")
    return F.coalesce((F.col("quantity") > 0) & (p > 0) & ~F.isnan(p), F.lit(False))


def exact_revenue(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    discount: str | Column = "discount",
    price_type: str = PRICE_DECIMAL,
) -> Column:
    """quantity x unit_price x (1 - discount) as an exact decimal; null when the price is missing."""
    p = nan_to_null(price)
    return (
        col(quantity).cast("decimal(10,0)")
        * p.cast(price_type)
        * (F.lit(1) - col(discount).cast(DISCOUNT_DECIMAL))
    )


def revenue(
    quantity: str | Column = "quantity",
    price: str | Column = "unit_price",
    discount: str | Column = "discount",
) -> Column:
    """Line revenue as DOUBLE: the exact value, rounded once."""
    return exact_revenue(quantity, price, discount).cast("double")


def month_key(date: str | Column = "order_date") -> Column:
    """Calendar month 'yyyy-MM' of a date or wall-clock timestamp."""
    return F.date_format(col(date), "yyyy-MM")


def money(c: str | Column = "revenue") -> Column:
    """A DOUBLE revenue value back as its exact four-place decimal, for summing."""
    return col(c).cast(REVENUE_DECIMAL)


def money_sum(c: str | Column = "revenue") -> Column:
    """Exact sum of a revenue column; null when no row has a value."""
    return F.sum(money(c))


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def ratio(part: str | Column, whole: str | Column) -> Column:
    """part / whole as DOUBLE, null when whole is 0 or null."""
    return F.try_divide(to_double(part), to_double(whole))


def pct_1dp(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole, rounded half-to-even to one decimal place.

    Scaling by 1000 and rounding at 0 places keeps exact halves exact, so the
    tie-break is the true half-to-even one.
    """
    scaled = F.try_divide(to_double(part) * F.lit(1000.0), to_double(whole))
    return F.bround(scaled, 0) / F.lit(10.0)


def round_money(c: str | Column) -> Column:
    """Round a money amount half-to-even to whole units (exact on decimals)."""
    return F.bround(col(c), 0).cast("double")


def status_when(cond: Column, true_value: str, false_value: str) -> Column:
    return F.when(cond, F.lit(true_value)).otherwise(F.lit(false_value))
