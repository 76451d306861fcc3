"""Seeded synthetic orders and controlled defects, the test input the audit runs on.

Every random draw is a hash of (seed, row_seq, purpose) mapped to [0, 1), so
a row's values depend only on its own row_seq: the same seed gives the same
table on any cluster size or partitioning, and no task needs to know what
another task drew. Generation starts from `spark.range`, which splits the
sequence across tasks without a shuffle.

Defects are applied in a fixed order (nulls, then invalid values, then
copies), each row chosen independently per defect, so a negative price can
overwrite a null one and a copied row carries its original's defects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_key, revenue
from ledgerline.operators.estimates import seeded_uniform
from ledgerline.operators.lookups import bounded_broadcast
from ledgerline.schema import CLEAN_COLUMNS

# Value domains of the generated orders.
REGIONS = ("North", "South", "East", "West", "Central")
STATUSES = ("Completed", "Pending", "Cancelled")
CUSTOMER_COUNT = 50
FIRST_DAY = "2024-01-01"
DAYS_IN_YEAR = 366  # 2024 is a leap year
DISCOUNT_STEPS = 31  # 0.00, 0.01 ... 0.30
PRICE_JITTER = 0.10

# Default defect rates and the bad values they write.
NULL_RATES = {"customer_id": 0.04, "unit_price": 0.03, "region": 0.02}
QUANTITY_RATE, QUANTITY_VALUES = 0.024, (-1, -5, 0)
PRICE_RATE, PRICE_VALUES = 0.016, (-99.0, -1.0)
DUPLICATE_RATE = 0.03
COPY_OFFSET = 1 << 62


def _draw(seed: int, purpose: str) -> Column:
    return seeded_uniform(seed, "row_seq", F.lit(purpose))


def _pick_index(u: Column, k: int) -> Column:
    """An integer 0..k-1 from a uniform draw."""
    return F.least(F.floor(u * F.lit(k)), F.lit(k - 1)).cast("int")


def _choice(seed: int, purpose: str, values) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, _pick_index(_draw(seed, purpose), len(values)) + F.lit(1))


def generate_orders(spark: SparkSession, prices: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """`n` synthetic orders, row_seq 0..n-1, priced from the catalogue at list price +/-10%.

    The catalogue is numbered in product order and looked up by index through
    a broadcast join whose size is checked first.
    """
    catalogue = prices.select(
        (F.row_number().over(Window.orderBy("product")) - F.lit(1)).cast("int").alias("_product_index"),
        "product",
        "list_price",
    )
    product_count = prices.select(F.count(F.lit(1))).scalar()
    base = spark.range(n).select(F.col("id").alias("row_seq"))
    drawn = base.select(
        "row_seq",
        F.concat(F.lit("ORD-"), (F.lit(1000) + _pick_index(_draw(seed, "order_id"), 9000)).cast("string")).alias(
            "order_id"
        ),
        F.date_add(F.lit(FIRST_DAY).cast("date"), _pick_index(_draw(seed, "order_date"), DAYS_IN_YEAR)).alias(
            "order_date"
        ),
        F.format_string("Customer_%03d", _pick_index(_draw(seed, "customer_id"), CUSTOMER_COUNT) + F.lit(1)).alias(
            "customer_id"
        ),
        F.least(F.floor(_draw(seed, "product") * product_count), product_count - F.lit(1))
        .cast("int")
        .alias("_product_index"),
        _choice(seed, "region", REGIONS).alias("region"),
        (_pick_index(_draw(seed, "quantity"), 10) + F.lit(1)).alias("quantity"),
        (F.lit(1.0 - PRICE_JITTER) + F.lit(2 * PRICE_JITTER) * _draw(seed, "price_jitter")).alias("_jitter"),
        F.bround(_pick_index(_draw(seed, "discount"), DISCOUNT_STEPS) / F.lit(100.0), 2).alias("discount"),
        _choice(seed, "status", STATUSES).alias("status"),
    )
    return drawn.join(bounded_broadcast(catalogue), "_product_index").select(
        "row_seq",
        "order_id",
        "order_date",
        "customer_id",
        "product",
        "region",
        "quantity",
        F.bround(F.col("list_price") * F.col("_jitter"), 2).alias("unit_price"),
        "discount",
        "status",
    )


def inject_nulls(df: DataFrame, seed: int = 42, rates: dict | None = None) -> DataFrame:
    """Set each named column to null in a seeded share of rows (each column chosen independently)."""
    rates = rates or NULL_RATES
    return df.withColumns(
        {
            c: F.when(_draw(seed, f"null:{c}") < F.lit(r), F.lit(None).cast(df.schema[c].dataType)).otherwise(
                F.col(c)
            )
            for c, r in rates.items()
        }
    )


def inject_invalid(
    df: DataFrame,
    seed: int = 42,
    quantity_rate: float = QUANTITY_RATE,
    quantity_values=QUANTITY_VALUES,
    price_rate: float = PRICE_RATE,
    price_values=PRICE_VALUES,
) -> DataFrame:
    """Overwrite a seeded share of quantities and of prices with invalid values."""
    return df.withColumns(
        {
            "quantity": F.when(
                _draw(seed, "invalid:quantity") < F.lit(quantity_rate),
                _choice(seed, "invalid:quantity:value", quantity_values).cast("int"),
            ).otherwise(F.col("quantity")),
            "unit_price": F.when(
                _draw(seed, "invalid:unit_price") < F.lit(price_rate),
                _choice(seed, "invalid:unit_price:value", price_values).cast("double"),
            ).otherwise(F.col("unit_price")),
        }
    )


def inject_duplicates(df: DataFrame, seed: int = 42, rate: float = DUPLICATE_RATE) -> DataFrame:
    """Append one exact copy of a seeded share of rows, sequenced after every original (row_seq + 2^62)."""
    copies = df.filter(_draw(seed, "duplicate") < F.lit(rate)).withColumn(
        "row_seq", F.col("row_seq") + F.lit(COPY_OFFSET)
    )
    return df.unionByName(copies)


def generate_dirty_orders(spark: SparkSession, prices: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Generated orders with nulls, invalid values and copies injected in that order, then revenue and month."""
    orders = generate_orders(spark, prices, n, seed)
    dirty = inject_duplicates(inject_invalid(inject_nulls(orders, seed), seed), seed)
    return dirty.withColumns({"revenue": revenue(), "month": month_key("order_date")}).select(*CLEAN_COLUMNS)
