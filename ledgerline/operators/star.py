"""Clean sales as a star: order lines that refer to customers, products and regions by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Column of the clean table -> column of its key.
KEYS = {"customer_id": "customer_key", "product": "product_key", "region": "region_key"}
FACTS = ("row_seq", "order_id", "order_date", *KEYS.values(), "quantity", "unit_price", "discount", "status", "revenue", "month")


def key_schema(member: str) -> T.StructType:
    return T.StructType([T.StructField(KEYS[member], T.LongType()), T.StructField(member, T.StringType())])


def members(clean: DataFrame, member: str, known: DataFrame) -> DataFrame:
    """Every value of `member` in the clean table or in `known`, once, with the other columns of `known`.

    Values are compared as stored. Those that `known` lacks have nulls in its other columns.
    """
    about = [c for c in known.columns if c != member]
    named = known.select(member, F.struct(F.lit(True), *about).alias("_about"))
    sold = clean.select(member, F.lit(None).cast(named.schema["_about"].dataType).alias("_about"))
    # The greatest description is the only one, as null ones do not count.
    one = named.unionByName(sold).filter(F.col(member).isNotNull()).groupBy(member).agg(F.max("_about").alias("_about"))
    return one.select(member, *(F.col("_about")[c].alias(c) for c in about))


def new_keys(found: DataFrame, member: str, given: DataFrame) -> DataFrame:
    """Keys for the members in `found` that `given` has none for, all greater than those given before.

    Keys are unique but have gaps: each task counts on in a range of its own. They
    differ from one evaluation to the next, so the result is to be written once
    and read from there.
    """
    last = given.agg(F.max(KEYS[member])).first()[0] or 0
    fresh = found.select(member).join(given.select(member), member, "left_anti")
    return fresh.select((F.monotonically_increasing_id() + F.lit(last + 1)).alias(KEYS[member]), member)


def facts(clean: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The clean lines with keys in place of customer, product and region."""
    keyed = reduce(lambda rows, m: rows.join(dimensions[m].select(m, KEYS[m]), m), KEYS, clean)
    return keyed.select(*FACTS)


def joined(sales: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The lines of the fact table with all that the other tables say about them."""
    wide = reduce(lambda rows, m: rows.join(dimensions[m], KEYS[m]), KEYS, sales)
    return wide.select(
        "row_seq", "order_id", "order_date", "customer_key", "customer_id", "segment", "home_region",
        "product_key", "product", "category", "list_price", "region_key", "region",
        "quantity", "unit_price", "discount", "status", "revenue",
    )
