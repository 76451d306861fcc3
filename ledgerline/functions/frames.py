"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on `key` where a null key matches a null key; the result keeps `left`'s key column.

    Group keys such as a month can be null (a line without an order date), and
    a plain equi-join would silently drop or unmatch such groups.
    """
    other = right.withColumnRenamed(key, "_other_key")
    return left.join(other, left[key].eqNullSafe(other["_other_key"]), how).drop("_other_key")
