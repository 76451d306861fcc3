"""Joins that stay even when one key has a large share of the rows, and move no text in vain.

`marked`, `likely` and `without` use a filter of fixed size that tells which rows
may have a partner. A row that has none may pass, so the join still decides; no
row that has one is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has 2**BITS bits, two megabytes at most however many keys there are.
BITS = 24


def marked(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """`rows` with a column `may_match`: false only where `key` is not among `keys`. Null keys count as none."""
    spot = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("long")), 64 - BITS)
    own = keys.where(F.col(key).isNotNull()).select(F.shiftright(spot, 6).cast("int").alias("_word"), spot.alias("_spot"))
    bit = F.expr("shiftleft(1L, cast(_spot & 63 as int))")
    words = own.groupBy("_word").agg(F.bit_or(bit).alias("_bits"))
    out = rows.withColumn("_spot", F.when(F.col(key).isNotNull(), spot)).withColumn("_word", F.shiftright("_spot", 6).cast("int"))
    hit = F.coalesce(F.expr("(_bits & shiftleft(1L, cast(_spot & 63 as int))) <> 0"), F.lit(False))
    return out.join(F.broadcast(words), "_word", "left").withColumn("may_match", hit).drop("_spot", "_word", "_bits")


def likely(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose `key` may be among `keys`."""
    return marked(rows, keys, key).where("may_match").drop("may_match")


def without(rows: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose `key` is not among `keys`; only those that may be are moved for it."""
    split = marked(rows, keys, key)
    close = split.where("may_match").join(keys.select(key), key, "left_anti")
    return split.where("not may_match").unionByName(close).select(*rows.columns)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """Join rows to their groups, where the column `size` of `groups` tells how many rows each has.

    Groups with more than a thousandth of all rows, a thousand at most, are
    broadcast; the others are shuffled, and none of them fills a task.
    """
    total = rows.count()
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    others = rows.join(large.select(*keys), keys, "left_anti").join(groups.where(F.col(size) * 1000 <= total), keys, how)
    return rows.join(large, keys).unionByName(others)
