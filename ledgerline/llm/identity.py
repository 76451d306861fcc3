"""One row and one key for every document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.membership import join_groups, marked
from ledgerline.llm.store import saved


def identified(documents: DataFrame) -> DataFrame:
    """The documents with a `doc_id` that is never null and never repeated.

    Rows that repeat both `doc_id` and `text` become one. A row without a doc_id,
    or with one that another text has too, gets a negative key made from its
    doc_id and text, the same in every run; of different texts with one doc_id,
    one keeps it. Only the rows concerned are moved.
    """
    ids = documents.where("doc_id is not null").groupBy("doc_id").count()
    split = marked(documents, saved(ids.where("count > 1").select("doc_id"), "repeated"))
    others = [x for x in documents.columns if x not in ("doc_id", "text")]
    rows = split.where("may_match or doc_id is null").groupBy("doc_id", "text").agg(F.min(F.struct("doc_id", *others)).alias("rest"))
    rows = saved(rows.select("doc_id", "text", *(F.col("rest")[x].alias(x) for x in others)), "rows")

    named = rows.where("doc_id is not null")
    firsts = named.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("_first"), F.count("*").alias("_texts"))
    named = join_groups(named, saved(firsts, "firsts"), ["doc_id"], "_texts")
    key = F.expr("xxhash64(doc_id, text) | shiftleft(1L, 63)")
    named = named.withColumn("doc_id", F.when(F.xxhash64("text") == F.col("_first"), F.col("doc_id")).otherwise(key))
    nameless = rows.where("doc_id is null").withColumn("doc_id", key)
    alone = split.where("not may_match and doc_id is not null")
    return alone.select(*documents.columns).unionByName(named.select(*documents.columns)).unionByName(nameless.select(*documents.columns))
