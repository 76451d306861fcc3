"""Keeping the clean order table current, one landing day at a time.

The persisted table has one partition for each calendar day of `ingested_at`,
with the complete and valid lines that landed then. The clean table is the line
with the smallest row_seq per duplicate key over all days, so a day can be
written again, or out of order, without changing anything else.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, ingest
from ledgerline.schema import CLEAN_COLUMNS, DUP_KEY
from ledgerline.sources.batches import keep_smallest, replace_partitions, stored_rows
from ledgerline.sources.sinks import output_path
from ledgerline.sources.tables import read_order_feed

#: The partition of lines without a landing time.
UNDATED = dt.date(1000, 1, 1)


def merged_clean_table(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Where the persisted table of a landed feed is; two feeds never share one."""
    return target or output_path(spark, "incremental_clean", hashlib.sha1(folder.encode()).hexdigest()[:16])


def incremental_clean_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge newly landed days into the persisted clean table and return the table.

    Lines are filtered exactly as cleaning filters (complete, positive quantity
    and price), and each day keeps its first line per duplicate key. Written are
    all days that the table lacks and the last one it has, which may have been
    incomplete. So a rerun changes nothing, and after a stop the next run adds the
    days that are missing.
    """
    path = merged_clean_table(spark, folder, target)
    raw = ingest.typed_raw(read_order_feed(spark, folder))
    day = F.coalesce(F.to_date("ingested_at"), F.lit(UNDATED))
    survivors = cleaning.keep_valid(cleaning.drop_incomplete(raw)).withColumn("landing_day", day)
    schema = survivors.select(*CLEAN_COLUMNS, "landing_day").schema

    # Landing days are calendar values, so these lists stay small at any data size.
    done = sorted(x[0] for x in stored_rows(spark, path, schema).select("landing_day").distinct().collect())
    landed = [x[0] for x in raw.select(day).distinct().collect()]
    pending = sorted(set(landed) - set(done[:-1]))
    if pending:
        if pending[0] != UNDATED:
            first = F.lit(dt.datetime.combine(pending[0], dt.time())).cast("timestamp_ntz")
            survivors = survivors.filter(F.col("ingested_at") >= first)
        new = survivors.filter(F.col("landing_day").isin(pending)).select(*CLEAN_COLUMNS, "landing_day")
        replace_partitions(keep_smallest(new, ["landing_day", *DUP_KEY], "row_seq"), path, "landing_day")
    return keep_smallest(stored_rows(spark, path, schema), DUP_KEY, "row_seq").select(*CLEAN_COLUMNS)
