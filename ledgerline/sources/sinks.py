"""Writing result tables for BI tools and reading them back.

Every write replaces the earlier copy of its table (mode "overwrite"), so a
run that stopped half-way and is started again never appends rows twice.
Tables are plain Parquet folders any BI tool can load.

Outputs live under one root: the `ledgerline.output.dir` setting when given,
else a folder inside the shared checkpoint folder, else one inside the
session's warehouse folder. All three are locations the cluster names; none
is invented on a worker's local disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.session import has_checkpoint_dir, checkpoint_dir

OUTPUT_DIR_SETTING = "ledgerline.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured
    if has_checkpoint_dir(spark):
        return os.path.join(checkpoint_dir(spark), "ledgerline-output")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "ledgerline-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> None:
    """Write `df` as Parquet at `path`, replacing whatever an earlier run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written table back; with `schema`, partition values keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: str | list[str] | None = None) -> DataFrame:
    """Write `df` and return the written table, with `df`'s column order and types."""
    write_table(df, path, partition_by)
    back = read_table(df.sparkSession, path, df.schema)
    return back.select(*df.columns)
