"""Intermediate tables in the cluster's shared folder.

Written tables cut the lineage, survive lost executors and are read back with
plain exchanges, so adaptive execution can split skewed joins over them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.sinks import output_path

_open: list[list[str]] = []


def new_path(spark: SparkSession, name: str) -> str:
    """A folder under the shared output folder that no other run uses."""
    return output_path(spark, f"llm-{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared output folder and return the written table."""
    path = new_path(df.sparkSession, name)
    if _open:
        _open[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `saved` writes within this block at its end, when nothing reads them any more."""
    made: list[str] = []
    _open.append(made)
    try:
        yield
    finally:
        _open.remove(made)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
