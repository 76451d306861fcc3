"""Tables kept as one Parquet partition per landed batch.

A batch is written to a partition of its own and replaces what an earlier try
left there, so a rerun or a replay adds nothing twice. Readers keep the k rows
with the smallest order value per key over all partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_smallest(df: DataFrame, keys, order_col: str, k: int = 1) -> DataFrame:
    """Per key, the k rows with the smallest `order_col` (ties among identical copies broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= k).drop("_pos")


def replace_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Write `rows` partitioned by the column `by`; partitions without new rows stay as they are.

    Rows are first dealt by `by`, so that a partition gets one file, or several for a large one.
    """
    rows.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows at `path`, none if nothing was written there yet. Partition columns are among those of `schema`."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
