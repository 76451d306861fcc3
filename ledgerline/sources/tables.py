"""Readers for the landed order tables.

Every reader takes the folder holding the tables and reads one Parquet
dataset per table with a declared schema. Before reading, every file's footer
is checked: a required column that is absent or of another type fails
the run, because a Parquet read with a user schema would otherwise fill the
missing column with nulls and report every line as defective.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import (
    CUSTOMER_ACCOUNTS_SCHEMA,
    ORDER_FEED_SCHEMA,
    PRICE_LIST_SCHEMA,
)


#: Files whose footers one task reads, unless that would take more than `MOST_TASKS` tasks.
FOOTERS_A_TASK = 64
MOST_TASKS = 10_000


class SchemaMismatch(ValueError):
    """A landed table does not carry a declared column with its declared type."""


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside `folder` (one Parquet dataset per table)."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        actual = by_name.get(field.name)
        if actual is None:
            problems.append(f"{field.name}: absent")
        elif actual != field.dataType:
            problems.append(
                f"{field.name}: stored as {actual.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def footer_schema(path: str) -> T.StructType | None:
    """The columns that the footer of one Parquet file declares; None where only Spark can open the file."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyarrow import fs
    from pyspark.sql.pandas.types import from_arrow_type

    try:
        system, name = fs.FileSystem.from_uri(path)
    except (pa.ArrowInvalid, OSError):
        return None
    with system.open_input_file(name) as file:
        columns = pq.read_metadata(file).schema.to_arrow_schema()
    return T.StructType([T.StructField(x.name, from_arrow_type(x.type, prefer_timestamp_ntz=True)) for x in columns])


def _footer_faults(schema: T.StructType, what: str):
    """For batches of file names: each file's fault, an empty one where its footer could not be read."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = {}
            for path in batch.column("path").to_pylist():
                stored = footer_schema(path)
                try:
                    if stored is None:
                        found[path] = ""
                    else:
                        check_schema(stored, schema, f"{what} ({path})")
                except SchemaMismatch as fault:
                    found[path] = str(fault)
            yield pa.RecordBatch.from_arrays([pa.array(found.values(), pa.string())], ["fault"])

    return run


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at `path` with `schema`, after checking that the footer of every file agrees.

    One job spreads the files over the executors, which read their footers. In a
    store that only Spark can open, the files' merged schema is checked instead,
    which notices another type but not a column that only some files lack.
    """
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, what)
    files = stored.inputFiles()
    if len(files) > 1:
        tasks = min(-(-len(files) // FOOTERS_A_TASK), MOST_TASKS)
        paths = spark.createDataFrame([(x,) for x in files], "path string").repartition(tasks)
        faults = paths.mapInArrow(_footer_faults(schema, what), "fault string")
        # The greatest text is a real fault if there is any.
        worst = faults.agg(F.max("fault")).first()[0]
        if worst:
            raise SchemaMismatch(worst)
        if worst == "":
            check_schema(spark.read.option("mergeSchema", "true").parquet(path).schema, schema, what)
    return spark.read.schema(schema).parquet(path)


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed order feed exactly as stored (no normalisation)."""
    return read_declared(spark, table_path(folder, "order_feed"), ORDER_FEED_SCHEMA, "order_feed")


def read_price_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "price_list"), PRICE_LIST_SCHEMA, "price_list")


def read_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(
        spark,
        table_path(folder, "customer_accounts"),
        CUSTOMER_ACCOUNTS_SCHEMA,
        "customer_accounts",
    )
