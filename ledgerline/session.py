"""Session settings and the shared work folder.

Jobs that persist intermediate tables or write outputs use the folder the
cluster names in `spark.checkpoint.dir`, a shared location every executor can
reach. It is read from the session; a job never invents a machine-local one.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "ledgerline",
    extra_conf: dict | None = None,
) -> SparkSession:
    """A session with the recommended settings (used by tests and local runs)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set.

    Taken from the SparkContext's checkpoint directory, else from the
    `spark.checkpoint.dir` setting.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every "
            "executor can reach before running jobs that persist data"
        )
    return value


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point Dataset.checkpoint() at the configured shared folder."""
    folder = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def has_checkpoint_dir(spark: SparkSession) -> bool:
    sc = spark.sparkContext
    return bool(sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None))


def checkpointed(df):
    """Cut the lineage of `df` by checkpointing it to the shared checkpoint folder.

    Used where a plan reads the same non-deterministic intermediate twice (for
    example partition numbers), so that both reads see the same rows even if an
    executor is lost and its work is redone. Without a configured folder the
    plan is returned as it is and relies on Spark reusing the one exchange.
    """
    if not has_checkpoint_dir(df.sparkSession):
        return df
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(checkpoint_dir(spark), *parts)
