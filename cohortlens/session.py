"""Spark session settings the jobs are tuned for, and the shared folder for durable state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins and partition counts from
# runtime sizes, splits skewed join partitions, and UTC keeps dates stable across executors.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Case mapping through the JVM instead of ICU: the same result for these keys, ~10x faster.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "cohortlens", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings; keyword settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job state, as the cluster names it.

    It is the SparkContext checkpoint folder, or else the ``spark.checkpoint.dir`` setting. A
    session with neither keeps them beside its tables, in the warehouse folder, which every
    executor can reach as well.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
        current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's intermediate tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new Parquet folder and free the disk that its shuffles took, as nothing reads them again."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame, purpose: str = "rows") -> DataFrame:
    """Write ``df`` to the shared checkpoint folder now and continue from the stored rows.

    Later stages read the Parquet files, only the columns they need, instead of recomputing the
    plan, and a lost executor costs a re-read rather than a recomputation from the sources.
    """
    path = scratch_folder(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
