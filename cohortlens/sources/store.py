"""Storing a set of model tables as Parquet so readers only ever see a complete set.

Layout under the output folder::

    builds/<build_id>/<table_name>/   one Parquet folder per table
    manifests/<build_id>/             (table_name, row_count, path) rows, written last

A build writes into a fresh ``build_id`` folder and publishes itself by writing its manifest
after every table is stored and counted back. Readers take the newest build that has a manifest,
so a stopped or failed build is never read, and a new complete build replaces the previous one
from the reader's view in one step. Earlier builds stay on storage for the operator's retention
policy; nothing here deletes data.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cohortlens.session import write_table

MANIFEST_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
        StructField("path", StringType(), False),
    ]
)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_build_id() -> str:
    """Sortable, unique: UTC time to the millisecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")[:-3]
    return f"{now}-{uuid.uuid4().hex[:8]}"


def latest_complete_build(spark: SparkSession, out_dir: str) -> str | None:
    """The newest build id whose manifest was fully written, or None."""
    root = out_dir.rstrip("/")
    for build_id in reversed(list_folders(spark, f"{root}/manifests")):
        if path_exists(spark, f"{root}/manifests/{build_id}/_SUCCESS"):
            return build_id
    return None


def read_manifest(spark: SparkSession, out_dir: str, build_id: str | None = None) -> DataFrame:
    """(table_name, row_count, path) of a complete build, the newest by default."""
    build_id = build_id or latest_complete_build(spark, out_dir)
    if build_id is None:
        raise FileNotFoundError(f"no complete model build under {out_dir}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{out_dir.rstrip('/')}/manifests/{build_id}")


def write_model_tables(
    spark: SparkSession,
    tables: Iterable[tuple[str, DataFrame]],
    out_dir: str,
    build_id: str | None = None,
    stored: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Write every table to its own Parquet folder of a new build, count each one back from
    storage, then publish the build by writing its manifest. Returns the manifest's
    (table_name, row_count) rows. ``stored`` is given each table as read back, before the next one
    is asked for."""
    root = out_dir.rstrip("/")
    build_id = build_id or new_build_id()
    rows = []
    for name, df in tables:
        path = f"{root}/builds/{build_id}/{name}"
        write_table(df, path)
        written = spark.read.parquet(path)
        rows.append((name, written.count(), path))
        if stored:
            stored(name, written)
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
    manifest.write.mode("errorifexists").parquet(f"{root}/manifests/{build_id}")
    return read_manifest(spark, root, build_id).select("table_name", "row_count")


def read_model_table(spark: SparkSession, out_dir: str, table_name: str, build_id: str | None = None) -> DataFrame:
    """One table of a complete build, the newest by default."""
    manifest = read_manifest(spark, out_dir, build_id)
    paths = [r.path for r in manifest.where(F.col("table_name") == table_name).select("path").collect()]
    if not paths:
        raise KeyError(f"{table_name} is not part of the build")
    return spark.read.parquet(paths[0])


def table_row_counts(spark: SparkSession, out_dir: str, build_id: str | None = None) -> DataFrame:
    """Rows of every stored table of a complete build, counted from storage."""
    manifest = read_manifest(spark, out_dir, build_id)
    counted = None
    for r in manifest.select("table_name", "path").collect():
        part = spark.read.parquet(r.path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(r.table_name).alias("table_name"), "row_count"
        )
        counted = part if counted is None else counted.unionByName(part)
    return counted
