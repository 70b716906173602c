"""Reading the four raw sources as text, exactly as delivered."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import config


class MissingColumnError(ValueError):
    """A source lacks a column the model reads."""


def _as_text(df: DataFrame, name: str) -> Column:
    # Text passes through untouched (padding, case, empty strings and NULLs kept); any other
    # type becomes its string form.
    dtype = dict(df.dtypes)[name]
    return F.col(name) if dtype == "string" else F.col(name).cast("string").alias(name)


def select_text_columns(
    df: DataFrame,
    columns: Iterable[str],
    source: str = "source",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Keep the named columns, in that order, as text; fail when one is missing.

    ``keep`` names optional load metadata (such as ``loaded_at``) carried unchanged after them.
    """
    columns = list(columns)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{source} lacks column(s) {missing}; it has {df.columns}")
    extra = [k for k in keep if k in df.columns]
    return df.select(*[_as_text(df, c) for c in columns], *extra)


def read_raw_csv(spark: SparkSession, path: str, columns: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """A CSV with a header, every field read as text with its padding; columns bound by name.

    An empty field is NULL, quoted or not. Line breaks within fields stay as they are, but for files
    whose own lines end in CR LF: there Spark reads a field's CR LF as LF. ``keep`` names load times, read as timestamps.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    text = select_text_columns(df, columns, path, keep)
    fields = {c: F.nullif(F.col(c), F.lit("")) for c in text.columns}
    return text.select(*[(v.cast("timestamp_ntz") if c in keep else v).alias(c) for c, v in fields.items()])


def read_raw_table(
    spark: SparkSession,
    path: str,
    columns: Iterable[str],
    fmt: str | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Read one raw source by its named columns, as text. ``fmt`` is 'csv' or 'parquet'
    (guessed from the path when omitted)."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_raw_csv(spark, path, columns, tuple(keep))
    return select_text_columns(spark.read.format(fmt).load(path), columns, path, keep)


def source_path(spark: SparkSession, folder: str, name: str) -> str:
    """The source's file: ``<name>.csv`` where the exports were delivered, else ``<name>.parquet``."""
    root = folder.rstrip("/")
    exported = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.csv")
    files = exported.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{root}/{name}.csv" if files.exists(exported) else f"{root}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str, with_load_time: bool = False) -> DataFrame:
    """One raw source of a folder holding ``<name>.parquet`` or ``<name>.csv`` files, as text by column name.

    With ``with_load_time`` the events keep their ``loaded_at`` column for incremental loads.
    """
    keep = ("loaded_at",) if with_load_time and name == "assessment_events" else ()
    return read_raw_table(spark, source_path(spark, folder, name), config.SOURCES[name], keep=keep)


def read_sources(spark: SparkSession, folder: str, with_load_time: bool = False) -> dict[str, DataFrame]:
    """The four raw sources of a folder, keyed by source name."""
    return {name: read_source(spark, folder, name, with_load_time) for name in config.SOURCES}
