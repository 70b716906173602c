"""The whole batch build: four raw sources in, thirteen stored model tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import config
from cohortlens.plans.model import AssessmentModel
from cohortlens.sources import store
from cohortlens.sources.raw import read_raw_csv


def build_assessment_model(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Read, stage, conform, flag and benchmark the sources; store the thirteen tables as a new
    complete build under ``out_dir``; return (table_name, row_count) counted from storage.

    Each table is stored once and read back for the tables made from it. A malformed delivery date
    fails the build before its manifest is written, so no partial build is ever published.
    """
    model = AssessmentModel.from_folder(spark, source_dir)
    return store.write_model_tables(spark, model.tables(), out_dir, stored=model.continue_from)


def build_model_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """The same build from a folder of four CSV exports, ``<source>.csv`` each; returns the stored mart.

    A missing file or column fails the build.
    """
    model = AssessmentModel(*[read_raw_csv(spark, f"{csv_dir}/{name}.csv", columns) for name, columns in config.SOURCES.items()])
    store.write_model_tables(spark, model.tables(), out_dir, stored=model.continue_from)
    return store.read_model_table(spark, out_dir, "mart_learner_competency_progression")


def rebuild_if_absent(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Reuse the newest complete build under ``out_dir``; build from the sources when there is
    none (a stopped build has no manifest and is ignored, never resumed)."""
    if store.latest_complete_build(spark, out_dir) is not None:
        return store.read_manifest(spark, out_dir).select("table_name", "row_count")
    return build_assessment_model(spark, source_dir, out_dir)
