"""Storing the model: complete builds are published last, partial ones are never read."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans import build
from cohortlens.plans.dashboard import refresh_dashboard_data
from cohortlens.sources import store
from cohortlens.sources.raw import MissingColumnError, read_raw_table
from tests.conftest import assert_same_rows, data_dir


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="cohortlens-build-")


def test_build_reports_stored_counts_and_rebuild_reuses(spark):
    src, out = data_dir("sf0.001"), fresh_dir()
    first = build.build_assessment_model(spark, src, out)
    build_id = store.latest_complete_build(spark, out)
    again = build.rebuild_if_absent(spark, src, out)
    assert store.latest_complete_build(spark, out) == build_id
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert_same_rows(store.table_row_counts(spark, out), first)
    results = refresh_dashboard_data(spark, out)
    assert set(results) == {"kpi_summary", "status_distribution", "status_by_competency", "follow_up_list",
                            "score_quality_counts", "coverage_reasons", "cohort_median_scores"}


def test_stored_tables_round_trip(spark):
    src, out = data_dir("sf0.001"), fresh_dir()
    build.build_assessment_model(spark, src, out)
    mart = store.read_model_table(spark, out, "mart_learner_competency_progression")
    assert_same_rows(mart, jobs.progression_mart(spark, src))
    assert dict(mart.dtypes)["cohort_benchmark_learner_count"] == "bigint"


def test_partial_build_is_ignored_and_rebuilt(spark):
    src, out = data_dir("sf0.001"), fresh_dir()
    # A stopped build: tables written, no manifest.
    spark.read.parquet(f"{src}/learners.parquet").write.parquet(f"{out}/builds/00000000T000000000-dead/raw_learners")
    assert store.latest_complete_build(spark, out) is None
    counts = build.rebuild_if_absent(spark, src, out)
    assert counts.count() == 13
    assert store.latest_complete_build(spark, out) is not None


def test_malformed_delivery_date_fails_the_build(spark):
    src, out = fresh_dir(), fresh_dir()
    base = data_dir("sf0.001")
    for name in ("learners", "competency_crosswalk", "assessment_events"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    sessions = spark.read.parquet(f"{base}/curricular_experiences.parquet")
    # One made-up malformed date among the real rows.
    bad = sessions.limit(1).withColumn("delivery_date", F.lit("2024-13-01"))
    sessions.unionByName(bad).write.parquet(f"{src}/curricular_experiences.parquet")
    with pytest.raises(Exception):
        build.build_assessment_model(spark, src, out)
    assert store.latest_complete_build(spark, out) is None


def test_missing_named_column_fails(spark):
    path = os.path.join(data_dir("sf0.001"), "assessment_events.parquet")
    with pytest.raises(MissingColumnError):
        read_raw_table(spark, path, ["event_id", "no_such_column"])


def test_csv_source_keeps_text_exactly(spark):
    folder = fresh_dir()
    path = os.path.join(folder, "learners.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        # Made-up roster rows with padding, an empty field and a BOM-free CRLF layout.
        fh.write("learner_id,first_name,last_name,cohort,matriculation_year,email,status\r\n")
        fh.write(" vu0007 ,Ana,Lee, 2026,,ana@example.org,Active\r\n")
    df = read_raw_table(spark, path, ["learner_id", "cohort", "matriculation_year", "status"])
    (row,) = df.collect()
    assert row.learner_id == " vu0007 " and row.cohort == " 2026" and row.matriculation_year is None


def test_stored_tables_are_packed_tightly(spark, tmp_path):
    store.write_model_tables(spark, [("numbers", spark.range(10))], str(tmp_path))
    files = [f.name for f in tmp_path.glob("builds/*/numbers/part-*")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
