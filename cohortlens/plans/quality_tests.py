"""Data-quality tests of a built model: failing records are stored apart, with an outcome per test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.joins import flag_missing
from cohortlens.sources import store

EVENT_TESTS = {
    "orphan_learner": "has_orphan_learner",
    "out_of_range_score": "score_quality_status IN ('negative_score', 'above_max_score')",
}
SESSION_TESTS = {
    "missing_crosswalk": "lacks_crosswalk",
    "duplicate_session_metadata": "has_likely_dup_source_records",
}


def _failures(df: DataFrame, tests: dict[str, str], record_id: str, rows: Column) -> DataFrame:
    """One row per failing record and test; a record can fail several."""
    failed = F.array_compact(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in tests.items()]))
    return df.select(F.explode(failed).alias("test_name"), F.col(record_id).alias("record_id"), rows.alias("rows")).groupBy(
        "test_name", "record_id"
    ).agg(F.sum("rows").cast("bigint").alias("failed_rows"))


def failing_records(fact: DataFrame, dim_session: DataFrame, stg_crosswalk: DataFrame) -> DataFrame:
    """``(test_name, record_id, failed_rows)`` over events and sessions."""
    sessions = flag_missing(dim_session, stg_crosswalk, "session_id", "lacks_crosswalk")
    return _failures(fact, EVENT_TESTS, "event_id", F.lit(1)).unionByName(
        _failures(sessions, SESSION_TESTS, "session_id", F.col("source_record_count"))
    )


def outcomes_by_test(failing: DataFrame) -> DataFrame:
    """``(test_name, failed_rows, passed)`` for every test, passed ones included."""
    names = failing.sparkSession.createDataFrame([(n,) for n in (*EVENT_TESTS, *SESSION_TESTS)], "test_name string")
    totals = failing.groupBy("test_name").agg(F.sum("failed_rows").alias("failed_rows"))
    counted = names.join(totals, "test_name", "left").na.fill(0, ["failed_rows"])
    return counted.withColumn("passed", F.col("failed_rows") == 0)


def run_quality_tests(spark: SparkSession, fact: DataFrame, dim_session: DataFrame, stg_crosswalk: DataFrame, out_dir: str) -> DataFrame:
    """Store ``failing_records`` and ``test_outcomes`` as one set under ``out_dir``; return the failing records."""
    stored = {}

    def tables():
        yield "failing_records", failing_records(fact, dim_session, stg_crosswalk)
        yield "test_outcomes", outcomes_by_test(stored["failing_records"])

    store.write_model_tables(spark, tables(), out_dir, stored=stored.__setitem__)
    return stored["failing_records"]
