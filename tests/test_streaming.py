"""Streaming and incremental jobs equal the batch model, across stops, restarts and repeats.

Arrivals are cut from the smallest test tables here: event files by load month, in load order.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.sources.raw import read_source
from cohortlens.streaming import counts, incremental
from tests.conftest import assert_same_rows, data_dir

SRC = "sf0.001"


def batches(spark, folder):
    events = read_source(spark, folder, "assessment_events", with_load_time=True)
    month = F.date_trunc("month", "loaded_at")
    months = [r[0] for r in events.select(month.alias("m")).distinct().orderBy("m").collect()]
    return [(f"load-{m:%Y-%m}", events.where(month == F.lit(m))) for m in months]


def land(spark, folder, landing, part):
    for key, rows in part:
        rows.coalesce(1).write.parquet(f"{landing}/{key}")


def test_running_counts_survive_restart(spark):
    folder, work = data_dir(SRC), tempfile.mkdtemp(prefix="counts-")
    parts = batches(spark, folder)
    land(spark, folder, f"{work}/landing", parts[:3])
    counts.stream_score_quality_counts(spark, f"{work}/landing/*", f"{work}/state", f"{work}/ckpt")
    land(spark, folder, f"{work}/landing", parts[3:])
    out = counts.stream_score_quality_counts(spark, f"{work}/landing/*", f"{work}/state", f"{work}/ckpt")
    assert_same_rows(out, jobs.score_quality_counts(spark, folder))


def test_coverage_reasons_stream(spark):
    folder, work = data_dir(SRC), tempfile.mkdtemp(prefix="reasons-")
    land(spark, folder, f"{work}/landing", batches(spark, folder))
    out = counts.stream_coverage_reasons(
        spark, f"{work}/landing/*", read_source(spark, folder, "learners"),
        read_source(spark, folder, "curricular_experiences"), read_source(spark, folder, "competency_crosswalk"),
        f"{work}/state", f"{work}/ckpt", max_files_per_trigger=4,
    )
    assert_same_rows(out, jobs.coverage_reasons(spark, folder))


def test_fact_merge_is_idempotent_and_refreshes_flags(spark):
    folder, work = data_dir(SRC), tempfile.mkdtemp(prefix="fact-")
    learners = read_source(spark, folder, "learners")
    sessions = read_source(spark, folder, "curricular_experiences")
    crosswalk = read_source(spark, folder, "competency_crosswalk")
    parts = batches(spark, folder)
    # First with a roster missing some learners (made-up partial roster), then the full roster.
    partial = learners.where(F.pmod(F.xxhash64("learner_id"), F.lit(3)) != 0)
    incremental.incremental_fact_merge(spark, work, parts[:5], partial, sessions, crosswalk)
    store = incremental.FactStore(spark, work, learners, sessions, crosswalk)
    for key, rows in parts:
        store.merge(key, rows)
    assert not store.merge(parts[0][0], parts[0][1])
    assert_same_rows(store.read(), jobs.fact_assessment_event(spark, folder))


def test_roster_upsert_counts_a_repeated_batch_once(spark):
    folder, work = data_dir(SRC), tempfile.mkdtemp(prefix="roster-")
    learners = read_source(spark, folder, "learners")
    bucket = F.pmod(F.xxhash64(*learners.columns), F.lit(3))
    parts = [(f"r{i}", learners.where(bucket == i)) for i in range(3)]
    incremental.roster_upsert_dim_learner(spark, work, parts[:2])
    out = incremental.roster_upsert_dim_learner(spark, work, parts + [parts[0]])
    assert_same_rows(out, jobs.dim_learner(spark, folder))
