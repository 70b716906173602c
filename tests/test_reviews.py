"""Reports on the indicator itself, event corrections, merged learners and CSV builds."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortlens import config, jobs
from cohortlens.plans import build, reviews, staging
from cohortlens.plans.dimensions import learner_duplicate_resolution
from cohortlens.plans.model import AssessmentModel
from cohortlens.plans.staging import stg_learners
from cohortlens.sources.raw import read_raw_csv, read_sources
from cohortlens.streaming import corrections
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


def test_last_month_of_the_trend_is_the_mart(spark, folder):
    trend = jobs.cohort_gap_trend(spark, folder).collect()
    last = max(r.load_month for r in trend)
    judged, monitor = F.col("monitor_status").isin("strength", "on_track", "monitor"), F.col("monitor_status") == "monitor"
    mart = jobs.progression_mart(spark, folder).groupBy("cohort_year", "competency_domain").agg(F.count_if(judged), F.count_if(monitor))
    assert Counter(r[:2] + r[3:5] for r in map(tuple, trend) if r[2] == last) == Counter(map(tuple, mart.collect()))
    assert len(set(Counter(r.load_month for r in trend).values())) == 1


def test_coverage_adds_up_to_the_expanded_events(spark, folder):
    coverage = jobs.session_competency_coverage(spark, folder).groupBy("competency_domain").agg(F.sum("evidence_rows").alias("n"))
    expanded = jobs.expand_eligible_events(spark, folder).groupBy("competency_domain").agg(F.count("*").alias("n"))
    assert_same_rows(coverage.where("n > 0"), expanded)


def test_linking_a_session_frees_its_blocked_events(spark, folder):
    worst = jobs.crosswalk_gap_priorities(spark, folder).first()
    learners, sessions, crosswalk, events = read_sources(spark, folder).values()
    link = spark.createDataFrame([(worst.session_id, "KP")], crosswalk.schema)
    eligible = [
        AssessmentModel(learners, sessions, links, events).fact.where("use_in_indicator").count()
        for links in (crosswalk, crosswalk.unionByName(link))
    ]
    assert eligible[1] - eligible[0] == worst.blocked_event_count > 0


def test_only_events_of_unlinked_sessions_are_judged(spark, monkeypatch):
    judged, usable = [], reviews._usable_events
    monkeypatch.setattr(reviews, "_usable_events", lambda events, *rest: judged.append(events) or usable(events, *rest))
    unlinked = {r.session_id for r in jobs.crosswalk_gap_priorities(spark, data_dir("sf0.001")).collect()}
    assert {r.session_id for r in judged[0].select("session_id").distinct().collect()} <= unlinked


def test_ten_points_is_the_threshold_of_the_mart(spark, folder):
    mart = jobs.progression_mart(spark, folder)
    got = reviews.review_threshold_sensitivity(mart).where("threshold_points = 10").select("cohort_year", "monitor_pairs", "strength_pairs")
    want = mart.groupBy("cohort_year").agg(
        F.count_if(F.col("monitor_status") == "monitor").alias("monitor_pairs"),
        F.count_if(F.col("monitor_status") == "strength").alias("strength_pairs"),
    )
    assert_same_rows(got, want)


def test_no_status_changes_without_repeated_events(spark):
    *others, events = read_sources(spark, data_dir("sf0.001"), with_load_time=True).values()
    once = corrections.current_versions(events)
    assert once.count() == events.select("event_id").distinct().count()
    mart = AssessmentModel(*others, once).mart
    assert reviews.status_changes(mart, AssessmentModel(*others, corrections.current_versions(once)).mart).count() == 0


def test_both_marts_share_the_staged_events(spark, monkeypatch):
    staged, stage = [], staging.stg_assessment_events
    monkeypatch.setattr(staging, "stg_assessment_events", lambda raw, **keep: staged.append(raw) or stage(raw, **keep))
    jobs.event_correction_impact(spark, data_dir("sf0.001"))
    assert len(staged) == 1


def test_people_with_several_ids_become_one_learner(spark):
    # Made-up roster records: one person under two IDs and once without an ID, another with neither.
    roster = spark.createDataFrame(
        [
            ("VU0002", "2026", "a@example.org", "Active"),
            ("vu-0001", "2027", " A@example.org", "Active"),
            (None, "2025", "a@example.org", "Withdrawn"),
            (None, "2028", "b@example.org", "Active"),
            ("VU0003", None, None, "Active"),
        ],
        "learner_id string, cohort string, email string, status string",
    )
    for column in ("first_name", "last_name", "matriculation_year"):
        roster = roster.withColumn(column, F.lit(None).cast("string"))
    merged = learner_duplicate_resolution(stg_learners(roster)).collect()
    got = {r.learner_id: (r.merged_learner_ids, r.merged_id_count, r.cohort_year, r.status, r.source_record_count) for r in merged}
    assert got == {
        "VU0001": ("VU0001; VU0002", 2, "2027", "Withdrawn", 3),
        "VU0003": ("VU0003", 1, None, "Active", 1),
        None: (None, 0, "2028", "Active", 1),
    }


def test_csv_fields_survive_and_files_are_required(spark, tmp_path):
    # Made-up fields with every character that CSV treats specially, behind a byte-order mark.
    text = '\ufeffcompetency_domain,session_id\n" a, ""b"" \\ c\r\nd ",S1\n"",S2\n'
    (tmp_path / "competency_crosswalk.csv").write_bytes(text.encode())
    links = read_raw_csv(spark, f"{tmp_path}/competency_crosswalk.csv", config.CROSSWALK_COLUMNS)
    assert sorted(map(tuple, links.collect())) == [("S1", ' a, "b" \\ c\r\nd '), ("S2", None)]
    with pytest.raises(Exception, match="(?i)path"):
        build.build_model_from_csv(spark, str(tmp_path), f"{tmp_path}/model")
