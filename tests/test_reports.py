"""Reports over a small made-up programme, with results worked out by hand.

The sources are CSV exports, so these tests also cover a build that starts from CSV.
"""

from __future__ import annotations

import json

import pytest

from cohortlens import jobs
from cohortlens.sources import store

KNOWLEDGE, CARE = "Knowledge for Practice", "Patient Care"
LEARNERS = """email,learner_id,first_name,last_name,cohort,matriculation_year,status
a@example.org,VU0001,Ada,"Lee, Jr.",2026,2022,Active
b@example.org, vu-0002 ,Bo,Kim,Class of 2026,2022,Active
c@example.org,3,Cy,Roe,2026,9999,Active
d@example.org,VU0004,Di,Poe,2026,2022,Active
e@example.org,VU0005,Ed,Fox,2026,2022,Withdrawn
"""
SESSIONS = """session_id,session_title,block,delivery_date,modality
S1,Heart,A,2024-08-10,Lecture
S2,Lungs,B,2024-08-11,Lecture
S3,Bones,B,,Lecture
"""
CROSSWALK = """session_id,competency_domain
s1,KP
S2,patient care
"""
# Learner averages in S1 are 0.9, 0.7 and 0.5; the last four events don't count, each for another reason.
EVENTS = """event_id,learner_id,session_id,instrument,score,max_score,assessment_date
E1,VU0001,S1,Quiz,90,100,2024-09-01
E2,VU0001,S1,Quiz,45,50,9/2/2024
E3,VU0002,S1,Quiz,70,100,2024-09-01
E4,VU0002,S1,Quiz,70,100,2024-09-01
E5,VU0003,S1,Quiz,50,100,2024-09-01
E6,VU0003,S1,Quiz,50,100,2024-09-01
E7,VU0004,S2,Quiz,80,100,2024-09-01
E8,VU0999,S1,Quiz,60,100,2024-09-01
E9,VU0001,S3,Quiz,60,100,2024-09-01
E10,VU0002,S1,Quiz,P,,2024-09-01
E11,VU0003,S1,Quiz,60,100,2023-01-01
"""


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("exports")
    for name, text in (("learners", LEARNERS), ("curricular_experiences", SESSIONS), ("competency_crosswalk", CROSSWALK),
                       ("assessment_events", EVENTS)):
        (root / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(root)


def rows(df) -> list[tuple]:
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_mart(spark, folder):
    mart = jobs.progression_mart(spark, folder).select(
        "learner_id", "competency_domain", "valid_event_count", "gap_from_cohort_median_pct", "monitor_status"
    )
    assert sorted(rows(mart)) == [
        ("VU0001", KNOWLEDGE, 2, 0.2, "strength"),
        ("VU0001", CARE, 0, None, "not_scored"),
        ("VU0002", KNOWLEDGE, 2, 0.0, "on_track"),
        ("VU0002", CARE, 0, None, "not_scored"),
        ("VU0003", KNOWLEDGE, 2, -0.2, "monitor"),
        ("VU0003", CARE, 0, None, "not_scored"),
        ("VU0004", KNOWLEDGE, 0, None, "not_scored"),
        ("VU0004", CARE, 1, None, "limited_evidence"),
    ]


def test_reports(spark, folder):
    assert rows(jobs.kpi_summary(spark, folder)) == [(4, 1, 1, 1, 1, 4)]
    assert rows(jobs.status_distribution(spark, folder)) == [
        ("strength", 1, 1), ("on_track", 1, 1), ("monitor", 1, 1), ("limited_evidence", 1, 1), ("not_scored", 4, 4)
    ]
    assert rows(jobs.status_matrix(spark, folder)) == [(KNOWLEDGE, 1, 1, 1, 0, 1, 0), (CARE, 0, 0, 0, 1, 3, 0)]
    assert [r[0] for r in rows(jobs.follow_up_list(spark, folder))] == ["VU0003", "VU0001"]
    assert rows(jobs.score_quality_summary(spark, folder)) == [("10 valid numeric in range, 1 pass fail",)]
    assert rows(jobs.coverage_reasons(spark, folder)) == [
        ("Used in progression indicator", 7),
        ("No competency crosswalk", 1),
        ("Orphan learner reference", 1),
        ("Outside expected date window", 1),
        ("pass fail", 1),
    ]
    assert rows(jobs.cohort_median_scores(spark, folder)) == [("2026", 3, 0.7)]


def test_profiles(spark, folder):
    assert rows(jobs.unmapped_sessions(spark, folder))[0][0] == "S3"
    assert ["VU0999" in r for r in rows(jobs.orphan_keys(spark, folder))] == [True]
    assert rows(jobs.out_of_window_events(spark, folder))[0][0] == "E11"


def test_reviews(spark, folder):
    assert sorted(rows(jobs.session_competency_coverage(spark, folder))) == [("A", KNOWLEDGE, 1, 6, 6), ("B", CARE, 1, 1, 1)]
    assert rows(jobs.crosswalk_gap_priorities(spark, folder)) == [("S3", "Bones", "B", 1, 1)]
    attested = [r for r in rows(jobs.pass_fail_evidence(spark, folder)) if r[-2:] != (0, 0)]
    assert attested == [("VU0002", "2026", KNOWLEDGE, 2, "on_track", 1, 0)]
    # The gaps are 0.2, 0 and -0.2: a gap on the threshold reaches it.
    assert sorted(rows(jobs.review_threshold_sensitivity(spark, folder))) == [("2026", t, 1, 1, 1, 1) for t in (5, 10, 15, 20)]


def test_quality_tests_store_failures_and_an_outcome_for_each_test(spark, folder):
    failing = sorted(rows(jobs.run_quality_tests(spark, folder)))
    assert failing == [("missing_crosswalk", "S3", 1), ("orphan_learner", "E8", 1)]
    outcomes = store.read_model_table(spark, f"{jobs.model_home(spark, folder)}-quality", "test_outcomes")
    assert sorted(rows(outcomes)) == [
        ("duplicate_session_metadata", 0, True),
        ("missing_crosswalk", 1, False),
        ("orphan_learner", 1, False),
        ("out_of_range_score", 0, True),
    ]


def test_stored_model_is_found_again_and_feeds_the_dashboard(spark, folder):
    counts = dict(rows(jobs.build_assessment_model(spark, folder)))
    assert counts["raw_assessment_events"] == counts["fact_assessment_event"] == 11
    assert counts["mart_learner_competency_progression"] == 8 and len(counts) == 13
    first = store.latest_complete_build(spark, jobs.model_home(spark, folder))
    # Another session has no state but the stored tables.
    other = spark.newSession()
    assert dict(rows(jobs.rebuild_if_absent(other, folder))) == counts == dict(rows(jobs.table_row_counts(other, folder)))
    assert store.latest_complete_build(other, jobs.model_home(other, folder)) == first
    shown = {}
    for name, row in rows(jobs.refresh_dashboard_data(other, folder)):
        shown.setdefault(name, []).append(json.loads(row))
    assert len(shown) == 7
    assert shown["kpi_summary"][0]["not_indicator_events"] == 4
    assert shown["cohort_median_scores"] == [{"cohort_year": "2026", "learner_domain_pairs": 3, "median_score_pct": 0.7}]
    jobs.build_assessment_model(spark, folder)
    assert store.latest_complete_build(spark, jobs.model_home(spark, folder)) > first
