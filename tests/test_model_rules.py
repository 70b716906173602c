"""Model rules on tiny literal sources: merging, flags, eligibility, benchmark and status.

The roster, sessions, links and events here are made up for the tests.
"""

from __future__ import annotations

import pytest

from cohortlens.plans.model import AssessmentModel

LEARNER_SCHEMA = ("learner_id string, first_name string, last_name string, cohort string, "
                  "matriculation_year string, email string, status string")
SESSION_SCHEMA = "session_id string, session_title string, block string, delivery_date string, modality string"
LINK_SCHEMA = "session_id string, competency_domain string"
EVENT_SCHEMA = ("event_id string, learner_id string, session_id string, instrument string, score string, "
                "max_score string, assessment_date string")


def model(spark, learners, sessions, links, events):
    return AssessmentModel(
        spark.createDataFrame(learners, LEARNER_SCHEMA),
        spark.createDataFrame(sessions, SESSION_SCHEMA),
        spark.createDataFrame(links, LINK_SCHEMA),
        spark.createDataFrame(events, EVENT_SCHEMA),
    )


NO_ID = object()


def learner(i, cohort="2026", year="2022", status="Active", lid=""):
    learner_id = None if lid is NO_ID else (lid or f"VU{i:04d}")
    return (learner_id, "First", "Last", cohort, year, f"p{i}@example.org", status)


def test_dim_learner_merges_by_column_maximum(spark):
    rows = [
        learner(1, status="Active"), learner(1, status="Withdrawn", lid="vu-0001"),
        learner(2, year="2022"), learner(2, year="9999", lid="2"),
        learner(3, cohort=None), learner(3, cohort="Class of 2026", lid="VU-0003"),
        learner(4, lid=NO_ID), learner(5, lid=NO_ID, status=None),
    ]
    m = model(spark, rows, [], [], [])
    dim = {r.learner_id: r for r in m.dim_learner.collect()}
    assert dim["VU0001"].status == "Withdrawn" and dim["VU0001"].source_record_count == 2
    assert dim["VU0002"].matriculation_year == 9999
    assert dim["VU0002"].matriculation_year_quality == "provided"
    assert dim["VU0003"].cohort_year == "2026" and not dim["VU0003"].has_missing_cohort
    assert dim[None].source_record_count == 2
    assert dim["VU0001"].raw_learner_ids_seen == "VU0001; vu-0001"
    assert "first_name" not in m.dim_learner.columns and "email" not in m.dim_learner.columns


def test_dim_session_latest_record_and_conflicts(spark):
    sessions = [
        ("S00005", "Intro", "B1", "2024-09-01", "Lecture"),
        ("s00005 ", "Intro (rescheduled)", "B1", "2024-10-01", "Lecture"),
        ("S00006", "Same", "B2", "2024-09-01", "Lab"),
        ("S00006", "Same", "B2", "2024-09-01", "Lab"),
        ("S00007", "Titled", "B3", None, "Lab"),
        ("S00007", None, "B3", None, "Lab"),
        (None, "No code", "B4", "2024-09-01", "Lab"),
    ]
    dim = {r.session_id: r for r in model(spark, [], sessions, [], []).dim_session.collect()}
    assert set(dim) == {"S00005", "S00006", "S00007"}
    assert dim["S00005"].session_title == "Intro (rescheduled)" and dim["S00005"].has_metadata_conflict
    assert dim["S00006"].has_likely_dup_source_records and not dim["S00006"].has_metadata_conflict
    assert not dim["S00007"].has_metadata_conflict and dim["S00007"].raw_delivery_dates_seen is None
    assert dim["S00005"].raw_delivery_dates_seen == "2024-09-01; 2024-10-01"


def _event(i, lid, sid, score="8", mx="10", date="2024-10-01"):
    return (f"EV{i:011d}", lid, sid, "quiz", score, mx, date)


def test_fact_flags_and_eligibility(spark):
    learners = [learner(1), learner(2, status=None), learner(3, cohort=None), learner(4, status="active")]
    sessions = [("S00001", "T", "B", "2024-09-01", "L")]
    links = [("S00001", "KP"), ("S00009", "PC")]  # S00009 has a link but is not a known session
    events = [
        _event(1, "VU0001", "S00001"),
        _event(2, "VU0002", "S00001"),
        _event(3, "VU0003", "S00001"),
        _event(4, "VU0004", "S00001"),
        _event(5, "VU9999", "S00001"),
        _event(6, None, "S00001"),
        _event(7, "VU0001", "S00009"),
        _event(8, "VU0001", "S00002"),
        _event(9, "VU0001", "S00001", date="1999-09-01"),
        _event(10, "VU0001", "S00001", score="P", mx=None),
    ]
    fact = {r.event_id: r for r in model(spark, learners, sessions, links, events).fact.collect()}
    use = {k[-2:].lstrip("0"): v.use_in_indicator for k, v in fact.items()}
    assert use == {"1": True, "2": False, "3": False, "4": False, "5": False, "6": False, "7": True,
                   "8": False, "9": False, "10": False}
    assert fact["EV00000000005"].has_orphan_learner and fact["EV00000000006"].has_orphan_learner
    assert fact["EV00000000007"].has_orphan_session and fact["EV00000000007"].competency_crosswalk_count == 1
    assert fact["EV00000000008"].competency_crosswalk_count == 0


def _mart(spark, means_by_learner, extra_links=()):
    """Learners 1..n in cohort 2026, each with two events at their mean on one KP session."""
    learners = [learner(i) for i in range(1, len(means_by_learner) + 1)]
    sessions = [("S00001", "T", "B", "2024-09-01", "L")]
    links = [("S00001", "KP"), *extra_links]
    events, k = [], 0
    for i, means in enumerate(means_by_learner, start=1):
        for score in means:
            k += 1
            events.append(_event(k, f"VU{i:04d}", "S00001", score=str(score), mx="100"))
    return {r.learner_id: r for r in model(spark, learners, sessions, links, events).mart.collect()}


def test_threshold_is_inclusive_after_rounding(spark):
    mart = _mart(spark, [(80, 80), (90, 90), (100, 100)])
    assert mart["VU0001"].monitor_status == "monitor"
    assert mart["VU0002"].monitor_status == "on_track"
    assert mart["VU0003"].monitor_status == "strength"
    assert mart["VU0002"].cohort_benchmark_learner_count == 3


def test_limited_statuses(spark):
    mart = _mart(spark, [(80, 80), (90, 90), (70,), ()])
    assert mart["VU0001"].monitor_status == "limited_benchmark"
    assert mart["VU0003"].monitor_status == "limited_evidence"
    assert mart["VU0003"].gap_from_cohort_median_pct == pytest.approx(0.7 - 0.85)
    assert mart["VU0004"].monitor_status == "not_scored" and mart["VU0004"].valid_event_count == 0
    assert mart["VU0004"].cohort_benchmark_learner_count == 2


def test_repeated_link_counts_twice(spark):
    mart = {(k, r.competency_domain): r for k, r in
            ((r.learner_id, r) for r in _mart(spark, [(70,)], extra_links=[("S00001", "knowledge for practice")]).values())}
    row = [r for (k, c), r in mart.items() if c == "Knowledge for Practice"][0]
    assert row.valid_event_count == 2
