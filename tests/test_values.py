"""Profiles and reports row by row, over a small made-up programme worked out by hand.

It has a learner with two records, a repeated and a corrected event, repeated links and missing values.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cohortlens import jobs
from cohortlens.plans import reports
from tests.test_reports import CARE, CROSSWALK, EVENTS, KNOWLEDGE, LEARNERS, SESSIONS, rows

TEAM = "Interprofessional Collaboration"
DIRTY = {
    "learners": """learner_id,first_name,last_name,cohort,matriculation_year,email,status
VU0001,Ada,Lee,2026,2022,a@example.org,Active
vu-0001,Ada,Lee,Class of 2026,9999,a@example.org,Withdrawn
2,Bo,Kim,,,b@example.org,Active
VU0003,Cy,Roe,2027,2022,,Active
""",
    "curricular_experiences": """session_id,session_title,block,delivery_date,modality
S1,Heart,A,2024-08-10,Lecture
s1,Heart (rescheduled),A,2024-09-10,Lecture
S2,Lungs,B,2024-08-11,Lecture
S2,Lungs,B,2024-08-11,Lecture
S3,Bones,B,,Lab
""",
    "competency_crosswalk": "session_id,competency_domain\nS1,KP\nS1,PC\ns1 ,knowledge for practice\nS2,PC\nS9,IPC\n",
    "assessment_events": """event_id,learner_id,session_id,instrument,score,max_score,assessment_date
E1,VU0001,S1,Quiz,8,10,2024-09-01
E1,VU0001,S1,Quiz,8,10,2024-09-01
E2,VU0001,S2,Quiz,9,10,9/2/2024
E2,VU0001,S2,Quiz,7,10,9/2/2024
E3,VU0002,S1,Quiz,5,10,9/3/24
E4,VU0003,S3,Quiz,12,10,TBD
E5,VU0003,S1,Quiz,-1,10,2024-09-05
E6,VU0999,S1,Quiz,5,10,2024-09-05
E7,VU0003,S1,Quiz,P,,2024-07-01
E8,VU0003,S2,Quiz,6,10,2025-07-15
""",
}


def _exports(root, texts: dict[str, str]) -> str:
    for name, text in texts.items():
        (root / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(root)


@pytest.fixture(scope="module")
def dirty(tmp_path_factory) -> str:
    return _exports(tmp_path_factory.mktemp("dirty"), DIRTY)


@pytest.fixture(scope="module")
def clean(tmp_path_factory) -> str:
    return _exports(tmp_path_factory.mktemp("clean"), {
        "learners": LEARNERS, "curricular_experiences": SESSIONS, "competency_crosswalk": CROSSWALK, "assessment_events": EVENTS,
    })


FUNNEL = [("not valid numeric in [0, max]", 2), ("missing cohort", 1), ("no competency crosswalk", 1), ("orphan learner", 1)]
FREQUENCIES = [
    ("cohort_year", "2026", 2), ("cohort_year", "(missing)", 1), ("cohort_year", "2027", 1),
    ("competency_domain", KNOWLEDGE, 2), ("competency_domain", CARE, 2), ("competency_domain", TEAM, 1),
    ("matriculation_year", "2022", 2), ("matriculation_year", "(missing)", 1), ("matriculation_year", "9999", 1),
    ("score_quality_status", "valid_numeric_in_range", 7), ("score_quality_status", "above_max_score", 1),
    ("score_quality_status", "negative_score", 1), ("score_quality_status", "pass_fail", 1),
    ("status", "Active", 3), ("status", "Withdrawn", 1),
]


@pytest.mark.parametrize("job, expected", [
    (jobs.duplicate_keys, [("email", "a@example.org", 2), ("learner_id", "VU0001", 2), ("session_id", "S1", 2), ("session_id", "S2", 2)]),
    (jobs.value_counts, FREQUENCIES),
    (jobs.multi_link_sessions, [("S1", 3)]),
    (jobs.unmapped_sessions, [("S3",)]),
    (jobs.orphan_keys, [("learner_id", "VU0999")]),
    (jobs.date_format_counts, [("%Y-%m-%d", 6), ("%m/%d/%Y", 2), ("%m/%d/%y", 1), ("unparsed", 1)]),
    (jobs.date_range, [(dt.date(2024, 7, 1), dt.date(2025, 7, 15))]),
    (jobs.exclusion_funnel, FUNNEL),
    # E1 counts twice for each of two competencies, E2 twice for one, E8 once.
    (jobs.evidence_feasibility, [(7, 2, 2, 1)]),
])
def test_ordered_profiles(spark, dirty, job, expected):
    assert rows(job(spark, dirty)) == expected


@pytest.mark.parametrize("job, expected", [
    (jobs.dataset_inventory, [("assessment_events", 10, 7), ("competency_crosswalk", 5, 2), ("curricular_experiences", 5, 5), ("learners", 4, 7)]),
    (jobs.key_cardinality, [("event_id", 10, 8), ("learner_id", 4, 3), ("session_id", 5, 3)]),
    (jobs.score_outliers, [("E4", "VU0003", "S3", "12", "10", "above_max_score"), ("E5", "VU0003", "S1", "-1", "10", "negative_score")]),
    (jobs.session_conflicts, [("S1", 2, True, True), ("S2", 2, True, False), ("S3", 1, False, False)]),
    (jobs.repeated_event_ids, [("E1", 2, 1, False), ("E2", 2, 2, True)]),
    (jobs.learner_duplicate_conflicts, [("VU0001", 2, 1, 2, 2, True)]),
    # Only VU0003 is active with a cohort; each of its events fails another rule.
    (jobs.quality_findings_summary, [
        ("bad_date_events", 3), ("crosswalk_rows", 5), ("distinct_learners", 3), ("duplicated_learners", 1), ("eligible_events", 0),
        ("eligible_orphan_session_events", 0), ("event_rows", 10), ("invalid_score_events", 3), ("learners_without_cohort", 1), ("mart_rows", 3),
        ("orphan_learner_events", 1), ("orphan_session_events", 0), ("roster_rows", 4), ("session_rows", 5), ("unlinked_events", 1), ("withdrawn_learners", 1),
    ]),
])
def test_unordered_profiles(spark, dirty, job, expected):
    assert sorted(rows(job(spark, dirty))) == expected


def test_whole_profile(spark, dirty):
    found = {(s, i): v for s, i, v in rows(jobs.profile_source_quality(spark, dirty))}
    assert {i: v for (s, i), v in found.items() if s == "exclusion_funnel"} == dict(FUNNEL)
    assert {i: v for (s, i), v in found.items() if s == "value_counts"} == {f"{c}={v}": n for c, v, n in FREQUENCIES}
    assert {i: v for (s, i), v in found.items() if s == "duplicated_keys"} == {"email": 1, "learner_id": 1, "session_id": 2}
    assert found["evidence_feasibility", "valid_rows"] == 7 and found["score_outliers", "negative_score"] == 1


@pytest.mark.parametrize("job, expected", [
    (jobs.cohort_status_distribution, [("2026", s, n, n) for s, n in (("limited_evidence", 1), ("monitor", 1), ("not_scored", 4), ("on_track", 1), ("strength", 1))]),
    (jobs.learner_status_scorecard, [
        ("VU0001", "2026", 2, 1, 0, 0, 0, 1, 0, False), ("VU0002", "2026", 2, 0, 1, 0, 0, 1, 0, False),
        ("VU0003", "2026", 2, 0, 0, 1, 0, 1, 0, True), ("VU0004", "2026", 2, 0, 0, 0, 1, 1, 0, False),
    ]),
    (jobs.session_evidence_yield, [("S1", 9, 6, 1, False, round(2 / 3, 9)), ("S2", 1, 1, 1, False, 1.0), ("S3", 1, 0, 0, False, 0.0)]),
    (jobs.competency_evidence_summary, [(KNOWLEDGE, 1, 6, 3, 3, 1), (CARE, 1, 1, 1, 0, 0)]),
    (jobs.follow_up_report, [
        ("VU0001", "2026", KNOWLEDGE, "Strength", 2, "90.0%", "70.0%", "+20.0 pp"),
        ("VU0003", "2026", KNOWLEDGE, "Review suggested", 2, "50.0%", "70.0%", "-20.0 pp"),
    ]),
])
def test_reports_row_by_row(spark, clean, job, expected):
    assert sorted(rows(job(spark, clean))) == expected


def test_most_common_reasons_for_readers(spark, clean):
    fact = jobs.fact_assessment_event(spark, clean)
    found = rows(reports.coverage_reasons(fact, top=5, capitalized=True))
    assert found[0] == ("Used in progression indicator", 7) and found[-1] == ("Pass fail", 1)
    assert len(rows(reports.coverage_reasons(fact, top=2))) == 2


def test_corrections_from_csv_exports(spark, tmp_path):
    # Both scores of VU0003 are corrected from 50 to 70, which brings the learner to the median.
    header, *events = EVENTS.strip().split("\n")
    events = [f"{e},2024-09-10 08:00:00" for e in events] + [
        f"{e},VU0003,S1,Quiz,70,100,2024-09-01,2024-09-20 08:00:00" for e in ("E5", "E6")
    ]
    folder = _exports(tmp_path, {
        "learners": LEARNERS, "curricular_experiences": SESSIONS, "competency_crosswalk": CROSSWALK,
        "assessment_events": "\n".join([f"{header},loaded_at", *events]) + "\n",
    })
    assert rows(jobs.event_correction_impact(spark, folder)) == [("VU0003", "2026", KNOWLEDGE, 4, 2, "monitor", "on_track")]
    trend = {(r.competency_domain, r.judged_pairs, r.monitor_pairs) for r in jobs.cohort_gap_trend(spark, folder).collect()}
    assert trend == {(KNOWLEDGE, 3, 1), (CARE, 0, 0)}
