"""Monitors over time and over deliveries, and alike learners, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from cohortlens import jobs
from cohortlens.plans import deliveries, monitoring
from cohortlens.plans.dimensions import dim_learner
from cohortlens.plans.marts import expand_eligible_events
from cohortlens.plans.model import AssessmentModel
from cohortlens.plans.staging import stg_assessment_events, stg_learners
from cohortlens.sources.raw import read_sources
from cohortlens.streaming import alerts
from tests.conftest import data_dir

MIDDAY = dt.time(12)


def test_record_in_force_on_the_day(spark):
    draw = random.Random(1)
    day = lambda: draw.choice([None, *(dt.date(2024, 9, d) for d in range(1, 9))])
    sessions = [(draw.choice("ABC"), day(), draw.choice(["x", "y", None]), draw.choice(["p", None]), draw.choice(["m", "n"])) for _ in range(14)]
    sessions += [("D", None, "undated", None, None), (None, dt.date(2024, 9, 1), "no code", None, None)]
    events = [(f"E{i}", draw.choice(["A", "B", "C", "D", "E", None]), day()) for i in range(80)]
    events += events[:5]
    least = lambda record: tuple((v is not None, v or "") for v in record)
    want = []
    for event, session, date in events:
        dated = [s[1:] for s in sessions if s[0] == session and session and s[1]]
        begun = [s for s in dated if date and s[0] <= date]
        record = max(begun, key=lambda s: (s[0], least(s[1:])), default=(None,) * 4)
        match = "no_assessment_date" if not date else "no_dated_delivery" if not dated else "matched" if begun else "before_first_delivery"
        want.append((event, session, date, match, *record, (date - record[0]).days if begun else None))
    found = deliveries.events_by_session_delivery(
        spark.createDataFrame(events, "event_id string, session_id string, assessment_date date"),
        spark.createDataFrame(sessions, "session_id string, delivery_date date, session_title string, block string, modality string"),
    )
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_one_row_for_every_event(spark):
    folder = data_dir("odd")
    assert jobs.events_by_session_delivery(spark, folder).count() == jobs.read_raw_assessment_events(spark, folder).count()


def test_largest_gap_between_months(spark):
    draw = random.Random(2)
    months = [dt.date(2024, 9, 1), dt.date(2024, 10, 1), dt.date(2025, 1, 1)]
    scores = {(i, m): [draw.choice([0.1, 0.2, 1 / 3, 0.5, 0.9]) for _ in range(draw.randint(1, 60))] for i in ("Quiz", None) for m in months}
    scores |= {("Same", months[0]): [0.2, 0.4, 0.4], ("Same", months[2]): [0.4, 0.2, 0.4] * 4, ("Moved", months[0]): [0.1] * 9, ("Moved", months[1]): [0.8] * 9}
    rows = [(i, dt.datetime.combine(m, MIDDAY), s, "valid_numeric_in_range") for (i, m), own in scores.items() for s in own]
    rows += [("Quiz", dt.datetime(2024, 11, 1), 7.0, "above_max_score"), ("Once", dt.datetime(2024, 11, 1), 0.5, "valid_numeric_in_range")]
    table = spark.createDataFrame(rows, "instrument string, loaded_at timestamp_ntz, score_pct double, score_quality_status string")
    found = {(r.instrument, r.load_month): r for r in monitoring.instrument_score_shifts(table).collect()}
    compared = 0
    for instrument in ("Quiz", None, "Same", "Moved"):
        own = sorted(m for i, m in scores if i == instrument)
        for before, month in zip(own, own[1:]):
            a, b = scores[instrument, month], scores[instrument, before]
            distance = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
            row = found[instrument, month]
            assert (row.previous_month, row.score_count, row.previous_count) == (before, len(a), len(b))
            assert row.max_distance == pytest.approx(distance, abs=1e-12)
            assert row.mean_score_pct == pytest.approx(sum(a) / len(a), abs=1e-8)
            assert row.shifted == (distance > 1.358 * ((len(a) + len(b)) / (len(a) * len(b))) ** 0.5)
            compared += 1
    assert len(found) == compared
    assert found["Same", months[2]].max_distance == 0 and found["Moved", months[1]].shifted


def test_learners_of_any_span(spark, tmp_path):
    events = read_sources(spark, data_dir("odd"), with_load_time=True)["assessment_events"]
    # January arrives later than the rest, and once more; the other months' files stay as they are.
    january = "loaded_at >= '2025-01-01' AND loaded_at < '2025-02-01'"
    monitoring.store_monthly_learners(events.where(f"NOT ({january})"), f"{tmp_path}/months")
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "months").glob("*.parquet")}
    monitoring.store_monthly_learners(events.where(january), f"{tmp_path}/months")
    monitoring.store_monthly_learners(events.where(january), f"{tmp_path}/months")
    assert all(f.stat().st_mtime_ns == t for f, t in before.items())
    seen = stg_assessment_events(events, keep=("loaded_at",)).selectExpr("date(trunc(loaded_at, 'month')) m", "learner_id").distinct().toPandas()
    months = sorted(seen.m.unique())
    found = {(r.first_month, r.last_month): r.learner_count for r in monitoring.assessed_learners_by_span(spark, f"{tmp_path}/months").collect()}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for (first, last), count in found.items():
        exact = seen[(seen.m >= first) & (seen.m <= last)].learner_id.nunique()
        assert abs(count - exact) <= max(1, 0.05 * exact)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected_alerts(rows: pd.DataFrame, medians: dict) -> list[tuple]:
    """Every change of status, load time by load time."""
    found = []
    for pair, own in rows.groupby(["learner_id", "cohort_year", "competency_domain"]):
        median, peers = medians.get(pair[1:], (None, 0))
        status, n, total = "not_scored", 0, 0.0
        for at, scores in own.groupby("loaded_at").score_pct:
            n, total = n + len(scores), total + scores.sum()
            gap = round(total / n - median, 9) if peers else None
            new = "limited_evidence" if n == 1 else "limited_benchmark" if peers < 3 else "monitor" if gap <= -0.1 else "strength" if gap >= 0.1 else "on_track"
            if new != status:
                found.append((*pair, at.to_pydatetime(), status, new, n))
            status = new
    return found


def test_alerts_across_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "STATE_PARTS", 2)
    sources = read_sources(spark, data_dir("sf0.001"), with_load_time=True)
    m = AssessmentModel(*sources.values())
    m.stg_events = stg_assessment_events(m.raw_events, keep=("loaded_at",))
    rows = expand_eligible_events(m.enriched_events, m.stg_crosswalk, keep=("loaded_at",)).toPandas()
    benchmarks = m.benchmarks.toPandas()
    medians = {(b[0], b[1]): (b[2], b[3]) for b in benchmarks.itertuples(index=False)}
    *others, events = sources.values()
    # The last arrival is empty. A new object takes over after every one, as after a restart.
    for i, arrival in enumerate(["< '2024-10-05'", ">= '2024-10-05' AND loaded_at < '2024-12-24'", ">= '2024-12-24'", "IS NULL"]):
        events.where(f"loaded_at {arrival}").write.parquet(f"{tmp_path}/landing/part={i}")
        watch = alerts.StatusAlerts(spark, *others, m.benchmarks, f"{tmp_path}/alerts")
        found = watch.run(f"{tmp_path}/landing/part=*", f"{tmp_path}/checkpoint")
    assert sorted(map(tuple, found.collect())) == sorted(expected_alerts(rows, medians))
    # A batch that is handed over once more changes nothing.
    watch.apply(events, 0)
    assert watch.alerts().count() == found.count()
    last = found.groupBy("learner_id", "competency_domain").agg({"*": "count"}).count()
    assert last == m.mart.where("monitor_status <> 'not_scored'").count()
