"""Edge cases of every cleansing rule, on small literal rows built here.

The raw texts below are made up for the tests; they imitate the kinds of defects the sources
carry (padding, case, aliases, sentinels, impossible dates).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens import functions as fn
from cohortlens.plans import staging

NBSP = " "


def one_column(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def mapped(spark, values, expr):
    df = one_column(spark, values).select("x", expr.alias("y"))
    return {r.x: r.y for r in df.collect()}


def test_learner_ids(spark):
    got = mapped(spark, ["7", "vu7", "VU-0007", " VU0007 ", "000007", "0", "12345", "vu-77x", None,
                         "VU0042" + NBSP, "Vu-0132", "", "42\n"], fn.normalize_entity_id("x"))
    assert got["7"] == got["vu7"] == got["VU-0007"] == got[" VU0007 "] == got["000007"] == "VU0007"
    assert got["0"] == "VU0000"
    assert got["12345"] == "VU12345"
    assert got["vu-77x"] == "VU77X"
    assert got[None] is None
    assert got["VU0042" + NBSP] == "VU0042"
    assert got["Vu-0132"] == "VU0132"
    assert got[""] == ""
    assert got["42\n"] == "42\n"  # a line break is not stripped, so it is not a bare number


def test_learner_ids_idempotent(spark):
    df = one_column(spark, ["7", "vu-77x", " 000123 ", "VU12345"]).select(fn.normalize_entity_id("x").alias("a"))
    twice = df.select("a", fn.normalize_entity_id("a").alias("b")).collect()
    assert all(r.a == r.b for r in twice)


def test_session_codes(spark):
    got = mapped(spark, [" s9 ", "s00012", "S00001" + NBSP, "\tS1", None], fn.normalize_code("x"))
    assert got == {" s9 ": "S9", "s00012": "S00012", "S00001" + NBSP: "S00001", "\tS1": "\tS1", None: None}


def test_cohort_year(spark):
    got = mapped(spark, ["Class of 2031", "C2031", " 2031", "2031/2032", "1998", "", "  ", "n/a", None],
                 fn.extract_year("x"))
    assert [got[k] for k in ["Class of 2031", "C2031", " 2031", "2031/2032"]] == ["2031"] * 4
    assert all(got[k] is None for k in ["1998", "", "  ", "n/a", None])


def test_matriculation_sentinels(spark):
    df = one_column(spark, ["2022", None, "9999", "1900", "n/a", "", " 2022", "2022.0", "+2021", "99999999999"])
    rows = {r.x: (r.y, r.q) for r in df.select("x", fn.lenient_int("x").alias("y"),
                                                fn.sentinel_quality("x").alias("q")).collect()}
    assert rows["2022"] == (2022, "provided")
    assert rows[None] == (None, "missing")
    assert rows[""] == (None, "missing")
    assert rows["9999"] == (9999, "likely_null_sentinel")
    assert rows["1900"] == (1900, "suspicious_value")
    assert rows["n/a"] == (None, "provided")
    assert rows[" 2022"] == (2022, "provided")
    assert rows["2022.0"] == (None, "provided")
    assert rows["+2021"] == (2021, "provided")
    assert rows["99999999999"] == (None, "provided")


def test_strict_delivery_date(spark):
    ok = one_column(spark, ["2024-10-01", None]).select(fn.parse_date_strict("x").alias("d")).collect()
    assert [r.d for r in ok] == [dt.date(2024, 10, 1), None]
    with pytest.raises(Exception):
        one_column(spark, ["soon"]).select(fn.parse_date_strict("x")).collect()
    with pytest.raises(Exception):
        one_column(spark, ["2024-02-30"]).select(fn.parse_date_strict("x")).collect()


def test_competency_labels(spark):
    got = mapped(spark, [" kp ", "patient CARE", " new topic ", "\tProfessionalism", "IPC" + NBSP, None,
                         "Systems-Based  Practice"], fn.canonicalize_label("x"))
    assert got[" kp "] == "Knowledge for Practice"
    assert got["patient CARE"] == "Patient Care"
    assert got[" new topic "] == "new topic"
    assert got["\tProfessionalism"] == "\tProfessionalism"
    assert got["IPC" + NBSP] == "Interprofessional Collaboration"
    assert got[None] is None
    assert got["Systems-Based  Practice"] == "Systems-Based  Practice"


def test_mixed_dates(spark):
    values = ["2024-09-05", "9/5/2024", "09/05/24", "9/1/99", "9/1/68", "2/30/2024", "TBD", None,
              " 2024-9-5 ", "13/45/2024", "2/29/2024", "2/29/2023", "1/2/69"]
    df = one_column(spark, values).select("x", fn.parse_mixed_date("x").alias("d"), fn.date_format_label("x").alias("f"))
    got = {r.x: (r.d, r.f) for r in df.collect()}
    assert got["2024-09-05"] == (dt.date(2024, 9, 5), "%Y-%m-%d")
    assert got["9/5/2024"] == (dt.date(2024, 9, 5), "%m/%d/%Y")
    assert got["09/05/24"] == (dt.date(2024, 9, 5), "%m/%d/%y")
    assert got["9/1/99"] == (dt.date(1999, 9, 1), "%m/%d/%y")
    assert got["9/1/68"] == (dt.date(2068, 9, 1), "%m/%d/%y")
    assert got["1/2/69"] == (dt.date(1969, 1, 2), "%m/%d/%y")
    assert got[" 2024-9-5 "] == (dt.date(2024, 9, 5), "%Y-%m-%d")
    assert got["2/29/2024"] == (dt.date(2024, 2, 29), "%m/%d/%Y")
    for bad in ["2/30/2024", "TBD", None, "13/45/2024", "2/29/2023"]:
        assert got[bad] == (None, "unparsed")


def test_date_window(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 8, 1),), (dt.date(2025, 6, 30),), (dt.date(2024, 7, 31),), (dt.date(2025, 7, 1),), (None,)],
        "d date",
    )
    got = [r.q for r in df.select(fn.date_window_quality("d").alias("q")).collect()]
    assert got == ["in_expected_window", "in_expected_window", "outside_expected_window",
                   "outside_expected_window", "unparsed"]


SCORE_CASES = [
    (" p ", None, None, "pass_fail"),
    (None, "10", None, "missing_score"),
    ("", "10", None, "missing_score"),
    ("abs", "10", None, "other_non_numeric_score"),
    ("5F", "10", None, "other_non_numeric_score"),
    ("NaN", "10", None, "other_non_numeric_score"),
    ("INF", "10", None, "other_non_numeric_score"),
    ("1_0", "10", None, "other_non_numeric_score"),
    ("-1", None, None, "numeric_score_missing_max"),
    ("5", "n/a", None, "non_numeric_max_score"),
    ("5", "0", None, "non_positive_max_score"),
    ("-1", "10", -0.1, "negative_score"),
    ("11", "10", 1.1, "above_max_score"),
    ("999", "25", 39.96, "above_max_score"),
    ("0", "10", 0.0, "valid_numeric_in_range"),
    ("10", "10", 1.0, "valid_numeric_in_range"),
    (" 19 ", "20 ", 0.95, "valid_numeric_in_range"),
    (".5", "10", 0.05, "valid_numeric_in_range"),
    ("7.5", "1e1", 0.75, "valid_numeric_in_range"),
]


def test_score_classes_and_ratio(spark):
    raw = spark.createDataFrame([(s, m) for s, m, _, _ in SCORE_CASES], "score string, max_score string")
    events = raw.select(
        F.monotonically_increasing_id().cast("string").alias("event_id"),
        F.lit("VU0001").alias("learner_id"), F.lit("S00001").alias("session_id"),
        F.lit("quiz").alias("instrument"), "score", "max_score", F.lit("2024-09-01").alias("assessment_date"),
    )
    rows = staging.stg_assessment_events(events).collect()
    got = {(r.score_raw, r.max_score_raw): (r.score_pct, r.score_quality_status) for r in rows}
    for s, m, pct, cls in SCORE_CASES:
        g_pct, g_cls = got[(s, m)]
        assert g_cls == cls, (s, m)
        assert (g_pct is None and pct is None) or abs(g_pct - pct) < 1e-12, (s, m, g_pct)


def test_percent_texts(spark):
    df = spark.createDataFrame([(0.8125, -0.125), (0.1, 0.1), (None, None), (1.0, 0.0)], "a double, g double")
    got = df.select(fn.percent_text(F.col("a")).alias("p"), fn.signed_points_text(F.col("g")).alias("q")).collect()
    assert [(r.p, r.q) for r in got] == [
        ("81.3%", "-12.5 pp"), ("10.0%", "+10.0 pp"), ("—", "—"), ("100.0%", "+0.0 pp")
    ]
