"""Approximate profiles within their stated error, and identity clusters against union-find."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlens import jobs
from cohortlens.plans.model import AssessmentModel
from tests.conftest import data_dir


def _rank_bounds(values):
    s = sorted(values)
    n = len(s)
    lo = min(max(math.floor(0.49 * n), 1), n)
    hi = min(max(math.ceil(0.51 * n), 1), n)
    return s[lo - 1], s[hi - 1]


def test_approx_benchmarks_within_rank_error(spark):
    folder = data_dir("sf0.001")
    model = AssessmentModel.from_folder(spark, folder)
    peers = {}
    for r in model.scores.where(F.col("valid_event_count") >= 2).collect():
        peers.setdefault((r.cohort_year, r.competency_domain), []).append(r.learner_avg_score_pct)
    got = {(r.cohort_year, r.competency_domain): r for r in jobs.approx_cohort_benchmarks(spark, folder).collect()}
    assert set(got) == set(peers)
    for key, vals in peers.items():
        lo, hi = _rank_bounds(vals)
        assert got[key].cohort_benchmark_learner_count == len(vals)
        assert lo - 1e-12 <= got[key].cohort_median_score_pct <= hi + 1e-12


def test_approx_cohort_medians_within_rank_error(spark):
    folder = data_dir("sf0.001")
    exact = {r.cohort_year: r for r in jobs.cohort_median_scores(spark, folder).collect()}
    approx = {r.cohort_year: r for r in jobs.approx_cohort_median_scores(spark, folder).collect()}
    mart = jobs.progression_mart(spark, folder).where("valid_event_count >= 2").collect()
    assert set(exact) == set(approx)
    for cohort, row in approx.items():
        vals = [r.learner_avg_score_pct for r in mart if r.cohort_year == cohort]
        lo, hi = _rank_bounds(vals)
        assert row.learner_domain_pairs == exact[cohort].learner_domain_pairs == len(vals)
        assert lo - 1e-12 <= row.median_score_pct <= hi + 1e-12


def test_approx_key_cardinality_within_five_percent(spark):
    folder = data_dir("sf0.001")
    exact = {r.key_name: r for r in jobs.key_cardinality(spark, folder).collect()}
    approx = {r.key_name: r for r in jobs.approx_key_cardinality(spark, folder).collect()}
    for key, row in approx.items():
        assert row.rows == exact[key].rows
        assert abs(row.approx_distinct_keys - exact[key].distinct_keys) <= 0.05 * exact[key].distinct_keys


def test_identity_clusters_match_union_find(spark):
    folder = data_dir("sf0.001")
    stg = AssessmentModel.from_folder(spark, folder).stg_learners.select("learner_id", "email").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in stg:
        if r.learner_id is None:
            continue
        find(("0", r.learner_id))
        key = (r.email or "").strip().lower()
        if key:
            union(("0", r.learner_id), ("1", key))
    members = {}
    for node in list(parent):
        if node[0] == "0":
            members.setdefault(find(node), []).append(node[1])
    want = {}
    for ids in members.values():
        for i in ids:
            want[i] = (min(ids, key=lambda s: s.encode()), len(ids))
    got = {r.learner_id: (r.cluster_id, r.cluster_size) for r in jobs.learner_identity_clusters(spark, folder).collect()}
    assert got == want
