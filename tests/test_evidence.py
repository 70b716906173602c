"""Reports on the evidence behind the indicator, against plain pandas and numpy on whole small tables."""

from __future__ import annotations

import datetime as dt
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest

from cohortlens import jobs
from cohortlens.plans import difficulty, intervals
from cohortlens.plans.model import AssessmentModel
from cohortlens.sources import store
from tests.conftest import data_dir

PEERS = ["cohort_year", "competency_domain"]
PAIR = ["learner_id", *PEERS]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="module")
def tables(spark, folder) -> dict[str, pd.DataFrame]:
    m = AssessmentModel.from_folder(spark, folder)
    used = m.enriched_events.where("use_in_indicator").select("learner_id", "session_id", "score_pct", "assessment_date", "__cohort_year")
    links = m.stg_crosswalk.where("session_id IS NOT NULL").select("session_id", "competency_domain")
    found = {"evidence": used.toPandas().rename(columns={"__cohort_year": "cohort_year"}), "links": links.toPandas(), "mart": m.mart.toPandas(),
             "sessions": m.dim_session.toPandas(), "labels": m.dim_competency.toPandas()}
    found["expanded"] = found["evidence"].merge(found["links"], on="session_id")
    return found


def same(got: pd.DataFrame, want: pd.DataFrame, key: list[str], digits: int = 9) -> None:
    """Equal rows, whatever their order, with numbers compared to some digits."""
    def plain(value):
        return None if pd.isna(value) else round(float(value), digits) if isinstance(value, (float, np.floating, int, np.integer)) and not isinstance(value, bool) else value

    def rows(table):
        return sorted((tuple(map(plain, r)) for r in table[list(want.columns)].itertuples(index=False)), key=repr)

    assert len(got) == len(got.drop_duplicates(key)) == len(want)
    assert rows(got) == rows(want)


def test_subtotals_at_every_level(spark, folder, tables):
    rows = tables["expanded"].merge(tables["sessions"][["session_id", "block"]], on="session_id", how="left")
    sides = {"cohort_year": "all_cohorts", "block": "all_blocks", "competency_domain": "all_competencies"}
    levels = []
    for totalled in product([False, True], repeat=3):
        kept = [c for c, total in zip(sides, totalled) if not total]
        groups = rows.groupby(kept, dropna=False) if kept else rows.groupby(lambda _: 0)
        level = groups.agg(evidence_rows=("score_pct", "size"), learner_count=("learner_id", "nunique"), avg_score_pct=("score_pct", "mean")).reset_index()
        levels.append(level.reindex(columns=[*sides, "evidence_rows", "learner_count", "avg_score_pct"]).assign(**dict(zip(sides.values(), totalled))))
    same(jobs.evidence_subtotals(spark, folder).toPandas(), pd.concat(levels), [*sides, *sides.values()])


def test_correlations_between_competencies(spark, folder, tables):
    mart = tables["mart"]
    averages = mart[mart.valid_event_count >= 2].pivot_table(index="learner_id", columns="competency_domain", values="learner_avg_score_pct")
    rows = []
    for a, b in combinations(sorted(tables["labels"].competency_domain.dropna(), key=str.encode), 2):
        both = averages.reindex(columns=[a, b]).dropna()
        varies = len(both) >= 3 and (both.max() - both.min() >= 1e-9).all()
        rows.append((a, b, len(both), np.corrcoef(both.T)[0, 1] if varies else None))
    same(jobs.competency_correlations(spark, folder).toPandas(), pd.DataFrame(rows, columns=["competency_domain", "other_competency_domain", "learner_count", "correlation"]),
         ["competency_domain", "other_competency_domain"])


def test_progress_from_autumn_to_spring(spark, folder, tables):
    rows = tables["expanded"].assign(term=lambda t: np.where(pd.to_datetime(t.assessment_date) < "2025-01-01", "autumn", "spring"))
    want = tables["mart"][PAIR].reset_index(drop=True)
    for term in ("autumn", "spring"):
        found = rows[rows.term == term].dropna(subset=PAIR).groupby(PAIR).score_pct.agg(["size", "mean"])
        found.columns = [f"{term}_event_count", f"{term}_avg_score_pct"]
        want = want.merge(found.reset_index(), on=PAIR, how="left").fillna({f"{term}_event_count": 0})
    enough = (want.autumn_event_count >= 2) & (want.spring_event_count >= 2)
    want["change_pct"] = (want.spring_avg_score_pct - want.autumn_avg_score_pct).round(9).where(enough)
    groups = want.groupby(PEERS, dropna=False).change_pct
    want["cohort_median_change_pct"] = groups.transform("median").where(groups.transform("count") >= 3)
    same(jobs.learner_term_progress(spark, folder).toPandas(), want, ["learner_id", "competency_domain"])


def test_discrimination_of_sessions(spark, folder, tables):
    used = tables["evidence"]
    rows = []
    for session, own in used.groupby("session_id"):
        here = own.groupby("learner_id").score_pct.mean()
        others = used[(used.session_id != session) & used.learner_id.isin(here.index)].groupby("learner_id").score_pct.mean()
        both = pd.concat([here, others], axis=1, join="inner")
        varies = len(both) >= 3 and (both.max() - both.min() >= 1e-9).all()
        rows.append((session, len(own), len(here), own.score_pct.mean(), len(both), np.corrcoef(both.T.to_numpy())[0, 1] if varies else None))
    columns = ["session_id", "evidence_rows", "learner_count", "mean_score_pct", "compared_learners", "discrimination"]
    same(jobs.session_item_analysis(spark, folder).toPandas(), pd.DataFrame(rows, columns=columns), ["session_id"])


# Session difficulty


def least_squares(rows: pd.DataFrame) -> dict[str, float]:
    """Session effects by solving for all learners and sessions at once, for connected evidence."""
    learners, sessions = rows.learner_id.astype("category"), rows.session_id.astype("category")
    design = np.zeros((len(rows), len(learners.cat.categories) + len(sessions.cat.categories)))
    at = np.arange(len(rows))
    design[at, learners.cat.codes] = design[at, len(learners.cat.categories) + sessions.cat.codes] = 1
    effects = np.linalg.lstsq(design, rows.score_pct, rcond=None)[0][len(learners.cat.categories):]
    return dict(zip(sessions.cat.categories, effects - effects[sessions.cat.codes].mean()))


def test_session_effects_equal_least_squares(spark):
    draw = np.random.default_rng(6)
    groups = []
    # Two groups of sessions without a common learner, a chain of sessions, and a session of one learner alone.
    for name, learners, sessions, n in (("a", 12, 5, 60), ("b", 6, 3, 15)):
        groups.append(pd.DataFrame({"learner_id": [f"{name}{i}" for i in draw.integers(learners, size=n)],
                                    "session_id": [f"{name}{i}" for i in draw.integers(sessions, size=n)], "score_pct": draw.random(n)}))
    chain = [(f"c{i}", f"c{j}", draw.random()) for i in range(30) for j in (i, i + 1)]
    groups += [pd.DataFrame(chain, columns=groups[0].columns), pd.DataFrame([("d", "d", 0.25)], columns=groups[0].columns)]
    found = {r.session_id: r for r in difficulty.session_effects(spark.createDataFrame(pd.concat(groups)).repartition(7)).collect()}
    for rows in groups:
        for session, effect in least_squares(rows).items():
            assert found[session].effect == pytest.approx(effect, abs=1e-7)
            assert found[session].evidence_rows == (rows.session_id == session).sum()


def test_no_evidence_no_effects(spark):
    assert difficulty.session_effects(spark.createDataFrame([], "learner_id string, session_id string, score_pct double")).count() == 0


def test_mart_on_adjusted_scores(spark, tables, folder):
    got = jobs.difficulty_adjusted_progression(spark, folder).toPandas()
    stored = store.read_model_table(spark, f"{jobs.model_home(spark, folder)}-difficulty", "session_effects").toPandas()
    assert stored.evidence_rows.sum() == len(tables["evidence"])
    adjusted = tables["expanded"].merge(stored, on="session_id")
    adjusted["score_pct"] -= adjusted.effect
    means = adjusted.dropna(subset=PAIR).groupby(PAIR).score_pct.agg(["size", "mean"]).reset_index()
    medians = means[means["size"] >= 2].groupby(PEERS)["mean"].agg(adjusted_median_score_pct="median", peers="size").reset_index()
    want = tables["mart"][[*PAIR, "valid_event_count", "monitor_status"]].merge(means.drop(columns="size"), on=PAIR, how="left")
    want = want.merge(medians, on=PEERS, how="left").rename(columns={"mean": "adjusted_avg_score_pct"})
    gap, n = (want.adjusted_avg_score_pct - want.adjusted_median_score_pct).round(9), want.valid_event_count
    want["adjusted_status"] = np.select([n == 0, n == 1, ~(want.peers >= 3), gap <= -0.1, gap >= 0.1], ["not_scored", "limited_evidence", "limited_benchmark", "monitor", "strength"], "on_track")
    same(got, want.drop(columns="peers"), ["learner_id", "competency_domain"], 8)


# Intervals around gaps


def test_intervals_hold_their_share_of_redraws(spark, folder, tables):
    got = jobs.gap_intervals(spark, folder)
    again = jobs.gap_intervals(spark, folder)
    rows = got.toPandas().sort_values(PAIR).reset_index(drop=True)
    same(again.toPandas(), rows, ["learner_id", "competency_domain"])
    judged = tables["mart"][tables["mart"].monitor_status.isin(["strength", "on_track", "monitor"])]
    assert len(rows) == len(judged) and (rows.gap_low_pct <= rows.gap_high_pct).all()

    draw, redraws = np.random.default_rng(9), 2000
    own = {key: s.to_numpy() for key, s in tables["expanded"].dropna(subset=PAIR).groupby(PAIR).score_pct if len(s) >= 2}
    averages = {key: s[draw.integers(len(s), size=(redraws, len(s)))].mean(axis=1) for key, s in own.items()}
    medians = {peers: np.median([a for key, a in averages.items() if key[1:] == peers], axis=0) for peers in {key[1:] for key in own}}
    inside = 0
    for r in rows.itertuples():
        gaps = averages[r.learner_id, r.cohort_year, r.competency_domain] - medians[r.cohort_year, r.competency_domain]
        bounds = np.quantile(gaps, [0.015, 0.085, 0.915, 0.985], method="inverted_cdf") + [-1e-6, 1e-6, -1e-6, 1e-6]
        inside += bounds[0] <= r.gap_low_pct <= bounds[1] and bounds[2] <= r.gap_high_pct <= bounds[3]
    assert inside >= 0.99 * len(rows)


def test_medians_of_redraws_are_exact(spark):
    # Many learners, so that only averages near the middle are kept; one has more events than are listed one by one.
    draw = np.random.default_rng(2)
    scores = {f"L{i}": np.round(draw.random(draw.integers(2, 5)), 2) for i in range(900)} | {"L900": np.repeat([0.25, 0.75], 100)}
    events = spark.createDataFrame([(k, "2026", "Care", float(v)) for k, s in scores.items() for v in s], "learner_id string, cohort_year string, competency_domain string, score_pct double")
    pairs = intervals._score_counts(events, 2)
    (found,) = intervals.redrawn_medians(pairs).collect()
    rows = pairs.toPandas()
    assert np.allclose(found.medians, np.median(intervals._averages(rows), axis=0), atol=1e-12)
    (narrow,) = intervals.redrawn_medians(pairs, spread=0.01).collect()
    assert None in narrow.medians  # too few were kept, which callers notice


def test_shared_draws_are_fair():
    # Two scores: neither, one or both draws take the first, as often as with two coins.
    firsts, shares = np.unique(intervals._draws(2)[:, 0], return_counts=True)
    assert firsts.tolist() == [0, 0.5, 1] and np.allclose(shares / shares.sum(), [0.25, 0.5, 0.25], atol=0.01)
    assert np.allclose(intervals._draws(7).sum(axis=1), 1)
