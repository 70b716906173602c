"""Named jobs over a folder of raw sources: each takes (spark, folder) and returns a DataFrame.

The folder holds ``learners``, ``curricular_experiences``, ``competency_crosswalk`` and
``assessment_events`` as ``<name>.parquet``. Jobs that store the model keep it in one place
per source folder (``model_home``), where later sessions find it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import (
    build,
    dashboard,
    deliveries,
    difficulty,
    dimensions,
    evidence,
    facts,
    intervals,
    marts,
    monitoring,
    profile,
    quality_tests,
    reports,
    reviews,
    staging,
    suspects,
)
from cohortlens.plans.model import AssessmentModel
from cohortlens.session import cut_lineage, scratch_folder
from cohortlens.sources import store
from cohortlens.sources.raw import read_source, read_sources
from cohortlens.streaming.corrections import current_versions


def _model(spark: SparkSession, folder: str) -> AssessmentModel:
    return AssessmentModel.from_folder(spark, folder)


def _model_with_evidence(spark: SparkSession, folder: str, *keep: str, unused: bool = False) -> AssessmentModel:
    """The model with its eligible events, or all, stored once in the few columns that reports on evidence read."""
    m = _model(spark, folder)
    columns = ["learner_id", "__cohort_year", "session_id", "event_id", "score_pct", "use_in_indicator", *keep]
    events = m.enriched_events if unused else m.enriched_events.where("use_in_indicator")
    m.enriched_events = cut_lineage(events.select(columns), "evidence")
    return m


def _raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


# Sources and the stored model


def read_raw_assessment_events(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder, "assessment_events")


def model_home(spark: SparkSession, folder: str) -> str:
    """Where the model built from ``folder`` is kept, the same in every session.

    It lies in the folder that the setting ``spark.cohortlens.models`` names, or else in the warehouse.
    """
    models = spark.conf.get("spark.cohortlens.models", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_models"
    return f"{models}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def build_assessment_model(spark: SparkSession, folder: str) -> DataFrame:
    """A complete build that replaces the stored model of ``folder``; its table row counts."""
    return build.build_assessment_model(spark, folder, model_home(spark, folder))


def rebuild_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Reuse the complete model of ``folder`` if one is stored; otherwise build it."""
    return build.rebuild_if_absent(spark, folder, model_home(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the stored tables of the model of ``folder``, counted from storage."""
    out = model_home(spark, folder)
    build.rebuild_if_absent(spark, folder, out)
    return store.table_row_counts(spark, out)


def write_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the thirteen tables as one set that replaces the stored model of ``folder`` at once."""
    model = _model(spark, folder)
    return store.write_model_tables(spark, model.tables(), model_home(spark, folder), stored=model.continue_from)


# Cleansing lookups


def normalize_learner_ids(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_learner_ids(_raw(spark, folder, "learners"), _raw(spark, folder, "assessment_events"))


def normalize_session_codes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.normalize_session_codes(
        _raw(spark, folder, "curricular_experiences"),
        _raw(spark, folder, "competency_crosswalk"),
        _raw(spark, folder, "assessment_events"),
    )


def extract_cohort_year(spark: SparkSession, folder: str) -> DataFrame:
    return staging.extract_cohort_year(_raw(spark, folder, "learners"))


def flag_matriculation_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return staging.flag_matriculation_sentinels(_raw(spark, folder, "learners"))


def parse_delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.parse_delivery_dates(_raw(spark, folder, "curricular_experiences"))


def canonicalize_competency_labels(spark: SparkSession, folder: str) -> DataFrame:
    return staging.canonicalize_competency_labels(_raw(spark, folder, "competency_crosswalk"))


def parse_assessment_dates(spark: SparkSession, folder: str) -> DataFrame:
    return staging.parse_assessment_dates(_raw(spark, folder, "assessment_events"))


def flag_assessment_date_window(spark: SparkSession, folder: str) -> DataFrame:
    return staging.flag_assessment_date_window(_raw(spark, folder, "assessment_events"))


def score_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return staging.score_ratio(_raw(spark, folder, "assessment_events"))


def classify_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    return staging.classify_score_quality(_raw(spark, folder, "assessment_events"))


# Staging


def stg_learners(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_learners


def stg_curricular_experiences(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_sessions


def stg_competency_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_crosswalk


def stg_assessment_events(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).stg_events


# Dimensions


def learner_source_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.learner_source_variants(_model(spark, folder).stg_learners)


def session_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.session_conflicts(_model(spark, folder).stg_sessions)


def latest_session_record(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.latest_session_record(_model(spark, folder).stg_sessions)


def dim_learner(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_learner


def dim_session(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_session


def dim_competency(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_competency


def learner_duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.learner_duplicate_conflicts(_model(spark, folder).stg_learners)


def learner_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.learner_identity_clusters(_model(spark, folder).stg_learners)


def learner_duplicate_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.learner_duplicate_resolution(_model(spark, folder).stg_learners)


# Fact


def flag_event_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return facts.flag_event_orphans(_model(spark, folder).enriched_events)


def count_event_links(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return facts.count_event_links(m.stg_events, m.stg_crosswalk)


def flag_indicator_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return facts.flag_indicator_eligibility(_model(spark, folder).enriched_events)


def fact_assessment_event(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).fact


# Mart


def coverage_grid(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).coverage_grid


def expand_eligible_events(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).expanded_events


def learner_competency_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).scores


def cohort_competency_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).benchmarks


def approx_cohort_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).approx_benchmarks


def progression_mart(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).mart


# Reports


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model_with_evidence(spark, folder, unused=True)
    return reports.kpi_summary(m.dim_learner, m.mart, m.enriched_events)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_distribution(_model(spark, folder).mart)


def status_by_competency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_by_competency(_model(spark, folder).mart)


def status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_matrix(_model(spark, folder).mart)


def follow_up_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.follow_up_list(_model(spark, folder).mart)


def follow_up_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.follow_up_report(_model(spark, folder).mart)


def score_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_quality_counts(_model(spark, folder).stg_events)


def score_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_quality_summary(_model(spark, folder).stg_events)


def coverage_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return reports.coverage_reasons(_model(spark, folder).fact)


def _labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    # The pairs with evidence, as the mart has them: it leaves pairs without a label unscored.
    return _model(spark, folder).scores.where("competency_domain IS NOT NULL")


def cohort_median_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_median_scores(_labelled_scores(spark, folder))


def approx_cohort_median_scores(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_cohort_median_scores(_labelled_scores(spark, folder))


def cohort_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_status_distribution(_model(spark, folder).mart)


def learner_status_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.learner_status_scorecard(_model(spark, folder).mart)


def session_evidence_yield(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_evidence_yield(_model(spark, folder).fact)


def competency_evidence_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.competency_evidence_summary(
        m.dim_competency, m.stg_crosswalk, m.expanded_events, m.scores, m.benchmarks
    )


def refresh_dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """The seven dashboard result sets from the stored model of ``folder`` (built first when
    absent), as (result_set, row)."""
    out = model_home(spark, folder)
    build.rebuild_if_absent(spark, folder, out)
    return dashboard.as_one_table(dashboard.refresh_dashboard_data(spark, out))


# Reviews of the indicator


def session_competency_coverage(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reviews.session_competency_coverage(m.dim_session, m.stg_crosswalk, m.fact)


def crosswalk_gap_priorities(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reviews.crosswalk_gap_priorities(m.dim_session, m.stg_crosswalk, m.stg_events, m.dim_learner)


def pass_fail_evidence(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reviews.pass_fail_evidence(m.mart, m.stg_events, m.dim_learner, m.stg_crosswalk)


def review_threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_threshold_sensitivity(_model(spark, folder).mart)


def cohort_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = AssessmentModel(*read_sources(spark, folder, with_load_time=True).values())
    m.stg_events = staging.stg_assessment_events(m.raw_events, keep=("loaded_at",))
    return reviews.cohort_gap_trend(m.enriched_events, m.stg_crosswalk, m.dim_learner, m.dim_competency)


def event_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose status changes once every event counts once, in its current version.

    Both marts share the events' staging and flags, which depend on no other event.
    """
    sources = read_sources(spark, folder, with_load_time=True).values()
    delivered, current = AssessmentModel(*sources), AssessmentModel(*sources)
    delivered.stg_events = staging.stg_assessment_events(delivered.raw_events, keep=("loaded_at",))
    columns = ["event_id", "loaded_at", "learner_id", "__cohort_year", "session_id", "score_pct", "use_in_indicator"]
    delivered.enriched_events = cut_lineage(delivered.enriched_events.select(columns), "judged-events")
    current.enriched_events = current_versions(delivered.enriched_events)
    return reviews.status_changes(delivered.mart, current.mart)


def run_quality_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Failing records per test; they and the outcomes are stored beside the model of ``folder``."""
    m = _model(spark, folder)
    return quality_tests.run_quality_tests(spark, m.fact, m.dim_session, m.stg_crosswalk, f"{model_home(spark, folder)}-quality")


# The evidence behind the indicator


def gap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    m = _model_with_evidence(spark, folder)
    return intervals.gap_intervals(m.mart, m.expanded_events)


def difficulty_adjusted_progression(spark: SparkSession, folder: str) -> DataFrame:
    """The mart on scores freed from session difficulty; each session's effect is stored beside the model of ``folder``."""
    m = _model_with_evidence(spark, folder)
    return difficulty.adjusted_progression(
        m.mart, m.coverage_grid, m.enriched_events, m.stg_crosswalk, f"{model_home(spark, folder)}-difficulty"
    )


def evidence_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    m = _model_with_evidence(spark, folder)
    blocks = m.enriched_events.join(F.broadcast(m.dim_session.select("session_id", "block")), "session_id", "left")
    return evidence.evidence_subtotals(marts.expand_eligible_events(blocks, m.stg_crosswalk, keep=("block",)))


def competency_correlations(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return evidence.competency_correlations(m.mart, m.dim_competency)


def learner_term_progress(spark: SparkSession, folder: str) -> DataFrame:
    m = _model_with_evidence(spark, folder, "assessment_date")
    return evidence.learner_term_progress(m.mart, marts.expand_eligible_events(m.enriched_events, m.stg_crosswalk, keep=("assessment_date",)))


def session_item_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.session_item_analysis(_model(spark, folder).enriched_events.where("use_in_indicator"))


def suspected_duplicate_learners(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return suspects.suspected_duplicate_learners(m.stg_learners, m.dim_learner)


def events_by_session_delivery(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return deliveries.events_by_session_delivery(m.stg_events, m.stg_sessions)


def instrument_score_shifts(spark: SparkSession, folder: str) -> DataFrame:
    events = read_source(spark, folder, "assessment_events", with_load_time=True)
    return monitoring.instrument_score_shifts(staging.stg_assessment_events(events, keep=("loaded_at",)))


def assessed_learners_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct learners per span of load months, from summaries that this run stores in the shared folder."""
    summaries = scratch_folder(spark, "learners-by-month")
    monitoring.store_monthly_learners(read_source(spark, folder, "assessment_events", with_load_time=True), summaries)
    return monitoring.assessed_learners_by_span(spark, summaries)


# Profiling


def dataset_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return profile.dataset_inventory(read_sources(spark, folder))


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.key_cardinality(m.stg_learners, m.stg_sessions, m.raw_events)


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.approx_key_cardinality(m.stg_learners, m.stg_sessions, m.raw_events)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.duplicate_keys(m.stg_learners, m.stg_sessions)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.value_counts(m.stg_learners, m.stg_crosswalk, m.stg_events)


def unmapped_sessions(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.unmapped_sessions(m.stg_sessions, m.stg_crosswalk)


def multi_link_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return profile.multi_link_sessions(_model(spark, folder).stg_crosswalk)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.orphan_keys(m.stg_learners, m.stg_sessions, m.stg_events)


def date_format_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_format_counts(_raw(spark, folder, "assessment_events"))


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_range(_model(spark, folder).stg_events)


def out_of_window_events(spark: SparkSession, folder: str) -> DataFrame:
    return profile.out_of_window_events(_model(spark, folder).stg_events)


def score_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.score_outliers(_model(spark, folder).stg_events)


def exclusion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.exclusion_funnel(m.stg_learners, m.stg_crosswalk, m.stg_events)


def evidence_feasibility(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.evidence_feasibility(m.stg_learners, m.stg_crosswalk, m.stg_events)


def repeated_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profile.repeated_event_ids(_raw(spark, folder, "assessment_events"))


def quality_findings_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return profile.quality_findings_summary(m.raw_learners, m.raw_sessions, m.raw_crosswalk, m.raw_events,
                                            m.dim_learner, m.fact, m.coverage_grid)


def profile_source_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profile of the raw sources as (check, item, value) rows."""
    m = _model(spark, folder)
    return profile.profile_source_quality(m)
