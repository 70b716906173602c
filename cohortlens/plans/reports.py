"""Programme reports drawn from the fact and the mart.

Each report is a small aggregation of a model table: conditional counts in one pass, grouped
counts with map-side combining, and sorts only on already-aggregated rows. Medians use the
distributed ``exact_median``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions import percent_text, signed_points_text, thousands
from cohortlens.operators.quantiles import approx_median, exact_median

FOLLOW_UP_COLUMNS = (
    "learner_id", "cohort_year", "competency_domain", "valid_event_count", "learner_avg_score_pct",
    "cohort_median_score_pct", "gap_from_cohort_median_pct", "monitor_status",
)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def kpi_summary(dim_learner: DataFrame, mart: DataFrame, events: DataFrame) -> DataFrame:
    """One row of headline figures; one aggregation per input table, joined as single rows.

    Of the events only ``use_in_indicator`` is read.
    """
    status = F.col("monitor_status")
    learners = dim_learner.agg(_count_if(F.col("status") == config.ACTIVE_STATUS).alias("active_learners"))
    pairs = mart.agg(
        _count_if(status == "monitor").alias("monitor_pairs"),
        F.count_distinct(F.when(status == "monitor", F.col("learner_id"))).alias("monitor_learners"),
        _count_if(status == "strength").alias("strength_pairs"),
        _count_if(status == "limited_evidence").alias("limited_evidence_pairs"),
    )
    unused = events.agg(_count_if(~F.col("use_in_indicator")).alias("not_indicator_events"))
    return learners.crossJoin(pairs).crossJoin(unused).select(
        "active_learners", "monitor_pairs", "monitor_learners", "strength_pairs",
        "limited_evidence_pairs", "not_indicator_events",
    )


def _display_rank(status: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(s) for s in config.STATUS_DISPLAY_ORDER]), status)


def status_distribution(mart: DataFrame) -> DataFrame:
    """Pairs and distinct learners per status, in display order; absent statuses omitted."""
    return (
        mart.groupBy("monitor_status")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("learner_id").alias("learner_count"))
        .orderBy(_display_rank(F.col("monitor_status")))
    )


def status_by_competency(mart: DataFrame) -> DataFrame:
    return mart.groupBy("competency_domain", "monitor_status").agg(F.count(F.lit(1)).alias("row_count"))


def status_matrix(mart: DataFrame) -> DataFrame:
    """Competency x status pair counts, zero-filled, with all six status columns."""
    return (
        mart.groupBy("competency_domain")
        .pivot("monitor_status", list(config.STATUS_DISPLAY_ORDER))
        .agg(F.count(F.lit(1)))
        .na.fill(0, list(config.STATUS_DISPLAY_ORDER))
        .orderBy(F.asc_nulls_last("competency_domain"))
    )


def follow_up_list(mart: DataFrame) -> DataFrame:
    """Monitor pairs, then strengths, each by ascending gap, then learner and competency."""
    flagged = mart.where(F.col("monitor_status").isin("monitor", "strength"))
    return flagged.select(*FOLLOW_UP_COLUMNS).orderBy(
        F.when(F.col("monitor_status") == "monitor", 0).otherwise(1),
        F.asc_nulls_last("gap_from_cohort_median_pct"),
        F.asc_nulls_last("learner_id"),
        F.asc_nulls_last("competency_domain"),
    )


def follow_up_report(mart: DataFrame) -> DataFrame:
    """The follow-up list as reader-ready text."""
    labels = F.create_map(*[F.lit(x) for pair in config.STATUS_LABELS.items() for x in pair])
    return follow_up_list(mart).select(
        "learner_id",
        "cohort_year",
        "competency_domain",
        F.element_at(labels, F.col("monitor_status")).alias("status"),
        F.col("valid_event_count").alias("valid_events"),
        percent_text(F.col("learner_avg_score_pct")).alias("learner_avg"),
        percent_text(F.col("cohort_median_score_pct")).alias("cohort_median"),
        signed_points_text(F.col("gap_from_cohort_median_pct")).alias("gap"),
    )


def score_quality_counts(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("score_quality_status")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc_nulls_last("event_count"), F.asc_nulls_last("score_quality_status"))
    )


def score_quality_summary(fact: DataFrame, top: int = 4) -> DataFrame:
    """The ``top`` most common score classes as one sentence, in count order."""
    ranked = score_quality_counts(fact).limit(top)
    item = F.struct(
        (-F.col("event_count")).alias("k1"),
        F.col("score_quality_status").alias("k2"),
        F.concat(thousands(F.col("event_count")), F.lit(" "),
                 F.regexp_replace("score_quality_status", "_", " ")).alias("text"),
    )
    return ranked.agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["text"]), ", ").alias("summary")
    )


def coverage_reason() -> F.Column:
    """First-match reason why an event does or does not count in the indicator."""
    return (
        F.when(F.col("use_in_indicator"), F.lit("Used in progression indicator"))
        .when(F.col("has_orphan_learner"), F.lit("Orphan learner reference"))
        .when(F.col("has_orphan_session"), F.lit("Orphan session reference"))
        .when(F.col("competency_crosswalk_count") == 0, F.lit("No competency crosswalk"))
        .when(F.col("assessment_date_quality") != config.DATE_IN_WINDOW, F.lit("Outside expected date window"))
        .when(F.col("score_quality_status") != config.VALID_SCORE,
              F.regexp_replace("score_quality_status", "_", " "))
        .otherwise(F.lit("Other not indicator-eligible event"))
    )


def coverage_reasons(fact: DataFrame, top: int | None = None, capitalized: bool = False) -> DataFrame:
    """Events per reason, largest first; for readers the ``top`` reasons, each with a capital first letter."""
    counts = (
        fact.groupBy(coverage_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc_nulls_last("event_count"), F.asc_nulls_last("reason"))
    )
    counts = counts if top is None else counts.limit(top)
    first = F.concat(F.upper(F.left("reason", F.lit(1))), F.substr("reason", F.lit(2)))
    return counts.withColumn("reason", first) if capitalized else counts


def cohort_median_scores(
    mart: DataFrame, min_events: int = config.MIN_BENCHMARK_EVENTS, approximate: bool = False
) -> DataFrame:
    """Median learner average per cohort over pairs with at least ``min_events`` valid events."""
    pairs = mart.where((F.col("valid_event_count") >= min_events) & F.col("learner_avg_score_pct").isNotNull())
    median = approx_median if approximate else exact_median
    return (
        median(pairs, ["cohort_year"], "learner_avg_score_pct", "median_score_pct", "learner_domain_pairs")
        .select("cohort_year", "learner_domain_pairs", "median_score_pct")
        .orderBy(F.asc_nulls_last("cohort_year"))
    )


def cohort_status_distribution(mart: DataFrame) -> DataFrame:
    return mart.groupBy("cohort_year", "monitor_status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("learner_id").alias("learner_count")
    )


def learner_status_scorecard(mart: DataFrame) -> DataFrame:
    """Per learner: competencies in each status and whether any needs review."""
    status = F.col("monitor_status")
    counts = [_count_if(status == s).alias(s) for s in config.STATUS_DISPLAY_ORDER]
    return mart.groupBy("learner_id", "cohort_year").agg(
        F.count(F.lit(1)).alias("competencies"), *counts
    ).select(
        "learner_id", "cohort_year", "competencies", "strength", "on_track", "monitor",
        "limited_evidence", "not_scored", "limited_benchmark", (F.col("monitor") > 0).alias("needs_review"),
    )


def session_evidence_yield(fact: DataFrame) -> DataFrame:
    """Per session code: events, eligible events, link count, orphan flag and eligible share."""
    return fact.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        _count_if(F.col("use_in_indicator")).alias("eligible_event_count"),
        F.max("competency_crosswalk_count").alias("competency_crosswalk_count"),
        F.bool_or("has_orphan_session").alias("has_orphan_session"),
    ).withColumn("eligible_share", F.col("eligible_event_count") / F.col("event_count"))


def competency_evidence_summary(
    dim_competency: DataFrame,
    stg_crosswalk: DataFrame,
    expanded: DataFrame,
    scores: DataFrame,
    benchmarks: DataFrame,
    min_events: int = config.MIN_BENCHMARK_EVENTS,
    min_peers: int = config.MIN_PEERS,
) -> DataFrame:
    """Per competency: linked sessions, evidence rows and learners, well-evidenced pairs and
    benchmarked cohorts; zero where nothing applies."""
    key = "competency_domain"
    parts = [
        stg_crosswalk.groupBy(key).agg(F.count_distinct("session_id").alias("linked_sessions")),
        expanded.groupBy(key).agg(
            F.count(F.lit(1)).alias("evidence_rows"), F.count_distinct("learner_id").alias("learners_with_evidence")
        ),
        scores.where(F.col("valid_event_count") >= min_events).groupBy(key).agg(
            F.count(F.lit(1)).alias("pairs_two_plus")
        ),
        benchmarks.where(F.col("cohort_benchmark_learner_count") >= min_peers).groupBy(key).agg(
            F.count(F.lit(1)).alias("benchmarked_cohorts")
        ),
    ]
    out = dim_competency.select(key)
    for part in parts:
        part = part.withColumnRenamed(key, "__key")
        out = out.join(part, out[key].eqNullSafe(part["__key"]), "left").drop("__key")
    measures = ["linked_sessions", "evidence_rows", "learners_with_evidence", "pairs_two_plus", "benchmarked_cohorts"]
    return out.select(key, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def approx_cohort_median_scores(mart: DataFrame, min_events: int = config.MIN_BENCHMARK_EVENTS) -> DataFrame:
    return cohort_median_scores(mart, min_events, approximate=True)
