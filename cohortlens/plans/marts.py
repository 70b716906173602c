"""The peer benchmark mart: each active learner's gap from their cohort's median, per competency.

Flow: eligible events fan out once per crosswalk link (broadcast, bounded by the curriculum),
aggregate to one row per (learner, cohort, competency) with map-side combining, and the exact
per-(cohort, competency) median is taken by the distributed selection in ``exact_median``. The
grid of every eligible learner x competency is built by exploding a broadcast label list beside
each learner row; the scores and the small benchmark table are then left-joined onto it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.operators.quantiles import approx_median, exact_median

MART_COLUMNS = (
    "learner_id", "cohort_year", "competency_domain", "valid_event_count", "learner_avg_score_pct",
    "cohort_median_score_pct", "cohort_benchmark_learner_count", "gap_from_cohort_median_pct",
    "monitor_status",
)
PEER_KEYS = ("cohort_year", "competency_domain")
PAIR_KEYS = ("learner_id", "cohort_year", "competency_domain")


def eligible_learners(dim_learner: DataFrame, active: str = config.ACTIVE_STATUS) -> DataFrame:
    return dim_learner.where((F.col("status") == active) & F.col("cohort_year").isNotNull()).select(
        "learner_id", "cohort_year"
    )


def coverage_grid(dim_learner: DataFrame, dim_competency: DataFrame, active: str = config.ACTIVE_STATUS) -> DataFrame:
    """Every active learner with a cohort, once per competency label."""
    return eligible_learners(dim_learner, active).crossJoin(dim_competency.select("competency_domain"))


def expand_eligible_events(enriched: DataFrame, stg_crosswalk: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Eligible events, once per crosswalk link row of their session (repeated links repeat).

    ``keep`` names further event columns to carry.
    """
    links = stg_crosswalk.where(F.col("session_id").isNotNull()).select("session_id", "competency_domain")
    eligible = enriched.where("use_in_indicator").select(
        "learner_id", F.col("__cohort_year").alias("cohort_year"), "session_id", "event_id", "score_pct", *keep
    )
    return eligible.join(F.broadcast(links), "session_id").select(
        "learner_id", "cohort_year", "competency_domain", "event_id", "score_pct", *keep
    )


def learner_competency_scores(expanded: DataFrame) -> DataFrame:
    """Evidence rows and their mean score fraction per (learner, cohort, competency)."""
    return expanded.groupBy(*PAIR_KEYS).agg(
        F.count(F.lit(1)).alias("valid_event_count"),
        F.avg("score_pct").alias("learner_avg_score_pct"),
    )


def cohort_competency_benchmarks(
    scores: DataFrame,
    min_events: int = config.MIN_BENCHMARK_EVENTS,
    approximate: bool = False,
) -> DataFrame:
    """Median learner average and peer count per (cohort, competency), over pairs with enough
    evidence; a learner is among their own peers. ``approximate`` uses a quantile sketch."""
    peers = scores.where(F.col("valid_event_count") >= min_events)
    median = approx_median if approximate else exact_median
    return median(
        peers,
        list(PEER_KEYS),
        "learner_avg_score_pct",
        median_col="cohort_median_score_pct",
        count_col="cohort_benchmark_learner_count",
    ).select(*PEER_KEYS, "cohort_median_score_pct", "cohort_benchmark_learner_count")


def monitor_status(
    min_peers: int = config.MIN_PEERS,
    threshold: float | F.Column = config.GAP_THRESHOLD,
    digits: int = config.GAP_ROUND_DIGITS,
) -> F.Column:
    """Six-way evidence-aware status; the gap is compared after rounding to ``digits`` places so
    that binary noise never moves a pair across the threshold."""
    n = F.col("valid_event_count")
    peers = F.col("cohort_benchmark_learner_count")
    gap = F.round(F.col("gap_from_cohort_median_pct"), digits)
    return (
        F.when(n == 0, F.lit("not_scored"))
        .when(n == 1, F.lit("limited_evidence"))
        .when(peers.isNull() | (peers < min_peers), F.lit("limited_benchmark"))
        .when(gap <= -threshold, F.lit("monitor"))
        .when(gap >= threshold, F.lit("strength"))
        .otherwise(F.lit("on_track"))
    )


def progression_mart(
    grid: DataFrame,
    scores: DataFrame,
    benchmarks: DataFrame,
    min_peers: int = config.MIN_PEERS,
    threshold: float = config.GAP_THRESHOLD,
) -> DataFrame:
    """One row per grid pair with its evidence, benchmark, gap and status."""
    joined = grid.join(scores, list(PAIR_KEYS), "left").join(
        benchmarks, list(PEER_KEYS), "left"
    )
    out = joined.select(
        *PAIR_KEYS,
        F.coalesce(F.col("valid_event_count"), F.lit(0).cast("bigint")).alias("valid_event_count"),
        "learner_avg_score_pct",
        "cohort_median_score_pct",
        "cohort_benchmark_learner_count",
        (F.col("learner_avg_score_pct") - F.col("cohort_median_score_pct")).alias("gap_from_cohort_median_pct"),
    )
    return out.withColumn("monitor_status", monitor_status(min_peers, threshold))
