"""Reports for those who review the indicator itself: what it leaves out, how it moves over time
and how it would read under other rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.functions import cleanse
from cohortlens.operators.quantiles import exact_median, null_safe_join
from cohortlens.plans.marts import PAIR_KEYS, PEER_KEYS, eligible_learners, expand_eligible_events, monitor_status
from cohortlens.session import cut_lineage

JUDGED = ("strength", "on_track", "monitor")
REVIEW_THRESHOLDS = (5, 10, 15, 20)


def _or_zero(*columns: str) -> list[F.Column]:
    return [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns]


def session_competency_coverage(dim_session: DataFrame, stg_crosswalk: DataFrame, fact: DataFrame) -> DataFrame:
    """Per block and competency: linked sessions, their eligible events, and those events once per link.

    Sessions without a block, or missing from ``dim_session``, count under block NULL.
    """
    events = fact.where("use_in_indicator").groupBy("session_id").agg(F.count("*").alias("events"))
    links = stg_crosswalk.where("session_id IS NOT NULL").groupBy("session_id", "competency_domain").agg(F.count("*").alias("links"))
    linked = links.join(dim_session.select("session_id", "block"), "session_id", "left").join(events, "session_id", "left")
    return linked.groupBy("block", "competency_domain").agg(
        F.count("*").alias("linked_sessions"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("eligible_event_count"),
        F.coalesce(F.sum(F.col("events") * F.col("links")), F.lit(0)).alias("evidence_rows"),
    )


def _usable_events(stg_events: DataFrame, dim_learner: DataFrame, score_class: str) -> DataFrame:
    """Events of active learners with a cohort, inside the date window, with a score of one class."""
    fit = (F.col("score_quality_status") == score_class) & (F.col("assessment_date_quality") == config.DATE_IN_WINDOW)
    return stg_events.where(fit).join(eligible_learners(dim_learner), "learner_id")


def crosswalk_gap_priorities(
    dim_session: DataFrame, stg_crosswalk: DataFrame, stg_events: DataFrame, dim_learner: DataFrame
) -> DataFrame:
    """Sessions without a competency link, those that hold back the most events first.

    A held-back event would count in the indicator if its session had a link.
    """
    unmapped = dim_session.join(stg_crosswalk, "session_id", "left_anti").select("session_id", "session_title", "block")
    # Sessions first, and stored: then scores and dates are parsed, and learners looked up, for few events.
    held_back = cut_lineage(stg_events.join(F.broadcast(unmapped.select("session_id")), "session_id", "left_semi").select(
        "session_id", "learner_id", "score_quality_status", "assessment_date_quality"
    ), "held-back-events")
    blocked = _usable_events(held_back, dim_learner, config.VALID_SCORE)
    counts = blocked.groupBy("session_id").agg(
        F.count("*").alias("blocked_event_count"), F.count_distinct("learner_id").alias("blocked_learner_count")
    )
    return unmapped.join(counts, "session_id", "left").select(
        *unmapped.columns, *_or_zero("blocked_event_count", "blocked_learner_count")
    ).orderBy(F.desc("blocked_event_count"), "session_id")


def pass_fail_evidence(mart: DataFrame, stg_events: DataFrame, dim_learner: DataFrame, stg_crosswalk: DataFrame) -> DataFrame:
    """Every mart pair with the passes and fails that its numeric signal leaves out."""
    attested = _usable_events(stg_events, dim_learner, "pass_fail").select(
        "learner_id", "session_id", cleanse.score_text("score_raw").alias("mark")
    )
    counts = attested.join(stg_crosswalk.select("session_id", "competency_domain"), "session_id").groupBy(
        "learner_id", "competency_domain"
    ).agg(F.count_if(F.col("mark") == "P").alias("pass_count"), F.count_if(F.col("mark") == "F").alias("fail_count"))
    return mart.join(counts, ["learner_id", "competency_domain"], "left").select(
        *PAIR_KEYS, "valid_event_count", "monitor_status", *_or_zero("pass_count", "fail_count")
    )


def review_threshold_sensitivity(mart: DataFrame, thresholds: Sequence[int] = REVIEW_THRESHOLDS) -> DataFrame:
    """Per cohort and gap threshold in percentage points: how the judged pairs would be classed."""
    points = F.explode(F.array(*[F.lit(t) for t in thresholds]))
    status = F.when(F.col("monitor_status").isin(*JUDGED), monitor_status(threshold=F.col("threshold_points") / 100))
    judged = mart.withColumn("threshold_points", points).withColumn("status", status)
    return judged.groupBy("cohort_year", "threshold_points").agg(
        *[F.count_if(F.col("status") == s).alias(f"{s}_pairs") for s in ("monitor", "on_track", "strength")],
        F.count_distinct(F.when(F.col("status") == "monitor", F.col("learner_id"))).alias("monitor_learners"),
    )


def status_changes(mart: DataFrame, current: DataFrame) -> DataFrame:
    """Pairs whose status differs between the mart over all delivered rows and over current versions only."""
    key = ["learner_id", "competency_domain"]
    now = current.select(
        *key, F.col("valid_event_count").alias("current_valid_event_count"), F.col("monitor_status").alias("current_monitor_status")
    )
    return mart.join(now, key).where("monitor_status <> current_monitor_status").select(
        *PAIR_KEYS, "valid_event_count", "current_valid_event_count", "monitor_status", "current_monitor_status"
    )


def _scores_by_month(expanded: DataFrame, months: DataFrame) -> DataFrame:
    """Each pair's evidence and average as they stood at the end of every load month."""
    month = F.trunc(F.to_date("loaded_at"), "month").alias("since")
    monthly = expanded.groupBy(*PAIR_KEYS, month).agg(F.count("*").alias("n"), F.sum("score_pct").alias("total"))
    so_far = Window.partitionBy(*PAIR_KEYS).orderBy("since")
    running = monthly.select(
        *PAIR_KEYS,
        "since",
        F.lead("since").over(so_far).alias("until"),
        F.sum("n").over(so_far).alias("valid_event_count"),
        (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("learner_avg_score_pct"),
    )
    # One row that lists the calendar months.
    calendar = months.agg(F.collect_set("load_month").alias("months"))
    stands = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return running.crossJoin(calendar).select(
        *PAIR_KEYS, "valid_event_count", "learner_avg_score_pct", F.explode(stands).alias("load_month")
    )


def cohort_gap_trend(
    enriched: DataFrame, stg_crosswalk: DataFrame, dim_learner: DataFrame, dim_competency: DataFrame,
    min_events: int = config.MIN_BENCHMARK_EVENTS,
) -> DataFrame:
    """Per cohort, competency and load month: pairs judged by then and the share that needs review.

    ``enriched`` needs ``loaded_at``. The events are read once: monthly sums add up to the state at
    the end of each month, so late rows count from the month that loaded them.
    """
    months = enriched.select(F.trunc(F.to_date("loaded_at"), "month").alias("load_month")).distinct()
    expanded = expand_eligible_events(enriched, stg_crosswalk, keep=("loaded_at",)).where("competency_domain IS NOT NULL")
    scores = cut_lineage(_scores_by_month(expanded, months), "monthly-scores")
    key = [*PEER_KEYS, "load_month"]
    benchmarks = exact_median(
        scores.where(F.col("valid_event_count") >= min_events), key, "learner_avg_score_pct",
        median_col="median", count_col="cohort_benchmark_learner_count",
    )
    gap = F.col("learner_avg_score_pct") - F.col("median")
    judged = scores.join(benchmarks, key, "left").withColumn("gap_from_cohort_median_pct", gap).withColumn("status", monitor_status())
    counts = judged.groupBy(*key).agg(
        F.count_if(F.col("status").isin(*JUDGED)).alias("judged_pairs"), F.count_if(F.col("status") == "monitor").alias("monitor_pairs")
    )
    cells = eligible_learners(dim_learner).select("cohort_year").distinct().crossJoin(
        dim_competency.select("competency_domain")
    ).crossJoin(months)
    return null_safe_join(cells, counts, key, "left").select(*key, *_or_zero("judged_pairs", "monitor_pairs")).withColumn(
        "monitor_share", F.try_divide("monitor_pairs", "judged_pairs")
    )
