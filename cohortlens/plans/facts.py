"""The event fact: every assessment record, flagged for orphans, links and eligibility.

Dimension sides are reduced to one row per key before joining, so events never multiply. Sessions are
broadcast. Events are shuffled once at most, to their learners, and hashed there instead of sorted;
adaptive execution splits the partitions of very active learners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.operators.joins import count_matches, flag_missing

FACT_COLUMNS = (
    "event_id", "learner_id", "session_id", "instrument", "assessment_date", "assessment_date_raw",
    "assessment_date_quality", "score_raw", "max_score_raw", "score_numeric", "max_score_numeric",
    "score_pct", "score_quality_status", "has_orphan_learner", "has_orphan_session",
    "competency_crosswalk_count", "use_in_indicator",
)


def eligibility(
    status: str = "__status",
    cohort: str = "__cohort_year",
    active: str = config.ACTIVE_STATUS,
    require_known_session: bool = False,
) -> F.Column:
    """True when the learner is active with a cohort, the score is valid, the session has a link
    and the date is in the window; never NULL."""
    rule = (
        (F.col(status) == active)
        & F.col(cohort).isNotNull()
        & (F.col("score_quality_status") == config.VALID_SCORE)
        & (F.col("competency_crosswalk_count") > 0)
        & (F.col("assessment_date_quality") == config.DATE_IN_WINDOW)
    )
    if require_known_session:
        rule = rule & ~F.col("has_orphan_session")
    return F.coalesce(rule, F.lit(False))


def learner_lookup(dim_learner: DataFrame) -> DataFrame:
    """The learner attributes the fact needs, one row per non-NULL learner ID."""
    return dim_learner.where(F.col("learner_id").isNotNull()).select(
        "learner_id",
        F.lit(True).alias("__known_learner"),
        F.col("status").alias("__status"),
        F.col("cohort_year").alias("__cohort_year"),
    ).hint("shuffle_hash")


def enriched_events(
    stg_events: DataFrame,
    dim_learner: DataFrame,
    dim_session: DataFrame,
    stg_crosswalk: DataFrame,
    require_known_session: bool = False,
) -> DataFrame:
    """Staged events with orphan flags, link count, eligibility and the learner's cohort year
    (``__cohort_year``, kept for the crosswalk expansion so it needs no second learner join)."""
    flagged = flag_missing(stg_events, dim_session, "session_id", "has_orphan_session")
    linked = count_matches(flagged, stg_crosswalk, "session_id", "competency_crosswalk_count")
    joined = linked.join(learner_lookup(dim_learner), "learner_id", "left")
    return joined.select(
        *[c for c in stg_events.columns],
        F.col("__known_learner").isNull().alias("has_orphan_learner"),
        "has_orphan_session",
        "competency_crosswalk_count",
        eligibility(require_known_session=require_known_session).alias("use_in_indicator"),
        "__cohort_year",
    )


def fact_assessment_event(enriched: DataFrame) -> DataFrame:
    """The public fact columns of ``enriched_events``."""
    return enriched.select(*FACT_COLUMNS)


def flag_event_orphans(enriched: DataFrame) -> DataFrame:
    return enriched.select("event_id", "learner_id", "session_id", "has_orphan_learner", "has_orphan_session")


def count_event_links(stg_events: DataFrame, stg_crosswalk: DataFrame) -> DataFrame:
    """Each event with the number of crosswalk rows of its session; events never multiply."""
    counted = count_matches(
        stg_events.select("event_id", "session_id"), stg_crosswalk, "session_id", "competency_crosswalk_count"
    )
    return counted.select("event_id", "session_id", "competency_crosswalk_count")


def flag_indicator_eligibility(enriched: DataFrame) -> DataFrame:
    return enriched.select("event_id", "learner_id", "use_in_indicator")
