"""Staging: one typed, normalized row per raw record, with the raw text kept beside it.

Every staging table is a single projection over its source: no shuffle, no join, and it applies
unchanged to a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import functions as fn

STG_LEARNER_COLUMNS = (
    "raw_learner_id", "learner_id", "first_name", "last_name", "raw_cohort", "cohort_year",
    "raw_matriculation_year", "matriculation_year", "matriculation_year_quality", "email", "status",
)
STG_SESSION_COLUMNS = ("raw_session_id", "session_id", "session_title", "block", "delivery_date", "modality")
STG_CROSSWALK_COLUMNS = ("raw_session_id", "session_id", "raw_competency_domain", "competency_domain")
STG_EVENT_COLUMNS = (
    "event_id", "raw_learner_id", "learner_id", "raw_session_id", "session_id", "instrument",
    "score_raw", "max_score_raw", "score_numeric", "max_score_numeric", "score_pct",
    "score_quality_status", "assessment_date_raw", "assessment_date", "assessment_date_quality",
)


def stg_learners(raw: DataFrame) -> DataFrame:
    """Roster records with canonical learner ID, cohort year and flagged matriculation year."""
    cleaned = raw.select("*", fn.clean_entity_id("learner_id").alias("__id"))
    return cleaned.select(
        F.col("learner_id").alias("raw_learner_id"),
        fn.canonical_entity_id("__id").alias("learner_id"),
        "first_name",
        "last_name",
        F.col("cohort").alias("raw_cohort"),
        fn.extract_year("cohort").alias("cohort_year"),
        F.col("matriculation_year").alias("raw_matriculation_year"),
        fn.lenient_int("matriculation_year").alias("matriculation_year"),
        fn.sentinel_quality("matriculation_year").alias("matriculation_year_quality"),
        "email",
        "status",
    )


def stg_curricular_experiences(raw: DataFrame) -> DataFrame:
    """Session records with a normalized code and a strictly parsed ISO delivery date."""
    return raw.select(
        F.col("session_id").alias("raw_session_id"),
        fn.normalize_code("session_id").alias("session_id"),
        "session_title",
        "block",
        fn.parse_date_strict("delivery_date").alias("delivery_date"),
        "modality",
    )


def stg_competency_crosswalk(raw: DataFrame) -> DataFrame:
    """Session-to-competency links with normalized code and canonical competency; no dedup."""
    return raw.select(
        F.col("session_id").alias("raw_session_id"),
        fn.normalize_code("session_id").alias("session_id"),
        F.col("competency_domain").alias("raw_competency_domain"),
        fn.canonicalize_label("competency_domain").alias("competency_domain"),
    )


def stg_assessment_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Assessment records with normalized keys, parsed scores and classes, parsed date and class.

    Each costly piece (the cleaned ID, the read score and maximum, the stripped date) is computed
    once as a column and the rules are applied to it, instead of re-deriving it inside every
    branch. ``keep`` carries extra source columns (such as ``loaded_at``) after the staged ones.
    """
    read = raw.select(
        "*",
        fn.clean_entity_id("learner_id").alias("__id"),
        fn.score_text("score").alias("__s"),
        fn.max_text("max_score").alias("__m"),
        fn.strip_text("assessment_date").alias("__ds"),
    )
    parsed = read.select(
        "*",
        fn.entity_number("__id").alias("__idn"),
        fn.number_from_stripped("__s").alias("__sn"),
        fn.number_from_stripped("__m").alias("__mn"),
        F.coalesce(*fn.date_candidates("__ds")).alias("__date"),
    )
    return parsed.select(
        "event_id",
        F.col("learner_id").alias("raw_learner_id"),
        fn.assemble_entity_id("__id", "__idn").alias("learner_id"),
        F.col("session_id").alias("raw_session_id"),
        fn.normalize_code("session_id").alias("session_id"),
        "instrument",
        F.col("score").alias("score_raw"),
        F.col("max_score").alias("max_score_raw"),
        F.col("__sn").alias("score_numeric"),
        F.col("__mn").alias("max_score_numeric"),
        fn.score_ratio(F.col("__sn"), F.col("__mn")).alias("score_pct"),
        fn.classify_parsed_score("__s", "__m", "__sn", "__mn").alias("score_quality_status"),
        F.col("assessment_date").alias("assessment_date_raw"),
        F.col("__date").alias("assessment_date"),
        fn.date_window_quality("__date").alias("assessment_date_quality"),
        *keep,
    )


# Lookups that show what each cleansing rule does to every distinct raw text.


def normalize_learner_ids(learners: DataFrame, events: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw learner ID spelling of the roster and the events, mapped."""
    raw = learners.select(F.col("learner_id").alias("raw_learner_id")).unionByName(
        events.select(F.col("learner_id").alias("raw_learner_id"))
    )
    return (
        raw.where(F.col("raw_learner_id").isNotNull())
        .distinct()
        .select("raw_learner_id", fn.normalize_entity_id("raw_learner_id").alias("learner_id"))
    )


def normalize_session_codes(sessions: DataFrame, crosswalk: DataFrame, events: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw session code of sessions, crosswalk and events, mapped."""
    raw = (
        sessions.select(F.col("session_id").alias("raw_session_id"))
        .unionByName(crosswalk.select(F.col("session_id").alias("raw_session_id")))
        .unionByName(events.select(F.col("session_id").alias("raw_session_id")))
    )
    return (
        raw.where(F.col("raw_session_id").isNotNull())
        .distinct()
        .select("raw_session_id", fn.normalize_code("raw_session_id").alias("session_id"))
    )


def extract_cohort_year(learners: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw cohort label with the year read from it."""
    return (
        learners.select(F.col("cohort").alias("raw_cohort"))
        .where(F.col("raw_cohort").isNotNull())
        .distinct()
        .select("raw_cohort", fn.extract_year("raw_cohort").alias("cohort_year"))
    )


def flag_matriculation_sentinels(learners: DataFrame) -> DataFrame:
    """Every distinct raw matriculation year (NULL included) with its number and quality."""
    return (
        learners.select(F.col("matriculation_year").alias("raw_matriculation_year"))
        .distinct()
        .select(
            "raw_matriculation_year",
            fn.lenient_int("raw_matriculation_year").alias("matriculation_year"),
            fn.sentinel_quality("raw_matriculation_year").alias("matriculation_year_quality"),
        )
    )


def parse_delivery_dates(sessions: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw delivery date as a date; a malformed one fails the job."""
    return (
        sessions.select(F.col("delivery_date").alias("raw_delivery_date"))
        .where(F.col("raw_delivery_date").isNotNull())
        .distinct()
        .select("raw_delivery_date", fn.parse_date_strict("raw_delivery_date").alias("delivery_date"))
    )


def canonicalize_competency_labels(crosswalk: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw competency label with its canonical name."""
    return (
        crosswalk.select(F.col("competency_domain").alias("raw_competency_domain"))
        .where(F.col("raw_competency_domain").isNotNull())
        .distinct()
        .select("raw_competency_domain", fn.canonicalize_label("raw_competency_domain").alias("competency_domain"))
    )


def parse_assessment_dates(events: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw assessment date with its parsed date and matching format."""
    return (
        events.select(F.col("assessment_date").alias("raw_assessment_date"))
        .where(F.col("raw_assessment_date").isNotNull())
        .distinct()
        .select(
            "raw_assessment_date",
            fn.parse_mixed_date("raw_assessment_date").alias("assessment_date"),
            fn.date_format_label("raw_assessment_date").alias("date_format"),
        )
    )


def flag_assessment_date_window(events: DataFrame) -> DataFrame:
    """Every distinct raw assessment date (NULL included) with its date and window class."""
    return (
        events.select(F.col("assessment_date").alias("raw_assessment_date"))
        .distinct()
        .withColumn("assessment_date", fn.parse_mixed_date("raw_assessment_date"))
        .withColumn("assessment_date_quality", fn.date_window_quality("assessment_date"))
    )


def score_ratio(events: DataFrame) -> DataFrame:
    """Every distinct (score, max) text pair with both numbers and the uncapped fraction."""
    pairs = events.select(
        F.col("score").alias("score_raw"), F.col("max_score").alias("max_score_raw")
    ).distinct()
    parsed = pairs.select(
        "score_raw",
        "max_score_raw",
        fn.parse_number("score_raw").alias("score_numeric"),
        fn.parse_number("max_score_raw").alias("max_score_numeric"),
    )
    return parsed.withColumn("score_pct", fn.score_ratio(F.col("score_numeric"), F.col("max_score_numeric")))


def classify_score_quality(events: DataFrame) -> DataFrame:
    """Every distinct (score, max) text pair with its score quality class."""
    return (
        events.select(F.col("score").alias("score_raw"), F.col("max_score").alias("max_score_raw"))
        .distinct()
        .withColumn("score_quality_status", fn.classify_score("score_raw", "max_score_raw"))
    )
