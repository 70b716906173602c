"""Source profiling: duplicates, orphans, aliases, bad values and evidence feasibility.

Each profile is a distributed aggregation or anti-join that returns a table, sized by the number
of distinct offending values rather than by the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens import functions as fn

MISSING = "(missing)"


def dataset_inventory(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows and model-read column count of each raw source."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(config.SOURCES[name])).alias("raw_columns")
        )
        for name, df in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_cardinality(stg_learners: DataFrame, stg_sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Rows versus distinct non-NULL normalized keys of learners, sessions and events."""
    def one(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys")).select(
            F.lit(name).alias("key_name"), "rows", "distinct_keys"
        )
    return (
        one(stg_learners, "learner_id", "learner_id")
        .unionByName(one(stg_sessions, "session_id", "session_id"))
        .unionByName(one(events, "event_id", "event_id"))
    )


def approx_key_cardinality(
    stg_learners: DataFrame, stg_sessions: DataFrame, events: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Like ``key_cardinality`` with HyperLogLog++ estimates (relative standard deviation ``rsd``)."""
    def one(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("approx_distinct_keys")
        ).select(F.lit(name).alias("key_name"), "rows", "approx_distinct_keys")
    return (
        one(stg_learners, "learner_id", "learner_id")
        .unionByName(one(stg_sessions, "session_id", "session_id"))
        .unionByName(one(events, "event_id", "event_id"))
    )


def duplicate_keys(stg_learners: DataFrame, stg_sessions: DataFrame) -> DataFrame:
    """Learner IDs, emails (exact text) and session codes carried by more than one record."""
    def dups(df: DataFrame, name: str, key: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("key_name"), F.col(key).alias("key_value"), "n")
        )
    return (
        dups(stg_learners, "learner_id", "learner_id")
        .unionByName(dups(stg_learners, "email", "email"))
        .unionByName(dups(stg_sessions, "session_id", "session_id"))
        .orderBy(F.asc_nulls_last("key_name"), F.desc_nulls_last("n"), F.asc_nulls_last("key_value"))
    )


def value_counts(stg_learners: DataFrame, stg_crosswalk: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Frequencies of cohort year, raw matriculation year, raw status, canonical competency and
    score class; blank cohorts and years show as '(missing)'."""
    def counts(df: DataFrame, name: str, value) -> DataFrame:
        return df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("column_name"), "value", "n"
        )
    return (
        counts(stg_learners, "cohort_year", F.coalesce(F.col("cohort_year"), F.lit(MISSING)))
        .unionByName(counts(stg_learners, "matriculation_year",
                            F.coalesce(F.nullif(F.col("raw_matriculation_year"), F.lit("")), F.lit(MISSING))))
        .unionByName(counts(stg_learners, "status", F.col("status")))
        .unionByName(counts(stg_crosswalk, "competency_domain", F.col("competency_domain")))
        .unionByName(counts(stg_events, "score_quality_status", F.col("score_quality_status")))
        .orderBy(F.asc_nulls_last("column_name"), F.desc_nulls_last("n"), F.asc_nulls_last("value"))
    )


def unmapped_sessions(stg_sessions: DataFrame, stg_crosswalk: DataFrame) -> DataFrame:
    """Sorted session codes that no crosswalk row names."""
    codes = stg_sessions.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    linked = stg_crosswalk.select("session_id").where(F.col("session_id").isNotNull())
    return codes.join(linked, "session_id", "left_anti").orderBy(F.asc_nulls_last("session_id"))


def multi_link_sessions(stg_crosswalk: DataFrame) -> DataFrame:
    """Sorted session codes with more than one crosswalk row, and the row count."""
    return (
        stg_crosswalk.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.asc_nulls_last("session_id"))
    )


def orphan_keys(stg_learners: DataFrame, stg_sessions: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Event learner IDs absent from the roster and event session codes absent from sessions."""
    def orphans(name: str, key: str, parent: DataFrame) -> DataFrame:
        used = stg_events.select(key).where(F.col(key).isNotNull()).distinct()
        known = parent.select(key).where(F.col(key).isNotNull())
        return used.join(known, key, "left_anti").select(F.lit(name).alias("key_name"), F.col(key).alias("key_value"))
    return (
        orphans("learner_id", "learner_id", stg_learners)
        .unionByName(orphans("session_id", "session_id", stg_sessions))
        .orderBy(F.asc_nulls_last("key_name"), F.asc_nulls_last("key_value"))
    )


def date_format_counts(events: DataFrame) -> DataFrame:
    """Raw events per matched date format, 'unparsed' included."""
    return (
        events.groupBy(fn.date_format_label("assessment_date").alias("date_format"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc_nulls_last("n"), F.asc_nulls_last("date_format"))
    )


def date_range(stg_events: DataFrame) -> DataFrame:
    return stg_events.agg(F.min("assessment_date").alias("min_date"), F.max("assessment_date").alias("max_date"))


def out_of_window_events(stg_events: DataFrame) -> DataFrame:
    return stg_events.where(F.col("assessment_date_quality") == config.DATE_OUTSIDE_WINDOW).select(
        "event_id", "raw_learner_id", "raw_session_id", "assessment_date_raw", "assessment_date"
    )


def score_outliers(stg_events: DataFrame) -> DataFrame:
    return stg_events.where(F.col("score_quality_status").isin("negative_score", "above_max_score")).select(
        "event_id", "raw_learner_id", "raw_session_id", "score_raw", "max_score_raw", "score_quality_status"
    )


def _first_pass(stg_learners: DataFrame, stg_crosswalk: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Events with the first rule of the first-pass evidence rules they fail (NULL when none).

    The roster is reduced to one row per learner ('any record active', greatest cohort) and the
    crosswalk to its distinct linked sessions before the joins, so events never multiply.
    """
    roster = stg_learners.where(F.col("learner_id").isNotNull()).groupBy("learner_id").agg(
        F.bool_or(F.coalesce(F.col("status") == config.ACTIVE_STATUS, F.lit(False))).alias("__any_active"),
        F.max("cohort_year").alias("__cohort"),
        F.lit(True).alias("__known"),
    )
    linked = stg_crosswalk.where(F.col("session_id").isNotNull()).select("session_id").distinct().withColumn(
        "__linked", F.lit(True)
    )
    joined = stg_events.join(roster, "learner_id", "left").join(linked, "session_id", "left")
    reason = (
        F.when(F.col("__known").isNull(), F.lit("orphan learner"))
        .when(~F.col("__any_active"), F.lit("non-active learner"))
        .when(F.col("__linked").isNull(), F.lit("no competency crosswalk"))
        .when(F.col("score_quality_status") != config.VALID_SCORE, F.lit("not valid numeric in [0, max]"))
        .when(F.col("__cohort").isNull(), F.lit("missing cohort"))
    )
    return joined.withColumn("reason", reason)


def exclusion_funnel(stg_learners: DataFrame, stg_crosswalk: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Events excluded from first-pass evidence, counted by the first rule they fail."""
    return (
        _first_pass(stg_learners, stg_crosswalk, stg_events)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc_nulls_last("n"), F.asc_nulls_last("reason"))
    )


def evidence_feasibility(stg_learners: DataFrame, stg_crosswalk: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Evidence under the first-pass rules, over distinct (session, competency) links: expanded
    rows, learners with any, pairs with two or more rows and pairs with exactly one."""
    passing = _first_pass(stg_learners, stg_crosswalk, stg_events).where(F.col("reason").isNull())
    links = stg_crosswalk.select("session_id", "competency_domain").distinct()
    expanded = passing.select("learner_id", "session_id").join(links, "session_id")
    pairs = expanded.groupBy("learner_id", "competency_domain").agg(F.count(F.lit(1)).alias("n"))
    totals = pairs.agg(
        F.sum("n").alias("valid_rows"),
        F.count_distinct("learner_id").alias("learners_with_valid"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("pairs_two_plus"),
        F.count(F.when(F.col("n") == 1, 1)).alias("pairs_one"),
    )
    return totals.select(
        F.coalesce(F.col("valid_rows"), F.lit(0)).cast("bigint").alias("valid_rows"),
        "learners_with_valid", "pairs_two_plus", "pairs_one",
    )


def repeated_event_ids(events: DataFrame) -> DataFrame:
    """Event IDs on more than one row; versions counts distinct source-column rows."""
    cols = list(config.EVENT_COLUMNS)
    per_version = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("__rows"))
    return (
        per_version.groupBy("event_id")
        .agg(F.sum("__rows").alias("n"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("n") > 1)
        .select("event_id", "n", "versions", (F.col("versions") > 1).alias("is_correction"))
    )


def quality_findings_summary(
    learners: DataFrame,
    sessions: DataFrame,
    crosswalk: DataFrame,
    events: DataFrame,
    dim_learner: DataFrame,
    fact: DataFrame,
    coverage_grid: DataFrame,
) -> DataFrame:
    """Sixteen source sizes and defect counts as (measure, value) rows.

    The mart has exactly the rows of ``coverage_grid``, so its size is known before any score is read.

    One aggregation per table (each a single row), joined side by side and unpivoted.
    """
    def cnt(cond=None):
        return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, F.lit(1)))

    known = F.col("learner_id").isNotNull()
    parts = [
        learners.agg(cnt().alias("roster_rows")),
        sessions.agg(cnt().alias("session_rows")),
        crosswalk.agg(cnt().alias("crosswalk_rows")),
        events.agg(cnt().alias("event_rows")),
        dim_learner.agg(
            cnt(known).alias("distinct_learners"),
            cnt(known & (F.col("source_record_count") > 1)).alias("duplicated_learners"),
            cnt(F.col("has_missing_cohort")).alias("learners_without_cohort"),
            cnt(F.col("status") == "Withdrawn").alias("withdrawn_learners"),
        ),
        fact.agg(
            cnt(F.col("has_orphan_learner")).alias("orphan_learner_events"),
            cnt(F.col("has_orphan_session")).alias("orphan_session_events"),
            cnt(F.col("competency_crosswalk_count") == 0).alias("unlinked_events"),
            cnt(F.col("score_quality_status") != config.VALID_SCORE).alias("invalid_score_events"),
            cnt(F.col("assessment_date_quality") != config.DATE_IN_WINDOW).alias("bad_date_events"),
            cnt(F.col("use_in_indicator")).alias("eligible_events"),
            cnt(F.col("use_in_indicator") & F.col("has_orphan_session")).alias("eligible_orphan_session_events"),
        ),
        coverage_grid.agg(cnt().alias("mart_rows")),
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)
    names = wide.columns
    stack = "stack({}, {}) as (measure, value)".format(
        len(names), ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    )
    return wide.selectExpr(stack)


def profile_source_quality(model) -> DataFrame:
    """The whole pre-modelling profile as one long table: (section, item, value).

    Sections: source sizes, key cardinality, duplicated keys, orphan keys, value frequencies,
    date formats, score outliers, the first-pass exclusion funnel and evidence feasibility.
    """
    m = model
    sources = {
        "learners": m.raw_learners,
        "curricular_experiences": m.raw_sessions,
        "competency_crosswalk": m.raw_crosswalk,
        "assessment_events": m.raw_events,
    }

    def rows(df: DataFrame, section: str, item, value: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), item.cast("string").alias("item"), F.col(value).cast("bigint").alias("value")
        )

    inventory = dataset_inventory(sources)
    keys = key_cardinality(m.stg_learners, m.stg_sessions, m.raw_events)
    dups = duplicate_keys(m.stg_learners, m.stg_sessions).groupBy("key_name").agg(F.count(F.lit(1)).alias("n"))
    orphans = orphan_keys(m.stg_learners, m.stg_sessions, m.stg_events).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    values = value_counts(m.stg_learners, m.stg_crosswalk, m.stg_events)
    formats = date_format_counts(m.raw_events)
    outliers = score_outliers(m.stg_events).groupBy("score_quality_status").agg(F.count(F.lit(1)).alias("n"))
    funnel = exclusion_funnel(m.stg_learners, m.stg_crosswalk, m.stg_events)
    feasible = evidence_feasibility(m.stg_learners, m.stg_crosswalk, m.stg_events).selectExpr(
        "stack(4, 'valid_rows', valid_rows, 'learners_with_valid', learners_with_valid,"
        " 'pairs_two_plus', pairs_two_plus, 'pairs_one', pairs_one) as (item, value)"
    )
    parts = [
        rows(inventory, "source_rows", F.col("dataset"), "rows"),
        rows(keys, "distinct_keys", F.col("key_name"), "distinct_keys"),
        rows(dups, "duplicated_keys", F.col("key_name"), "n"),
        rows(orphans, "orphan_keys", F.col("key_name"), "n"),
        rows(values, "value_counts", F.concat_ws("=", "column_name", F.coalesce("value", F.lit("NULL"))), "n"),
        rows(formats, "date_formats", F.col("date_format"), "n"),
        rows(outliers, "score_outliers", F.col("score_quality_status"), "n"),
        rows(funnel, "exclusion_funnel", F.col("reason"), "n"),
        rows(feasible, "evidence_feasibility", F.col("item"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
