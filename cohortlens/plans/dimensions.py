"""Conformed dimensions: one governed row per learner, session and competency.

Each dimension is one aggregation over its staging table (map-side combined, so a learner or
session with very many records is reduced on every task before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.dedup import has_conflict, joined_variants, latest_record, source_variants
from cohortlens.operators.graph import connected_components

DIM_LEARNER_COLUMNS = (
    "learner_id", "cohort_year", "matriculation_year", "matriculation_year_quality", "status",
    "source_record_count", "has_likely_dup_source_records", "has_missing_cohort",
    "raw_learner_ids_seen", "raw_cohorts_seen",
)
DIM_SESSION_COLUMNS = (
    "session_id", "session_title", "block", "delivery_date", "modality", "source_record_count",
    "has_likely_dup_source_records", "has_metadata_conflict", "raw_session_titles_seen",
    "raw_delivery_dates_seen",
)


def learner_source_variants(stg: DataFrame) -> DataFrame:
    """Per normalized learner ID (NULL IDs form one group): raw ID spellings and cohort labels."""
    return stg.groupBy("learner_id").agg(
        source_variants("raw_learner_id").alias("raw_learner_ids_seen"),
        source_variants("raw_cohort").alias("raw_cohorts_seen"),
    )


def _learner_attributes() -> list[F.Column]:
    cohort = F.max("cohort_year")
    return [
        cohort.alias("cohort_year"),
        F.max("matriculation_year").alias("matriculation_year"),
        F.max("matriculation_year_quality").alias("matriculation_year_quality"),
        F.max("status").alias("status"),
        F.count(F.lit(1)).alias("source_record_count"),
        (F.count(F.lit(1)) > 1).alias("has_likely_dup_source_records"),
        cohort.isNull().alias("has_missing_cohort"),
        source_variants("raw_learner_id").alias("raw_learner_ids_seen"),
        source_variants("raw_cohort").alias("raw_cohorts_seen"),
    ]


def dim_learner(stg: DataFrame) -> DataFrame:
    """Learner dimension: duplicate roster records merged per normalized ID.

    Each attribute is its own column maximum over the group (text by UTF-8 bytes), so values may
    come from different records; names and emails are not carried.
    """
    return stg.groupBy("learner_id").agg(*_learner_attributes())


def session_conflicts(stg: DataFrame) -> DataFrame:
    """Per normalized session code (NULL codes form one group): record count and conflict flags."""
    return stg.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("source_record_count"),
        (F.count(F.lit(1)) > 1).alias("has_likely_dup_source_records"),
        has_conflict("session_title", "delivery_date").alias("has_metadata_conflict"),
    )


def latest_session_record(stg: DataFrame) -> DataFrame:
    """One whole record per non-NULL session code: latest date, then greatest title, block and
    modality, NULLs last at every level."""
    keyed = stg.where(F.col("session_id").isNotNull())
    return latest_record(keyed, "session_id", ["delivery_date", "session_title", "block", "modality"]).select(
        "session_id", "session_title", "block", "delivery_date", "modality"
    )


def dim_session(stg: DataFrame) -> DataFrame:
    """Session dimension: the latest record per code with its duplicate and conflict flags and the
    raw titles and dates seen. One aggregation computes all of it."""
    keyed = stg.where(F.col("session_id").isNotNull())
    best = F.max(F.struct("delivery_date", "session_title", "block", "modality")).alias("__best")
    titles = F.collect_set("session_title")
    dates = F.collect_set(F.date_format("delivery_date", "yyyy-MM-dd"))
    agg = keyed.groupBy("session_id").agg(
        best,
        F.count(F.lit(1)).alias("source_record_count"),
        titles.alias("__titles"),
        dates.alias("__dates"),
    )
    return agg.select(
        "session_id",
        F.col("__best.session_title").alias("session_title"),
        F.col("__best.block").alias("block"),
        F.col("__best.delivery_date").alias("delivery_date"),
        F.col("__best.modality").alias("modality"),
        "source_record_count",
        (F.col("source_record_count") > 1).alias("has_likely_dup_source_records"),
        ((F.size("__titles") > 1) | (F.size("__dates") > 1)).alias("has_metadata_conflict"),
        joined_variants(F.col("__titles")).alias("raw_session_titles_seen"),
        joined_variants(F.col("__dates")).alias("raw_delivery_dates_seen"),
    )


def dim_competency(stg: DataFrame) -> DataFrame:
    """Every competency label of the staged crosswalk (NULL included) with its link-row count."""
    return stg.groupBy("competency_domain").agg(F.count(F.lit(1)).alias("crosswalk_row_count"))


def learner_duplicate_conflicts(stg: DataFrame) -> DataFrame:
    """Learners with several roster records and whether those records disagree."""
    grouped = stg.where(F.col("learner_id").isNotNull()).groupBy("learner_id").agg(
        F.count(F.lit(1)).alias("source_record_count"),
        F.size(F.collect_set("cohort_year")).cast("bigint").alias("cohort_years"),
        F.size(F.collect_set("matriculation_year")).cast("bigint").alias("matriculation_years"),
        F.size(F.collect_set("status")).cast("bigint").alias("statuses"),
    )
    return grouped.where(F.col("source_record_count") > 1).withColumn(
        "has_conflict",
        (F.col("cohort_years") > 1) | (F.col("matriculation_years") > 1) | (F.col("statuses") > 1),
    )


def email_key(c: str = "email"):
    """Email compared for identity: outer white space removed, lower-cased; blank is NULL."""
    stripped = F.regexp_replace(F.col(c), r"^[\s ]+|[\s ]+$", "")
    return F.nullif(F.lower(stripped), F.lit(""))


def learner_identity_clusters(stg: DataFrame) -> DataFrame:
    """Learners linked by a shared normalized ID or email, transitively, into one identity.

    Roster records become edges between an ID node and a hashed email node of a graph whose connected
    components are the identities. ID nodes sort before email nodes, so a component's smallest
    node is its smallest learner ID.
    """
    ids = stg.where(F.col("learner_id").isNotNull()).select(
        F.concat(F.lit("0"), F.col("learner_id")).alias("id_node"), email_key().alias("email")
    )
    edges = ids.where(F.col("email").isNotNull()).select(
        F.col("id_node").alias("src"), F.concat(F.lit("1"), F.sha2("email", 256)).alias("dst")
    )
    components = connected_components(edges)
    nodes = ids.select("id_node").distinct()
    labelled = nodes.join(components.withColumnRenamed("node", "id_node"), "id_node", "left").select(
        F.col("id_node"), F.coalesce(F.col("component"), F.col("id_node")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "component").select(
        F.expr("substring(id_node, 2)").alias("learner_id"),
        F.expr("substring(component, 2)").alias("cluster_id"),
        "cluster_size",
    )


def learner_duplicate_resolution(stg: DataFrame) -> DataFrame:
    """Learner dimension with one row per person, whatever IDs and spellings their records have.

    A record without an ID belongs to the person with its email. Records that lead to no ID form
    one row with ``learner_id`` NULL.
    """
    records = stg.withColumn("__email", email_key())
    people = learner_identity_clusters(stg).select("learner_id", F.col("cluster_id").alias("person"))
    named = records.where(F.col("learner_id").isNotNull()).join(people, "learner_id")
    emails = named.where(F.col("__email").isNotNull()).select("__email", "person").distinct()
    unnamed = records.where(F.col("learner_id").isNull()).join(emails, "__email", "left")
    merged = named.unionByName(unnamed).groupBy("person").agg(
        source_variants("learner_id").alias("merged_learner_ids"),
        F.count_distinct("learner_id").alias("merged_id_count"),
        *_learner_attributes(),
    )
    return merged.withColumnRenamed("person", "learner_id").select(
        "learner_id", "merged_learner_ids", "merged_id_count", *DIM_LEARNER_COLUMNS[1:]
    )
