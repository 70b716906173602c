"""Batch-by-batch upkeep of the stored event fact and the stored learner dimension.

Both keep one stored part per applied batch (or per learner state) and publish the set with a
manifest written last (``snapshots``), so a reader never sees a half-applied batch and a batch
applied again after a restart is recognised by its key and changes nothing.

The fact: each event batch becomes one stored part of fact rows. Its flags depend on the roster,
sessions and crosswalk, so each part records a fingerprint of the dimension values it was flagged
with; when the dimensions change, parts flagged under old values are re-flagged from their own
stored rows (the fact keeps every column the flags need), and unchanged parts are left alone.

The learner dimension: the roster records are reduced to mergeable per-learner state (maxima,
record count and the sets of raw spellings); a batch's state is merged into the stored state of
the learners it touches and the dimension is derived from the merged state, so it always equals
the dimension rebuilt from every record received.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.dedup import joined_variants
from cohortlens.plans.dimensions import DIM_LEARNER_COLUMNS, dim_learner, dim_session
from cohortlens.plans.facts import FACT_COLUMNS, enriched_events
from cohortlens.plans.staging import (
    stg_assessment_events,
    stg_competency_crosswalk,
    stg_curricular_experiences,
    stg_learners,
)
from cohortlens.session import cut_lineage
from cohortlens.streaming import snapshots

_FLAG_COLUMNS = ("has_orphan_learner", "has_orphan_session", "competency_crosswalk_count", "use_in_indicator")


def dimension_fingerprint(dim_learner: DataFrame, dim_session: DataFrame, stg_crosswalk: DataFrame) -> str:
    """A digest of every dimension value the fact's flags read: learner status and cohort,
    known session codes and link counts. Three small aggregations; equal inputs, equal digest."""
    dl = dim_learner.select(F.xxhash64("learner_id", "status", "cohort_year").alias("h"))
    ds = dim_session.select(F.xxhash64("session_id").alias("h"))
    links = stg_crosswalk.groupBy("session_id").count().select(
        F.xxhash64("session_id", "count").alias("h")
    )
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("h").cast("decimal(38,0)")).alias("s"))
        for df in (dl, ds, links)
    ]
    row = parts[0].crossJoin(parts[1]).crossJoin(parts[2]).collect()[0]
    return "-".join(str(v) for v in row)


class FactStore:
    """The stored event fact under ``root``, kept equal to a full rebuild batch by batch."""

    def __init__(self, spark: SparkSession, root: str, learners: DataFrame, sessions: DataFrame, crosswalk: DataFrame):
        self.spark = spark
        self.root = root
        self.learners, self.sessions, self.crosswalk = learners, sessions, crosswalk
        # Stored once, as every batch joins them.
        self.dim_learner = cut_lineage(dim_learner(stg_learners(learners)).select("learner_id", "status", "cohort_year"), "learners")
        self.dim_session = cut_lineage(dim_session(stg_curricular_experiences(sessions)).select("session_id"), "sessions")
        self.stg_crosswalk = cut_lineage(stg_competency_crosswalk(crosswalk).select("session_id"), "links")
        self.fingerprint = dimension_fingerprint(self.dim_learner, self.dim_session, self.stg_crosswalk)

    def _flag(self, rows: DataFrame) -> DataFrame:
        flagged = enriched_events(
            rows,
            self.dim_learner,
            self.dim_session,
            self.stg_crosswalk,
        )
        return flagged.select(*FACT_COLUMNS)

    def _write(self, part: str, rows: DataFrame) -> tuple[str, str, str]:
        path = snapshots.new_part_path(self.root, part)
        self._flag(rows).write.mode("errorifexists").parquet(path)
        return part, path, self.fingerprint

    def merge(self, batch_key: str, raw_events: DataFrame) -> bool:
        """Merge one batch of raw events, identified by ``batch_key``. Returns False when the
        batch was already merged and no part needed re-flagging (nothing changed)."""
        published = snapshots.latest_version(self.spark, self.root)
        entries = snapshots.read_manifest(self.spark, self.root)
        known = {part for part, _, _ in entries}
        stale = [(p, path) for p, path, tag in entries if tag != self.fingerprint]
        if batch_key in known and not stale:
            return False
        kept = [e for e in entries if e[2] == self.fingerprint]
        refreshed = [
            self._write(part, self.spark.read.parquet(path).drop(*_FLAG_COLUMNS)) for part, path in stale
        ]
        added = [] if batch_key in known else [self._write(batch_key, stg_assessment_events(raw_events))]
        version = 0 if published is None else published + 1
        snapshots.publish(self.spark, self.root, version, kept + refreshed + added)
        return True

    def read(self) -> DataFrame:
        entries = snapshots.read_manifest(self.spark, self.root)
        if not entries:
            return self._flag(stg_assessment_events(self.spark.createDataFrame([], "event_id string, learner_id "
                              "string, session_id string, instrument string, score string, max_score string, "
                              "assessment_date string"))).where(F.lit(False))
        return self.spark.read.parquet(*[path for _, path, _ in entries]).select(*FACT_COLUMNS)


def incremental_fact_merge(
    spark: SparkSession,
    root: str,
    batches: Iterable[tuple[str, DataFrame]],
    learners: DataFrame,
    sessions: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Merge each (batch_key, raw events) in turn into the fact stored under ``root``; return it."""
    store = FactStore(spark, root, learners, sessions, crosswalk)
    for key, rows in batches:
        store.merge(key, rows)
    return store.read()


# Learner dimension


def learner_state(stg: DataFrame) -> DataFrame:
    """Mergeable per-learner state of staged roster records."""
    return stg.groupBy("learner_id").agg(
        F.max("cohort_year").alias("cohort_year"),
        F.max("matriculation_year").alias("matriculation_year"),
        F.max("matriculation_year_quality").alias("matriculation_year_quality"),
        F.max("status").alias("status"),
        F.count(F.lit(1)).alias("source_record_count"),
        F.collect_set("raw_learner_id").alias("raw_ids"),
        F.collect_set("raw_cohort").alias("raw_cohorts"),
    )


def merge_learner_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """States of the same learner combined: maxima of maxima, summed counts, united sets."""
    return old.unionByName(new).groupBy("learner_id").agg(
        F.max("cohort_year").alias("cohort_year"),
        F.max("matriculation_year").alias("matriculation_year"),
        F.max("matriculation_year_quality").alias("matriculation_year_quality"),
        F.max("status").alias("status"),
        F.sum("source_record_count").alias("source_record_count"),
        F.array_distinct(F.flatten(F.collect_list("raw_ids"))).alias("raw_ids"),
        F.array_distinct(F.flatten(F.collect_list("raw_cohorts"))).alias("raw_cohorts"),
    )


def dimension_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "learner_id",
        "cohort_year",
        "matriculation_year",
        "matriculation_year_quality",
        "status",
        F.col("source_record_count").cast("bigint").alias("source_record_count"),
        (F.col("source_record_count") > 1).alias("has_likely_dup_source_records"),
        F.col("cohort_year").isNull().alias("has_missing_cohort"),
        joined_variants(F.col("raw_ids")).alias("raw_learner_ids_seen"),
        joined_variants(F.col("raw_cohorts")).alias("raw_cohorts_seen"),
    )


class LearnerDimensionStore:
    """The stored learner dimension under ``root``, upserted batch by batch.

    The stored state has two parts per version: the per-learner state and the list of applied
    batch keys (as the manifest's part names). Learners absent from a batch keep their rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def applied(self) -> set[str]:
        return {part for part, _, tag in snapshots.read_manifest(self.spark, self.root) if tag == "batch"}

    def _state(self) -> DataFrame | None:
        for part, path, _ in snapshots.read_manifest(self.spark, self.root):
            if part == "__state__":
                return self.spark.read.parquet(path)
        return None

    def upsert(self, batch_key: str, raw_learners: DataFrame) -> bool:
        """Apply one roster batch; False when it was applied before (it then counts once)."""
        entries = snapshots.read_manifest(self.spark, self.root)
        if batch_key in {p for p, _, tag in entries if tag == "batch"}:
            return False
        incoming = learner_state(stg_learners(raw_learners))
        old = self._state()
        if old is None:
            merged = incoming
        else:
            touched = incoming.select("learner_id").distinct()
            cond = old["learner_id"].eqNullSafe(touched["learner_id"])
            untouched = old.join(touched, cond, "left_anti")
            affected = old.join(touched, cond, "left_semi")
            merged = untouched.unionByName(merge_learner_state(affected, incoming))
        path = snapshots.new_part_path(self.root, f"state-{batch_key}")
        merged.write.mode("errorifexists").parquet(path)
        batches = [(p, pth, tag) for p, pth, tag in entries if tag == "batch"]
        published = snapshots.latest_version(self.spark, self.root)
        version = 0 if published is None else published + 1
        snapshots.publish(
            self.spark, self.root, version, batches + [(batch_key, path, "batch"), ("__state__", path, "state")]
        )
        return True

    def read(self) -> DataFrame:
        state = self._state()
        if state is None:
            state = learner_state(stg_learners(self.spark.createDataFrame(
                [], "learner_id string, first_name string, last_name string, cohort string, "
                    "matriculation_year string, email string, status string")))
        return dimension_from_state(state).select(*DIM_LEARNER_COLUMNS)


def roster_upsert_dim_learner(
    spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]
) -> DataFrame:
    """Upsert each (batch_key, raw roster records) not yet applied; return the stored dimension."""
    store = LearnerDimensionStore(spark, root)
    done = store.applied()
    for key, rows in batches:
        if key not in done:
            store.upsert(key, rows)
    return store.read()
