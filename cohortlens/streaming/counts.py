"""Running counts of streamed assessment events per score class or per coverage reason.

Both are streaming aggregations whose state is one row per class or reason, kept in the query's
state store and checkpoint. After every micro-batch the complete, small result is stored as a new
snapshot named by the batch id, so a batch replayed after a restart rewrites the same counts
instead of adding them twice. Roster, sessions and crosswalk are read whole as static tables and
joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.dimensions import dim_learner, dim_session
from cohortlens.plans.facts import enriched_events
from cohortlens.plans.reports import coverage_reason
from cohortlens.plans.staging import stg_assessment_events, stg_competency_crosswalk, stg_curricular_experiences
from cohortlens.plans.staging import stg_learners
from cohortlens.session import cut_lineage
from cohortlens.streaming import snapshots
from cohortlens.streaming.ingest import event_stream


def _run_counts(
    spark: SparkSession,
    keyed: DataFrame,
    key: str,
    count_col: str,
    state_root: str,
    checkpoint_dir: str,
) -> DataFrame:
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))

    def store_snapshot(batch: DataFrame, batch_id: int) -> None:
        path = snapshots.new_part_path(state_root, f"batch-{batch_id}")
        batch.write.mode("errorifexists").parquet(path)
        snapshots.publish(spark, state_root, batch_id, [("counts", path, None)])

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(store_snapshot)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    entries = snapshots.read_manifest(spark, state_root)
    schema = counts.schema
    return snapshots.read_parts(spark, entries, schema).orderBy(F.desc(count_col), key)


def stream_score_quality_counts(
    spark: SparkSession,
    landing_dir: str,
    state_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Events per score class over every event file that has landed, kept up to date."""
    staged = stg_assessment_events(event_stream(spark, landing_dir, max_files_per_trigger))
    return _run_counts(spark, staged, "score_quality_status", "event_count", state_root, checkpoint_dir)


def stream_coverage_reasons(
    spark: SparkSession,
    landing_dir: str,
    learners: DataFrame,
    sessions: DataFrame,
    crosswalk: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Events per indicator coverage reason over every event file that has landed; the roster,
    sessions and crosswalk are the static raw tables."""
    staged = stg_assessment_events(event_stream(spark, landing_dir, max_files_per_trigger))
    # Stored once, as every micro-batch joins them.
    flagged = enriched_events(
        staged,
        cut_lineage(dim_learner(stg_learners(learners)).select("learner_id", "status", "cohort_year"), "learners"),
        cut_lineage(dim_session(stg_curricular_experiences(sessions)).select("session_id"), "sessions"),
        cut_lineage(stg_competency_crosswalk(crosswalk).select("session_id"), "links"),
    )
    reasons = flagged.select(coverage_reason().alias("reason"))
    return _run_counts(spark, reasons, "reason", "event_count", state_root, checkpoint_dir)
