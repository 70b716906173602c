"""Alert advisors each time a learner's status in a competency changes while assessment events stream in.

Benchmarks stay fixed, so a status follows from the number and the sum of a pair's scores. A micro-batch is added up per
pair and load time first; then each pair's running totals, from its stored state on, give its status after every load
time. Only pairs that the batch touches are read from the state and written back. One manifest publishes a batch's alerts
and state together, so a batch that was cut short is redone and one that was published is skipped.

Events count in load order. Rows with the same load time must arrive in the same batch, which holds where files carry
whole loads: each run takes all files that have landed as one batch. A row that is delivered after rows loaded later
counts from its delivery on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import null_safe_join
from cohortlens.plans import marts
from cohortlens.plans.dimensions import dim_learner, dim_session
from cohortlens.plans.facts import enriched_events
from cohortlens.plans.staging import stg_assessment_events, stg_competency_crosswalk, stg_curricular_experiences, stg_learners
from cohortlens.session import cut_lineage
from cohortlens.streaming import snapshots
from cohortlens.streaming.ingest import event_stream

STATE_SCHEMA = "learner_id string, cohort_year string, competency_domain string, n long, total double, version long"
ALERT_SCHEMA = (
    "learner_id string, cohort_year string, competency_domain string, alerted_at timestamp_ntz, previous_status string, "
    "new_status string, valid_event_count long"
)
# So many stored parts of the state are merged into one.
STATE_PARTS = 16


class StatusAlerts:
    """The alerts stored under ``root``, and what new events are judged by."""

    def __init__(self, spark: SparkSession, learners: DataFrame, sessions: DataFrame, crosswalk: DataFrame, benchmarks: DataFrame, root: str):
        self.spark, self.root = spark, root
        self.dim_learner = cut_lineage(dim_learner(stg_learners(learners)), "learners")
        self.dim_session = cut_lineage(dim_session(stg_curricular_experiences(sessions)), "sessions")
        self.stg_crosswalk = stg_competency_crosswalk(crosswalk)
        self.benchmarks = cut_lineage(benchmarks, "benchmarks")

    def _evidence(self, raw_events: DataFrame) -> DataFrame:
        """Number and sum of the scores that each load time brings a pair."""
        staged = stg_assessment_events(raw_events, keep=("loaded_at",))
        flagged = enriched_events(staged, self.dim_learner, self.dim_session, self.stg_crosswalk)
        expanded = marts.expand_eligible_events(flagged, self.stg_crosswalk, keep=("loaded_at",))
        return expanded.where("competency_domain IS NOT NULL").groupBy(*marts.PAIR_KEYS, "loaded_at").agg(
            F.count("*").alias("n"), F.sum("score_pct").alias("total")
        )

    @staticmethod
    def _newest(state: DataFrame) -> DataFrame:
        return state.groupBy(*marts.PAIR_KEYS).agg(F.max_by(F.struct("n", "total", "version"), "version").alias("last")).select(*marts.PAIR_KEYS, "last.*")

    def _after_each_load(self, evidence: DataFrame, state: DataFrame) -> DataFrame:
        """Every touched pair's running totals and status: its stored state first, then one row per load time."""
        known = self._newest(state.join(evidence, list(marts.PAIR_KEYS), "left_semi"))
        rows = evidence.unionByName(known.drop("version").withColumn("loaded_at", F.lit(None).cast("timestamp_ntz")))
        in_order = Window.partitionBy(*marts.PAIR_KEYS).orderBy(F.asc_nulls_first("loaded_at"))
        so_far = rows.select(*marts.PAIR_KEYS, "loaded_at", *[F.sum(c).over(in_order).alias(c) for c in ("n", "total")])
        judged = null_safe_join(so_far, self.benchmarks, list(marts.PEER_KEYS), "left").withColumns({
            "valid_event_count": F.col("n"),
            "gap_from_cohort_median_pct": F.col("total") / F.col("n") - F.col("cohort_median_score_pct"),
        }).withColumn("status", marts.monitor_status())
        return judged.select(
            *marts.PAIR_KEYS, "loaded_at", "n", "total", "status", F.lag("status", 1, "not_scored").over(in_order).alias("before"),
            F.lead("loaded_at").over(in_order).isNull().alias("is_last"),
        )

    def apply(self, raw_events: DataFrame, batch_id: int) -> None:
        published = snapshots.latest_version(self.spark, self.root)
        if published is not None and batch_id <= published:
            return
        entries = snapshots.read_manifest(self.spark, self.root)
        stored = [e for e in entries if e[0] == "state"]
        state = snapshots.read_parts(self.spark, stored, STATE_SCHEMA)
        found = cut_lineage(self._after_each_load(cut_lineage(self._evidence(raw_events), "new-evidence"), state), "statuses")
        alerts = found.where("loaded_at IS NOT NULL AND status <> before").select(
            *marts.PAIR_KEYS, F.col("loaded_at").alias("alerted_at"), F.col("before").alias("previous_status"), F.col("status").alias("new_status"),
            F.col("n").alias("valid_event_count"),
        )
        newest = found.where("is_last").select(*marts.PAIR_KEYS, "n", "total", F.lit(batch_id).cast("long").alias("version"))
        if len(stored) >= STATE_PARTS:
            newest = self._newest(state.unionByName(newest))
            entries = [e for e in entries if e[0] != "state"]
        for part, table in (("alerts", alerts), ("state", newest)):
            path = snapshots.new_part_path(self.root, f"{part}-{batch_id}")
            table.write.mode("errorifexists").parquet(path)
            entries.append((part, path, None))
        snapshots.publish(self.spark, self.root, batch_id, entries)

    def run(self, landing_dir: str, checkpoint_dir: str) -> DataFrame:
        """Take in every event file that has landed since the last run; all alerts so far."""
        query = (
            event_stream(self.spark, landing_dir, keep=("loaded_at",))
            .writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return self.alerts()

    def alerts(self) -> DataFrame:
        entries = [e for e in snapshots.read_manifest(self.spark, self.root) if e[0] == "alerts"]
        return snapshots.read_parts(self.spark, entries, ALERT_SCHEMA)
