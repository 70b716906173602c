"""The assessment model as one object: raw sources in, the thirteen model tables out.

``AssessmentModel`` wires the staging, dimension, fact and mart operators together. Each table is
built lazily, once per model. Only the per-pair scores are stored on the way, since the benchmark and
the mart both read them. A build hands every table back once it is stored (``continue_from``), so that
later tables read the stored rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans import dimensions, facts, marts, staging
from cohortlens.session import cut_lineage
from cohortlens.sources.raw import read_sources


_STORED_AS = {
    "raw_learners": "raw_learners",
    "raw_curricular_experiences": "raw_sessions",
    "raw_competency_crosswalk": "raw_crosswalk",
    "raw_assessment_events": "raw_events",
    "stg_learners": "stg_learners",
    "stg_curricular_experiences": "stg_sessions",
    "stg_competency_crosswalk": "stg_crosswalk",
    "stg_assessment_events": "stg_events",
    "dim_learner": "dim_learner",
    "dim_session": "dim_session",
    "dim_competency": "dim_competency",
    "fact_assessment_event": "fact",
    "mart_learner_competency_progression": "mart",
}


class AssessmentModel:
    """Staged, conformed, flagged and benchmarked views of the four raw sources."""

    def __init__(
        self,
        learners: DataFrame,
        sessions: DataFrame,
        crosswalk: DataFrame,
        events: DataFrame,
        require_known_session: bool = False,
    ):
        self.raw_learners = learners
        self.raw_sessions = sessions
        self.raw_crosswalk = crosswalk
        self.raw_events = events
        self.require_known_session = require_known_session

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **options) -> AssessmentModel:
        raw = read_sources(spark, folder)
        return cls(
            raw["learners"], raw["curricular_experiences"], raw["competency_crosswalk"],
            raw["assessment_events"], **options,
        )

    @property
    def spark(self) -> SparkSession:
        return self.raw_events.sparkSession

    # Staging

    @cached_property
    def stg_learners(self) -> DataFrame:
        return staging.stg_learners(self.raw_learners)

    @cached_property
    def stg_sessions(self) -> DataFrame:
        return staging.stg_curricular_experiences(self.raw_sessions)

    @cached_property
    def stg_crosswalk(self) -> DataFrame:
        return staging.stg_competency_crosswalk(self.raw_crosswalk)

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_assessment_events(self.raw_events)

    # Dimensions

    @cached_property
    def dim_learner(self) -> DataFrame:
        return dimensions.dim_learner(self.stg_learners)

    @cached_property
    def dim_session(self) -> DataFrame:
        return dimensions.dim_session(self.stg_sessions)

    @cached_property
    def dim_competency(self) -> DataFrame:
        return dimensions.dim_competency(self.stg_crosswalk)

    # Fact

    @cached_property
    def enriched_events(self) -> DataFrame:
        return facts.enriched_events(
            self.stg_events,
            self.dim_learner,
            self.dim_session,
            self.stg_crosswalk,
            require_known_session=self.require_known_session,
        )

    @property
    def fact(self) -> DataFrame:
        return facts.fact_assessment_event(self.enriched_events)

    # Mart

    @cached_property
    def coverage_grid(self) -> DataFrame:
        return marts.coverage_grid(self.dim_learner, self.dim_competency)

    @cached_property
    def expanded_events(self) -> DataFrame:
        return marts.expand_eligible_events(self.enriched_events, self.stg_crosswalk)

    @cached_property
    def scores(self) -> DataFrame:
        """One row per (learner, cohort, competency), checkpointed: the benchmark median and the
        mart's grid join both read it, so the event pipeline runs once."""
        return cut_lineage(marts.learner_competency_scores(self.expanded_events))

    @cached_property
    def benchmarks(self) -> DataFrame:
        return marts.cohort_competency_benchmarks(self.scores)

    @cached_property
    def approx_benchmarks(self) -> DataFrame:
        return marts.cohort_competency_benchmarks(self.scores, approximate=True)

    @cached_property
    def mart(self) -> DataFrame:
        return marts.progression_mart(self.coverage_grid, self.scores, self.benchmarks)

    def continue_from(self, name: str, stored: DataFrame) -> None:
        """Read a stored table from now on instead of computing it again."""
        if name == "fact_assessment_event":
            self.enriched_events = stored.join(
                self.dim_learner.select("learner_id", F.col("cohort_year").alias("__cohort_year")).hint("shuffle_hash"), "learner_id", "left"
            )
        elif name in _STORED_AS:
            setattr(self, _STORED_AS[name], stored)

    def tables(self) -> Iterator[tuple[str, DataFrame]]:
        """The thirteen model tables by their stored names, each after those it is made from."""
        for name, attribute in _STORED_AS.items():
            yield name, getattr(self, attribute)
