"""Scores freed from session difficulty, so that nobody is flagged for having sat the harder sessions.

A score is taken as a learner effect plus a session effect, fitted by least squares. For given session effects the best
learner effects are plain averages, so only sessions remain unknown. The conjugate gradient method finds them; each of
its steps is one distributed pass over the learners, who are stored with their sessions in one row each. What returns to
the driver are vectors with one number per session of the curriculum, never rows of learners or events.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.quantiles import null_safe_join
from cohortlens.plans import marts
from cohortlens.session import cut_lineage
from cohortlens.sources import store

# Scores are shares of 1; steps smaller than this change nothing that is reported.
SMALLEST_STEP = 1e-12

# Of a batch of learners: session, rows and score total of every cell, where each learner's cells begin, and how many.
Cells = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _per_session(learners: DataFrame, sessions: int, value: Callable[[Cells], np.ndarray], smallest: bool = False) -> np.ndarray:
    """``value`` of every learner's cell, added up by session, or the smallest of them."""
    combine, start = (np.minimum, np.inf) if smallest else (np.add, 0.0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.full(sessions, start)
        for batch in batches:
            if batch.num_rows:
                lists = [batch.column(name) for name in ("sessions", "rows", "totals")]
                offsets = lists[0].offsets.to_numpy()
                index, rows, totals = (column.flatten().to_numpy() for column in lists)
                combine.at(found, index, value((index, rows, totals, offsets[:-1] - offsets[0], np.diff(offsets))))
        touched = np.flatnonzero(found != start)
        yield pa.record_batch([pa.array(touched, pa.int32()), pa.array(found[touched])], ["session", "value"])

    merged = F.min("value") if smallest else F.sum("value")
    found = np.full(sessions, start)
    for session, number in learners.mapInArrow(partial, "session int, value double").groupBy("session").agg(merged).collect():
        found[session] = number
    return found


def _connected(learners: DataFrame, sessions: int) -> np.ndarray:
    """For every session the first session that shared learners connect it with."""
    first = np.arange(sessions)
    while True:
        def neighbours(cells: Cells, first: np.ndarray = first) -> np.ndarray:
            return np.repeat(np.minimum.reduceat(first[cells[0]], cells[3]), cells[4])

        low = _per_session(learners, sessions, neighbours, smallest=True).astype(int)
        if (low == first).all():
            return first
        joined = np.minimum(first, low)
        # What a session is joined to, its whole group is joined to.
        np.minimum.at(joined, first, low)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        first = joined


def _solve(learners: DataFrame, rows: np.ndarray) -> np.ndarray:
    """Session effects by conjugate gradients, each unknown scaled by its number of rows."""

    def left_over(cells: Cells) -> np.ndarray:
        _, n, totals, starts, lengths = cells
        return totals - n * np.repeat(np.add.reduceat(totals, starts) / np.add.reduceat(n, starts), lengths)

    effects, rest = np.zeros(len(rows)), _per_session(learners, len(rows), left_over)
    scaled = rest / rows
    step, size = scaled, rest @ scaled
    while np.abs(scaled).max(initial=0) > SMALLEST_STEP:
        def expected(cells: Cells, step: np.ndarray = step) -> np.ndarray:
            index, n, _, starts, lengths = cells
            return n * np.repeat(np.add.reduceat(n * step[index], starts) / np.add.reduceat(n, starts), lengths)

        change = rows * step - _per_session(learners, len(rows), expected)
        length = size / (step @ change)
        effects, rest = effects + length * step, rest - length * change
        scaled = rest / rows
        size, before = rest @ scaled, size
        step = scaled + size / before * step
    return effects


def session_effects(evidence: DataFrame) -> DataFrame:
    """``(session_id, effect, evidence_rows)``: how far scores in a session lie above what its learners score elsewhere.

    ``evidence`` has ``learner_id, session_id, score_pct``. Where no learners connect two groups of sessions, each group's
    effects average 0 over its own rows.
    """
    cells = cut_lineage(evidence.groupBy("learner_id", "session_id").agg(F.count("*").alias("n"), F.sum("score_pct").alias("total")), "cells")
    # One row per session of the curriculum.
    counted = sorted(cells.groupBy("session_id").agg(F.sum("n")).collect())
    schema = "session_id string, effect double, evidence_rows long"
    if not counted:
        return evidence.sparkSession.createDataFrame([], schema)
    numbers = evidence.sparkSession.createDataFrame([(s, i) for i, (s, _) in enumerate(counted)], "session_id string, number int")
    listed = F.sort_array(F.collect_list(F.struct("number", "n", "total"))).alias("cells")
    learners = cut_lineage(cells.join(numbers, "session_id").groupBy("learner_id").agg(listed).select(
        F.col("cells.number").alias("sessions"), F.col("cells.n").alias("rows"), F.col("cells.total").alias("totals")
    ), "learners-with-sessions")

    rows = np.array([n for _, n in counted], float)
    effects, group = _solve(learners, rows), _connected(learners, len(rows))
    means = np.bincount(group, rows * effects) / np.maximum(np.bincount(group, rows), 1)
    found = [(s, float(e), n) for (s, n), e in zip(counted, effects - means[group], strict=True)]
    return evidence.sparkSession.createDataFrame(found, schema)


def adjusted_progression(
    mart: DataFrame, grid: DataFrame, evidence: DataFrame, stg_crosswalk: DataFrame, out_dir: str
) -> DataFrame:
    """The mart's pairs with average, median and status from scores less their session's effect.

    The effects are stored under ``out_dir`` as the table ``session_effects``.
    """
    stored = {}
    store.write_model_tables(evidence.sparkSession, [("session_effects", session_effects(evidence))], out_dir, stored=stored.__setitem__)
    adjusted = evidence.join(stored["session_effects"].select("session_id", "effect"), "session_id").withColumn(
        "score_pct", F.col("score_pct") - F.col("effect")
    )
    scores = cut_lineage(marts.learner_competency_scores(marts.expand_eligible_events(adjusted, stg_crosswalk)), "adjusted-scores")
    new = marts.progression_mart(grid, scores, marts.cohort_competency_benchmarks(scores)).select(
        "learner_id", "competency_domain", F.col("learner_avg_score_pct").alias("adjusted_avg_score_pct"),
        F.col("cohort_median_score_pct").alias("adjusted_median_score_pct"), F.col("monitor_status").alias("adjusted_status"),
    )
    return null_safe_join(mart.select(*marts.PAIR_KEYS, "valid_event_count", "monitor_status"), new, ["learner_id", "competency_domain"])
