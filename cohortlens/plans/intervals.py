"""How sure a gap is: the interval it spans when each learner's evidence is drawn anew.

Bootstrap with 1,000 redraws. In each, every pair of learner and competency draws as many scores as it has from its own,
with replacement, and cohort medians and gaps follow from the new averages. The draws for each number of scores are made
once per task, as long tables of weights; a hash of the pair says where its own begin. So reruns agree, and any task can
repeat a pair's redraws instead of storing them.

The median of every redraw is exact, yet only averages near the middle are shuffled. A trial redraw tells where the
middle lies; of all other averages it is enough to count those below. The share that travels falls with the root of the
number of learners.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens import config
from cohortlens.operators.quantiles import null_safe_join
from cohortlens.plans.marts import PAIR_KEYS, PEER_KEYS
from cohortlens.session import cut_lineage

REDRAWS = 1000
INTERVAL = (0.05, 0.95)
# Distances from the middle, as shares of all learners, at which the trial redraw is cut.
MARGINS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4)
# Ranks move by the root of the number of learners between redraws; so many times that is never seen.
SPREAD = 4.0
# Pairs with more scores than this draw for themselves.
_SHARED_DRAWS = 64
_WEIGHTS = 1 << 18
_PAIRS_AT_ONCE = 1000


@cache
def _draws(n: int) -> np.ndarray:
    """Weights of ``n`` scores in many redraws, one redraw a row: how often each is drawn, divided by ``n``."""
    redraws = REDRAWS + _WEIGHTS // n
    return np.random.default_rng(n).multinomial(n, np.full(n, 1 / n), redraws) / n


def redrawn_averages(scores: np.ndarray, seed: int, redraws: int = REDRAWS) -> np.ndarray:
    """Averages of a pair's scores, each drawn with replacement as often as there are scores."""
    n = len(scores)
    if n > _SHARED_DRAWS:
        values, counts = np.unique(scores, return_counts=True)
        return np.random.default_rng(seed % 2**64).multinomial(n, counts / n, redraws) @ values / n
    start = seed % (_WEIGHTS // n)
    return _draws(n)[start : start + redraws] @ scores


def _score_counts(expanded: DataFrame, min_events: int) -> DataFrame:
    """Each pair's distinct scores with their number, which is short however many events a learner has."""
    counted = expanded.where(F.col("competency_domain").isNotNull()).groupBy(*PAIR_KEYS, "score_pct").agg(F.count("*").alias("n"))
    listed = F.sort_array(F.collect_list(F.struct("score_pct", "n")))
    pairs = counted.groupBy(*PAIR_KEYS).agg(listed.alias("scores"), F.sum("n").alias("rows")).where(F.col("rows") >= min_events)
    return pairs.select(
        *PAIR_KEYS, F.xxhash64(*PAIR_KEYS).alias("seed"), F.col("scores.score_pct").alias("scores"), F.col("scores.n").alias("counts")
    )


def _averages(rows: pd.DataFrame, redraws: int = REDRAWS) -> np.ndarray:
    """One row of redrawn averages for each pair."""
    found = np.empty((len(rows), redraws))
    if len(rows):
        scores = np.repeat(np.concatenate(rows.scores.to_numpy()), np.concatenate(rows.counts.to_numpy()))
        ends = np.cumsum([counts.sum() for counts in rows.counts]).tolist()
        for i, (start, end, seed) in enumerate(zip([0, *ends], ends, rows.seed.tolist(), strict=False)):
            found[i] = redrawn_averages(scores[start:end], seed, redraws)
    return found


def _trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield batch[list(PEER_KEYS)].assign(average=_averages(batch, 1)[:, 0])


def _near_the_middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per redraw, the averages between ``low`` and ``high`` and the number of those below."""
    for batch in batches:
        for (cohort, competency), rows in batch.to_pandas().groupby(list(PEER_KEYS), dropna=False):
            averages, low, high = _averages(rows).T, rows.low.iloc[0], rows.high.iloc[0]
            near = (averages >= low) & (averages <= high)
            ends = np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "cohort_year": pa.array([cohort] * REDRAWS, pa.string()), "competency_domain": pa.array([competency] * REDRAWS, pa.string()),
                "redraw": pa.array(range(REDRAWS), pa.int32()), "below": (averages < low).sum(axis=1),
                "near": pa.ListArray.from_arrays(ends, averages[near]),
            })


def redrawn_medians(pairs: DataFrame, spread: float = SPREAD) -> DataFrame:
    """``(cohort_year, competency_domain, medians)``: the exact cohort median of every redraw."""
    cuts = [0.5 - m for m in reversed(MARGINS)] + [0.5 + m for m in MARGINS]
    trial = pairs.select(*PEER_KEYS, "seed", "scores", "counts").mapInPandas(_trial, "cohort_year string, competency_domain string, average double")
    groups = trial.groupBy(*PEER_KEYS).agg(F.count("*").alias("learners"), F.percentile_approx("average", cuts, 100_000).alias("cuts"))
    wanted = F.array_position(F.transform(F.array(*map(F.lit, MARGINS)), lambda m: m >= spread / F.sqrt("learners")), F.lit(True)).cast("int")
    found = wanted > 0
    groups = cut_lineage(groups.select(
        *PEER_KEYS, "learners",
        F.when(found, F.get("cuts", len(MARGINS) - wanted)).otherwise(float("-inf")).alias("low"),
        F.when(found, F.get("cuts", len(MARGINS) + wanted - 1)).otherwise(float("inf")).alias("high"),
    ), "middles")
    near = null_safe_join(pairs, groups.drop("learners"), PEER_KEYS).select(*PEER_KEYS, "seed", "scores", "counts", "low", "high").mapInArrow(
        _near_the_middle, "cohort_year string, competency_domain string, redraw int, below long, near array<double>"
    )
    ranked = near.groupBy(*PEER_KEYS, "redraw").agg(F.sum("below").alias("below"), F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    ranked = null_safe_join(ranked, groups.select(*PEER_KEYS, "learners"), PEER_KEYS)
    middle = [F.get("near", (F.floor((F.col("learners") + odd) / 2) - 1 - F.col("below")).cast("int")) for odd in (1, 2)]
    medians = ranked.select(*PEER_KEYS, "redraw", ((middle[0] + middle[1]) / 2).alias("median"))
    return medians.groupBy(*PEER_KEYS).agg(F.sort_array(F.collect_list(F.struct("redraw", "median"))).alias("found")).select(
        *PEER_KEYS, F.col("found.median").alias("medians")
    )


def gap_intervals(mart: DataFrame, expanded: DataFrame, min_events: int = config.MIN_BENCHMARK_EVENTS) -> DataFrame:
    """Judged mart pairs with the 5th and 95th percentile of their gap over all redraws."""
    # Sorted by peers, so that a batch of rows has few groups of them.
    pairs = cut_lineage(_score_counts(expanded, min_events).sortWithinPartitions(*PEER_KEYS), "score-counts")
    spread = SPREAD
    while True:
        # One row per cohort and competency.
        medians = {(r.cohort_year, r.competency_domain): np.array(r.medians, float) for r in redrawn_medians(pairs, spread).collect()}
        if not any(np.isnan(m).any() for m in medians.values()):
            break
        # A median lay outside the averages that were kept: keep more.
        spread *= 4

    def intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = [int(share * REDRAWS) for share in INTERVAL]
        for batch in batches:
            for at in range(0, len(batch), _PAIRS_AT_ONCE):
                part = batch.iloc[at : at + _PAIRS_AT_ONCE]
                gaps = _averages(part) - np.array([medians[key] for key in zip(part.cohort_year, part.competency_domain, strict=True)])
                low, high = np.partition(gaps, places, axis=1)[:, places].T
                yield part[list(PAIR_KEYS)].assign(gap_low_pct=low, gap_high_pct=high)

    schema = "learner_id string, cohort_year string, competency_domain string, gap_low_pct double, gap_high_pct double"
    judged = mart.where(F.col("monitor_status").isin("strength", "on_track", "monitor"))
    return judged.join(pairs.mapInPandas(intervals, schema), list(PAIR_KEYS)).select(
        *PAIR_KEYS, "valid_event_count", "gap_from_cohort_median_pct", "monitor_status", "gap_low_pct", "gap_high_pct"
    )
