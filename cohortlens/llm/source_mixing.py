"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A document's expected number of copies is its
source's target over its source's size, so it is the same for all documents of a source. Walking
through a source's documents, the expected copies are summed up from one random offset, and a
document is emitted once for every whole number that the sum passes. Nothing is drawn per
document: a source misses its expected number of copies by less than one. Documents are walked by
size, so neighbours are alike and the words taken come near the target too. In a small source one
long document can still decide, so each source takes the best of a few random offsets.

The running sum is split: documents of one source and size, dealt further by a hash, form small
steps whose totals are summed first. No task ever holds a whole source.

Defined results: NULL and blank texts have size 0 and are taken like any other document; a NULL
source is a source; repeated rows are documents of their own; a source without words has target 0;
an empty table gives an empty mix. An input column named like an added one is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import word_count
from cohortlens.session import cut_lineage

STEPS_PER_SIZE = 16
OFFSETS_TRIED = 16


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    Sources in code-point order, NULL last, take the weights in turn. Together they share
    ``share`` times all words; none gets more than ``max_repeats`` times its own size, and what it
    can't use goes to the others by weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighed = weighed.withColumn("cap", max_repeats * F.col("source_size"))
    # Sources fill up in the order of cap / weight. The level reached once the earlier ones are full
    # rises up to the first source that stays below its cap, and falls after it.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    budget = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", budget / open_weight)
    return levels.select(
        "source", "source_size", F.least("cap", F.col("w") * F.max("level").over(everything)).alias("target")
    )


def _random_offset(seed: int, turn: int, source: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), source), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _best_offsets(steps: DataFrame, seed: int) -> DataFrame:
    """``(source, offset)``: of the offsets tried, the one that takes the words nearest the target."""
    passed = lambda u: F.floor(u + F.col("rate") * (F.col("before") + F.col("n"))) - F.floor(u + F.col("rate") * F.col("before"))
    tried = [_random_offset(seed, i, F.col("source")) for i in range(OFFSETS_TRIED)]
    words = steps.groupBy("source").agg(
        F.first("target").alias("target"), *[F.sum(F.col("size") * passed(u)).alias(f"w{i}") for i, u in enumerate(tried)]
    )
    misses = F.array(*[F.struct(F.abs(F.col(f"w{i}") - F.col("target")), u) for i, u in enumerate(tried)])
    return words.select("source", F.array_min(misses)["col2"].alias("offset"))


def sample_copies(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 or more).

    The same rows and seed give the same copies however the rows are partitioned.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in documents.columns if c not in added]
    rest = [F.col(c) for c in kept if c not in (text, source)]
    order = F.xxhash64(F.lit(seed), text, *rest) if rest else F.xxhash64(F.lit(seed), text)
    rows = documents.select(
        *kept,
        F.col(source).alias("__source"),
        word_count(F.col(text)).alias("size"),
        order.alias("__order"),
    ).withColumn("__step", F.shiftrightunsigned("__order", 60))
    assert STEPS_PER_SIZE == 1 << 4  # the top four bits of the order
    key = ["__source", "size", "__step"]
    steps = rows.groupBy(F.col("__source").alias("source"), "size", F.col("__step").alias("step")).agg(
        F.count("*").alias("n")
    )
    sizes = steps.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    earlier = Window.partitionBy("source").orderBy("size", "step").rowsBetween(Window.unboundedPreceding, -1)
    steps = _join_sources(steps.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), targets)
    steps = cut_lineage(steps, "mixing-steps")
    steps = _join_sources(steps, cut_lineage(_best_offsets(steps, seed), "mixing-offsets"))
    within = Window.partitionBy(*key).orderBy("__order")
    ranked = rows.withColumn("__rank", F.row_number().over(within)).alias("r")
    joined = ranked.join(
        steps.alias("s"),
        F.col("r.__source").eqNullSafe(F.col("s.source"))
        & (F.col("r.size") == F.col("s.size"))
        & (F.col("r.__step") == F.col("s.step")),
    )
    upto = lambda n: F.floor(F.col("s.offset") + F.col("s.rate") * n)
    place = F.col("s.before") + F.col("r.__rank")
    return joined.select(
        *[F.col(f"r.`{c}`") for c in kept],
        "r.size",
        "s.source_size",
        "s.target",
        (upto(place) - upto(place - 1)).alias("copies"),
    )


def _join_sources(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.join(right.withColumnRenamed("source", "__other"), F.col("source").eqNullSafe(F.col("__other"))).drop("__other")


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the documents' own columns, each row as often as it is taken."""
    taken = sample_copies(documents, **options).where("copies > 0")
    repeated = taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in documents.columns])
