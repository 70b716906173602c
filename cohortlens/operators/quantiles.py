"""Exact and approximate medians per group that never gather a group into one task.

``median`` in Spark SQL keeps every value of a group in one aggregation buffer, which fails when
one group (a cohort, say) holds billions of values. ``exact_median`` range-partitions the values by
(group, value, row hash) instead, so a large group is spread over many tasks in sorted runs. Each
task reports how many values of each group it holds; prefix sums over those small counts give every
value its global rank within its group; the one or two middle ranks are then selected and averaged.
Memory per task is bounded by its partition, whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

ROWS_PER_PARTITION = 1_000_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the keys appear once, from ``left``."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    median_col: str = "median",
    count_col: str = "n",
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Exact median of ``value_col`` per group, with the number of non-NULL values.

    For an even count the median is the mean of the two middle values (0.1, 0.2, 0.4, 0.9 give
    0.3). Groups with no non-NULL value are absent. The sorted values are stored in the shared
    folder, so the counting pass and the selecting pass see identical partitions even if an
    executor is lost in between.
    """
    groups = list(group_cols)
    # A hash of the whole input row breaks ties, so even a group whose values are all equal is
    # spread over many range partitions instead of landing in one task.
    values = df.select(
        *groups, F.col(value_col).alias("__v"), F.xxhash64(*df.columns).alias("__tie")
    ).where(F.col("__v").isNotNull())
    # The number of partitions follows the number of values.
    parts = 1 + values.count() // rows_per_partition
    ranged = values.repartitionByRange(parts, *groups, "__v", "__tie").sortWithinPartitions(
        *groups, "__v", "__tie"
    )
    indexed = cut_lineage(ranged.withColumn("__id", F.monotonically_increasing_id()).select(
        *groups,
        "__v",
        F.shiftright("__id", _ROW_BITS).alias("__part"),
        (F.col("__id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("__pos"),
    ))

    # One row per (partition, group): at most partitions + groups rows.
    runs = indexed.groupBy("__part", *groups).agg(
        F.count(F.lit(1)).alias("__run"), F.min("__pos").alias("__first")
    )
    by_group = Window.partitionBy(*groups).orderBy("__part")
    runs = runs.select(
        "__part",
        *groups,
        "__first",
        (F.sum("__run").over(by_group) - F.col("__run")).alias("__before"),
        F.sum("__run").over(Window.partitionBy(*groups)).alias("__n"),
    )
    keyed = null_safe_join(indexed, runs, ["__part", *groups])
    rank = F.col("__before") + (F.col("__pos") - F.col("__first")) + 1
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    middle = keyed.where((rank == lo) | (rank == hi))
    return middle.groupBy(*groups).agg(
        F.avg("__v").alias(median_col), F.first("__n").cast("bigint").alias(count_col)
    )


def approx_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    median_col: str = "median",
    count_col: str = "n",
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch, with the exact count.

    The rank error is at most n / ``accuracy`` (0.01% by default); memory per group is bounded by
    the sketch, independent of the group's size.
    """
    v = F.col(value_col)
    return (
        df.where(v.isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.percentile_approx(v, 0.5, accuracy).alias(median_col),
            F.count(v).alias(count_col),
        )
    )
