"""The lookup joins of the fact: they add a flag or a count and never multiply rows.

The looked-up side is broadcast, one short row per key. So ``df`` stays where it is, however large it
is; use these for keys of the curriculum, not for keys as numerous as learners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_missing(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: true when ``df[key]`` is NULL or absent from ``keys[key]``.

    ``keys`` is reduced to its distinct non-NULL keys first, so duplicates never multiply rows.
    """
    marker = f"__{flag}_hit"
    present = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(marker, F.lit(True))
    return df.join(F.broadcast(present), key, "left").withColumn(flag, F.col(marker).isNull()).drop(marker)


def count_matches(df: DataFrame, other: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: how many ``other`` rows share ``df[key]`` (0 when none or NULL).

    ``other`` is aggregated to one row per key before the join, so ``df`` keeps its grain.
    """
    counts = other.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return df.join(F.broadcast(counts), key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint")))
