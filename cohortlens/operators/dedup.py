"""Group-wise lineage and conflict summaries, and choosing one record per key.

All of these are plain aggregations with map-side combining, so a key that holds a large share of
the rows is reduced on every task before it is shuffled; no window ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens import config


def joined_variants(values: Column, sep: str = config.VARIANT_SEPARATOR) -> Column:
    """Sorted distinct values of an array (from ``collect_set``) joined as text; NULL when empty.

    Strings sort by their UTF-8 bytes, so case and padding variants stay apart.
    """
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def source_variants(column: str, sep: str = config.VARIANT_SEPARATOR) -> Column:
    """Aggregate: the distinct non-NULL values of ``column`` in a group, sorted and joined."""
    return joined_variants(F.collect_set(column), sep)


def has_conflict(*columns: str) -> Column:
    """Aggregate: true when any of ``columns`` has more than one distinct non-NULL value."""
    tests = [F.size(F.collect_set(c)) > 1 for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def latest_record(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` descending, NULLs last at each level.

    It is the maximum of a struct of the ordering columns (NULL is below every value in struct
    order), with ``payload`` columns carried as final tie-breakers. Rows equal in every compared
    column are interchangeable.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fields = list(order) + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in fields])
