"""Vectors as unit-length rows, and their storage in blocks that tasks read as arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``(vec_id, x)`` of rows whose vector has a direction: not NULL, not zero, all components finite."""
    x = F.col("x")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    given = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("x"))
    return given.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite & F.exists(x, lambda v: v != 0))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), np.float64)
    # Scaling by the largest component first keeps squares of tiny and huge values in range.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def first_members(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's connected component."""
    root = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(reach, root, len(root)).min(axis=1)
        if (lower == root).all():
            return root
        root = lower
