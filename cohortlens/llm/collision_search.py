"""Nearest neighbours by collision-counting hashing.

Every vector is projected on random lines, one number per line, and each line's numbers are sorted.
A query opens a window around its own number on every line; vectors that lie in the windows of
enough lines are likely near and get compared with the query itself. Windows widen with the search
radius (virtual rehashing: the sorted arrays stay, only the windows grow) until the wanted number of
neighbours lies within the radius. For vectors within the radius, windows and threshold are set so
that each is counted often enough with a probability of ``FOUND``.

Vectors are dealt to blocks and queries to batches, both by a hash and of bounded size. Each pair of
block and batch is one group of work; the best of all blocks are merged per query. So no task holds
all vectors or all queries, and a lost executor costs its groups alone.

Defined results: vectors that are NULL, zero or hold NULL or non-finite components are neither
queries nor results; a query never finds the row with its own ID; ties go to the smaller ID; with
fewer than ``k`` candidates all are returned; of rows that repeat an ID the largest vector counts;
vectors of different lengths fail.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.vectors import block_of, unit_rows, usable_vectors
from cohortlens.session import cut_lineage

LINES = 32
FOUND = 0.995
# No two unit vectors are further apart than the last radius.
RADII = (0.2, 0.3, 0.45, 0.6, 0.75, 0.9, 1.05, 1.15, 1.25, 1.4, 2.0)
ROUNDING = 1e-12
BLOCK_ROWS = 8192
BATCH_QUERIES = 1024


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, rows: np.ndarray, lines: int = LINES, seed: int = 11) -> None:
        self.rows = rows
        self.axes = np.random.default_rng(seed).standard_normal((rows.shape[1], lines))
        places = rows @ self.axes
        self.order = np.argsort(places, axis=0).T.copy()
        self.sorted = np.sort(places, axis=0).T.copy()
        # A vector at distance r differs from the query by a normal variable of deviation r on each line.
        inside = 2 * NormalDist().cdf(1.0) - 1
        spread = math.sqrt(lines * inside * (1 - inside))
        self.enough = math.floor(lines * inside - NormalDist().inv_cdf(FOUND) * spread)

    def windows(self, queries: np.ndarray) -> np.ndarray:
        """``[query, radius, line, side]``: where each window begins and ends in the sorted arrays."""
        centres, radii = queries @ self.axes, np.array(RADII)
        ends = np.empty((len(queries), len(radii), len(self.sorted), 2), np.int64)
        for j, places in enumerate(self.sorted):
            ends[:, :, j, 0] = np.searchsorted(places, centres[:, j, None] - radii)
            ends[:, :, j, 1] = np.searchsorted(places, centres[:, j, None] + radii, "right")
        return ends

    def nearest(self, query: np.ndarray, windows: np.ndarray, k: int, own: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of at least the ``k`` nearest rows found, without the row ``own``."""
        counts = np.zeros(len(self.rows), np.int64)
        cosines = np.full(len(self.rows), -np.inf)
        checked = np.zeros(len(self.rows), bool)
        inner = None
        for radius, window in zip(RADII, windows.tolist(), strict=True):
            # Only what the wider windows add is counted.
            if inner is None:
                rings = [self.order[j, a:b] for j, (a, b) in enumerate(window)]
            else:
                rings = [self.order[j, a:b] for j, (w, i) in enumerate(zip(window, inner, strict=True)) for a, b in ((w[0], i[0]), (i[1], w[1])) if a < b]
            inner = window
            if rings:
                counts += np.bincount(np.concatenate(rings), minlength=len(counts))
            last = radius == RADII[-1]
            new = np.flatnonzero(~checked & (last | (counts >= self.enough)))
            if len(new):
                checked[new] = True
                cosines[new] = self.rows[new] @ query
                if own >= 0:
                    cosines[own] = -np.inf
            found = np.flatnonzero(cosines > -np.inf)
            if len(found) >= k:
                kth = np.partition(cosines[found], -k)[-k]
                if last or 2 - 2 * kth <= radius * radius:
                    found = found[cosines[found] >= kth - ROUNDING]
                    break
        # Products of whole matrices round by their shape. Summed row by row, equal vectors get equal cosines in every block.
        return found, (self.rows[found] * query).sum(axis=1)


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding",
    block_rows: int = BLOCK_ROWS, batch_queries: int = BATCH_QUERIES,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of the largest cosine for every query row."""
    marked = usable_vectors(table.withColumn("__query", is_query), vec_id, embedding)
    queries = usable_vectors(table.where(is_query), vec_id, embedding).select("vec_id").distinct()
    one_each = marked.groupBy("vec_id").agg(F.max("x").alias("x"))
    vectors = cut_lineage(one_each.join(queries.withColumn("asks", F.lit(True)), "vec_id", "left"), "vectors")
    rows, asking = vectors.agg(F.count("*"), F.count("asks")).first()
    blocks, batches = max(1, math.ceil(rows / block_rows)), max(1, math.ceil(asking / batch_queries))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.select("vec_id", "x", block_of("vec_id", blocks).alias("block"), every(batches).alias("batch"))
    asked = vectors.where("asks").select("vec_id", "x", every(blocks).alias("block"), block_of("vec_id", batches).alias("batch"))
    id_type = vectors.schema["vec_id"].dataType
    schema = T.StructType([
        T.StructField("query_id", id_type), T.StructField("vec_id", id_type), T.StructField("score", T.DoubleType())
    ])

    def search(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(block) and len(batch):
            ids = block["vec_id"].to_numpy()
            place = {v: i for i, v in enumerate(ids)}
            index = CollisionIndex(unit_rows(block["x"]))
            queries = unit_rows(batch["x"])
            for query_id, query, windows in zip(batch["vec_id"], queries, index.windows(queries), strict=True):
                near, cosines = index.nearest(query, windows, k, place.get(query_id, -1))
                # Largest cosine first, ties to the smaller ID; only k of a block can matter.
                best = np.lexsort((ids[near], -cosines))[:k]
                parts.extend(zip([query_id] * len(best), ids[near[best]], cosines[best], strict=True))
        return pd.DataFrame(parts, columns=["query_id", "vec_id", "score"])

    found = held.groupBy("block", "batch").cogroup(asked.groupBy("block", "batch")).applyInPandas(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
