"""Connected components of an undirected edge list, as distributed joins and aggregations.

The alternating large-star / small-star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) reaches a star around each component's smallest node in a
logarithmic number of rounds. Each round is two aggregations and two joins over the edge list,
so a node of very high degree (an email shared by millions of records) is handled by map-side
minimums and skew-split joins, never by gathering its neighbours in one task. Every round is
checkpointed, which keeps the lineage short and makes rounds survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Every neighbour larger than u is linked to the smallest node of u's closed neighbourhood.
    sym = _symmetric(edges)
    low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return sym.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient edges from larger to smaller; u and its smaller neighbours are linked to their minimum.
    down = _symmetric(edges).where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v")))


def _canonical(edges: DataFrame) -> DataFrame:
    # Store each undirected edge once, smaller node second, without self loops or repeats.
    return (
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    # Edges are distinct, so their number and the sum of their hashes tell two edge lists apart.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    max_rounds: int = 64,
) -> DataFrame:
    """``(node, component)`` for every node that has an edge; ``component`` is the smallest node
    (by the column type's order) of its connected component. NULL endpoints are ignored."""
    current = cut_lineage(_canonical(
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
            F.col("u").isNotNull() & F.col("v").isNotNull()
        )
    ))
    before = _fingerprint(current)
    for _ in range(max_rounds):
        nxt = cut_lineage(_canonical(_small_star(_canonical(_large_star(current)))))
        state, current = _fingerprint(nxt), nxt
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    sym = _symmetric(current)
    return sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component")).select(
        F.col("u").alias("node"), "component"
    )
