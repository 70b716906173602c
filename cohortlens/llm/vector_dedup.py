"""Find near-duplicate vectors with a neighbour graph refined by NN-descent.

1. Equal vectors become one, with their number as its weight.
2. Random hyperplanes cut the vectors into small cells, several times over. All pairs of a cell are
   compared, which gives each vector a first list of neighbours.
3. NN-descent: a vector, its neighbours and those that list it are compared with each other, since a
   neighbour's neighbour is likely a neighbour. Each round keeps the best of old and new, and rounds go on until
   few lists change. So pairs of a dense region that no cell compared still find each other.
4. Pairs at or above the threshold are links, and links make components. Lists are short, and those of
   dense regions are saturated: a saturated list may miss links. So lists are enlarged to the whole
   component, in pairs of blocks, and links are counted there in full.
5. The result is audited: random vectors are compared with all vectors until enough of them have links, and each
   of these counts alike, whatever the size of its group. While too few links were found, more cells and rounds
   follow. If they don't suffice, all vectors are compared with all.

Cells, neighbourhoods and components are all dealt in groups of bounded size.

Defined results: vectors that are NULL, zero or hold NULL or non-finite components link with nothing;
repeated rows of one ID count once, with the largest vector; an empty table gives no rows; other columns
are not carried.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.vectors import first_members, unit_rows, usable_vectors
from cohortlens.operators.graph import connected_components
from cohortlens.session import cut_lineage

NEIGHBOURS = 8
CUTS = 10
CELL_ROWS = 128
PIVOTS_PER_GROUP = 512
BLOCK_ROWS = 512
AUDITED = 400
COMPARED_AT_ONCE = 2000
SETTLED = 0.01
WANTED_RECALL = 0.99
MAX_PASSES = 4

_EDGES = "u long, v long, sim double, linked boolean"
log = logging.getLogger(__name__)


def _compare(ids: np.ndarray, rows: np.ndarray, floors: np.ndarray, threshold: float, keep: int) -> list[tuple[np.ndarray, ...]]:
    """A group's best pairs above each member's floor, and one link per member to its component's first."""
    sims = rows @ rows.T
    linked = sims >= threshold
    np.fill_diagonal(sims, -2.0)
    np.fill_diagonal(linked, False)
    keep = min(keep, len(ids) - 1)
    best = np.argpartition(-sims, keep - 1, axis=1)[:, :keep]
    top = np.take_along_axis(sims, best, axis=1)
    u, k = np.nonzero(top > floors[:, None])
    root = first_members(linked) if linked.any() else np.arange(len(ids))
    bound = np.flatnonzero(root != np.arange(len(ids)))
    return [
        (ids[u], ids[best[u, k]], top[u, k], np.zeros(len(u), bool)),
        (ids[bound], ids[root[bound]], np.ones(len(bound)), np.ones(len(bound), bool)),
    ]


def _edge_table(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[], [], [], []]
    return pd.DataFrame(dict(zip(("u", "v", "sim", "linked"), columns, strict=True))).drop_duplicates(["u", "v", "linked"])


def _cells(vectors: DataFrame, rows: int, seed: int, threshold: float) -> DataFrame:
    """Edges among the vectors of each hyperplane cell, for ``CUTS`` random sets of planes."""
    planes = max(1, math.ceil(math.log2(max(2, rows / CELL_ROWS))) + 1)

    def codes(batches):
        for batch in batches:
            unit = unit_rows(batch["x"])
            axes = np.random.default_rng(seed).standard_normal((unit.shape[1], CUTS * planes))
            bits = (unit @ axes > 0).reshape(len(unit), CUTS, planes)
            code = bits @ (1 << np.arange(planes, dtype=np.int64))
            yield pd.DataFrame({"id": np.repeat(batch["id"].to_numpy(), CUTS), "cell": (code * CUTS + np.arange(CUTS)).ravel()})

    coded = cut_lineage(vectors.mapInPandas(codes, "id long, cell long"), "vector-cells")
    # A dense region fills a cell; it is dealt further, differently in every set of planes.
    sizes = coded.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("parts"))
    dealt = coded.join(sizes, "cell").select(
        "id", "cell", F.pmod(F.xxhash64("id", "cell", F.lit(seed)), F.col("parts")).alias("part")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        if len(group) < 2:
            return _edge_table([])
        floors = np.full(len(group), -2.0)
        return _edge_table(_compare(group["id"].to_numpy(), unit_rows(group["x"]), floors, threshold, NEIGHBOURS))

    return dealt.join(vectors.select("id", "x"), "id").groupBy("cell", "part").applyInPandas(compare, _EDGES)


def _best_lists(edges: DataFrame) -> DataFrame:
    order = Window.partitionBy("u").orderBy(F.desc("sim"), "v")
    near = edges.where(~F.col("linked")).groupBy("u", "v").agg(F.max("sim").alias("sim"))
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank")


def _descend(vectors: DataFrame, lists: DataFrame, rows: int, threshold: float, seed: int) -> DataFrame:
    """One NN-descent round: edges among each vector's neighbours, the vectors that list it, and itself."""
    floors = lists.groupBy("u").agg(F.when(F.count("*") >= NEIGHBOURS, F.min("sim")).otherwise(-2.0).alias("floor"))
    known = vectors.join(floors, vectors["id"] == floors["u"], "left").select("id", "x", F.coalesce("floor", F.lit(-2.0)).alias("floor"))
    # Those that list a popular vector are dealt to as many parts as bounded groups need.
    popular = lists.groupBy(F.col("v").alias("pivot")).agg(F.ceil(F.count("*") / (4 * NEIGHBOURS)).alias("parts"))
    backward = lists.join(popular, lists["v"] == popular["pivot"]).select(
        "pivot", F.pmod(F.xxhash64("u", F.lit(seed)), F.col("parts")).alias("part"), F.col("u").alias("id")
    )
    forward = lists.select(F.col("u").alias("pivot"), F.lit(0).cast("long").alias("part"), F.col("v").alias("id"))
    members = forward.unionByName(backward)
    pivots = members.select("pivot", "part", F.col("pivot").alias("id"))
    members = members.unionByName(pivots).distinct()
    groups = max(1, rows // PIVOTS_PER_GROUP)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["pivot", "part", "id"])
        unit, ids, floor = unit_rows(group["x"]), group["id"].to_numpy(), group["floor"].to_numpy()
        keys = group[["pivot", "part"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(group)]
        return _edge_table([
            part
            for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1
            for part in _compare(ids[a:b], unit[a:b], floor[a:b], threshold, NEIGHBOURS)
        ])

    dealt = members.join(known, "id").withColumn("group", F.pmod(F.xxhash64("pivot", "part"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(compare, _EDGES)


def _refine(vectors: DataFrame, edges: DataFrame, rows: int, threshold: float, seed: int) -> DataFrame:
    """The links and neighbour lists after NN-descent rounds, until less than ``SETTLED`` of the entries are new."""
    lists = cut_lineage(_best_lists(edges), "neighbour-lists")
    links = edges.where("linked")
    while True:
        found = cut_lineage(_descend(vectors, lists, rows, threshold, seed), "descent-edges")
        links = links.unionByName(found.where("linked"))
        before = lists.withColumn("linked", F.lit(False))
        better = cut_lineage(_best_lists(found.unionByName(before.select("u", "v", "sim", "linked"))), "neighbour-lists")
        fresh = better.join(lists, ["u", "v"], "left_anti").count()
        lists, seed = better, seed + MAX_PASSES
        if fresh <= SETTLED * NEIGHBOURS * rows:
            return links.unionByName(lists.withColumn("linked", F.lit(False)))


def _count_links(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``(id, links)``: weight of the other vectors at or above the threshold within the component."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = components.join(sizes, "component").join(vectors, "id").withColumn("block", block)
    # A block meets every block of its component: once as the side whose links are counted.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    counted = members.select("component", "id", "x", "weight", F.col("block").alias("a"), other.alias("b"), F.lit(True).alias("counts"))
    against = members.select("component", "id", "x", "weight", other.alias("a"), F.col("block").alias("b"), F.lit(False).alias("counts"))
    # Small components share a group, so that there is not one group for every pair of vectors.
    shared = F.when(F.col("blocks") > 1, F.xxhash64("component", "a", "b"))
    groups = max(1, components.count() // BLOCK_ROWS)
    sides = counted.unionByName(against).join(sizes, "component")
    sides = sides.withColumn("group", F.coalesce(shared, F.pmod(F.xxhash64("component"), F.lit(groups))))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, pair in group.groupby(["component", "a", "b"]):
            left, right = pair[pair["counts"]], pair[~pair["counts"]]
            if len(left) and len(right):
                linked = unit_rows(left["x"]) @ unit_rows(right["x"]).T >= threshold
                linked &= left["id"].to_numpy()[:, None] != right["id"].to_numpy()
                parts.append(pd.DataFrame({"id": left["id"], "links": linked @ right["weight"].to_numpy()}))
        return pd.concat(parts) if parts else pd.DataFrame({"id": [], "links": []})

    found = sides.groupBy("group").applyInPandas(count, "id long, links long")
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def _components(vectors: DataFrame, edges: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """``(id, component)`` of linked vectors, and their links."""
    found = connected_components(edges, "u", "v").select(F.col("node").alias("id"), "component")
    components = cut_lineage(found, "components")
    return components, cut_lineage(_count_links(vectors, components, threshold), "links")


def _samples(vectors: DataFrame, rows: int) -> Iterator[pd.DataFrame]:
    """All vectors in random order, some at a time."""
    parts = math.ceil(rows / COMPARED_AT_ONCE)
    for part in range(parts):
        yield vectors.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(parts)) == part).toPandas()


def _audit(vectors: DataFrame, links: DataFrame, rows: int, threshold: float) -> float:
    """Mean share of its links that was found for a vector, over ``AUDITED`` vectors with links or all there are."""
    audited, found = 0, 0.0
    for sample in _samples(vectors.select("id", "x"), rows):
        if sample.empty:
            continue
        unit, ids = unit_rows(sample["x"]), sample["id"].to_numpy()

        def true_links(batches, unit=unit, ids=ids):
            for batch in batches:
                linked = (unit @ unit_rows(batch["x"]).T >= threshold) & (ids[:, None] != batch["id"].to_numpy())
                yield pd.DataFrame({"id": ids, "true": linked @ batch["weight"].to_numpy()}).query("true > 0")

        true = vectors.mapInPandas(true_links, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
        share = F.least("true", F.coalesce("links", F.lit(0))) / F.col("true")
        more = true.join(links, "id", "left").agg(F.count("*"), F.coalesce(F.sum(share), F.lit(0.0))).first()
        audited, found = audited + more[0], found + more[1]
        if audited >= AUDITED:
            break
    return found / audited if audited else 1.0


def _missed_links(vectors: DataFrame, components: DataFrame, rows: int, threshold: float) -> DataFrame:
    """Links between different components, one for each two, from comparing all vectors with all."""
    placed = vectors.select("id", "x").join(components, "id", "left").select("x", F.coalesce("component", "id").alias("component"))
    placed = cut_lineage(placed.withColumn("id", F.xxhash64("x")), "placed-vectors")
    missed = []
    for sample in _samples(placed, rows):
        if sample.empty:
            continue
        unit, own = unit_rows(sample["x"]), sample["component"].to_numpy()

        def crossing(batches, unit=unit, own=own):
            for batch in batches:
                other = batch["component"].to_numpy()
                a, b = np.nonzero((unit @ unit_rows(batch["x"]).T >= threshold) & (own[:, None] < other))
                yield pd.DataFrame({"u": own[a], "v": other[b]}).drop_duplicates()

        missed.append(cut_lineage(placed.mapInPandas(crossing, "u long, v long").distinct(), "missed-links"))
    return reduce(DataFrame.unionByName, missed)


def near_duplicate_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every vector; the smallest ID of a component is kept."""
    usable = usable_vectors(table, vec_id, embedding).groupBy(F.col("vec_id").alias("id")).agg(F.max("x").alias("x"))
    members = cut_lineage(usable.withColumn("rep", F.min("id").over(Window.partitionBy("x"))).select("id", "rep", "x"), "vectors")
    weights = members.groupBy("rep").agg(F.count("*").alias("weight"))
    vectors = cut_lineage(
        members.where("id = rep").join(weights, "rep").select("id", "x", "weight"), "distinct-vectors"
    )
    rows = vectors.count()
    edges = None
    for attempt in range(MAX_PASSES):
        fresh = cut_lineage(_cells(vectors, rows, 100 + attempt, threshold), "cell-edges")
        edges = fresh if edges is None else edges.unionByName(fresh)
        edges = _refine(vectors, edges, rows, threshold, attempt)
        components, links = _components(vectors, edges.where("linked").select("u", "v"), threshold)
        recall = _audit(vectors, links, rows, threshold)
        log.info("pass %d found %.4f of the audited links", attempt + 1, recall)
        if recall >= WANTED_RECALL:
            break
    else:
        missed = _missed_links(vectors, components, rows, threshold)
        components, links = _components(vectors, edges.where("linked").select("u", "v").unionByName(missed), threshold)
    found = components.join(links, "id", "left").join(weights, components["id"] == weights["rep"])
    found = found.select("rep", "component", F.coalesce("links", F.lit(0)).alias("links"))
    per_vector = members.select("id", "rep").join(found, "rep", "left").join(weights, "rep")
    results = per_vector.select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
        F.coalesce("component", "rep").alias("component"),
    )
    everyone = table.select(F.col(vec_id).alias("vec_id")).where("vec_id IS NOT NULL").distinct()
    component = F.coalesce("component", "vec_id")
    return everyone.join(results, everyone["vec_id"] == results["id"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
