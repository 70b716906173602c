"""Find near-duplicate documents by min-max hashing of their word shingles.

A document is the set of its distinct five-word sequences. Each random order of all shingles gives two
values per document, the smallest and the largest, so half the orders are needed for a signature, and the
two values err in opposite ways. Signatures are cut into bands; documents that agree in a band are
candidates. At a similarity of 0.75 a pair agrees in none of the 30 bands once in 90,000 times.

1. Documents with equal sets become one. So exact copies, however many, cost one candidate.
2. Every candidate is compared with the first document of its bucket, on full sets.
3. What is linked forms components. Two documents of one component needn't be compared any more, so a group
   of thousands of near copies costs about one comparison each.
4. Buckets that still hold several components are searched for links between them. Copies of one lost original can
   resemble each other at 0.6 without a link, so there may be many such pairs. What resembles its bucket's first at
   0.35 makes a family, and families are compared in pairs of blocks of bounded size, inside the tasks. Blocks of one
   component aren't compared with each other. Only pairs of a bucket across families are listed one by one.

Defined results: NULL, empty and blank texts have no shingles and link with nothing; fewer than five
words are one shingle; repeated rows of an ID count as one document, and of different texts under one ID
one is used; an empty table gives no rows; other columns are not carried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.vectors import first_members
from cohortlens.llm.words import lower_words, word_hashes
from cohortlens.operators.graph import connected_components
from cohortlens.session import cut_lineage

SHINGLE_WORDS = 5
ORDERS = 60
BAND_VALUES = 4
DOCUMENTS_AT_ONCE = 64
FAMILY_PERCENT = 35
BLOCK_DOCUMENTS = 256
COLUMNS_AT_ONCE = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ORDERS = np.random.default_rng(3).integers(0, 1 << 63, ORDERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    words = word_hashes(lower_words(text))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    joined = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        joined = joined * _STEP + words[k : len(words) - size + 1 + k]
        joined ^= joined >> np.uint64(31)
    return np.unique(joined * _STEP)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``[set, value]``: smallest and largest value of each non-empty set under every order."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), 2 * ORDERS), np.uint64)
    for k, factor in enumerate(_ORDERS):
        ordered = values * factor
        found[:, 2 * k] = np.minimum.reduceat(ordered, starts)
        found[:, 2 * k + 1] = np.maximum.reduceat(ordered, starts)
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    bands = found.reshape(len(found), -1, BAND_VALUES)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(BAND_VALUES):
        keys = keys * _STEP + bands[:, :, k]
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
            part = batch.iloc[at : at + DOCUMENTS_AT_ONCE]
            sets = [shingles(text) for text in part["text"]]
            keys: list = [None] * len(sets)
            full = [i for i, s in enumerate(sets) if len(s)]
            for i, row in zip(full, band_keys(signatures([sets[i] for i in full])) if full else (), strict=True):
                keys[i] = row
            yield pd.DataFrame({
                "id": part["id"].to_numpy(),
                "n": [len(s) for s in sets],
                # Two sums tell sets apart as one 128-bit hash would.
                "h1": [int(s.sum().view(np.int64)) if len(s) else 0 for s in sets],
                "h2": [int(((s ^ (s >> np.uint64(32))) * _ORDERS[0]).sum().view(np.int64)) if len(s) else 0 for s in sets],
                "keys": keys,
            })


def _hash_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
            part = batch.iloc[at : at + DOCUMENTS_AT_ONCE]
            yield pd.DataFrame({"id": part["id"].to_numpy(), "shingles": [shingles(t).tobytes() for t in part["text"]]})


@F.pandas_udf(T.LongType())
def _common(left: pd.Series, right: pd.Series) -> pd.Series:
    read = lambda raw: np.frombuffer(raw, np.uint64)
    return pd.Series([len(np.intersect1d(read(a), read(b), assume_unique=True)) for a, b in zip(left, right, strict=True)], dtype="int64")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` with the number of common shingles and the sum of their set sizes."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", _common("left", "right").alias("common"), ((F.length("left") + F.length("right")) / 8).alias("both")
    )


def _at_least(compared: DataFrame, percent: int) -> DataFrame:
    return compared.where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What one set alone has is common to nothing but itself.
    owner, column = owner[n[column] > 1], column[n[column] > 1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        if a < b:
            held = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            common += held @ held.T
    sizes = np.array([len(s) for s in sets])
    common[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return common.astype(np.int64)


def _family_links(members: DataFrame, sets: DataFrame, percent: int, id_type: str) -> DataFrame:
    """Links inside families; ``members``: ``(id, component, family)``."""
    sizes = members.groupBy("family", "component").agg(F.count("*").alias("n"))
    # Large components fill blocks of their own, the others share blocks.
    own = F.when(F.col("n") >= BLOCK_DOCUMENTS, F.col("component"))
    shares = sizes.withColumn("own", own).groupBy("family", "own").agg(F.sum("n").alias("all"), F.count("*").alias("components"))
    shares = cut_lineage(shares.withColumn("parts", F.ceil(F.col("all") / BLOCK_DOCUMENTS).cast("int")), "family-shares")
    blocks = shares.select("family", "own", "components", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    block = F.struct(F.col("own").isNotNull().alias("alone"), "own", "part")
    blocks = blocks.select("family", "components", "own", block.alias("block"))
    others = blocks.select("family", F.col("own").alias("other_own"), F.col("block").alias("other"))
    pairs = blocks.join(others, "family").where(
        (F.col("block") <= F.col("other")) & ~F.coalesce(F.col("own") == F.col("other_own"), F.lit(False))
        & ((F.col("components") > 1) | (F.col("block") != F.col("other")))
    ).select("family", F.array_distinct(F.array("block", "other")).alias("sides"), F.xxhash64("family", "block", "other").alias("pair"))
    pairs = pairs.select("family", "pair", F.explode("sides").alias("block"))
    dealt = members.join(sizes, ["family", "component"]).withColumn("own", own).join(
        shares.select("family", F.col("own").alias("share"), "parts"), "family"
    ).where(F.col("own").eqNullSafe(F.col("share")))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    dealt = dealt.select("family", "id", F.struct(F.col("own").isNotNull().alias("alone"), "own", part).alias("block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        held = [np.frombuffer(raw, np.uint64) for raw in group["shingles"]]
        common, size = common_counts(held), np.array([len(s) for s in held])
        first = first_members(100 * common >= percent * (size[:, None] + size - common))
        ids, linked = group["id"].to_numpy(), np.flatnonzero(first != np.arange(len(first)))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    found = dealt.join(pairs, ["family", "block"]).select("pair", "id").join(sets, "id")
    return found.groupBy("pair").applyInPandas(compare, f"a {id_type}, b {id_type}")


def near_duplicate_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: documents linked at ``percent`` Jaccard similarity or
    more, directly or through others, share a component; its smallest ID is kept."""
    given = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    id_type = given.schema["id"].dataType.simpleString()
    signed = cut_lineage(given.mapInPandas(_sign, f"id {id_type}, n long, h1 long, h2 long, keys array<long>"), "signatures")
    documents_ = signed.groupBy("id").agg(F.max(F.struct("n", "h1", "h2")).alias("s")).select("id", "s.*")
    firsts = documents_.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("first"))
    classes = cut_lineage(documents_.join(firsts, ["n", "h1", "h2"], "left"), "equal-sets")
    singles = classes.where("id = first").select("id", "n", "h1", "h2")
    bands = signed.join(singles, ["id", "n", "h1", "h2"]).dropDuplicates(["id"]).select("id", "n", F.explode("keys").alias("key"))
    # Only documents of similar size can be similar, and a bucket is one only if it has two documents.
    shared = bands.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    buckets = cut_lineage(bands.join(shared.select("key", "leader"), "key"), "buckets")
    sizes = singles.select(F.col("id").alias("leader"), F.col("n").alias("leader_n"))
    close = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    stars = buckets.where("id <> leader").select(F.col("id"), "n", "leader").distinct().join(sizes, "leader")
    stars = cut_lineage(stars.where(close(F.col("n"), F.col("leader_n"))).select(F.col("id").alias("a"), F.col("leader").alias("b")), "leader-pairs")
    candidates = buckets.select("id").distinct()
    sets = cut_lineage(
        given.join(candidates, "id", "left_semi").mapInPandas(_hash_sets, f"id {id_type}, shingles binary").dropDuplicates(["id"]),
        "shingle-sets",
    )
    compared = cut_lineage(_compared(stars, sets), "compared-leaders")
    links = _at_least(compared, percent)
    components = cut_lineage(connected_components(links, "a", "b"), "components")
    families = cut_lineage(connected_components(_at_least(compared, FAMILY_PERCENT), "a", "b"), "families")
    placed = candidates.join(components.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id", "left")
    placed = cut_lineage(placed.select("id", F.coalesce("component", "id").alias("component"), F.coalesce("family", "id").alias("family")), "placed")
    open_families = placed.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    more = _family_links(cut_lineage(placed.join(open_families.select("family"), "family"), "open-families"), sets, percent, id_type)
    located = buckets.select("key", "id", "n").join(placed.select("id", "family"), "id")
    open_keys = located.groupBy("key").agg(F.min("family").alias("low"), F.max("family").alias("high")).where("low < high")
    left = cut_lineage(located.join(open_keys.select("key"), "key"), "open-buckets")
    right = left.select("key", F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("family").alias("other"))
    crossing = left.join(right, "key").where((F.col("family") < F.col("other")) & close(F.col("n"), F.col("b_n")))
    crossing = cut_lineage(crossing.select(F.col("id").alias("a"), "b").distinct(), "crossing-pairs")
    more = cut_lineage(more.unionByName(_at_least(_compared(crossing, sets), percent)), "further-links")
    components = connected_components(links.unionByName(more), "a", "b")
    found = classes.join(components, classes["first"] == components["node"], "left")
    component = F.coalesce("component", "first", "id")
    return found.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
