"""Generic operators against brute-force versions computed in plain Python.

All inputs are small rows built here, including odd ones: NULL keys and values, ties, one group
holding most rows, and groups of one.
"""

from __future__ import annotations

import random
import statistics
import time

from pyspark.sql import functions as F

from cohortlens.operators.dedup import latest_record, source_variants
from cohortlens.operators.graph import connected_components
from cohortlens.operators.quantiles import approx_median, exact_median
from cohortlens.session import cut_lineage


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with many repeated values, several small ones, a group of one, a NULL group.
    rows += [("hot", round(rng.choice([0.5, 0.75, 1.0]), 2)) for _ in range(3000)]
    rows += [("g%d" % (i % 7), rng.random()) for i in range(700)]
    rows += [("solo", 0.42)]
    rows += [(None, 0.1), (None, 0.3)]
    rows += [("nulls", None), ("g1", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    groups: dict = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for result in (
        exact_median(df, ["g"], "v", rows_per_partition=500),  # the hot group spans several partitions
        exact_median(df, ["g"], "v"),
    ):
        got = {r.g: (r.median, r.n) for r in result.collect()}
        assert set(got) == set(groups)
        for g, vals in groups.items():
            assert got[g][1] == len(vals)
            assert abs(got[g][0] - statistics.median(vals)) < 1e-12, g


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", 0.4), ("a", 0.9)], "g string, v double")
    (row,) = exact_median(df, ["g"], "v").collect()
    assert abs(row.median - 0.3) < 1e-12 and row.n == 4


def test_approx_median_rank_bound(spark):
    rng = random.Random(3)
    vals = [rng.random() for _ in range(5000)]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    (row,) = approx_median(df, ["g"], "v").collect()
    s = sorted(vals)
    n = len(s)
    lo, hi = s[max(int(0.49 * n), 1) - 1], s[min(-(-51 * n // 100), n) - 1]
    assert lo <= row.median <= hi and row.n == n


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    edges = [("n%03d" % rng.randrange(300), "n%03d" % rng.randrange(300)) for _ in range(260)]
    edges += [("n%03d" % i, "n%03d" % (i + 1)) for i in range(400, 460)]  # a long chain
    edges += [("hub", "m%03d" % i) for i in range(200)]  # one very high-degree node
    edges += [("n001", None)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([e for e in edges if e[1] is not None])
    assert got == {k: v for k, v in want.items() if any(k in e for e in edges if e[1] is not None)}


def test_latest_record_orders_with_nulls_last(spark):
    import datetime as dt

    rows = [
        ("S1", dt.date(2024, 9, 1), "A", "b1", "m"),
        ("S1", dt.date(2024, 10, 1), "A", "b1", "m"),
        ("S2", dt.date(2024, 10, 1), "A", "b1", "m"),
        ("S2", dt.date(2024, 10, 1), "B", None, "m"),
        ("S3", None, "Z", "b", "m"),
        ("S3", dt.date(2020, 1, 1), "A", "b", "m"),
        ("S4", dt.date(2024, 1, 1), "T", None, "x"),
        ("S4", dt.date(2024, 1, 1), "T", "blk", None),
    ]
    df = spark.createDataFrame(rows, "k string, d date, t string, b string, m string")
    got = {r.k: (r.d, r.t, r.b, r.m) for r in latest_record(df, "k", ["d", "t", "b", "m"]).collect()}
    assert got["S1"][0] == dt.date(2024, 10, 1)
    assert got["S2"][1] == "B"
    assert got["S3"][0] == dt.date(2020, 1, 1)
    assert got["S4"] == (dt.date(2024, 1, 1), "T", "blk", None)


def test_source_variants_sorted_by_bytes(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "B"), ("k", " b"), ("k", "b"), ("k", None), ("e", None)],
                               "k string, v string")
    got = {r.k: r.s for r in df.groupBy("k").agg(source_variants("v").alias("s")).collect()}
    assert got == {"k": " b; B; b", "e": None}


def test_stored_rows_keep_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    stored = cut_lineage(spark.range(1000).repartition(7).groupBy((F.col("id") % 10).alias("g")).count())
    deadline = time.monotonic() + 10
    while disk.getAllFiles().size() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert sorted(r["count"] for r in stored.collect()) == [100] * 10
