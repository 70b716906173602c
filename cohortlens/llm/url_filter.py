"""Judge URLs by a long list of host and path rules held as a sorted array of digests.

A rule ``(host, path, verdict)`` fits its host and every subdomain when the URL's path starts with
the rule's path; the longest fitting rule decides. The rules are stored once as a file of sorted
64-bit digests, followed by the rules' full strings. Spark ships that file to every executor, whose
tasks map it into memory, so workers on one machine share its pages. A URL's candidate keys are
its host's suffixes joined with its path's beginnings of the lengths that rules have. All keys of
a batch are looked up by one binary search, and a found digest counts only if the full string
equals the key.

Defined results: a URL that is NULL or has no ``://`` has an empty host and path and fits no rule;
URLs that fit no rule get the default verdict; of two rules for the same host and path, ``block``
wins; repeated rows are judged alike; an empty rule list leaves everything to the default. Columns
of the input named ``host``, ``path``, ``rule`` or ``verdict`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import scratch_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICTS = ("allow", "block")
MAX_RULE_BYTES = 1 << 30


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The index file: counts, sorted digests, string offsets, path lengths, verdicts, strings."""
    by_key: dict[bytes, tuple[int, int]] = {}
    for host, path, verdict in rules:
        key = (host.translate(str.maketrans(UPPER, LOWER)) + path).encode()
        by_key[key] = (len(path), max(VERDICTS.index(verdict), by_key.get(key, (0, 0))[1]))
    keys = sorted(by_key, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    strings = b"".join(keys)
    if len(strings) > MAX_RULE_BYTES:
        raise ValueError(f"The rules take {len(strings)} bytes; one index file holds up to {MAX_RULE_BYTES}")
    path_lengths = sorted({n for n, _ in by_key.values()})
    return b"".join((
        np.array([len(keys), len(path_lengths)], np.int64).tobytes(),
        np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64).tobytes(),
        np.cumsum([0, *map(len, keys)], dtype=np.int64).tobytes(),
        np.array(path_lengths, np.int64).tobytes(),
        np.array([by_key[k][1] for k in keys], np.uint8).tobytes(),
        strings,
    ))


class RuleIndex:
    """The memory-mapped index file."""

    def __init__(self, path: str) -> None:
        raw = np.memmap(path, np.uint8, "r")
        n, m = (int(x) for x in raw[:16].view(np.int64))
        ends = np.cumsum([16, 8 * n, 8 * (n + 1), 8 * m, n])
        self.digests = raw[ends[0] : ends[1]].view(np.uint64)
        self.offsets = raw[ends[1] : ends[2]].view(np.int64)
        self.path_lengths = raw[ends[2] : ends[3]].view(np.int64).tolist()
        self.verdicts = raw[ends[3] : ends[4]]
        self.strings = raw[ends[4] :]

    def find(self, keys: list[bytes]) -> list[int]:
        """Each key's place in the index, -1 for those that aren't rules."""
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, wanted)
        found = [-1] * len(keys)
        hits = np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted) if len(self.digests) else ()
        for i in hits:
            k = int(at[i])
            while k < len(self.digests) and self.digests[k] == wanted[i]:
                if self.strings[self.offsets[k] : self.offsets[k + 1]].tobytes() == keys[i]:
                    found[i] = k
                    break
                k += 1
        return found

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> Iterator[tuple[str | None, str | None]]:
        keys: list[bytes] = []
        owners: list[int] = []
        count = 0
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            count += 1
            beginnings = [path[:n] for n in self.path_lengths if n <= len(path)]
            while host:
                for beginning in beginnings:
                    keys.append((host + beginning).encode("utf-8", "surrogatepass"))
                    owners.append(i)
                host = host.partition(".")[2]
        best: list[tuple[int, int]] = [(-1, -1)] * count
        for i, key, k in zip(owners, keys, self.find(keys), strict=True):
            if k >= 0:
                best[i] = max(best[i], (len(key.decode("utf-8", "surrogatepass")), k))
        for length, k in best:
            if length < 0:
                yield None, None
            else:
                yield self.strings[self.offsets[k] : self.offsets[k + 1]].tobytes().decode(), VERDICTS[self.verdicts[k]]


@lru_cache(maxsize=4)
def _open_index(path: str) -> RuleIndex:
    return RuleIndex(path)


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Store the index in the shared folder and have Spark bring it to every executor; its name there."""
    folder = scratch_folder(spark, "url-rules")
    name = f"{folder.rpartition('/')[2]}.idx"
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(pack_rules(rules)))
    stream.close()
    context.addFile(f"{folder}/{name}")
    return name


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]], url: str = "url", default: str = "allow"
) -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``."""
    name = ship_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        index = _open_index(SparkFiles.get(name))
        return pd.DataFrame(list(index.judge(hosts, paths)), columns=["rule", "verdict"], dtype=object)

    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    parts = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = parts.withColumn("__judged", judged("host", "path"))
    return found.select(
        *kept, "host", "path", "__judged.rule", F.coalesce("__judged.verdict", F.lit(default)).alias("verdict")
    )
