"""Find the licence of every file, in its own text or in the nearest licence file above it.

Lines of all files, and whole licence files, are compared with licence templates: the cosine of their TF-IDF
vectors has to reach a threshold. A term's weight comes from the number of lines that hold it, over all files, so
common words around a notice weigh little. A line can only reach the threshold for a template with one of
the template's telling terms, those without which the rest is too light. All other lines are skipped, so few lines are
ever taken apart.

A file without a notice of its own takes the licence of the nearest directory, its own first, that has a licence
file with a known licence. Directories are matched, not files, so a directory of any size costs one row.

Defined results: files that are NULL, empty or blank have no notice and can only inherit; a file with several notices
has the one of the highest cosine, ties to the smaller name; rows that repeat a path are one file; a NULL path has no
directory and inherits nothing; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

THRESHOLD = 0.75
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
# Short notices as authors put them into files.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), "[^a-z0-9]+"), "")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _term_weights(units: DataFrame) -> DataFrame:
    """``(term, idf)``: inverse document frequency of every term, and under the empty term that of one never seen."""
    held = F.concat(F.array(F.lit("")), F.array_distinct("terms"))
    counts = cut_lineage(units.select(F.explode(held).alias("term")).groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    lines = counts.where("term = ''").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    n = F.when(F.col("term") == "", F.lit(0)).otherwise(F.col("n"))
    return counts.select("term", (F.log((1 + lines) / (1 + n)) + 1).alias("idf"))


def scan_licenses(
    files: DataFrame, templates: dict[str, str] | None = None, path: str = "path", text: str = "text",
    carried: Sequence[str] = (), threshold: float = THRESHOLD,
) -> DataFrame:
    """``(path, *carried, license, score, found_in)`` for every file.

    ``found_in`` is the file's own path, or the directory it inherits from; all three are NULL without a licence.
    """
    spark = files.sparkSession
    templates = templates or NOTICES
    split = {name: [t for t in "".join(c if c.isascii() and c.isalnum() else " " for c in notice).lower().split()] for name, notice in templates.items()}
    vocabulary = sorted(set().union(*split.values()))
    given = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    is_licence = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    whole = F.when(is_licence & F.contains("text", F.lit("\n")), F.array("text")).otherwise(F.array().cast("array<string>"))
    units = given.select("path", F.posexplode(F.concat(F.split("text", "\n"), whole)).alias("pos", "unit"))
    units = units.select("path", "pos", _terms(F.col("unit")).alias("terms"))
    idf = _term_weights(units)
    known = {row["term"]: row["idf"] for row in idf.where(F.col("term").isin("", *vocabulary)).collect()}  # the templates' terms
    weights = {term: known.get(term, known.get("", 1.0)) for term in vocabulary}

    rows, telling = [], set()
    for name, terms in split.items():
        weighed = {t: terms.count(t) * weights[t] for t in set(terms)}
        norm = math.sqrt(sum(w * w for w in weighed.values()))
        rows += [(name, t, w / norm) for t, w in weighed.items()]
        light = 0.0
        for term, weight in sorted(weighed.items(), key=lambda x: (x[1], x[0])):
            light += (weight / norm) ** 2
            if light >= threshold**2 - 1e-9:
                telling.add(term)
    notices = spark.createDataFrame(rows, "license string, term string, share double")

    likely = units.where(F.arrays_overlap("terms", F.array(*map(F.lit, sorted(telling)))))
    terms = likely.distinct().select("path", "pos", F.explode("terms").alias("term")).groupBy("path", "pos", "term").agg(F.count("*").alias("tf"))
    terms = terms.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = terms.groupBy("path", "pos").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    # The templates' terms are a handful of rows.
    shared = terms.join(F.broadcast(notices), "term").groupBy("path", "pos", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("dot"))
    scores = shared.join(norms, ["path", "pos"]).withColumn("score", F.col("dot") / F.col("norm")).where(F.col("score") >= threshold)
    best = F.min_by(F.struct("license", "score"), F.struct(-F.col("score"), F.col("license")))
    own = cut_lineage(scores.groupBy("path").agg(best.alias("own")), "licence-notices")

    licensed = own.where(is_licence).select(_directory(F.col("path")).alias("above"), "own")
    licensed = licensed.groupBy("above").agg(F.min_by("own", F.struct(-F.col("own.score"), F.col("own.license"))).alias("inherited"))
    directories = given.where("path IS NOT NULL").select(_directory(F.col("path")).alias("directory")).distinct()
    steps = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    reached = directories.select("directory", F.explode(F.array_distinct(ancestors)).alias("above")).join(licensed, "above")
    nearest = reached.groupBy("directory").agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("nearest"))

    listed = files.select(F.col(path).alias("path"), *carried).distinct()
    placed = listed.join(own, "path", "left").withColumn("directory", _directory(F.col("path"))).join(nearest, "directory", "left")
    found = F.coalesce("own", "nearest.inherited")
    return placed.select(
        "path", *carried, found["license"].alias("license"), found["score"].alias("score"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above")).alias("found_in"),
    )
