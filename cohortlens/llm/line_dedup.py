"""Delete later copies of repeated runs of lines, found with a suffix array over line IDs.

Every document is a sequence of line IDs. Prefix doubling sorts the suffixes of all documents: once they are
ranked by their first n lines, two ranks give the order by the first 2n. Suffixes with the same first lines lie
side by side and form an interval of that common prefix length; the first in document order is the original,
the others are later copies. A run counts from ``min_words`` words.

Not every interval has to be looked at. A line lies in a repeated run of enough words exactly if it lies in a
repeated run that is just long enough, seen from its first line or from its last. So each line is the start of
one run to look up and the end of another, two ranks name the interval of a run of any length, and doubling stops
when the longest of these runs is covered. Lines that occur once break runs and are left out from the start.

Defined results: NULL, empty and blank texts stay as they are; documents without a repeated run are not
touched; a text of which every line is a later copy becomes empty; within one document a later copy of its own
lines counts too; "earlier" means the smaller document ID, then the earlier line; rows that share an ID but not a text
are documents of their own; rows that repeat ID and text are one document, and the same lines go from each; rows
without an ID stay as they are; an empty table stays empty; all columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import word_count
from cohortlens.session import cut_lineage

MIN_WORDS = 50
# Documents that lose lines are marked by a hash of their ID; so few marks can be sent to every executor.
MARKS = 1 << 20


def _document(doc_id: str, text: str) -> Column:
    """What tells documents apart, in the order in which their lines count."""
    return F.struct(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text"))


def _repeated_lines(documents: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """``(id, pos, run, line, words, upto)``: lines that occur more than once, in runs of enough words."""
    given = documents.where(F.col(doc_id).isNotNull())
    lines = given.select(_document(doc_id, text).alias("id"), F.posexplode(F.split(F.col(text), "\n")).alias("pos", "text")).select(
        "id", "pos", F.xxhash64("text").alias("line"), word_count(F.col("text")).alias("words")
    )
    lines = cut_lineage(lines, "lines")
    repeated = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    by_place = Window.partitionBy("id").orderBy("pos")
    runs = lines.join(repeated, "line").dropDuplicates(["id", "pos"]).withColumn("run", F.col("pos") - F.row_number().over(by_place))
    upto = Window.partitionBy("id", "run").orderBy("pos")
    whole = Window.partitionBy("id", "run")
    runs = runs.withColumn("upto", F.sum("words").over(upto)).withColumn("all", F.sum("words").over(whole))
    return runs.where(F.col("all") >= min_words).drop("all")


def _just_long_enough(lines: DataFrame, min_words: int) -> DataFrame:
    """``(id, first, length)``: for each line the shortest run of enough words that it begins, and that it ends."""
    before = F.col("upto") - F.col("words")
    # Places on the scale of words: a run may end at the first line whose sum reaches the start's plus min_words.
    marks = lambda goal: lines.select(
        "id", "run", "pos", F.explode(F.array(F.struct(F.lit(False).alias("asks"), goal[0].alias("at")), F.struct(F.lit(True).alias("asks"), goal[1].alias("at")))).alias("m")
    ).select("id", "run", "pos", "m.*")
    later = Window.partitionBy("id", "run").orderBy(F.desc("at"), "asks", F.desc("pos")).rowsBetween(Window.unboundedPreceding, 0)
    ends = marks((F.col("upto"), before + min_words)).withColumn("other", F.last(F.when(~F.col("asks"), F.col("pos")), True).over(later))
    sooner = Window.partitionBy("id", "run").orderBy("at", "asks", "pos").rowsBetween(Window.unboundedPreceding, 0)
    starts = marks((before, F.col("upto") - min_words)).withColumn("other", F.last(F.when(~F.col("asks"), F.col("pos")), True).over(sooner))
    forward = ends.where("asks AND other IS NOT NULL").select("id", F.col("pos").alias("first"), (F.col("other") - F.col("pos") + 1).alias("length"))
    backward = starts.where("asks AND other IS NOT NULL").select("id", F.col("other").alias("first"), (F.col("pos") - F.col("other") + 1).alias("length"))
    return forward.unionByName(backward).distinct()


def _double(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks by twice as many lines, for suffixes whose longer prefix occurs more than once."""
    ahead = ranks.select("id", (F.col("pos") - step).alias("pos"), F.col("rank").alias("second"))
    pairs = cut_lineage(ranks.join(ahead, ["id", "pos"]).select("id", "pos", "rank", "second"), "line-pairs")
    # Increasing IDs over the sorted distinct pairs keep their order; what occurs once can't be a copy.
    order = pairs.groupBy("rank", "second").agg(F.count("*").alias("n")).where("n > 1").orderBy("rank", "second")
    order = cut_lineage(order.select("rank", "second", F.monotonically_increasing_id().alias("next")), "line-order")
    return cut_lineage(pairs.join(order, ["rank", "second"]).select("id", "pos", F.col("next").alias("rank")), "line-ranks")


def later_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, first, length)``: runs of lines of at least ``min_words`` words that occur earlier too."""
    lines = cut_lineage(_repeated_lines(documents, doc_id, text, min_words), "repeated-lines")
    runs = cut_lineage(_just_long_enough(lines, min_words), "line-runs")
    longest = runs.agg(F.max("length")).first()[0] or 0
    ranks, span = lines.select("id", "pos", F.col("line").alias("rank")), 1
    found = None
    while span <= longest:
        # A run of span to 2 * span - 1 lines is named by the ranks at its start and span lines before its end.
        due = runs.where(F.col("length").between(span, 2 * span - 1)).withColumn("tail", F.col("first") + F.col("length") - span)
        head = ranks.select("id", F.col("pos").alias("first"), F.col("rank").alias("head_rank"))
        tail = ranks.select("id", F.col("pos").alias("tail"), F.col("rank").alias("tail_rank"))
        named = due.join(head, ["id", "first"]).join(tail, ["id", "tail"])
        interval = ["length", "head_rank", "tail_rank"]
        original = named.groupBy(*interval).agg(F.min(F.struct("id", "first")).alias("original"), F.count("*").alias("n")).where("n > 1")
        copies = named.join(original, interval).where(F.struct("id", "first") != F.col("original")).select("id", "first", "length")
        copies = cut_lineage(copies, "line-copies")
        found = copies if found is None else found.unionByName(copies)
        if 2 * span <= longest:
            ranks = _double(ranks, span)
        span *= 2
    return runs.limit(0) if found is None else found


def _without(text: Column, deleted: Column) -> Column:
    """The text without the lines at the deleted places."""
    # The lines are bound to a name once, so that they aren't split anew for each kept line.
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted), lambda i: F.get(lines, i))
    return F.array_join(F.flatten(F.transform(F.array(F.split(text, "\n")), kept)), "\n")


def delete_repeated_runs(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated line runs."""
    copies = later_copies(documents, doc_id, text, min_words)
    places = copies.select("id", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("length") - 1)).alias("pos"))
    deleted = places.groupBy("id").agg(F.collect_set("pos").alias("__deleted"))
    deleted = cut_lineage(deleted.select(F.col("id.doc").alias("__doc"), F.col("id.text").alias("__text"), "__deleted"), "deleted-lines")

    # Only documents that may lose lines meet the join; all others keep their texts where they are.
    mark = lambda column: F.pmod(F.xxhash64(column), F.lit(MARKS)).alias("__mark")
    marks = F.broadcast(deleted.select(mark("__doc")).distinct())
    marked = documents.select("*", mark(doc_id))
    same = (F.col(doc_id) == F.col("__doc")) & (F.xxhash64(text) == F.col("__text"))
    touched = marked.join(marks, "__mark", "left_semi").join(deleted, same, "left")
    new_text = F.when(F.col("__deleted").isNull(), F.col(text)).otherwise(_without(F.col(text), F.col("__deleted")))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    changed = touched.select(*[new_text.alias(c) if c == text else column for c, column in zip(documents.columns, columns, strict=True)])
    return marked.join(marks, "__mark", "left_anti").select(*columns).union(changed)
