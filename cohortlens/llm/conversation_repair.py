"""Repair conversations whose turns don't alternate between user and assistant, at the least cost.

A sound conversation is an optional system turn, then pairs of a user and an assistant turn. Turns are aligned by
Wagner and Fischer's table with the strings that this grammar allows. Strings of different length begin alike, so one
table holds all lengths. A first guess bounds the cost, and with it the band of the table that is filled. Every cell
keeps the cheapest edits that lead to it, the least in ASCII order of equals, so reading off the last row compares the
audits of all lengths.

A conversation of any length is spread over tasks: runs of turns are aligned for every role that may speak before and
after them, and the results of neighbouring runs are joined.

Defined results: turns are read by turn number, missing ones first, equal ones by role and text; a NULL role or text is
empty; a NULL ID is an ID; exact copies are faults like any repeated turn; an empty table gives empty results; further
columns are not carried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cohortlens.llm.words import WHITE_SPACE
from cohortlens.session import cut_lineage

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# Turns that are aligned in one table.
RUN = 24
KNOWN_RUNS = 100_000
# Faults of a turn; the first two must be deleted.
BLANK, REPEATED, CUT_OFF, SOUND = "b", "d", "t", "-"
# Where a conversation stands: at its start, or by who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

PATHS_TYPE = "array<struct<before: int, after: int, cost: bigint, audit: string>>"
AUDIT_TYPE = "struct<cost: bigint, audit: string, illegal: bigint, parts: array<struct<first: bigint, edits: string, left: bigint>>>"
TURNS_TYPE = "array<struct<place: bigint, step: int, edit: string, new_role: string>>"

_PART_BITS = 33  # monotonically_increasing_id keeps the row's place within its partition in its low 33 bits
_ORDER_CHARACTERS = 64

Audit = tuple[int, str]
Paths = dict[tuple[int, int], Audit]


class Repair(NamedTuple):
    """``conversations``: one row each with ``gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``turns``: what is left of them, in the order of ``(place, step)``, with ``role``, ``text`` and the ``edit`` made.
    """

    conversations: DataFrame
    turns: DataFrame


def _first_guess(initials: str, faults: str, target: str) -> int | None:
    """What it costs to follow the target turn by turn; None if it needs a system turn and there is none."""
    cost = at = 0
    for initial, fault in zip(initials, faults, strict=True):
        if fault in (BLANK, REPEATED) or (target[at] == "s" != initial):
            cost += DELETE
        else:
            cost += REROLE * (initial != target[at]) + TRUNCATED * (fault == CUT_OFF)
            at += 1
    return None if target[at] == "s" else cost


def align(initials: str, faults: str, target: str, limit: int) -> dict[int, Audit]:
    """The cheapest edits that turn all turns into the target's first characters, by their number, up to a cost."""
    row: dict[int, Audit] = {}
    for i in range(len(initials) + 1):
        above, row = row, {}
        initial, fault = (initials[i - 1], faults[i - 1]) if i else ("", SOUND)
        # Each step off the diagonal costs a deletion or an insertion.
        for j in range(max(0, i - limit // DELETE), min(len(target), i + limit // INSERT) + 1):
            options = [] if i or j else [(0, "")]
            if j in above:
                options.append((above[j][0] + DELETE, above[j][1] + "D"))
            if j:
                wanted = target[j - 1]
                if j - 1 in row and wanted != "s":
                    options.append((row[j - 1][0] + INSERT, row[j - 1][1] + "I"))
                if j - 1 in above and fault not in (BLANK, REPEATED) and (initial == wanted or wanted != "s"):
                    cost, audit = above[j - 1]
                    cost += TRUNCATED * (fault == CUT_OFF)
                    options.append((cost, audit + "K") if initial == wanted else (cost + REROLE, audit + "R"))
            if options and (best := min(options))[0] <= limit:
                row[j] = best
    return row


def _offer(paths: Paths, ends: tuple[int, int], audit: Audit) -> None:
    paths[ends] = min(audit, paths.get(ends, audit))


@lru_cache(KNOWN_RUNS)
def _run_paths(initials: str, faults: str) -> Paths:
    """The cheapest edits of a run of turns for each place where it may begin and end in the grammar."""
    n = len(initials)
    paths: Paths = {(state, state): (DELETE * n, "D" * n) for state in range(4)}
    for i, (initial, fault) in enumerate(zip(initials, faults, strict=True)):
        if initial == "s" and fault in (SOUND, CUT_OFF):
            cost = DELETE * (n - 1) + TRUNCATED * (fault == CUT_OFF)
            _offer(paths, (START, SYSTEM), (cost, "D" * i + "K" + "D" * (n - 1 - i)))
    for target, befores in ("ua", (START, SYSTEM, ASSISTANT)), ("au", (USER,)), ("sua", (START,)):
        longest = target + target[-2:] * n
        guess = _first_guess(initials, faults, longest)
        if guess is None:
            continue
        # Two more insertions reach either role at the end.
        for length, audit in align(initials, faults, longest, guess + 2 * INSERT).items():
            if length and (last := longest[length - 1]) != "s":
                for before in befores:
                    _offer(paths, (before, USER if last == "u" else ASSISTANT), audit)
    return paths


def _join_paths(first: Paths, second: Paths) -> Paths:
    paths: Paths = {}
    for (before, middle), (cost, audit) in first.items():
        for (after, end), (further, rest) in second.items():
            if middle == after:
                _offer(paths, (before, end), (cost + further, audit + rest))
    return paths


def join_runs(runs: list[Paths]) -> Paths:
    """The paths through neighbouring runs, joined two by two."""
    while len(runs) > 1:
        runs = [reduce(_join_paths, runs[i : i + 2]) for i in range(0, len(runs), 2)]
    return runs[0]


def turn_paths(initials: str, faults: str) -> Paths:
    """The cheapest edits of any number of turns, for each place where they may begin and end in the grammar."""
    return join_runs([_run_paths(initials[i : i + RUN], faults[i : i + RUN]) for i in range(0, len(initials), RUN)])


def cheapest_audit(paths: Paths) -> Audit:
    """The edits of a whole conversation: it stays empty or ends with the assistant."""
    return min(paths[ends] for ends in ((START, START), (START, ASSISTANT)) if ends in paths)


def _paths_of_part(initials: str, faults: str) -> list[tuple]:
    return [(*ends, *audit) for ends, audit in turn_paths(initials, faults).items()]


def _whole_audit(parts: list) -> tuple:
    """The audit of a conversation, and each part's share of it with the number of turns left to fill."""
    cost, audit = cheapest_audit(join_runs([{(p["before"], p["after"]): (p["cost"], p["audit"]) for p in part["paths"]} for part in parts]))
    left, at, shares = len(audit) - audit.count("D"), 0, []
    for part in parts:
        end, turns = at, len(part["initials"])
        while end < len(audit) and (turns or audit[end] == "I"):
            turns -= audit[end] != "I"
            end += 1
        shares.append((part["first"], audit[at:end], left))
        left -= end - at - audit.count("D", at, end)
        at = end
    initials = "".join(part["initials"] for part in parts)
    return cost, audit, sum(a + b not in LEGAL_NEIGHBOURS for a, b in pairwise(initials)), shares


def _edited_turns(first: int, edits: str, left: int) -> list[tuple]:
    """The turns that remain: a new turn stands at the place of the one before it, or before the first."""
    turns, place, step = [], first - 1, 0
    for edit in edits:
        place, step = (place, step + 1) if edit == "I" else (place + 1, 0)
        if edit != "D":
            role = None if edit == "K" else "assistant" if left % 2 else "user"
            turns.append((max(place, first), step if place >= first else step - len(edits) - 1, edit, role))
            left -= 1
    return turns


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns stored with ``place``, which grows in reading order; even one conversation is spread over partitions."""
    given = turns.withColumns({"row": F.monotonically_increasing_id(), "start": F.substring("text", 1, _ORDER_CHARACTERS)})
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("start"), F.xxhash64("text"), F.col("row")]
    placed = given.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return cut_lineage(placed.drop("row", "start"), "turns-in-order")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """Find every conversation's faults and mend them at the least cost.

    Blank turns and repeated ones are deleted. A turn that doesn't end a sentence may stay, at a price.
    """
    given = {"conv_id": F.col(f"`{conv_id}`"), "turn": F.col(f"`{turn}`")}
    words = {name: F.coalesce(F.col(f"`{column}`"), F.lit("")) for name, column in (("role", role), ("text", text))}
    ordered = _in_order(turns.select(*[column.alias(name) for name, column in (given | words).items()]))

    # A turn is repeated unless it is the first of its role and text; places are unique, so no join has a hot key.
    firsts = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    inner = F.btrim("text", F.lit(WHITE_SPACE))
    narrow = ordered.select(
        "conv_id", "turn", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
        F.when(inner == "", BLANK).when(~F.right(inner, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(SOUND).alias("fault"),
    )
    repeated = F.col("seen").isNull() & (F.col("fault") != BLANK)
    flagged = cut_lineage(
        narrow.join(firsts.select("place", F.lit(True).alias("seen")), "place", "left")
        .withColumn("fault", F.when(repeated, REPEATED).otherwise(F.col("fault"))).drop("seen"),
        "flagged-turns",
    )
    counts = flagged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", CUT_OFF))],
    )

    # The turns of a conversation in one partition of the ordered table are a part.
    listed = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    parts = flagged.groupBy("conv_id", F.shiftright("place", _PART_BITS).alias("part")).agg(F.min("place").alias("first"), listed.alias("turns"))
    parts = parts.select("conv_id", "first", *[F.array_join(F.col(f"turns.{name}"), "").alias(f"{name}s") for name in ("initial", "fault")])
    parts = parts.withColumn("paths", F.udf(_paths_of_part, PATHS_TYPE, useArrow=True)("initials", "faults"))
    gathered = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "initials", "paths"))).alias("parts"))
    audits = cut_lineage(gathered.select("conv_id", F.udf(_whole_audit, AUDIT_TYPE, useArrow=True)("parts").alias("found")).select("conv_id", "found.*"), "audits")

    edits = F.udf(_edited_turns, TURNS_TYPE, useArrow=True)("part.first", "part.edits", "part.left")
    edited = audits.select("conv_id", F.explode("parts").alias("part")).select("conv_id", F.explode(edits).alias("turn")).select("conv_id", "turn.*")
    repaired = edited.join(ordered.select("place", "role", "text"), "place").select(
        "conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit",
    )
    summary = counts.withColumnRenamed("conv_id", "__conv").join(audits, F.col("__conv").eqNullSafe(F.col("conv_id")))
    return Repair(summary.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's turns, written as ``role:text`` and joined by line breaks.

    A digest reads a conversation from its first turn to its last; it is fed turn by turn, so none is held in memory.
    """
    schema = StructType([turns.schema["conv_id"]]).add("sha256", StringType())

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done, ids = [], batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            if done:
                yield pa.record_batch([pa.array([c for c, _ in done], ids), pa.array([d for _, d in done])], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], ids), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(digests, schema)
