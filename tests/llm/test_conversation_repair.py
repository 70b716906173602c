"""Conversation repair against every possible edit of short invented conversations."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import pytest

from cohortlens.llm import conversation_repair as repair

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def all_audits(n: int, inserted: int):
    """Every way to edit ``n`` turns with at most so many new ones."""
    for edits in product("DKR", repeat=n):
        for places in product(range(inserted + 1), repeat=n + 1):
            if sum(places) <= inserted:
                yield "".join("I" * k + e for k, e in zip(places, [*edits, ""]))


def cost_of(audit: str, initials: str, faults: str) -> int | None:
    """What the edits cost, or None if they leave something illegal."""
    cost, turn, length = 0, 0, len(audit) - audit.count("D")
    target = "s" * (length % 2) + "ua" * (length // 2)
    if length == 1:
        return None
    at = 0
    for edit in audit:
        if edit == "D":
            cost += 2
        elif edit == "I":
            if target[at] == "s":
                return None
            cost += 5
        else:
            if faults[turn] in "bd" or (target[at] != initials[turn]) == (edit == "K") or (edit == "R" and target[at] == "s"):
                return None
            cost += (edit == "R") + 5 * (faults[turn] == "t")
        at += edit != "D"
        turn += edit != "I"
    return cost


@pytest.mark.parametrize("run", [1, 2, 24])
def test_audit_is_the_least_of_the_cheapest(monkeypatch, run):
    monkeypatch.setattr(repair, "RUN", run)
    draw = random.Random(run)
    for _ in range(120):
        n = draw.randint(1, 5)
        initials, faults = "".join(draw.choices("suax", (3, 4, 4, 1), k=n)), "".join(draw.choices("-tbd", (6, 2, 1, 1), k=n))
        costs = ((cost_of(a, initials, faults), a) for a in all_audits(n, 2))
        assert repair.cheapest_audit(repair.turn_paths(initials, faults)) == min(c for c in costs if c[0] is not None)


def expected_repair(rows):
    """Faults, edits and remaining turns of one conversation, turn by turn."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, faults = set(), ""
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults += "b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "-"
        seen.add((role, text))
    initials = "".join(r[2][:1] or " " for r in rows)
    cost, audit = min((c, a) for a in all_audits(len(rows), 2) if (c := cost_of(a, initials, faults)) is not None)
    numbers = [n for known, n, *_ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    length = len(audit) - audit.count("D")
    roles = iter(["system"] * (length % 2) + ["user", "assistant"] * (length // 2))
    left, turn = [], iter(rows)
    for edit in audit:
        text = "" if edit == "I" else next(turn)[3]
        if edit != "D":
            left.append((next(roles), text))
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit), left


def test_table_of_conversations(spark, monkeypatch):
    monkeypatch.setattr(repair, "RUN", 2)
    draw = random.Random(8)
    texts = ["Yes.", "No!", "and then", " ", "Why? ", "é", None, "One.\nTwo."]
    # Invented turns with damage of every kind, missing values and equal turn numbers.
    talks = {
        c: [(draw.choice([None, *range(6)]), draw.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]), draw.choice(texts)) for _ in range(draw.randint(1, 5))]
        for c in [None, *range(40)]
    }
    rows = [(c, *turn, "own") for c, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = repair.repair_conversations(table)
    audits = {r.conv_id: tuple(r)[1:] for r in found.conversations.collect()}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(found.turns).collect()}
    assert len(audits) == len(talks)
    for conv, turns in talks.items():
        audit, left = expected_repair(turns)
        assert audits[conv] == audit, turns
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest() if left else None
        assert digests.get(conv) == digest, (turns, audit)


def test_one_long_conversation_is_spread_over_partitions(spark, request):
    # Small tables would otherwise be read by one task.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda before=spark.conf.get(setting): spark.conf.set(setting, before))
    spark.conf.set(setting, "false")
    table = spark.range(3000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "if(id % 100 = 7, 'Same.', id || '.') text")
    found = repair.repair_conversations(table)
    (row,) = found.conversations.collect()
    initials = "ua" * 1500
    faults = "".join("d" if i % 100 == 7 and i > 7 else "-" for i in range(3000))
    cost, audit = repair.cheapest_audit(repair.turn_paths(initials, faults))
    assert (row.duplicate, row.cost, row.audit) == (29, cost, audit)
    assert found.turns.selectExpr("count(distinct place >> 33) parts").first().parts > 1
    assert found.turns.count() == len(audit) - audit.count("D")


def test_empty_table(spark):
    found = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == found.turns.count() == repair.conversation_digests(found.turns).count() == 0
