"""Conversation repairs against an exhaustive search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from pricemart.llm import dialogues

TURNS = "conv_id long, turn long, role string, text string"


def cheapest_by_search(symbols: list[tuple[str, int]]) -> tuple[int, str]:
    """Tries all edits in order of cost and then of their initials."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles) in seen or len(roles) > len(symbols) + 3:
            continue
        seen.add((at, roles))
        options = [(3, "I", at, "u"), (3, "I", at, "a")]
        if at < len(symbols):
            initial, fault = symbols[at]
            options.append((4, "D", at + 1, ""))
            if fault in (0, 3):
                options += [(fault, "K", at + 1, initial or "?"), (fault + 3, "R", at + 1, "u"), (fault + 3, "R", at + 1, "a")]
        for price, edit, then, role in options:
            heapq.heappush(heap, (cost + price, audit + edit, then, roles + role))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for _ in range(400):
        symbols: list = []
        for _ in range(rng.randint(0, 3)):
            symbols += [(rng.choice("suuuaaax "), rng.choice([0, 0, 0, 1, 2, 3]))] * rng.randint(1, 3)
        assert dialogues.cheapest_edits(symbols[:5]) == cheapest_by_search(symbols[:5])


def test_long_runs_cost_what_their_parts_do():
    cost, audit = dialogues.cheapest_edits([("u", 0)] * 5000)
    assert cost == 5000 // 2 * 3 and len(audit) == 5000  # every second turn becomes the assistant's


def test_repaired_conversations_are_sound(spark):
    rng = random.Random(9)
    rows = [(c, t if rng.random() > .05 else None, rng.choice(["system", "user", "assistant", None, "tool"]),
             rng.choice(["Yes.", "No", " ", None, "Why?\n", "It is so!"])) for c in range(150) for t in range(rng.randint(1, 9))]
    rows += [(500, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(3000)]
    df = spark.createDataFrame(rows, TURNS).withColumn("cost", F.lit("a clashing name"))
    plans = dialogues.plan_repairs(df).cache()
    found: dict = {}
    for r in dialogues.repaired_turns(df, plans).collect():
        found.setdefault(r.conv_id, []).append(r)
    for p in plans.collect():
        turns = found.get(p.conv_id, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in turns))
        assert "".join(t.edit for t in turns) == p.audit.replace("D", "")
    assert [t.text for t in found[500]] == [f"Turn {t}." for t in range(3000)]


@pytest.fixture
def report(spark):
    def run(rows, ids):
        made = dialogues.repair_report(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long"))
        return {r.conv_id: r for r in made.collect()}
    return run


def test_faults_are_counted_once(report):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Cut off"), (1, 4, "user", "\t"), (1, 5, "user", "\t"),
            (2, None, "user", "Hello?"), (2, None, "assistant", "Yes")]
    found = report(rows, [1, 2, 3, None])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 2, 1, 1, 2)
    assert (one.cost, one.audit) == (4 + 3 + 4 + 4, "KDKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Cut off").hexdigest()
    assert (found[2].gaps, found[2].illegal, found[2].audit) == (0, 0, "DKI")  # null turns stand by role: the assistant's is first
    assert (found[3].cost, found[3].audit, found[3].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert found[None].audit == ""
    assert report([], []) == {}
