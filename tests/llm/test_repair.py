import hashlib
import heapq
import itertools
import random

import pytest

from gamepulse.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, key int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and outcome by trying edit sequences, cheapest and alphabetically first ones first."""
    faults, seen = [], set()
    for _, role, text in turns:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, state, out = heapq.heappop(queue)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, audit, out, faults
        for role in NEXT[state]:
            if role != "s":
                heapq.heappush(queue, (cost + 3, audit + "I", at, role, (*out, f"{NAMES[role]}:")))
        if at == len(turns):
            continue
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state, out))
        if faults[at] in ("", "truncated"):
            _, own, text = turns[at]
            more = 3 if faults[at] else 0
            for role in NEXT[state]:
                if (own or " ")[:1] == role:
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, role, (*out, f"{own}:{text}")))
                if role != "s":
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, role, (*out, f"{NAMES[role]}:{text}")))


def compare(spark, conversations):
    rows = [(conv, *turn, "p", 1) for conv, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in repair.conversation_repairs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
        cost, audit, out, faults = cheapest(turns)
        r, initials = got[conv], [(t[1] or " ")[:1] for t in turns]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest(), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        numbers = {t[0] for t in turns} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("part_bits", [12, 1])
def test_repairs_are_the_cheapest(spark, monkeypatch, part_bits):
    # Made-up turns with every kind of fault.
    monkeypatch.setattr(repair, "PART_BITS", part_bits)
    rng = random.Random(part_bits)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "", " \n\t", None, "why?  ", " ", "Yes."]
    conversations = {
        conv: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
        for conv in range(120)
    }
    conversations[None] = [(0, "user", "one."), (1, "user", "two.")]
    compare(spark, conversations)


def test_long_conversation(spark):
    rng = random.Random(5)
    turns = [(k, rng.choice(["user", "assistant"]), f"{k}{rng.choice(['.', '', '!'])}") for k in range(700)]
    compare(spark, {1: turns, 2: [(0, "assistant", "x" * 300_000 + ".")]})


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "a.", "p", 1), (1, 1, "user", "b.", "p", 1), (1, 2, "assistant", "c.", "p", 1)]
    report, turns = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    assert report.first().audit == "KIKK"
    found = [(r.role, r.text) for r in turns.orderBy("place", "nth").collect()]
    assert found == [("user", "a."), ("assistant", ""), ("user", "b."), ("assistant", "c.")]


def test_empty_table(spark):
    assert repair.conversation_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
