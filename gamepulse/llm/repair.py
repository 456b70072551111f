"""Repair of broken conversations: the cheapest edits that restore the order of turns.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Each turn can be kept, get another role, or be deleted, and empty turns can
be inserted; blank and repeated turns must go, and keeping a truncated one costs extra.

The edits are found by weighted interval parsing. The repair grammar is in Chomsky normal
form: a symbol ``(p, r)`` covers a span of turns that leads from state ``p`` of a
conversation to state ``r``, and each rule ``(p, r) -> (p, q) (q, r)`` joins two
neighbouring spans. A span's cell holds, for each symbol, the least cost and the edits, as
letters in alphabetical preference; inserted turns are closed over within every cell. Spans
are combined bottom-up, from single turns to the whole. As every way to edit a span passes
some state at any cut, one cut for each span finds the same minimum as all of them, and a
long conversation can be parsed in parts on many machines and joined afterwards.

Turns are ordered by number, nulls first, and equal numbers by role and text. Null texts are
blank; null roles and roles that begin with none of ``s``, ``u`` and ``a`` can't be kept.
Rows without a conversation id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf, staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANKS = " \t\n\x0b\x0c\r"
# From a state (start, after the system, a user, an assistant turn), a role leads to the next state.
MOVES = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
SOUND_ENDS = (0, 3)
SYMBOLS = [(0, 0), (0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 2), (3, 3)]
RULES = [((p, q), (t, r)) for p, q in SYMBOLS for t, r in SYMBOLS if q == t]
PART_BITS = 12  # a part holds up to 4096 turns that follow each other

Cell = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: the least cost of each symbol, then the first edits."""
    out: Cell = {}
    for one, two in RULES:
        if one in left and two in right:
            (cost, edits), (more, then) = left[one], right[two]
            found = (cost + more, edits + then)
            symbol = (one[0], two[1])
            if symbol not in out or found < out[symbol]:
                out[symbol] = found
    return out


def join_all(spans: list[Cell]) -> Cell:
    """The cell of consecutive spans, joined in pairs until one is left."""
    while len(spans) > 1:
        pairs = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0]


@cache
def inserted() -> Cell:
    """The cell of an empty span: any number of inserted user and assistant turns."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    once = cell | {(p, r): (COSTS[INSERT], INSERT) for (p, role), r in MOVES.items() if role != "s"}
    while (longer := join_spans(cell, once)) != cell:
        cell = longer
    return cell


@cache
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, with turns inserted before and after it."""
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE) for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for (p, role), r in MOVES.items():
            if role == initial:
                cell[p, r] = (COSTS[KEEP] + extra, KEEP)
            elif role != "s":
                cell[p, r] = (COSTS[REROLE] + extra, REROLE)
    return join_all([inserted(), cell, inserted()])


def edits_by_turn(audit: str) -> list[str]:
    """For each turn, the turns that stand in its place after the repair.

    ``K`` stands for the turn itself, ``U`` and ``A`` for it under another role, ``u`` and
    ``a`` for inserted turns; those after the last turn go with it.
    """
    groups = re.findall("I*[^I](?:I*$)?", audit)
    # The last turn is the assistant's, and from there on back the roles alternate.
    role, out = "a", []
    for group in reversed(groups):
        own = ""
        for edit in reversed(group.replace(DELETE, "")):
            own += {KEEP: KEEP, REROLE: role.upper(), INSERT: role}[edit]
            role = "u" if role == "a" else "a"
        out.append(own[::-1])
    return out[::-1]


def _fault(text: Column, repeat: Column) -> Column:
    body = F.rtrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    whole = F.substring(body, -1, 1).isin(".", "!", "?")
    return F.when(body == "", "blank").when(repeat, "duplicate").when(~whole, "truncated")


def order_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns with ``place``, which numbers all of them in order, and their ``fault``."""
    rows = turns.select(turns[key].alias("key"), "turn", "role", "text")
    ordered = rows.repartitionByRange("key", "turn").sortWithinPartitions("key", "turn", "role", "text")
    placed = staged(ordered.select(F.monotonically_increasing_id().alias("place"), "*"), "ordered-turns")
    same = ["key", "role", F.sha2("text", 256).alias("body")]
    first = placed.select("place", *same).groupBy("key", "role", "body").agg(F.min("place").alias("place"))
    first = first.select("place", F.lit(False).alias("repeated"))
    marked = placed.join(first, "place", "left")
    return staged(marked.select("place", *rows.columns, _fault(F.col("text"), F.col("repeated").isNull()).alias("fault")), "faults")


PART = "place long, turns int, first string, last string, illegal long, costs array<int>, edits array<string>"


def _parse_parts(turns: DataFrame) -> DataFrame:
    """The cell of each part of a conversation, from rows ``place, key, initial, fault``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string())]

        def emit(rows: list[tuple]) -> tuple:
            _, key, _, _ = rows[0]
            initials = [r[2] for r in rows]
            cell = join_all([turn_cell(r[2], r[3]) for r in rows])
            costs, edits = zip(*(cell.get(s, (None, None)) for s in SYMBOLS))
            return (key, rows[0][0], len(rows), initials[0], initials[-1], illegal_pairs(initials), costs, edits)

        held: list[tuple] = []
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[1] != held[0][1] or row[0] >> PART_BITS != held[0][0] >> PART_BITS):
                    done.append(emit(held))
                    held = []
                held.append(row)
            if done:
                yield _batch(done, batch.schema.field("key").type, kinds, names)
            key_type = batch.schema.field("key").type
        if held:
            yield _batch([emit(held)], key_type, kinds, names)

    kind = turns.schema["key"].dataType.simpleString()
    names = ["key", *(field.split()[0] for field in PART.split(", "))]
    parts = turns.repartition(F.shiftright("place", PART_BITS)).sortWithinPartitions("place")
    return parts.mapInArrow(run, f"key {kind}, {PART}")


def _batch(rows: list[tuple], key: pa.DataType, kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [key, *kinds])], names)


def illegal_pairs(initials: list[str]) -> int:
    """Neighbouring turns whose roles can't follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


PLAN = "struct<cost:long,audit:string,illegal:long,plan:array<struct<place:long,edits:array<string>>>>"


def _join_parts(parts: Column) -> Column:
    """The cheapest repair of a conversation from its parts in order."""

    def repair(own: list[dict]) -> dict:
        cells = [dict(zip(SYMBOLS, zip(p["costs"], p["edits"]))) for p in own]
        whole = join_all([{s: found for s, found in cell.items() if found[0] is not None} for cell in cells])
        cost, audit = min(whole[0, end] for end in SOUND_ENDS)
        edits = edits_by_turn(audit)
        plan, at = [], 0
        for p in own:
            plan.append({"place": p["place"], "edits": edits[at : at + p["turns"]]})
            at += p["turns"]
        between = sum(illegal_pairs([a["last"], b["first"]]) for a, b in zip(own, own[1:]))
        return {"cost": cost, "audit": audit, "illegal": between + sum(p["illegal"] for p in own), "plan": plan}

    plan = pa.list_(pa.struct([("place", pa.int64()), ("edits", pa.list_(pa.string()))]))
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("plan", plan)])
    return batch_udf(lambda: lambda column: pa.array([repair(p.as_py()) for p in column], kind), PLAN)(parts)


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """A report for each conversation, and the turns of the repaired conversations.

    ``turns`` has the key and ``turn, role, text``. The report counts missing turn numbers
    (``gaps``), faults and ``illegal`` neighbours, and gives the ``cost`` and the ``audit``:
    a letter for each edit. The repaired turns come with ``place`` and ``nth``, their order.
    """
    ordered = order_turns(turns, key)
    initial = F.substring(F.coalesce("role", F.lit(" ")), 1, 1)
    parts = _parse_parts(ordered.select("place", "key", initial.alias("initial"), "fault"))
    fields = [field.split()[0] for field in PART.split(", ")]
    plans = parts.groupBy("key").agg(_join_parts(F.sort_array(F.collect_list(F.struct(*fields)))).alias("p"))
    plans = staged(plans.select("key", "p.*"), "repairs")

    found = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = ordered.groupBy("key").agg(gaps.alias("gaps"), *map(found, ("blank", "duplicate", "truncated")))
    report = counts.join(plans, counts["key"].eqNullSafe(plans["key"])).select(
        counts["key"].alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    edits = plans.select(F.explode("plan").alias("p")).select("p.place", F.posexplode("p.edits").alias("at", "edits"))
    edits = edits.select((F.col("place") + F.col("at")).alias("place"), "edits").where("edits <> ''")
    kept = ordered.join(edits, "place").select("*", F.posexplode(F.split("edits", "(?<=.)(?=.)")).alias("nth", "edit"))
    role = F.when(F.col("edit") == KEEP, F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return report, kept.select(F.col("key").alias(key), "place", "nth", role.alias("role"), text.alias("text"))


def digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``.

    The turns flow through in order, so that a task never holds a whole conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = digest = kind = None
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], kind), pa.array([r[1].hexdigest() for r in rows])], [key, "repaired_sha256"]
        )
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (conv,):
                    if now:
                        done.append((now[0], digest))
                    now, digest = (conv,), hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pack(done)
        if now:
            yield pack([(now[0], digest)])

    ordered = turns.repartition(key).sortWithinPartitions(key, "place", "nth").select(key, "role", "text")
    return ordered.mapInArrow(run, f"`{key}` {turns.schema[key].dataType.simpleString()}, repaired_sha256 string")


def conversation_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The report of each conversation with the digest of what the repair made of it."""
    report, repaired = repair_conversations(turns, key)
    hashes = digests(repaired, key).withColumnRenamed(key, "of")
    joined = report.join(hashes, report[key].eqNullSafe(hashes["of"]), "left").drop("of")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
