"""Conversations as training text with a loss mask.

A turn becomes ``### role``, its text and ``</turn>``, each on its own line. Where a
text holds one of these control strings itself, a backslash is put before it (and
before the backslashes that already stand there), so every text can be read back. The
loss mask covers the texts of the assistant, without headers and end marks.

The texts of an Arrow batch are assembled as columns: numpy computes the length of
every header, text and end mark, their offsets and the place of every byte, and all
bytes are copied into one buffer that becomes the Arrow column.

Turns are ordered by number; equal numbers by role and text. Null texts and roles are
empty. Repeated rows are repeated turns. A conversation of more than ``PART_TURNS``
turns comes as several rows, numbered by ``part``, whose texts follow each other, so
no task holds a whole one. Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER, END = "### ", "\n</turn>\n"
TO_ESCAPE = re.compile(r"(?<!\\)(?=\\*(?:### |</turn>))")
ESCAPED = re.compile(r"(?<!\\)\\(?=\\*(?:### |</turn>))")
TURN = re.compile(r"### (\S*)\n(.*?)\n</turn>\n", re.DOTALL)
LOSS_ROLE = "assistant"
PART_TURNS = 20_000
FORMATTED = "conv_id long, part int, n_turns int, text string, loss array<struct<begin:int,until:int>>"


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\\", text) if "### " in text or "</turn>" in text else text


def unescape(text: str) -> str:
    return ESCAPED.sub("", text) if "\\" in text else text


def scatter(out: np.ndarray, places: np.ndarray, parts: list[bytes]) -> np.ndarray:
    """Copy ``parts`` into ``out``, each from its place on. Returns their lengths."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    source = np.frombuffer(b"".join(parts), dtype=np.uint8)
    out[np.arange(len(source)) + np.repeat(places - np.cumsum(lengths) + lengths, lengths)] = source
    return lengths


def assemble(conv: list, roles: list[str | None], texts: list[str | None]) -> tuple[list, pa.Array, list, list]:
    """The conversations of sorted turns: ids, texts, loss spans (code points) and turns."""
    heads = [f"{HEADER}{quote(r or '')}\n".encode() for r in roles]
    bodies = [escape(t or "").encode() for t in texts]
    end = END.encode()
    head_sizes, body_sizes = (np.fromiter(map(len, p), np.int64, len(p)) for p in (heads, bodies))
    ends = np.cumsum(head_sizes + body_sizes + len(end))
    begins = ends - head_sizes - body_sizes - len(end)
    out = np.empty(ends[-1], dtype=np.uint8)
    scatter(out, begins, heads)
    scatter(out, begins + head_sizes, bodies)
    scatter(out, ends - len(end), [end] * len(heads))
    first = [k for k in range(len(conv)) if k == 0 or conv[k] != conv[k - 1]]
    edges = np.r_[begins[first], ends[-1]]
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)]
    chars = np.r_[0, np.cumsum((out & 0xC0) != 0x80)]  # code points before each byte
    starts, stops = chars[begins + head_sizes], chars[begins + head_sizes + body_sizes]
    loss, turns = [], np.diff([*first, len(conv)]).tolist()
    for at, n in zip(first, turns):
        zero = chars[begins[at]]
        loss.append(
            [{"begin": int(starts[k] - zero), "until": int(stops[k] - zero)} for k in range(at, at + n) if roles[k] == LOSS_ROLE]
        )
    texts = pa.Array.from_buffers(pa.large_string(), len(first), buffers).cast(pa.string())
    return [conv[k] for k in first], texts, loss, turns


def format_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Formatted conversations, as ``FORMATTED``, from rows ``conv_id, turn, role, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows: list[list]) -> pa.RecordBatch:
            nonlocal last, part
            ids, texts, loss, n = assemble(*rows)
            parts = [0] * len(ids)
            part = parts[0] = part + 1 if last == (ids[0],) else 0
            part, last = part if len(ids) == 1 else 0, (ids[-1],)
            return pa.RecordBatch.from_pydict(
                {"conv_id": ids, "part": parts, "n_turns": n, "text": texts, "loss": loss}, schema=schema
            )

        span = pa.struct([("begin", pa.int32()), ("until", pa.int32())])
        schema = pa.schema(
            [("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int32()), ("text", pa.string()), ("loss", pa.list_(span))]
        )
        last, part = None, 0
        held: list[list] = [[], [], []]
        for batch in batches:
            for column, more in zip(held, batch.columns):
                column += more.to_pylist()
            # The last conversation may go on in the next batch.
            full = len(held[0])
            while full and held[0][full - 1] == held[0][-1]:
                full -= 1
            full = full or (len(held[0]) if len(held[0]) >= part_turns else 0)
            if full:
                yield emit([column[:full] for column in held])
                held = [column[full:] for column in held]
        if held[0]:
            yield emit(held)

    ordered = turns.select(turns["conv_id"].cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unquote(role), unescape(body)) for role, body in TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted parts.

    The parts must come in order within a partition, as ``format_conversations`` gives them.
    """
    returns = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return [now[0], counts[0], all_turns.hexdigest(), counts[1], under_loss.hexdigest(), counts[2]]

        names = [field.split()[0] for field in returns.split(", ")]
        types = [pa.string() if "sha" in name else pa.int64() for name in names]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        now = None
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                if now != (conv,):
                    if now:
                        done.append(row())
                    now, counts = (conv,), [0, 0, 0]
                    all_turns, under_loss = hashlib.sha256(), hashlib.sha256()
                for role, body in read_turns(text):
                    counts[0] += 1
                    all_turns.update(f"{role}\n{body}\n".encode())
                for span in loss:
                    body = unescape(text[span["begin"] : span["until"]])
                    counts[1] += len(body)
                    under_loss.update(body.encode())
                counts[2] += len(text)
            if done:
                yield pack(done)
        if now:
            yield pack([row()])

    return formatted.select("conv_id", F.col("text"), "loss").mapInArrow(run, returns)
