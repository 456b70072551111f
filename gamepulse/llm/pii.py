"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the usual forms and check them (Luhn, digit counts, byte range).
A character model then looks for other spellings, such as ``name [at] host.org`` or a
phone number without country code. It is trained on spans that the patterns found in
a bounded sample of the corpus, partly rewritten into those spellings.

The model reads every text from start to end in overlapping windows. Each is decoded
on its own, and each character takes the tag from the window in which it lies most
central, before spans are formed over the whole text. A model span is added when it
has a plausible number of digits, or for an address a host and a sign or word for
"at", and touches nothing that a pattern has already judged.

Null and empty texts have no spans. Rows are judged one by one. Without labelled
spans the model is left out and the patterns stand alone.
"""

from __future__ import annotations

import random
import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import tagger
from gamepulse.llm.arrow import batch_udf

KINDS = ("email", "ip", "card", "phone")
# A number can only begin where no digit stands before it: matches are leftmost.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SIGNS = re.compile(r"[0-9@]")
ADDRESS = re.compile(r"\w\W*(?:@|\bat\b).*(?:\.|\bdot\b)\W*\w", re.IGNORECASE | re.DOTALL)
NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Characters of a window in training; texts are read in windows of up to four times that.
WINDOW = 64
READ = 4 * WINDOW
OVERLAP = 32
TRAINING_WINDOWS = 3000
WINDOWS_AT_ONCE = 1000
# Of the texts without personal data, one in so many gives a training window away from any sign.
PLAIN_TEXTS = 8
# Respelled forms of each training window that holds personal data.
RESPELLED = 4
# Digits that a span found by the model may have.
DIGITS = {"email": (0, 30), "ip": (4, 12), "card": (14, 19), "phone": (7, 15)}
SPANS = "array<struct<kind:string,begin:int,until:int,by_rule:boolean>>"


class Span(NamedTuple):
    kind: str
    begin: int
    until: int
    by_rule: bool = True


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def email_matches(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their at signs in linear time."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in NAME_CHARS:
            begin -= 1
        host = HOST.match(text, at) if begin < at else None
        free = host.end() if host else at + 1
        if host:
            found.append((begin, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The spans of the fixed patterns, and all places they judged, kept or not."""
    spans = [Span("email", *m) for m in email_matches(text)]
    judged = [(s.begin, s.until) for s in spans]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for m in pattern.finditer(text):
            digits = digits_of(m.group())
            if kind == "ip":
                good = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split("."))
            elif kind == "card":
                good = 14 <= len(digits) <= 19 and passes_luhn(digits)
            else:
                good = 10 <= len(digits) <= 15
            if good:
                spans.append(Span(kind, *m.span()))
            if good or kind != "card" or len(digits) >= 14:
                judged.append(m.span())
    return spans, judged


def spelled_address(address: str, words: list[str], rng: random.Random) -> str:
    """The address with "at" or "dot" spelled out, often under another name and host."""
    name, host = address.rsplit("@", 1)
    if rng.random() < 0.7:
        name = rng.choice((".", "_", "-", ".")).join(rng.choices(words, k=rng.choice((1, 1, 2, 2, 3)))).lower()
        host = f"{rng.choice(words)}.{rng.choice(('com', 'org', 'net', 'de', 'edu', 'fr', 'es', 'io'))}".lower()
    at = rng.choice((" [at] ", "[at]", " (at) ", "(at)", " @ ", " at ", " at ", " at "))
    dot = rng.choice((" dot ", "[dot]", " (dot) ", " dot ")) if at == " at " or rng.random() < 0.3 else "."
    spelled = (name, at, host.replace(".", dot))
    case = rng.random()
    return "".join(spelled).upper() if case < 0.2 else name + "".join(spelled[1:]).replace("at", "AT") if case < 0.35 else "".join(spelled)


def respell(window: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """The window with its spans in spellings that the patterns don't know."""
    out, moved, last = "", [], 0
    for s in sorted(spans, key=lambda s: s.begin):
        if s.begin < last:
            continue
        body = window[s.begin : s.until]
        if s.kind == "email":
            body = spelled_address(body, re.findall("[A-Za-z]{2,12}", window) or ["a"], rng)
        elif s.kind == "phone":
            body = re.sub(r"^\+[0-9]+ ?", "", body)
            body = re.sub(r"[ ().-]+", rng.choice((" ", "-", ".")), body).strip(" .-") if rng.random() < 0.5 else body
        elif s.kind == "card":
            body = rng.choice((".", "/", "  ")).join(re.findall("[0-9]{1,4}", digits_of(body)))
        out += window[last : s.begin]
        moved.append(Span(s.kind, len(out), len(out) + len(body)))
        out, last = out + body, s.until
    return out + window[last:], moved


def train_model(docs: DataFrame, text: str = "text", windows: int = TRAINING_WINDOWS) -> tagger.Parameters | None:
    """The character model, from at most ``windows`` windows drawn by a hash from all texts."""

    def sample(batches):
        for batch in batches:
            found = []
            for body in batch.column(0):
                body = body.as_py() or ""
                signs = [m.start() for m in SIGNS.finditer(body)]
                near = [(s.begin + s.until) // 2 for s in pattern_spans(body)[0]] or signs[:: len(signs) // 3 + 1]
                if body and zlib.crc32(body.encode()) % PLAIN_TEXTS == 0:
                    near += [len(body) // 2, max(0, body.find(" at ", len(body) // 3))]
                found += [body[max(0, at - 48) : at + 48] for at in near]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["window"])

    drawn = docs.select(text).mapInArrow(sample, "window string").distinct()
    texts = [r[0] for r in drawn.orderBy(F.xxhash64("window"), "window").limit(windows).collect()]
    rng, chars, tags = random.Random(1), [], []
    for body in texts:
        spans = pattern_spans(body)[0]
        versions = [(body, spans)] + ([respell(body, spans, rng) for _ in range(RESPELLED)] if spans else [])
        for version, marked in versions:
            classes = np.full(len(version) + WINDOW, tagger.PADDING, dtype=np.uint8)
            classes[: len(version)] = tagger.char_classes(version)
            line = np.zeros(len(version) + WINDOW, dtype=np.int64)
            for s in marked:
                line[s.begin : s.until] = KINDS.index(s.kind) + 1
            start = rng.randrange(max(1, len(version) - WINDOW))
            chars.append(classes[start : start + WINDOW])
            tags.append(line[start : start + WINDOW])
    if not any(t.any() for t in tags):
        return None
    return tagger.train(np.array(chars), np.array(tags), len(KINDS) + 1)


def read_texts(texts: list[str], model: tagger.Parameters) -> tuple[np.ndarray, np.ndarray]:
    """The tags of all texts in one line, a zero after each, and where each text begins."""
    sizes = np.array([len(t) for t in texts])
    begins = np.r_[0, np.cumsum(sizes + 1)]
    classes = np.full(begins[-1], tagger.PADDING, dtype=np.uint8)
    for text, at in zip(texts, begins):
        classes[at : at + len(text)] = tagger.char_classes(text)
    windows = np.maximum(1, -(-(sizes - OVERLAP) // (READ - OVERLAP)))
    text_of = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = nth * (READ - OVERLAP)
    left = sizes[text_of] - starts
    widths = np.minimum(READ, -(-left // WINDOW) * WINDOW)
    line = np.zeros(begins[-1], dtype=np.uint8)
    for width in np.unique(widths[left > 0]):
        chosen = np.flatnonzero((widths == width) & (left > 0))
        for some in np.split(chosen, range(WINDOWS_AT_ONCE, len(chosen), WINDOWS_AT_ONCE)):
            places = list(zip((begins[text_of[some]] + starts[some]).tolist(), starts[some].tolist(), left[some].tolist()))
            chars = np.full((len(some), width), tagger.PADDING, dtype=np.uint8)
            for row, (at, _, rest) in zip(chars, places):
                row[:rest] = classes[at : at + min(rest, width)]
            for row, (at, start, rest) in zip(tagger.decode(chars, model), places):
                # Half of an overlap belongs to each of its two windows.
                first = OVERLAP // 2 if start else 0
                last = READ - OVERLAP // 2 if rest > READ else min(rest, width)
                line[at + first : at + last] = row[first:last]
    return line, begins


def model_spans(texts: list[str], model: tagger.Parameters) -> list[list[Span]]:
    """Spans of each text by the model, from windows of all texts decoded together."""
    line, begins = read_texts(texts, model)
    found: list[list[Span]] = [[] for _ in texts]
    edges = np.flatnonzero(np.diff(line, prepend=0, append=0))
    for a, b in zip(edges.tolist(), edges[1:].tolist()):
        if line[a]:
            kind, k = KINDS[line[a] - 1], int(np.searchsorted(begins, a, side="right")) - 1
            a, b = a - int(begins[k]), b - int(begins[k])
            body = texts[k][a:b]
            a, b = a + len(body) - len(body.lstrip()), b - len(body) + len(body.rstrip())
            low, high = DIGITS[kind]
            if low <= len(digits_of(body)) <= high and (kind != "email" or ADDRESS.search(body)):
                found[k].append(Span(kind, a, b, False))
    return found


def find_spans(texts: list[str | None], model: tagger.Parameters | None) -> list[list[Span]]:
    """All spans of each text, by begin and then by kind."""
    found: list[list[Span]] = [[] for _ in texts]
    filled = [k for k, t in enumerate(texts) if t]
    extra = model_spans([texts[k] for k in filled], model) if model and filled else [[] for _ in filled]
    for k, more in zip(filled, extra):
        spans, judged = pattern_spans(texts[k]) if SIGNS.search(texts[k]) else ([], [])
        judged = sorted(judged)
        begins, untils = [j[0] for j in judged], np.maximum.accumulate([j[1] for j in judged] or [0])
        for s in more:
            at = int(np.searchsorted(begins, s.until)) if begins else 0
            if not at or untils[at - 1] <= s.begin:
                spans.append(s)
        found[k] = sorted(spans, key=lambda s: (s.begin, KINDS.index(s.kind)))
    return found


def spans(text: Column, model: tagger.Parameters | None) -> Column:
    """The spans of a text column, in code points, end exclusive."""
    kinds = {"kind": pa.string(), "begin": pa.int32(), "until": pa.int32(), "by_rule": pa.bool_()}

    def start():
        return lambda texts: pa.array(
            [[s._asdict() for s in own] for own in find_spans(texts.to_pylist(), model)], pa.list_(pa.struct(list(kinds.items())))
        )

    return batch_udf(start, SPANS)(text)


def redacted(text: Column, model: tagger.Parameters | None) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``. Null stays null."""

    def redact(body: str | None, own: list[Span]) -> str | None:
        if not own:
            return body
        out, last = [], 0
        for s in own:
            if s.begin >= last:
                out += [body[last : s.begin], f"[{s.kind.upper()}]"]
            last = max(last, s.until)
        return "".join([*out, body[last:]])

    def start():
        def work(texts):
            bodies = texts.to_pylist()
            return pa.array(list(map(redact, bodies, find_spans(bodies, model))), pa.string())

        return work

    return batch_udf(start, "string")(text)


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", spans(docs["text"], train_model(docs)).alias("spans"))
    joined = lambda own: F.array_join(F.transform(own, lambda s: F.concat_ws(":", s.kind, s.begin, s.until)), ",")
    by_rule = F.filter("spans", lambda s: s.by_rule)
    number = lambda kind: F.size(F.filter(by_rule, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(joined(by_rule), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
