import itertools
import re
import time

import numpy as np
import pytest

from gamepulse.llm import pii, tagger

# The addresses and numbers below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"[^0-9]", "", m.group())
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m.group().split("."))
                or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 10 <= len(digits) <= 15
            ):
                found.append((m.start(), order, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


TEXTS = [
    None, "", "none", "a@b.c@d.e f@@g.h x@y", "é.b@c.de.", "@a.b", "a@b..c", "1.2.3.4.5.6.7.8", "1.2.3.256 01.002.3.4 12345.1.1.1",
    "4111 1111-1111 1111", "4111 1111 1111 1112", "4111111111111111 5500000000000004", "+1 (017) 555-7713, +12 3",
    "+1.2.3.4.5.6.7.8.9.10", "++49 30 1234567 +", "7 " * 30, "mail x@y.zz or 8.8.8.8\nnow",
]


@pytest.mark.parametrize("text", TEXTS)
def test_pattern_spans_equal_plain_search(text):
    (got,) = pii.find_spans([text], None)
    assert [s[:3] for s in got] == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 200_000, "a@" * 100_000, "+1" * 100_000):
        pii.find_spans([text], None)


def test_windows_read_every_character_once(monkeypatch):
    texts = ["", "a", "b" * 63, "c" * 64, "d" * 257, "e" * 5000, "f" * 224, "g" * 225]
    monkeypatch.setattr(pii.tagger, "decode", lambda chars, model: chars + 1)
    line, begins = pii.read_texts(texts, {})
    for text, at in zip(texts, begins):
        assert (line[at : at + len(text)] == pii.tagger.char_classes(text) + 1).all() and line[at + len(text)] == 0


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in tagger.new_parameters(3, 4, rng).items()}
    chars, tags = rng.integers(0, tagger.N_CLASSES, (5, 7)), rng.integers(0, 3, (5, 7))
    _, grad = tagger.loss_and_gradient(chars, tags, p)
    for name, values in p.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        if name.endswith("_in"):
            at = (chars[0, 3], at[1])
        old, sides = values[at], []
        for move in (1e-2, -1e-2):
            values[at] = old + move
            sides.append(tagger.loss_and_gradient(chars, tags, p)[0])
        values[at] = old
        assert grad[name][at] == pytest.approx((sides[0] - sides[1]) / 2e-2, rel=0.05, abs=2e-4)


def test_decode_finds_the_best_path():
    rng = np.random.default_rng(1)
    p = tagger.new_parameters(3, 4, rng)
    p["moves"] = rng.normal(0, 1, (3, 3)).astype(np.float32)
    chars = rng.integers(0, tagger.N_CLASSES, (6, 5))
    states = np.concatenate([tagger.run_lstm(chars, p, way) for way in ("ahead", "back")], axis=2)
    scores = states @ p["out"] + p["bias"]
    for row, got in zip(scores, tagger.decode(chars, p)):
        value = lambda path: sum(row[t, k] for t, k in enumerate(path)) + sum(p["moves"][a, b] for a, b in itertools.pairwise(path))
        assert value(got) == pytest.approx(max(map(value, itertools.product(range(3), repeat=5))), abs=1e-4)


def test_both_directions_equal_the_traced_ones():
    rng = np.random.default_rng(2)
    p = tagger.new_parameters(3, 5, rng)
    chars = rng.integers(0, tagger.N_CLASSES, (6, 9))
    for way, states in zip(("ahead", "back"), tagger.read_both_ways(chars, p)):
        assert np.allclose(states.transpose(1, 0, 2), tagger.run_lstm(chars, p, way), atol=1e-5)


def test_windows_with_and_without_marks_are_decoded_alike():
    rng = np.random.default_rng(3)
    p = tagger.new_parameters(3, 4, rng)
    p["bias"] = np.array([1.2, 0, 0], dtype=np.float32)
    p["out"] *= 20
    chars = rng.integers(0, tagger.N_CLASSES, (300, 12))
    together = tagger.decode(chars, p)
    assert 0 < together.any(axis=1).sum() < len(chars)
    assert all((tagger.decode(chars[k : k + 1], p)[0] == together[k]).all() for k in range(len(chars)))


@pytest.fixture(scope="module")
def model(spark, data_root):
    return pii.train_model(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))


def test_model_adds_other_spellings_and_leaves_clean_text(model):
    texts = [
        "please write to anna.lee.42[at]mail7.example.com for the keys",
        "and call (407) 555-7710 before noon if you can",
        "Licensed under the Apache License, Version 2.0. In 1999 we sold 250 copies at 9 a.m.",
        "plain words only, nothing else",
    ]
    found = pii.find_spans(texts, model)
    assert [s.kind for s in found[0]] == ["email"] and [s.kind for s in found[1]] == ["phone"]
    assert found[2:] == [[], []]


SPELLED = [
    "maximilian.mustermann.schmidt [at] uni.de", "anna at host dot org", "anna (AT) host.org", "PETER.LEE AT HOST DOT COM",
]


@pytest.mark.parametrize("address", SPELLED)
def test_spelled_addresses_are_found_whole(model, address):
    around = "We will gladly answer all of your questions. "
    text = f"{around * 9}Write to {address} today. {around * 9}"
    (found,) = pii.find_spans([text], model)
    assert [text[s.begin : s.until] for s in found] == [address]


def test_redaction_and_query(spark, data_root, model):
    rows = spark.createDataFrame(
        [(1, "to a@b.org, 4111111111111111!", "x"), (2, None, "x"), (3, "", None)], "doc_id long, text string, spans string"
    )
    got = {r[0]: r[1] for r in rows.select("doc_id", pii.redacted(rows["text"], None)).collect()}
    assert got == {1: "to [EMAIL], [CARD]!", 2: None, 3: ""}
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    extra = 0
    for r in pii.document_spans(spark, f"{data_root}/sf0.01").collect():
        want = plain_spans(docs[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in want) for kind in PLAIN]
        spans = r.spans.split(",") if r.spans else []
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(spans)
        extra += len(spans) - len(want)
    assert extra <= 3


def test_no_labelled_spans(spark):
    rows = spark.createDataFrame([(1, "no data"), (2, None)], "doc_id long, text string")
    assert pii.train_model(rows) is None and pii.train_model(rows.limit(0)) is None
