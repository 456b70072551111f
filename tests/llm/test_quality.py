import itertools
import math
import re

import numpy as np
import pytest

from gamepulse.llm import quality


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    seen, repeated, n_lines = set(), 0, 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated, n_lines = repeated + (line in seen), n_lines + 1
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), n_lines)


@pytest.mark.parametrize(
    "text",
    [None, "", " \n\t", "a b c", "a b c d a b c", "a a a a a", "é#1\nx y z\n\n é#1\né#1\n" * 3, "one two\r\none two\r\n"],
)
def test_counts_equal_brute_force(text):
    assert quality.count_text(text) == brute_counts(text)


def test_counts_of_given_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("length(text) < 4000")
    for r in docs.select("text", quality.text_counts(docs["text"]).alias("c")).collect():
        assert tuple(r.c) == brute_counts(r.text)


def test_binomial_tail_is_exact():
    got = quality.binomial_tail(40, 12, 0.1)
    want = [sum(math.comb(40, i) * 0.1**i * 0.9 ** (40 - i) for i in range(k + 1)) for k in range(13)]
    assert got == pytest.approx(want)


def test_certified_cutoffs_keep_their_promise():
    """Cutoffs drawn from samples rarely lose more good documents than allowed."""
    rng = np.random.default_rng(4)
    shape = np.r_[0.9, np.full(100, 0.1 / 100), np.zeros(100)]
    broken = found = 0
    for _ in range(200):
        good = rng.multinomial(3000, shape)
        cutoff = quality.certified_cutoff(good, np.r_[np.zeros(50), np.full(151, 2)], 0.05, 0.1)
        found += cutoff is not None
        broken += cutoff is not None and shape[cutoff + 1 :].sum() > 0.05
    assert found > 150 and broken <= 20


def test_too_few_labels_certify_nothing():
    few = np.zeros(201, dtype=int)
    few[0] = 20
    assert quality.certified_cutoff(few, np.roll(few, 200), 0.02, 0.01) is None


def test_joint_cutoffs_keep_their_promise(spark):
    """With few labels in each of many strata, bad text goes and the allowed loss is rarely exceeded."""
    rng = np.random.default_rng(7)
    rows, strata = [], 40
    for s in range(strata):
        for k in range(1300):
            good = rng.random() < 0.85
            symbols = int(rng.integers(0, 4) if good else rng.integers(0, 40))
            repeats = int(rng.integers(0, 60) if good else rng.integers(30, 100))
            rows.append((str(s), good if k < 700 else None, good, symbols, 200, 0, 10, repeats, 200))
    fields = "stratum string, good boolean, truth boolean, n_symbols long, word_chars long, n_dup_lines long, n_lines long, n_repeat_words long, n_words long"
    frame = spark.createDataFrame(rows, fields)
    found = {r.stratum: r for r in quality.certify(frame, max_loss=0.02, error=0.05).collect()}
    caught, broken = 0, 0
    for s in range(strata):
        cut = found[str(s)]
        gone = lambda r: any(
            c is not None and math.ceil(quality.STEPS * part / whole) > c
            for c, part, whole in ((cut.symbols, r[3], r[4]), (cut.repeated_words, r[7], r[8]))
        )
        own = [r for r in rows if r[0] == str(s)]
        caught += np.mean([gone(r) for r in own if not r[2]]) > 0.5
        broken += np.mean([gone(r) for r in own if r[2]]) > 0.035
    assert caught >= 0.9 * strata and broken <= 2


def test_verdicts(spark):
    word = itertools.count()
    clean = lambda: " ".join(f"w{next(word)}" for _ in range(60))
    rows = [(k, clean(), "en", 7) for k in range(1500)]
    rows += [(2000 + k, clean().replace(" ", "#$% "), "en", 7) for k in range(60)]
    rows += [(3000, None, None, 7), (3001, "", "en", 7), (3002, clean(), "xx", 7), (3003, "same words " * 50, "en", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, stratum int")
    labels = spark.createDataFrame(
        [(k, 1, 0) for k in range(1400)] + [(2000 + k, 0, 0) for k in range(30)] + [(5, None, 1)], "doc_id long, quality int, toxic int"
    )
    got = {r.doc_id: r for r in quality.apply_rules(docs, labels).collect()}
    assert len(got) == len(rows)
    assert all(got[k].kept for k in [*range(1500), 3002])
    assert not any(got[2000 + k].kept for k in range(60))
    assert all(got[k].base_failed and not got[k].kept for k in (3000, 3001, 3003))
    assert quality.apply_rules(docs.limit(0), labels).collect() == []
    assert all(r.kept == (not r.base_failed) for r in quality.apply_rules(docs, labels.limit(0)).collect())
