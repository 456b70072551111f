"""Languages of a document, as shares of a mixture.

Byte trigrams of letters are counted per language on labelled documents. Each word
of a text then has a likelihood under every language, the product over its
trigrams. Expectation-maximisation estimates which share of the words each
language wrote, for every document at once with numpy. The likelihood of the best
one, two, three... languages, less half the logarithm of the number of words for
each language beyond the first, selects the language set; the language with the
largest share in it is the prediction.

How likely the letters of a text are under its languages tells whether it is written in
any of them at all. The least likely labelled texts set the limit, and short texts, whose
mean varies more, are given the benefit of the doubt.

Both the trigrams and the limit come from all labelled documents. The limit costs a
judgement of each, so it is found only where it is asked for.

Null texts and texts without a letter are ``und`` with score 0. Without labelled
documents every text is ``und``. Rows are judged one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf

DOCS_AT_ONCE = 250
SLOTS = 1 << 16
ROUNDS = 8
UNKNOWN = "und"
# One labelled text in so many is less likely than the limit.
UNLIKELY = 1000
# Deviations of a text's mean that chance explains, for one letter.
CHANCE = 15.0
RESULT = "struct<lang:string,score:double,langs:array<string>,shares:array<double>,likelihood:double>"

# Blank for every byte that isn't part of a letter; A-Z are lowered.
LETTERS = np.array(
    [b | 0x20 if chr(b).isalpha() and b < 0x80 else b if b >= 0x80 else 0 for b in range(256)], dtype=np.uint32
)


def trigram_slots(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of UTF-8 bytes, and the table slot of the trigram that ends at each."""
    letters = LETTERS[data]
    padded = np.concatenate([np.zeros(2, dtype=np.uint32), letters])
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA6B) + padded[2:] * np.uint32(0xC2B2AE35)
    return letters, (mixed ^ (mixed >> np.uint32(15))) & np.uint32(SLOTS - 1)


@dataclass
class Model:
    langs: list[str]
    weights: np.ndarray  # log probability of each slot (rows) under each language
    limit: float = -np.inf  # mean log probability of a letter that texts in these languages reach


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", limit: bool = True) -> Model:
    """Trigram probabilities of each language, from all labelled documents, and the ``limit`` of their likelihood."""
    labelled = docs.where(docs[lang].isNotNull()).select(docs[lang].alias("name"), docs[text].alias("text"))

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for part in (batch.slice(k, DOCS_AT_ONCE) for batch in batches for k in range(0, len(batch), DOCS_AT_ONCE)):
            seen: dict[str, list[np.ndarray]] = {}
            for name, body in zip(*(c.to_pylist() for c in part.columns)):
                data = b"" if body is None else f"{body} ".encode()
                seen.setdefault(name, []).append(trigram_slots(np.frombuffer(data, dtype=np.uint8))[1])
            for name, slots in seen.items():
                total = totals.setdefault(name, np.zeros(SLOTS, dtype=np.int64))
                total += np.bincount(np.concatenate(slots), minlength=SLOTS)
        for name, total in totals.items():
            slots = np.flatnonzero(total)
            # A language without any text is still known by name.
            slots = slots if len(slots) else np.zeros(1, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(total[slots])], ["name", "slot", "n"]
            )

    parts = labelled.mapInArrow(count, "name string, slot int, n long")
    sums = parts.groupBy("name", "slot").agg(F.sum("n").alias("n")).groupBy("name")
    found = {r.name: r.counts for r in sums.agg(F.collect_list(F.struct("slot", "n")).alias("counts")).toLocalIterator()}
    if not found:
        return Model([], np.zeros((SLOTS, 0), dtype=np.float32))
    langs = sorted(found)
    counts = np.full((SLOTS, len(langs)), 0.5)
    for k, name in enumerate(langs):
        slots, n = np.array(found[name]).T
        counts[slots, k] += n
    model = Model(langs, np.log(counts / counts.sum(axis=0)).astype(np.float32))
    if not limit:
        return model
    likelihood = labelled.select(languages(F.col("text"), model, docs.sparkSession)["likelihood"].alias("l"))
    least = likelihood.agg(F.percentile_approx("l", 1 / UNLIKELY, 10 * UNLIKELY)).first()[0]
    return Model(langs, model.weights, -np.inf if least is None else least)


def mixture_shares(odds: np.ndarray, doc: np.ndarray, begins: np.ndarray, shares: np.ndarray, rounds: int = ROUNDS):
    """Shares of the languages in each document that best explain its words.

    ``odds`` has the likelihood of each word under each language, ``doc`` the
    document of each word, ``begins`` the first word of each document.
    """
    words = np.diff(np.r_[begins, len(doc)])[:, None]
    for _ in range(rounds):
        part = odds * shares[doc]
        part /= part.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(part, begins, axis=0) / words
    return shares


def select_languages(logs: np.ndarray, doc: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the selected languages of each document (the others have share zero), and
    the logarithm of the likelihood of its words under them."""
    top = logs.max(axis=1, keepdims=True)
    # A word can't speak against a language without bound: names and typing errors occur in all.
    odds = np.exp(np.maximum(logs - top, -12.0))
    n_docs, n_langs = len(begins), logs.shape[1]
    words = np.diff(np.r_[begins, len(doc)])
    full = mixture_shares(odds, doc, begins, np.full((n_docs, n_langs), 1 / n_langs, dtype=np.float32))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, best_shares = np.full(n_docs, -np.inf), full
    for size in range(1, n_langs + 1):
        shares = np.where(rank < size, np.maximum(full, 1e-6), 0).astype(np.float32)
        shares /= shares.sum(axis=1, keepdims=True)
        if 1 < size < n_langs:
            shares = mixture_shares(odds, doc, begins, shares, rounds=ROUNDS // 2)
        fit_of_words = np.log((odds * shares[doc]).sum(axis=1))
        value = np.add.reduceat(fit_of_words, begins) - (size - 1) * np.log(words) / 2
        better = value > best
        best = np.where(better, value, best)
        best_shares = np.where(better[:, None], shares, best_shares)
    return best_shares, np.add.reduceat(np.log((odds * best_shares[doc]).sum(axis=1)) + top[:, 0], begins)


def judge(texts: pa.Array, model: Model) -> pa.Array:
    """The language set and prediction of each text."""
    rows, letters_of = [], []
    for text in texts:
        body = text.as_py()
        if model.langs and body and any(map(str.isalpha, body)):
            letters, slots = trigram_slots(np.frombuffer(f"{body} ".encode(), dtype=np.uint8))
            # A word ends at the blank after its last letter.
            ends = np.flatnonzero((letters[1:] == 0) & (letters[:-1] != 0)) + 1
            begins = np.r_[0, ends[:-1] + 1]
            sums = np.add.reduceat(model.weights[slots[: ends[-1] + 1]], begins, axis=0)
            rows.append(sums)
            letters_of.append(int(ends[-1]) + 1)
        else:
            rows.append(None)
    known = [r for r in rows if r is not None]
    shares = iter(())
    if known:
        lengths = np.array([len(r) for r in known])
        begins = np.cumsum(lengths) - lengths
        found, likelihood = select_languages(np.concatenate(known), np.repeat(np.arange(len(known)), lengths), begins)
        n = np.array(letters_of)
        shares = zip(found, likelihood / n + CHANCE / np.sqrt(n))
    out = []
    for r in rows:
        if r is None:
            out.append({"lang": UNKNOWN, "score": 0.0, "langs": [], "shares": [], "likelihood": None})
            continue
        share, likelihood = next(shares)
        order = [k for k in np.argsort(-share, kind="stable") if share[k] > 0]
        out.append(
            {
                "lang": model.langs[order[0]],
                "score": min(1.0, float(share[order[0]])),
                "langs": [model.langs[k] for k in order],
                "shares": [float(share[k]) for k in order],
                "likelihood": float(likelihood),
            }
        )
    fields = {"lang": pa.string(), "score": pa.float64(), "langs": pa.list_(pa.string()), "shares": pa.list_(pa.float64())}
    fields["likelihood"] = pa.float64()
    return pa.array(out, pa.struct(list(fields.items())))


def languages(text: Column, model: Model, spark: SparkSession) -> Column:
    """The languages of a text column as a struct ``RESULT``, largest share first."""
    shared = spark.sparkContext.broadcast(model)

    def start():
        return lambda texts: pa.concat_arrays(
            [judge(texts.slice(k, DOCS_AT_ONCE), shared.value) for k in range(0, max(1, len(texts)), DOCS_AT_ONCE)]
        )

    return batch_udf(start, RESULT)(text)


def held_out(key: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def keep_identified(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in known languages, be it one or several."""
    found = languages(docs[text], model, docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where((F.col("found.lang") != UNKNOWN) & (F.col("found.likelihood") >= model.limit)).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from the documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(docs["doc_id"])), limit=False)
    found = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), languages(docs["text"], model, spark).alias("f"))
    return found.select("doc_id", "held_out", F.col("f.lang").alias("lang_pred"), "f.score", "f.langs", "f.shares")
