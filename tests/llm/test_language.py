import numpy as np
import pyarrow as pa
import pytest

from gamepulse.llm import language


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")


@pytest.fixture(scope="module")
def model(docs):
    return language.fit(docs.where(~language.held_out(docs["doc_id"])))


def test_held_out_accuracy(spark, data_root, docs):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixture_names_both_languages(docs, model):
    samples = {r.lang: r.text for r in docs.where("length(text) BETWEEN 1500 AND 4000").collect()}
    words = {k: samples[k].split() for k in ("de", "es")}
    text = " ".join(words["de"][:120] + words["es"][:60])
    (got,) = language.judge(pa.array([text]), model).to_pylist()
    assert got["langs"] == ["de", "es"]
    assert got["shares"][0] == pytest.approx(2 / 3, abs=0.1)
    (alone,) = language.judge(pa.array([" ".join(samples["fr"].split()[:80])]), model).to_pylist()
    assert alone["lang"] == "fr" and alone["score"] > 0.9


def test_mixture_shares_maximise_the_likelihood():
    odds = np.random.default_rng(2).random((40, 2)).astype(np.float32)
    doc, begins = np.repeat([0, 1], [25, 15]), np.array([0, 25])
    shares = language.mixture_shares(odds, doc, begins, np.full((2, 2), 0.5), rounds=400)
    grid = np.linspace(0, 1, 2001)
    for k, rows in enumerate((odds[:25], odds[25:])):
        fits = np.log(rows[:, :1] * grid + rows[:, 1:] * (1 - grid) + 1e-12).sum(axis=0)
        assert shares[k, 0] == pytest.approx(grid[fits.argmax()], abs=2e-3)


def test_texts_without_letters(spark, docs, model):
    texts = [None, "", " 12 %", "¿ 😀 !", "x" * 100_000]
    got = language.judge(pa.array(texts, pa.string()), model).to_pylist()
    assert [r["lang"] for r in got[:4]] == ["und"] * 4 and {r["score"] for r in got[:4]} == {0.0}
    assert got[4]["lang"] in model.langs
    rows = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "doc_id long, text string, found string")
    kept = language.keep_identified(rows, model)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} <= {4}


def test_mixtures_stay_and_unknown_languages_go(spark, docs):
    long = docs.where("length(text) BETWEEN 1500 AND 4000")
    words = {r.lang: r.text.split() for r in long.collect()}
    model = language.fit(docs.where("lang <> 'es'"))
    mixed = " ".join(words["en"][:80] + words["de"][:60] + words["fr"][:60])
    rows = [(0, mixed), (1, " ".join(words["es"][:80])), (2, " ".join(words["en"][:4]))]
    kept = language.keep_identified(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {r.doc_id for r in kept.collect()} == {0, 2}
    # Hardly any text in a known language is lost, and hardly any in an unknown one stays.
    stayed = {r.lang: r["count"] for r in language.keep_identified(long, model).groupBy("lang").count().collect()}
    given = {r.lang: r["count"] for r in long.groupBy("lang").count().collect()}
    assert all(stayed[lang] >= 0.99 * given[lang] for lang in ("en", "de", "fr"))
    assert stayed.get("es", 0) <= 0.02 * given["es"]


def test_every_labelled_text_counts(spark):
    many = spark.range(7000).selectExpr("id AS doc_id", "'abc' AS text", "'x' AS lang")
    weights = language.fit(many, limit=False).weights[:, 0]
    # Each text has the same four trigrams; those never seen count as half a one.
    assert np.exp(weights.max() - weights.min()) == pytest.approx(7000.5 / 0.5, rel=1e-3)


def test_without_labels_or_rows(spark, docs):
    empty = language.fit(docs.limit(0))
    assert empty.langs == []
    assert {r.lang_pred for r in docs.limit(3).select(language.languages(docs["text"], empty, spark)["lang"].alias("lang_pred")).collect()} == {"und"}
