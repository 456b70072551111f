import hashlib

import numpy as np
import pytest

from gamepulse.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


def test_ids_and_bytes_equal_the_library(spark, ranks):
    texts = [
        None, "", " ", "It's 42 o'clock.\n\n  Déjà vu  \t", "naïve café ☕️ 東京" * 50,
        " \n" * 7 + "x", "<|endoftext|> plain text", "same", "same",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    enc = bpe.encoding(ranks)
    out = bpe.tokenize(rows, ranks)
    got = {r.doc_id: r for r in out.withColumn("back", bpe.decode(out.token_ids, ranks)).collect()}
    for k, text in enumerate(texts):
        want = enc.encode_ordinary(text or "")
        assert np.frombuffer(got[k].token_ids, dtype="<u4").tolist() == want
        assert got[k].n_tokens == len(want)
        assert bytes(got[k].back) == (text or "").encode()


@pytest.mark.parametrize(
    "text",
    ["Some words, 12 of them.\n" * 400, "a" * 3000 + " b" * 900, "one" + " " * 25000 + "two" + "\n" * 21000],
)
def test_cut_texts_encode_like_whole_ones(ranks, text):
    enc = bpe.encoding(ranks)
    parts = list(bpe.pieces(text, limit=500))
    assert "".join(p for p, _ in parts) == text
    assert len(parts) > 1
    ids = [i for p, blank in parts for i in (enc._encode_single_piece(p) if blank else enc.encode_ordinary(p))]
    assert ids == enc.encode_ordinary(text)


def test_blank_runs_beyond_the_regex_limit(ranks):
    enc = bpe.encoding(ranks)
    text = "start" + " " * 1_500_000 + "end"
    assert enc.decode_bytes(bpe.encode_text(enc, text).tolist()) == text.encode()


def test_query_digests(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()
    got = {r.doc_id: r for r in bpe.document_tokens(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == len(docs)
    for d in docs:
        assert got[d.doc_id].decoded_sha256 == hashlib.sha256((d.text or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    rows = spark.createDataFrame([], "doc_id long, text string, token_ids string")
    assert bpe.tokenize(rows, ranks).collect() == []
