import numpy as np

import corpus_pipeline
from gamepulse.llm import bpe


def test_stages_take_effect_and_keep_the_columns(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    extra = spark.createDataFrame(
        [(10**9, "12345 67", None, None, 8), (10**9 + 1, None, None, "made up", None), (10**9 + 2, "", "en", "made up", 0)], docs.schema
    )
    docs = docs.union(extra)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables).cache()
        assert left.columns == docs.columns, name
        counts.append(left.count())
        docs = left
    assert counts[0] - 40 < counts[1] <= counts[0] - 3
    assert counts[1] > counts[2] > counts[3] == counts[4] > 0.5 * counts[0]
    assert docs.where("text RLIKE '@mail[0-9]'").count() == 0 and docs.where("text LIKE '%[EMAIL]%'").count() > 0
    assert docs.where("n_chars <> char_length(text)").count() == 0


def test_run_returns_tokens(spark, data_root):
    enc = bpe.encoding(bpe.read_ranks())
    got = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "token_ids", "n_tokens"} <= set(got.columns)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    rows = got.collect()
    same = sum(enc.decode(np.frombuffer(r.token_ids, "<u4").tolist()) == docs[r.doc_id] for r in rows)
    assert len(rows) / 2 < same <= len(rows) < len(docs)
