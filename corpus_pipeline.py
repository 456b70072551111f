"""From raw documents to training tokens.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; its
result is written as Parquet, and the next stage reads that. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import bpe, decontaminate, language, pii, simhash
from gamepulse.llm.arrow import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no known language prevails."""
    return language.keep_identified(docs, language.fit(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    redacted = docs.withColumn("text", pii.redacted(docs["text"], pii.train_model(docs)))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.tokenize(docs, bpe.read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
