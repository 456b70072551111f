"""Near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint has 64 bits. A bit is set when more than half of the document's
shingle hashes have it set. Two documents link when their fingerprints differ in
at most ``MAX_BITS`` bits, and groups are the components of these links.

Fingerprints are cut into blocks. Two that differ in three bits agree in at least
three of six blocks, so each is listed under every choice of three blocks, and
only those that share such a key are compared. Equal fingerprints are merged
before that. Where more than ``CROWDED`` fingerprints share a key, they are listed
anew by thirteen of sixteen blocks, which leaves twelve bits free and so bounds
every group; no pair is given up.

Null, empty and blank texts have fingerprint zero and link like any other. Texts
of fewer words than a shingle form one shingle. Rows without an id get a
component only through other rows. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gamepulse.llm.arrow import batch_udf, staged
from gamepulse.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CROWDED = 1000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer. Only A-Z are lowered."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    total, left = np.zeros(64, dtype=np.int64), len(words) - size + 1
    n = left
    while left:
        some = np.fromiter(hashes, dtype=">u8", count=min(left, HASHES_AT_ONCE))
        total += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        left -= len(some)
    return int(np.packbits(2 * total > n).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def start():
        return lambda texts: pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return batch_udf(start, "long")(text)


def block_masks(blocks: int, shared: int) -> list[int]:
    """For each choice of ``shared`` of the blocks, the bits they cover, signed."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    covers = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(covers, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _listed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """A row for each fingerprint and mask, with the bits under the mask."""
    listed = prints.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("choice", "mask"))
    return listed.select("choice", F.col("fp").bitwiseAND(F.col("mask")).alias("bits"), "fp")


def _close(listed: DataFrame, max_bits: int) -> DataFrame:
    other = listed.withColumnRenamed("fp", "other")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    return listed.join(other, ["choice", "bits"]).where((F.col("fp") < F.col("other")) & near).select("fp", "other")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``fp`` < ``other`` of the distinct fingerprints that differ in few bits."""
    blocks = max(2, 2 * max_bits)
    listed = _listed(prints, block_masks(blocks, blocks - max_bits))
    full = listed.groupBy("choice", "bits").count().where(F.col("count") > crowded).select("choice", "bits")
    dense = staged(listed.join(full, ["choice", "bits"], "left_semi").select("fp").distinct(), "crowded-prints")
    pairs = _close(listed.join(full, ["choice", "bits"], "left_anti"), max_bits)
    return pairs.union(_close(_listed(dense, block_masks(16, 16 - max_bits)), max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowded: int = CROWDED,
) -> DataFrame:
    """Each row's key, fingerprint ``fp`` and ``component_id``, the smallest key of its group."""
    rows = staged(
        docs.select(docs[key].alias("key"), fingerprints(docs[text], shingle_words).alias("fp")), "fingerprints"
    )
    first = staged(rows.groupBy("fp").agg(F.min("key").alias("first")), "distinct-fingerprints")
    pairs = close_pairs(first.select("fp"), max_bits, crowded)
    links = pairs.join(first.withColumnRenamed("first", "a"), "fp").join(
        first.select(F.col("fp").alias("other"), F.col("first").alias("b")), "other"
    )
    groups = components(links.select("a", "b"))
    labels = first.join(groups, first["first"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "first").alias("component_id")
    )
    return rows.join(labels, "fp").select(F.col("key").alias(key), "fp", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest key, of each group of near duplicates.

    Of repeated rows with the same key one stays; rows without a key all stay.
    """
    others = near_duplicates(docs, key, text).where(F.col(key) != F.col("component_id")).select(key).distinct()
    unkeyed = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    left = docs.join(others, key, "left_anti").select(F.struct(*docs.columns).alias("row"), key, unkeyed.alias("unkeyed"))
    return left.dropDuplicates([key, "unkeyed"]).select("row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
