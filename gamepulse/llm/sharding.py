"""Shards of near equal size that keep equal texts together.

The size of a row is its UTF-8 bytes plus one. Texts are ordered by a hash, and
the texts of one hash bucket form an atomic group, so all copies of a text move
together. A binary search finds the smallest shard capacity for which a greedy
pass over the ordered groups needs no more than the wanted number of shards; the
groups are cut there. Only the bucket totals, a fixed number of integers, reach
the Spark driver.

A group larger than a fair share (a text that a third of all rows repeat) fixes
the capacity, as it can't be divided. It gets a shard of its own, and the groups before
and after it are cut anew for the shards left. Null texts have size one and lie with the
empty texts. An empty table gives an empty result; there may be fewer groups than
shards, and the shards left over then stay empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gamepulse.llm.arrow import staged

BUCKETS = 1 << 16


def greedy_cuts(ends: np.ndarray, shards: int, capacity: int) -> np.ndarray:
    """First group of each shard, and the groups placed, when each takes all that fits.

    ``ends`` holds the running total after each group, with a leading zero.
    """
    cuts = np.zeros(shards + 1, dtype=np.int64)
    for shard in range(shards):
        cuts[shard + 1] = np.searchsorted(ends, ends[cuts[shard]] + capacity, side="right") - 1
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Cuts of the ordered ``sizes`` into ``shards`` runs whose largest total is least."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low, high = int(max(sizes.max(initial=0), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(ends, shards, middle)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(ends, shards, low)


def even_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Cuts with the least largest total that also spread the rest around an oversized group."""
    cuts = minimax_cuts(sizes, shards)
    big = int(sizes.argmax()) if len(sizes) else 0
    if shards < 2 or not len(sizes) or sizes[big] * shards <= sizes.sum():
        return cuts
    largest = lambda part, own: int(np.diff(np.r_[0, np.cumsum(part)][own]).max(initial=0))
    sides = sizes[:big], sizes[big + 1 :]
    best = None
    for before in range(shards):
        counts = before, shards - 1 - before
        if all(n or not part.sum() for part, n in zip(sides, counts)):
            top = max(largest(part, minimax_cuts(part, n)) for part, n in zip(sides, counts) if n)
            if best is None or top < best[0]:
                best = top, counts
    # With too few shards to set the group apart, its neighbours stay with it.
    if best is None or best[0] > sizes[big]:
        return cuts
    # Without a shard of their own, the groups on a side are empty and go with the large one.
    left = even_cuts(sides[0], best[1][0]) if best[1][0] else np.array([0])
    right = even_cuts(sides[1], best[1][1]) if best[1][1] else np.array([len(sides[1])])
    return np.concatenate([left, big + 1 + right])


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", buckets: int = BUCKETS
) -> DataFrame:
    """The key, size, text checksum, shard and slot of each row.

    Slots number the rows of a shard without gaps. They come from the place of a
    row in the staged files, which hold each shard's rows together, so no task
    sorts or counts a whole shard.
    """
    spark = docs.sparkSession
    content = F.coalesce(docs[text], F.lit(""))
    rows = staged(
        docs.select(
            docs[key].alias("key"),
            (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(content), F.lit(buckets)).cast("int").alias("bucket"),
        ),
        "shard-sizes",
    )
    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, size in rows.groupBy("bucket").agg(F.sum("size")).toPandas().itertuples(index=False):
        totals[bucket] = size
    cuts = even_cuts(totals, shards)
    shard_of = np.searchsorted(cuts[1:-1], np.arange(buckets), side="right")
    places = spark.createDataFrame([(i, int(s)) for i, s in enumerate(shard_of)], "bucket int, shard int")
    placed = staged(
        rows.join(F.broadcast(places), "bucket").drop("bucket").sortWithinPartitions("shard", "key"),
        "shard-rows",
    ).select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "file")
        .agg(F.min("row").alias("first"), F.count("*").alias("n"))
        .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
        .select("shard", "file", "offset")
    )
    return placed.join(offsets, ["shard", "file"]).select(
        F.col("key").alias(key),
        "size",
        "text_crc32",
        "shard",
        (F.col("row") + F.col("offset")).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
