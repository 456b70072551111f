"""Benchmark passages that the corpus repeats word for word.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowered. A
window is ten consecutive words of a benchmark item; an item of fewer words is
one window. The suffixes of each shard of the corpus (an Arrow batch of whole
documents) are sorted into a suffix array; a binary search for every suffix of
every item gives the places where its window occurs. Places that continue each
other in the same item form the longest verbatim matches.

The benchmark is packed into blocks of at most ``BLOCK_BYTES`` of text, each
broadcast on its own, so neither the Spark driver nor a task holds more than one
block and one shard, however large the benchmark is. The corpus isn't shuffled.

Null and empty texts have no words and are clean. Rows are judged one by one, so
repeated documents get equal results; repeated items count once per item id, and
items without an id count as one. Without a benchmark every document is clean.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20
RESULT = "struct<n_words:long,n_hit:long,items:array<string>,longest_match:long,longest_at:long>"

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Every byte that can't be part of a word becomes a blank.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemIndex:
    """The suffixes of a block of benchmark items, as word numbers of this block.

    Number 0 stands for every word that no item has.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.ids: list[str | None] = sorted({i for i, _ in items}, key=lambda i: (i is None, i))
        place = {item: k for k, item in enumerate(self.ids)}
        found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        start = 0
        for item, text in items:
            row = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(row) - window + 1) if row else 0):
                found.setdefault(tuple(row[at : at + window]), []).append((place[item], start + at))
            start += len(row) + window
        self.lengths = np.array([len(w) for w in found], dtype=np.int64)
        self.shortest = int(self.lengths.min(initial=window))
        low, high = np.zeros((2, len(found), window), dtype=">u4")
        high[:] = 0xFFFFFFFF
        for k, w in enumerate(found):
            low[k, : len(w)] = high[k, : len(w)] = w
        self.low, self.high = as_keys(low), as_keys(high)
        counts = np.array([len(v) for v in found.values()], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        self.item, self.at = np.array([p for v in found.values() for p in v], dtype=np.int64).reshape(-1, 2).T


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian integers as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * 4}").ravel()


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The integers of each half-open range, and the number of the range they lie in."""
    counts = ends - starts
    owner = np.repeat(np.arange(len(starts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts), owner


def matches(numbers: np.ndarray, index: ItemIndex, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Corpus places and window numbers of all occurrences, from a suffix array of the shard."""
    unknown = np.flatnonzero(numbers == 0)
    # Suffixes that meet an unknown word before the shortest window ends match nothing.
    gaps = np.diff(unknown, prepend=-1) - 1
    starts, _ = ranges(unknown - gaps, np.maximum(unknown - gaps, unknown - index.shortest + 1))
    padded = np.concatenate([numbers, np.zeros(window, dtype=numbers.dtype)])
    keys = as_keys(padded[starts[:, None] + np.arange(window)].astype(">u4"))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    low = np.searchsorted(keys, index.low, side="left")
    high = np.searchsorted(keys, index.high, side="right")
    places, owner = ranges(low, np.maximum(low, high))
    return starts[order[places]], owner


def scan(texts: pa.Array, indexes: list[ItemIndex], window: int) -> pa.Array:
    rows = texts.to_pylist()
    n_words = np.zeros(len(rows), dtype=np.int64)
    hit = None
    items: list[list[str | None]] = [[] for _ in rows]
    longest, longest_at = np.zeros((2, len(rows)), dtype=np.int64)
    for index in indexes:
        parts = []
        for k, text in enumerate(rows):
            words = words_of(text)
            n_words[k] = len(words)
            parts.append(np.fromiter(map(index.numbers.get, words, repeat(0)), np.uint32, len(words)))
            parts.append(np.zeros(1, dtype=np.uint32))  # no match runs into the next document
        numbers = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
        begins = np.cumsum(n_words + 1) - n_words - 1
        hit = np.zeros(len(numbers) + 1, dtype=bool) if hit is None else hit
        if not len(index.lengths) or not len(numbers):
            continue
        place, found = matches(numbers, index, window)
        ends = place + index.lengths[found]
        edges = np.bincount(place, minlength=len(hit)) - np.bincount(ends, minlength=len(hit))
        hit |= np.cumsum(edges) > 0
        use, owner = ranges(index.first[found], index.first[found + 1])
        doc = np.searchsorted(begins, place[owner], side="right") - 1
        for pair in np.unique(doc * len(index.ids) + index.item[use]):
            items[pair // len(index.ids)].append(index.ids[pair % len(index.ids)])
        # On a diagonal, place in the corpus less place in the item, matches continue each other.
        at, until = place[owner], ends[owner]
        order = np.lexsort((at, at - index.at[use]))
        at, until, doc, diagonal = at[order], until[order], doc[order], (at - index.at[use])[order]
        if len(at):
            new = np.flatnonzero(np.r_[True, (np.diff(diagonal) != 0) | (np.diff(at) != 1)])
            length = until[np.r_[new[1:], len(at)] - 1] - at[new]
            for k in np.lexsort((-at[new], length)):
                if length[k] >= longest[doc[new[k]]]:
                    longest[doc[new[k]]] = length[k]
                    longest_at[doc[new[k]]] = at[new[k]] - begins[doc[new[k]]]
    n_hit = np.zeros(len(rows), dtype=np.int64)
    if hit is not None and len(rows):
        n_hit = np.add.reduceat(hit[:-1].astype(np.int64), begins)
    return pa.StructArray.from_arrays(
        [
            pa.array(n_words),
            pa.array(n_hit),
            pa.array(items, pa.list_(pa.string())),
            pa.array(longest),
            pa.array(longest_at, mask=longest == 0),
        ],
        names=["n_words", "n_hit", "items", "longest_match", "longest_at"],
    )


def read_block(block: Broadcast) -> list[tuple[str | None, str | None]]:
    """The items of a block. Its ``value`` would stay in the worker, and so in time would all blocks."""
    path = getattr(block, "_path", None)
    return block.load_from_path(path) if path else block.value


def benchmark_matches(
    text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text",
    window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES,
) -> Column:
    """What a text column shares with the benchmark, as a struct ``RESULT``.

    ``n_hit`` counts the words inside matches, ``items`` lists the ids of the items
    met, and ``longest_at`` is the word at which the longest match begins.
    """
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(benchmark[item].cast("string").alias("item"), benchmark[item_text].alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))
    blocks = [
        context.broadcast([tuple(r) for r in items.where(block == k).collect()]) for k in range(n_blocks)
    ]

    def start():
        if len(blocks) == 1:
            only = ItemIndex(read_block(blocks[0]), window)
            return lambda texts: scan(texts, [only], window)
        return lambda texts: scan(texts, (ItemIndex(read_block(b), window) for b in blocks), window)

    return batch_udf(start, RESULT)(text)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    rows = docs.select(F.struct("*").alias("row"), benchmark_matches(docs[text], benchmark).alias("match"))
    return rows.where(F.col("match.n_hit") == 0).select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, the words that benchmark items share, and those items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = docs.select("doc_id", benchmark_matches(docs["text"], benchmark).alias("m"))
    ids = F.array_sort(F.array_distinct(F.filter("m.items", lambda i: i.isNotNull())))
    return found.select(
        "doc_id",
        "m.n_words",
        "m.n_hit",
        F.size(F.array_distinct("m.items")).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.col("m.n_hit") > 0).alias("contaminated"),
        "m.longest_match",
        "m.longest_at",
    )
