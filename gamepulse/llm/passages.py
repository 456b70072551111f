"""Passages that repeat across documents.

A paragraph is any run of ``PARAGRAPH_WORDS`` consecutive words, wherever lines end,
because copied passages start and stop in the middle of lines. A MinHash signature
over five-word shingles takes the smallest hash of each paragraph under a few hash
functions. Neighbouring paragraphs mostly share it, so a text needs only a few rows
for each function. The number of functions, each a band of its own, follows from the
wanted recall. Paragraphs that collide in a band are joined to the first of them and
verified: a paragraph counts as repeated when its Jaccard similarity with a paragraph
of the other text at that place reaches ``SIMILARITY``. Documents that share a repeated
paragraph form a component; the first occurrence of a passage stays and the later ones go.

The first text with a hash may hold no more than a common line, while later ones share
a whole passage around it. So places whose hash three or more have are joined again by
the runs of words around them, each run to its own first place. The longest runs make
their paragraphs similar by themselves: whatever comes first there is a true repeat.

Equal texts are merged before the join and marked afterwards, so a group of copies
costs one row for each copy. Null texts and texts shorter than a paragraph share
nothing. Repetition inside one document isn't counted. Rows without an id are left
alone; rows that repeat an id are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf, staged
from gamepulse.llm.components import components

PARAGRAPH_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
# Paragraphs that share the longest run are similar; beside one changed word there is room for the shortest.
RUN_WORDS = (20, 32, 45)
RUN_STEP = 5
NOWHERE = 1 << 40
PARAGRAPHS_AT_ONCE = 1 << 13
MIX = np.uint64(0x9E3779B97F4A7C15)
PLACES_SQL = "array<struct<hash:long,at:int>>"
CODED = "struct<n_words:int,words:binary>"
PLACE = pa.struct([("hash", pa.int64()), ("at", pa.int32())])


def tuned_bands(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Bands of one hash each that find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code for each word; only A-Z are lowered."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of five words."""
    codes = codes.astype(np.uint64)
    total = np.zeros(max(0, len(codes) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        total ^= codes[k : k + len(total)]
        total *= MIX
        total ^= total >> np.uint64(29)
    return total


def anchors(shingles: np.ndarray, bands: int) -> list[tuple[int, int]]:
    """The smallest hash of each paragraph in each band, and its place, once for each run.

    Where the hash recurs, as in a word said over and over, a run goes on beyond that place;
    then it is listed again, so that every paragraph holds a place listed for it.
    """
    found = []
    if len(shingles) < SHINGLES:
        return found
    for band in range(bands):
        values = (shingles ^ np.uint64(band + 1)) * MIX
        values ^= values >> np.uint64(32)
        least, width = values, 1
        while 2 * width <= SHINGLES:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = SHINGLES - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        ends = np.r_[at[1:], len(least)]
        while len(at):
            last = at + SHINGLES - 1 - sliding_window_view(values, SHINGLES)[at, ::-1].argmin(axis=1)
            found += zip(least[at].view(np.int64).tolist(), last.tolist())
            at, ends = last[last + 1 < ends] + 1, ends[last + 1 < ends]
    return found


def coded(text: Column) -> Column:
    """Number of words and word codes of a text column, as ``CODED``.

    The codes have 16 bits, so a shingle has 80.
    """
    kind = pa.struct([("n_words", pa.int32()), ("words", pa.binary())])

    def code(text: str | None) -> dict:
        codes = word_codes(text)
        return {"n_words": len(codes), "words": codes.astype("<u2").tobytes()}

    def start():
        return lambda texts: pa.array([code(t.as_py()) for t in texts], kind)

    return batch_udf(start, CODED)(text)


def _anchors(bands: int) -> Column:
    """The band anchors of a text's ``words``."""

    def sign(words: bytes) -> list[dict]:
        shingles = shingle_hashes(np.frombuffer(words, "<u2"))
        return [{"hash": h, "at": a} for h, a in anchors(shingles, bands)]

    def start():
        return lambda texts: pa.array([sign(t.as_py()) for t in texts], pa.list_(PLACE))

    return batch_udf(start, PLACES_SQL)(F.col("words"))


def run_hashes(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of words that hold the shingles at these places, and the place of each."""
    sums = np.cumsum(np.r_[np.uint64(0), shingle_hashes(codes)], dtype=np.uint64)
    hashes, places = [], []
    for size in RUN_WORDS:
        width = size - SHINGLE_WORDS + 1
        for back in range(0, width, RUN_STEP):
            inside = at[(at >= back) & (at - back + width < len(sums))]
            hashes.append((sums[inside - back + width] - sums[inside - back]).view(np.int64))
            places.append(inside)
    return np.concatenate(hashes), np.concatenate(places)


def _runs() -> Column:
    """Hashes and places of the runs around the places ``at`` of a text's ``words``."""

    def start():
        def work(rows: pa.Array) -> pa.Array:
            found, ends = [], [0]
            for words, at in zip(rows.field(0).to_pylist(), rows.field(1).to_pylist()):
                found.append(run_hashes(np.frombuffer(words, "<u2"), np.array(at, dtype=np.int64)))
                ends.append(ends[-1] + len(found[-1][0]))
            hashes, places = (np.concatenate([np.empty(0, np.int64), *own]) for own in (zip(*found) if found else ((), ())))
            flat = pa.StructArray.from_arrays([pa.array(hashes), pa.array(places.astype(np.int32))], fields=list(PLACE))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

        return work

    return batch_udf(start, PLACES_SQL)(F.struct("words", "at"))


def shared_shingles(similarity: float) -> int:
    """How many shingles two paragraphs of this Jaccard similarity share at least."""
    return math.ceil(2 * SHINGLES * similarity / (1 + similarity))


def places_in(others: np.ndarray, shingles: np.ndarray, ahead: int) -> np.ndarray:
    """The place of each shingle in ``others``, or ``NOWHERE``.

    Of several places it is the one nearest to the shingle's own place moved by ``ahead``.
    """
    size = len(others)
    wanted = np.minimum(np.maximum(np.arange(ahead, ahead + len(shingles)), 0), size - 1)
    places = np.where(others[wanted] == shingles, wanted, NOWHERE)
    # Most shingles of a copied passage lie just there; only the others are looked up.
    rest = np.flatnonzero(places == NOWHERE)
    if not len(rest):
        return places
    order = np.argsort(others, kind="stable")
    ordered = others[order]
    near = np.minimum(np.searchsorted(ordered, shingles[rest]), size - 1)
    known = ordered[near] == shingles[rest]
    rest, near = rest[known], near[known]
    if len(rest):
        ranks = np.zeros(size, dtype=np.int64)
        np.cumsum(ordered[1:] != ordered[:-1], out=ranks[1:])
        keys, rank = ranks * size + order, ranks[near]
        aim = rank * size + wanted[rest]
        after = np.minimum(np.searchsorted(keys, aim), size - 1)
        before, after = keys[np.maximum(after - 1, 0)], keys[after]
        earlier = (before // size == rank) & ((after // size != rank) | (aim - before < after - aim))
        places[rest] = np.where(earlier, before, after) % size
    return places


def similar_paragraphs(shingles: np.ndarray, others: np.ndarray, similarity: float, ahead: int = 0) -> np.ndarray:
    """Starts of the paragraphs that a single paragraph of the other text is similar to.

    A recurring shingle counts each time.
    """
    enough = shared_shingles(similarity)
    places = places_in(others, shingles, ahead)

    def dense(hits: np.ndarray) -> np.ndarray:
        """Whether each paragraph has enough of these shingles."""
        total = np.zeros(len(hits) + 1, dtype=np.int64)
        np.cumsum(hits, out=total[1:])
        return total[SHINGLES:] - total[:-SHINGLES] >= enough

    found = dense(places != NOWHERE)
    if not found.any():
        return np.flatnonzero(found)
    # Shingles that all moved by the same distance lie within one paragraph there.
    unsure = np.flatnonzero(found & ~dense(places == np.arange(ahead, ahead + len(places))))
    for k in range(0, len(unsure), PARAGRAPHS_AT_ONCE):
        some = unsure[k : k + PARAGRAPHS_AT_ONCE]
        inside = np.sort(sliding_window_view(places, SHINGLES)[some], axis=1)
        # Enough shared shingles must lie within the length of one paragraph there.
        spans = inside[:, enough - 1 :] - inside[:, : SHINGLES - enough + 1]
        found[some] = spans.min(axis=1) < SHINGLES
    return np.flatnonzero(found)


def repeated_runs(own: np.ndarray, other: np.ndarray, ahead: int = 0, similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Word ranges of ``own`` in paragraphs that ``other`` repeats ``ahead`` words later, given their word codes."""
    if min(len(own), len(other)) < PARAGRAPH_WORDS:
        return []
    both = shingle_hashes(np.concatenate([own, other]))
    mine, theirs = both[: len(own) - SHINGLE_WORDS + 1], both[len(own) :]
    starts = similar_paragraphs(mine, theirs, similarity, ahead)
    # One short run of a word in the other text must not answer for many in this one.
    if not len(starts) or not len(similar_paragraphs(theirs, mine, similarity, -ahead)):
        return []
    gaps = np.flatnonzero(starts[1:] - starts[:-1] > PARAGRAPH_WORDS)
    begins, lasts = [starts[0], *starts[gaps + 1]], [*starts[gaps], starts[-1]]
    return [(int(a), int(b) + PARAGRAPH_WORDS) for a, b in zip(begins, lasts)]


def joined_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges in order, with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for begin, until in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(until, out[-1][1])
        else:
            out.append((begin, until))
    return out


RANGES = pa.list_(pa.struct([("begin", pa.int32()), ("until", pa.int32())]))
RANGES_SQL = "array<struct<begin:int,until:int>>"


def _as_ranges(rows: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"begin": a, "until": b} for a, b in row] for row in rows], RANGES)


def _verified() -> Column:
    """Repeated ranges of column ``own`` against ``other``, which lies ``ahead``, moved to begin at ``own_from``."""

    def start():
        def work(pairs: pa.Array) -> pa.Array:
            rows = []
            for own, other, first, ahead in zip(*(pairs.field(k).to_pylist() for k in range(4))):
                runs = repeated_runs(np.frombuffer(own, "<u2"), np.frombuffer(other, "<u2"), ahead)
                rows.append([(first + a, first + b) for a, b in runs])
            return _as_ranges(rows)

        return work

    return batch_udf(start, RANGES_SQL)(F.struct("own", "other", "own_from", "ahead"))


def _merged(ranges: str) -> Column:
    def start():
        return lambda rows: _as_ranges([joined_ranges([(r["begin"], r["until"]) for r in row]) for row in rows.to_pylist()])

    return batch_udf(start, RANGES_SQL)(F.col(ranges))


def _slice(words: str, begin: Column, until: Column) -> Column:
    return F.substring(F.col(words), 2 * begin + 1, 2 * (until - begin))


def _met(places: DataFrame) -> DataFrame:
    """Places whose hash several documents have, with its first place ``f`` and its number of places ``n``."""
    met = places.groupBy("hash").agg(F.min(F.struct("doc", "at")).alias("f"), F.max("doc").alias("last"), F.count("*").alias("n"))
    # A staged table, and not an aggregate, lets adaptive execution split a common hash in the join.
    met = staged(met.where("f.doc < last").select("hash", "f", "n"), "met-hashes")
    return places.join(met, "hash").select("doc", "at", "f", "n")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", bands: int | None = None) -> DataFrame:
    """For each row its key, ``n_words``, ``component_id`` and ``repeats``.

    ``repeats`` lists the word ranges that an earlier document already has, and
    ``component_id`` is the smallest key among the documents linked by repeats.
    """
    bands = bands or tuned_bands()
    rows = staged(
        docs.select(docs[key].alias("doc"), F.md5(docs[text].cast("binary")).alias("digest"), coded(docs[text]).alias("c"))
        .select("doc", "digest", "c.*"),
        "coded-texts",
    )
    long = rows.where((F.col("n_words") >= PARAGRAPH_WORDS) & F.col("doc").isNotNull())
    first = staged(long.groupBy("digest").agg(F.min("doc").alias("first")), "first-copies")
    copies = long.select("doc", "digest", "n_words").join(first, "digest").where("doc > first")
    copies = staged(copies.select("doc", "first", "n_words"), "copies")
    texts = long.join(copies.select("doc").distinct(), "doc", "left_anti")

    places = staged(texts.select("doc", F.explode(_anchors(bands)).alias("a")).select("a.hash", "doc", "a.at"), "anchors")
    met = staged(_met(places), "met")
    words = texts.select("doc", "words")
    crowded = met.where("n > 2").groupBy("doc").agg(F.collect_set("at").alias("at"))
    # Not staged: making the runs twice takes less room than keeping them.
    runs = words.join(crowded, "doc").select("doc", F.explode(_runs()).alias("r")).select("r.hash", "doc", "r.at")
    hits = met.union(_met(runs)).where("doc > f.doc")
    # Hits of two documents with the same shift lie in one aligned region.
    shift = (F.col("at") - F.col("f.at")).alias("shift")
    regions = hits.groupBy("doc", F.col("f.doc").alias("first"), shift).agg(F.min("at").alias("low"), F.max("at").alias("high"))
    margin = PARAGRAPH_WORDS + SHINGLE_WORDS
    regions = regions.select(
        "doc",
        "first",
        "shift",
        F.greatest(F.col("low") - margin, F.lit(0)).alias("own_from"),
        (F.col("high") + margin).alias("own_until"),
        F.greatest(F.col("low") - F.col("shift") - margin, F.lit(0)).alias("other_from"),
        (F.col("high") - F.col("shift") + margin).alias("other_until"),
    ).withColumn("ahead", F.expr("own_from - shift - other_from"))
    # Both joins name the words alike, so that Spark shuffles them once.
    own = _slice("words", F.col("own_from"), F.col("own_until")).alias("own")
    pairs = regions.alias("r").join(words.alias("w"), F.expr("r.doc = w.doc")).select("r.*", own)
    other = _slice("words", F.col("other_from"), F.col("other_until")).alias("other")
    pairs = pairs.alias("r").join(words.alias("w"), F.expr("r.first = w.doc")).select("r.*", other)
    found = staged(pairs.select("doc", "first", _verified().alias("ranges")).where(F.size("ranges") > 0), "repeats")

    groups = components(found.select(F.col("doc").alias("a"), F.col("first").alias("b")).union(copies.select("doc", "first")))
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("n_words").alias("until")))
    ranges = found.groupBy("doc").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    ranges = ranges.select("doc", _merged("ranges").alias("repeats")).union(copies.select("doc", whole).distinct())
    return (
        rows.select("doc", "n_words")
        .join(ranges, "doc", "left")
        .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        .select(
            F.col("doc").alias(key),
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("component", "doc").alias("component_id"),
            F.coalesce("repeats", F.array().cast(RANGES_SQL)).alias("repeats"),
        )
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component and the word ranges that an earlier document already has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = repeated_passages(docs)
    length = F.aggregate("repeats", F.lit(0), lambda total, r: total + r.until - r.begin)
    return found.select("doc_id", "n_words", length.cast("long").alias("n_repeated"), "component_id", "repeats")
