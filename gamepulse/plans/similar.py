"""Games whose players rise and fall together, beyond the daily rhythm that all share.

Each game becomes a unit vector of its deviations from its own mean at the same hour of
the day, on a logarithmic scale. The similarity of two games is the product of their
vectors. Games are dealt into blocks, and each task multiplies two blocks as matrices and
keeps the best partners of each game, so only these few leave it, and no pair is missed.

Each vector is sent once for every block, so there are only as many blocks as keep all
cores busy, or as hold a block in a task's memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.plans.gaps import hour_number
from gamepulse.sources.tables import stage_table

PARTNERS = 10
# Blocks are as large as this many games, or larger if that makes more than BLOCKS ...
BLOCK = 1000
BLOCKS = 8
# ... but their vectors take no more bytes than this.
BLOCK_BYTES = 64 << 20
# Games whose products with a block are held at a time.
STRIP = 256
LEAST_STRENGTH = 0.0001


def deviations(facts: DataFrame) -> DataFrame:
    """Each game's deviations from its hourly means, scaled to length one, by hour."""
    rows = facts.where(F.col("hour").between(0, 23)).dropDuplicates(["game_id", "date", "hour"])
    level = rows.select("game_id", "hour", hour_number(F.col("date"), F.col("hour")).alias("h"), F.log1p(F.greatest("playercount", F.lit(0))).alias("v"))
    usual = F.avg("v").over(Window.partitionBy("game_id", "hour"))
    off = level.select("game_id", "h", (F.col("v") - usual).alias("d"))
    series = off.groupBy("game_id").agg(
        F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("strength"), F.collect_list(F.struct("h", "d")).alias("points")
    )
    return series.where(F.col("strength") >= LEAST_STRENGTH)


def unit_vectors(series: DataFrame, first: int, last: int) -> DataFrame:
    """Each game's deviations as the bytes of a vector of length one, with a number for every hour."""

    def pack(batches):
        for batch in batches:
            points, strength = batch.column("points"), batch.column("strength").to_numpy()
            row = np.repeat(np.arange(len(batch)), points.value_lengths().to_numpy())
            flat = points.flatten()
            vectors = np.zeros((len(batch), last - first + 1))
            vectors[row, flat.field("h").to_numpy() - first] = flat.field("d").to_numpy() / strength[row]
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("game_id"), packed], ["game_id", "vector"])

    return series.mapInArrow(pack, "game_id long, vector binary")


def block_count(games: int, hours: int, block: int = BLOCK) -> int:
    """Into how many blocks games are dealt, and so how often each vector is sent."""
    return max(1, min(BLOCKS, -(-games // block)), -(-games * hours * 8 // BLOCK_BYTES))


def best_partners(ids: np.ndarray, others: np.ndarray, products: np.ndarray, k: int) -> list[np.ndarray]:
    """Columns game, partner and similarity of the ``k`` best other games of each game."""
    rounded = np.round(products, 6) + 0.0
    rounded[ids[:, None] == others[None, :]] = -np.inf
    if len(others) > k:
        least = np.partition(rounded, len(others) - k, axis=1)[:, len(others) - k, None]
    else:
        least = np.full((len(ids), 1), -np.inf)
    # All that tie with the last of the best are candidates; the lower ids among them win.
    row, column = np.nonzero((rounded >= least) & np.isfinite(rounded))
    found = rounded[row, column]
    order = np.lexsort((others[column], -found, row))
    row, column, found = row[order], column[order], found[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return [ids[row[best]], others[column[best]], found[best]]


def games_moving_together(facts: DataFrame, k: int = PARTNERS, block: int = BLOCK) -> DataFrame:
    """The ``k`` most similar other games of each game, ties by the lower id."""
    series = stage_table(deviations(facts), "deviations")
    n, first, last = series.agg(
        F.count("game_id"), F.min(F.array_min("points.h")), F.max(F.array_max("points.h"))
    ).first()
    if not n:
        first = last = 0
    blocks = block_count(n, last - first + 1, block)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, own = table.column("game_id").to_numpy(), table.column("own").to_numpy()
        a, b = (part.as_py() for part in key)
        vectors = np.frombuffer(b"".join(v.as_buffer() for v in table.column("vector")), dtype=np.float64).reshape(len(ids), -1)
        one, two = np.flatnonzero(own == a), np.flatnonzero(own == b)
        found = []
        # A pair of blocks is dealt once and compared both ways.
        for left, right in ((one, two), (two, one))[: 1 if a == b else 2]:
            facing = vectors[right].T
            for at in range(0, len(left), STRIP):
                strip = left[at : at + STRIP]
                found.append(best_partners(ids[strip], ids[right], vectors[strip] @ facing, k))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["game_id", "partner_id", "similarity"])

    own = F.pmod(F.xxhash64("game_id"), F.lit(blocks)).cast("int")
    facing = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = unit_vectors(series, first, last).withColumn("own", own).select("*", facing.alias("other"))
    pairs = dealt.select("game_id", "vector", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    found = pairs.groupBy("a", "b").applyInArrow(compare, "game_id long, partner_id long, similarity double")
    rank = F.row_number().over(Window.partitionBy("game_id").orderBy(F.desc("similarity"), "partner_id"))
    return found.select("game_id", rank.alias("rank"), "partner_id", "similarity").where(F.col("rank") <= k)
