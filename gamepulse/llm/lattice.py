"""Near-duplicate embeddings by lattice hashing.

Each vector is projected at random onto eight dimensions at a time, and each projection
is rounded to the nearest point of the E8 lattice, the densest packing there. ``LATTICES``
points together name a cell. In each of ``TABLES`` independent tables, a vector is listed
in its own cell and in the neighbouring cells closest to it, so that two close vectors
share a cell even where a border lies between them.

The members of a cell then meet in three steps. A signature of 64 random signs rules out
chance meetings while the rows are still narrow. Cells of more than ``BLOCK`` members are
split into blocks, and each two blocks meet in a group of their own, so a group never
outgrows a task. Within a group the cosines are computed in double precision. A link is
counted only in the lowest cell that its vectors share, so a group gives one number for
each vector instead of its pairs, and a few links that span its components.

At a cosine of 0.9 about 94% of the pairs share a cell, at 0.95 nearly all. Nothing below
the limit is ever linked. ``LATTICES`` sets how rare chance meetings are: each lattice
more makes them about a hundred times rarer and halves the cells that a close pair shares.

Equal vectors are merged first and count as linked to each other. Null vectors, empty and
zero ones, and those with null or non-finite entries link with nothing; so do vectors of
different lengths with each other. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm.arrow import batch_udf, staged
from gamepulse.llm.components import components

COSINE = 0.9
TABLES = 12
LATTICES = 3
CELLS = 4
# Lattice steps for each unit of length: at a cosine of 0.9, projections lie about half a step apart.
SCALE = 0.45
BLOCK = 1024
# Of 64 random signs, vectors at a cosine of 0.9 differ in nine on average and in over 24 once in a million.
SIGNS = 24
# Vectors hashed together; each takes some 100 KB while its neighbouring cells are ranked.
AT_ONCE = 256
HASHED = "struct<cells:array<long>,signs:long>"


def shortest_steps() -> np.ndarray:
    """The 240 steps from a point of E8 to its nearest neighbours."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            whole.append(step)
    halves = [np.array(s) for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + halves)


def _even_points(y: np.ndarray) -> np.ndarray:
    """The nearest whole points whose coordinates have an even sum."""
    near = np.rint(y)
    odd = near.sum(axis=-1) % 2 != 0
    off = y[odd] - near[odd]
    # Rounding the worst coordinate the other way costs least.
    worst = np.abs(off).argmax(axis=-1)[:, None]
    turned = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0)
    fixed = near[odd]
    np.put_along_axis(fixed, worst, np.take_along_axis(fixed, worst, -1) + turned, -1)
    near[odd] = fixed
    return near


def nearest_points(y: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight: all whole or all halves, with an even sum."""
    whole, halves = _even_points(y), _even_points(y - 0.5) + 0.5
    closer = ((y - whole) ** 2).sum(axis=-1) <= ((y - halves) ** 2).sum(axis=-1)
    return np.where(closer[..., None], whole, halves)


class Hasher:
    """Cells and signs of unit vectors of one length, the same in every process."""

    def __init__(self, dims: int, tables: int = TABLES, lattices: int = LATTICES, cells: int = CELLS, scale: float = SCALE):
        rng = np.random.default_rng(dims)
        self.shape, self.cells = (tables, lattices, 8), cells
        width = tables * lattices * 8
        self.directions = rng.normal(size=(dims, width)) * scale
        self.shift = rng.uniform(0, 2, width)
        self.factors = rng.integers(-(1 << 62), 1 << 62, self.shape) * 2 + 1
        self.steps = shortest_steps()
        self.step_codes = np.einsum("tlk,sk->tls", self.factors, (2 * self.steps).astype(np.int64)).reshape(tables, -1)
        self.planes = rng.normal(size=(dims, 64))

    def __call__(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        y = (units @ self.directions + self.shift).reshape(-1, *self.shape)
        points = nearest_points(y)
        home = np.einsum("ntlk,tlk->nt", (2 * points).astype(np.int64), self.factors)
        # A step towards the vector leads to a cell that is closer to it than others.
        gain = np.einsum("ntlk,sk->ntls", y - points, self.steps).reshape(len(units), self.shape[0], -1)
        best = np.argpartition(-gain, self.cells, axis=2)[:, :, : self.cells - 1]
        near = home[:, :, None] + np.take_along_axis(self.step_codes[None], best, axis=2)
        cells = np.concatenate([home[:, :, None], near], axis=2).reshape(len(units), -1)
        signs = np.packbits(units @ self.planes > 0, axis=1).view(">i8").ravel()
        return cells, signs


def hashed(vector: Column) -> Column:
    """The cells and signs of a column of vectors; null where a vector can't link."""

    def start():
        hashers: dict[int, Hasher] = {}

        def work(column: pa.Array) -> pa.Array:
            out: list[dict | None] = [None] * len(column)
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for dims in set(lengths.tolist()) - {0}:
                at = np.flatnonzero(lengths == dims)
                values = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False)
                units = unit_rows(values.astype(float).reshape(len(at), dims))
                good = np.flatnonzero(np.isfinite(units).all(axis=1))
                hasher = hashers.setdefault(dims, Hasher(dims))
                for some in np.split(good, range(AT_ONCE, len(good), AT_ONCE)):
                    for k, own, sign in zip(at[some], *hasher(units[some])):
                        out[k] = {"cells": own, "signs": int(sign)}
            return pa.array(out, pa.struct([("cells", pa.list_(pa.int64())), ("signs", pa.int64())]))

        return work

    return batch_udf(start, HASHED)(vector)


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows of length one; not finite for zero rows and those with entries that aren't."""
    with np.errstate(all="ignore"):
        values = values / np.abs(values).max(axis=1, keepdims=True)
        return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def group_links(units: np.ndarray, cells: np.ndarray, own: int, sides: np.ndarray | None, least: float):
    """Which members of a cell link, and which of these links are counted here.

    ``sides`` tells the two blocks apart; with None every two members are compared.
    """
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    if sides is not None:
        linked &= sides[:, None] != sides[None, :]
    lower, member = np.unique(cells[cells < own], return_inverse=True)
    seen = np.zeros((len(units), len(lower)), dtype=np.float32)
    seen[np.nonzero(cells < own)[0], member] = 1
    return linked, linked & (seen @ seen.T == 0)


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each member, the first member that its links lead to."""
    label, before = np.arange(len(linked)), None
    while before is None or (label != before).any():
        before = label
        label = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1))
        label = label[label]
    return label


def _meetings(vectors: DataFrame, block: int) -> DataFrame:
    """Members of each cell that hold a vector of similar signs, by pairs of blocks."""
    listed = vectors.select("node", "signs", F.explode("cells").alias("cell"))
    other = listed.select("cell", F.col("node").alias("other"), F.col("signs").alias("other_signs"))
    alike = (F.col("node") != F.col("other")) & (F.bit_count(F.col("signs").bitwiseXOR(F.col("other_signs"))) <= SIGNS)
    met = staged(listed.join(other, (listed["cell"] == other["cell"]) & alike, "left_semi").select("cell", "node"), "cells")
    blocks = staged(met.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "cell-sizes")
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = met.join(blocks, "cell").withColumn("side", side)
    pairs = pairs.select("cell", "node", "side", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing"))
    return pairs.select("cell", "node", "side", F.least("side", "facing").alias("a"), F.greatest("side", "facing").alias("b"))


def links(vectors: DataFrame, least: float = COSINE, block: int = BLOCK) -> DataFrame:
    """Of each ``node``, the linked copies counted in a group and a node that its links lead to.

    ``vectors`` holds distinct vectors with ``node``, ``vector``, ``copies``, ``cells`` and ``signs``.
    """

    def verify(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cell, a, b = (k.as_py() for k in key)
        column = lambda name: table.column(name).combine_chunks()
        node, copies = (column(name).to_numpy() for name in ("node", "copies"))
        cells = column("cells").flatten().to_numpy().reshape(len(node), -1)
        lengths = column("vector").value_lengths().to_numpy()
        found = []
        for dims in np.unique(lengths):
            at = np.flatnonzero(lengths == dims)
            values = column("vector").take(pa.array(at)).flatten().to_numpy().astype(float)
            sides = None if a == b else column("side").to_numpy()[at]
            linked, counted = group_links(unit_rows(values.reshape(len(at), dims)), cells[at], cell, sides, least)
            any_link = linked.any(axis=1)
            leads = node[at][smallest_reachable(linked)]
            found.append((node[at][any_link], leads[any_link], (counted @ copies[at])[any_link]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["node", "leads_to", "n"])

    members = _meetings(vectors, block).join(vectors.select("node", "vector", "copies", "cells"), "node")
    return members.groupBy("cell", "a", "b").applyInArrow(verify, "node long, leads_to long, n long")


def near_duplicates(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = COSINE, block: int = BLOCK
) -> DataFrame:
    """Each row's key, its number of links ``n_links``, ``component_id`` and whether it is ``kept``.

    A component goes by its smallest key, and the rows with that key are kept. Rows without
    a key take part, but aren't kept.
    """
    rows = rows.select(rows[key].alias("key"), rows[vector].alias("vector"))
    merged = rows.groupBy("vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    distinct = staged(
        merged.select(F.monotonically_increasing_id().alias("node"), "*", hashed(F.col("vector")).alias("h")), "distinct-vectors"
    )
    usable = distinct.where("h IS NOT NULL").select("node", "vector", "copies", "h.cells", "h.signs")
    found = staged(links(usable, least, block), "links")
    groups = components(found.select(F.col("node").alias("a"), F.col("leads_to").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    labels = distinct.join(groups, "node", "left").join(counts, "node", "left").select(
        "vector", "first", F.coalesce("component", "node").alias("component"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("h").isNotNull().alias("usable"),
    )
    labels = staged(labels, "labels")
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = labels.join(smallest, "component").select("vector", "n_links", "component_id", "usable")
    out = rows.join(labels, rows["vector"].eqNullSafe(labels["vector"]))
    alone = lambda linked, single: F.when(F.col("usable"), linked).otherwise(single)
    out = out.select(
        F.col("key").alias(key),
        alone(F.col("n_links"), F.lit(0)).cast("long").alias("n_links"),
        alone(F.col("component_id"), F.col("key")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, whatever its label."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
