"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Two unit vectors of cosine c are sqrt(2 - 2c) apart.  The vectors are rotated
and split into blocks of dimensions; a pair within that distance must, in at
least one block, be within the block's proportional share of the squared
distance.  So each block is range-joined by itself: its leading coordinate is
cut into cells as wide as the block's reach, and only equal and neighbouring
cells meet.  The pairs found are verified with the full vectors.

Equal vectors are joined once, and a crowded cell is split into shards that
meet in tiles of bounded size.  A tile returns counts and the links that
connect its vectors, never all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.components import connected_components
from hirescope.session import materialize
from hirescope.sources.feed import read_table

MIN_COSINE = 0.95
BLOCKS = 4
#: Vectors of one shard; a tile holds two shards at most.
SHARD = 8_192
ROWS_AT_ONCE = 256
#: Room for rounding in a block's reach, and more of it for the first look in single precision; verification has none.
SLACK, FIRST_SLACK = 1e-6, 1e-5
ROTATION_SEED = 7


@functools.cache
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block is favoured."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).normal(size=(size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def block_bounds(size: int, blocks: int) -> list[tuple[int, int]]:
    edges = np.linspace(0, size, min(size, blocks) + 1).round().astype(int).tolist()
    return list(zip(edges, edges[1:]))


def reach(size: int, bounds: tuple[int, int], min_cosine: float) -> float:
    """The squared distance that a block of ``bounds`` may use up."""
    return (2 - 2 * min_cosine) * (bounds[1] - bounds[0]) / size + SLACK


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, no null, NaN or infinite component."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def block_cells(min_cosine: float, blocks: int):
    """A column function: vector -> the cell of its leading coordinate in each block."""

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        found = []
        for v in vectors:
            row = unit(np.array([v.as_py()], np.float64))[0]
            turned = row @ rotation(len(row))
            found.append([int(np.floor(turned[b[0]] / np.sqrt(reach(len(row), b, min_cosine))))
                          for b in block_bounds(len(row), blocks)])
        return pa.array(found, pa.list_(pa.int32()))

    return cells.asNondeterministic()  # so that the planner does not run it once for each use


def _sides(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single-precision forms of ``vectors`` whose product is minus half the squared distance."""
    half, one = (vectors ** 2).sum(axis=1, keepdims=True) / 2, np.ones((len(vectors), 1))
    return (np.hstack([vectors, -half, one]).astype(np.float32), np.hstack([vectors, one, -half]).astype(np.float32))


def _close(a: np.ndarray, b: np.ndarray, bounds: tuple[int, int], limit: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` are within ``limit`` of each other in one block."""
    a, b = a[:, slice(*bounds)], b[:, slice(*bounds)]
    return (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * (a @ b.T) <= limit


def tile_links(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, second: np.ndarray, block: int,
               min_cosine: float, blocks: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links of one tile that are first found in ``block``: their number for each vector, and enough to connect them.

    Rows with ``second`` are compared with the others; if there are none, all
    are compared with each other.
    """
    size = vectors.shape[1]
    plain = unit(vectors)
    turned = plain @ rotation(size)
    bounds = block_bounds(size, blocks)
    limits = [reach(size, b, min_cosine) for b in bounds]
    left, right = np.flatnonzero(~second), np.flatnonzero(second)
    within = not len(right)
    right = left if within else right
    counts, group, links = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
    one_side, other_side = _sides(turned[:, slice(*bounds[block])])
    one_side, other_side = one_side[left], np.ascontiguousarray(other_side[right].T)
    least = np.float32(-(limits[block] + FIRST_SLACK) / 2)
    for at in range(0, len(left), ROWS_AT_ONCE):
        look = one_side[at:at + ROWS_AT_ONCE] @ other_side >= least
        if within:
            look[np.arange(len(look)), at + np.arange(len(look))] = False
        rows, columns = left[at:at + ROWS_AT_ONCE][look.any(axis=1)], right[look.any(axis=0)]
        if not len(rows):
            continue
        near = _close(turned[rows], turned[columns], bounds[block], limits[block]) & (rows[:, None] != columns)
        for earlier in range(block):
            near &= ~_close(turned[rows], turned[columns], bounds[earlier], limits[earlier])
        near &= plain[rows] @ plain[columns].T >= min_cosine
        counts[rows] += near @ copies[columns]
        if not within:
            counts[columns] += copies[rows] @ near
        linked = near.any(axis=1)
        for row, line in zip(rows[linked], near[linked]):
            others = columns[line]
            groups, first = np.unique(group[others], return_index=True)
            fresh = groups != group[row]
            if fresh.any():
                links += [(int(ids[row]), int(ids[o])) for o in others[first[fresh]]]
                group[np.isin(group, groups[fresh])] = group[row]
    return counts, links


def _meetings(cell: int, shard: int, shards: dict[int, int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """The tiles (cell, its shard, other cell, its shard) of one vector, and whether it is on the second side."""
    for other in range(shards[cell]):
        yield cell, min(shard, other), cell, max(shard, other), shard > other
    for other in range(shards.get(cell + 1, 0)):
        yield cell, shard, cell + 1, other, False
    for other in range(shards.get(cell - 1, 0)):
        yield cell - 1, other, cell, shard, True


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE, blocks: int = BLOCKS,
                 shard: int = SHARD) -> DataFrame:
    """(id, other, links) for distinct usable ``vectors`` (id, copies, vector) of one or more lengths.

    Rows with a null ``other`` add ``links`` vectors to those that ``id`` is
    linked to, copies included; the others connect linked vectors.
    """
    placed = materialize(vectors.withColumn("cells", block_cells(min_cosine, blocks)(F.col("vector"))), "placed")
    # The cells of unit vectors are few: their number depends on the cosine and the blocks, not on the rows.
    sizes = placed.select(F.size("vector").alias("size"), F.posexplode("cells").alias("block", "cell")).groupBy(
        "size", "block", "cell").count().collect()
    shards: dict[tuple[int, int], dict[int, int]] = {}
    for r in sizes:
        shards.setdefault((r.size, r.block), {})[r.cell] = -(-r["count"] // shard)
    keys = ["size", "block", "cell", "shard", "next_cell", "next_shard"]

    @F.arrow_udf("array<struct<size:int,block:int,cell:int,shard:int,next_cell:int,next_shard:int,second:boolean>>")
    def meetings(ids: pa.Array, sizes: pa.Array, cells: pa.Array) -> pa.Array:
        found = []
        for hashed, size, row in zip(ids.to_pylist(), sizes.to_pylist(), cells.to_pylist()):
            found.append([dict(zip([*keys, "second"], (size, block, *meeting))) for block, cell in enumerate(row)
                          for meeting in _meetings(cell, hashed % shards[size, block][cell], shards[size, block])])
        kinds = [(k, pa.int32()) for k in keys] + [("second", pa.bool_())]
        return pa.array(found, pa.list_(pa.struct(kinds)))

    dealt = placed.select("id", "copies", "vector", F.explode(
        meetings.asNondeterministic()(F.xxhash64("id"), F.size("vector"), "cells")).alias("tile"))

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        second = tile["second"].to_numpy()
        same = key[2].as_py() == key[4].as_py() and key[3].as_py() == key[5].as_py()
        ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
        found, links = np.zeros(len(ids), np.int64), []
        if same or (second.any() and not second.all()):
            flat = tile["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            found, links = tile_links(ids, copies, flat.reshape(len(ids), -1), second, key[1].as_py(), min_cosine, blocks)
        some = found > 0
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"id": np.concatenate([ids[some], a]),
                         "other": pa.array([*([None] * int(some.sum())), *b.tolist()], pa.int64()),
                         "links": np.concatenate([found[some], np.zeros(len(a), np.int64)])})

    return dealt.select("id", "copies", "vector", "tile.*").groupBy(*keys).applyInArrow(
        compare, "id long, other long, links long")


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 min_cosine: float = MIN_COSINE, shard: int = SHARD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``n_links`` counts the other rows of cosine ``min_cosine`` or more,
    ``component_id`` is the smallest id reachable over such links, and ``kept``
    marks the row with that id.  Vectors without a direction, and vectors of
    different lengths, link with nothing.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    usable = rows.where(is_usable(F.col("vector")))
    distinct = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = materialize(vector_links(distinct, min_cosine, shard=shard), "vector_links")
    counts = found.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null").select("id", "other")).toDF("id", "component")
    known = materialize(distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "linked")
    linked = usable.join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~is_usable(F.col("vector"))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return link_vectors(read_table(spark, folder, "embeddings"))
