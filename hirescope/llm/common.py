"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def shards_of(rows: Column, limit: int) -> Column:
    """How many shards of about ``limit`` rows a group of ``rows`` rows is split into."""
    return F.greatest(F.lit(1), F.ceil(rows / F.lit(limit))).cast("int")


def tiles(shard: Column, shards: Column) -> Column:
    """The tiles of a split group in which a member of ``shard`` takes part.

    A group split into n shards is compared in n(n+1)/2 tiles, one for each
    pair of shards, so every two members meet in exactly one tile when their
    shards differ, and in the tile (s, s) when they share shard s.  Each tile
    holds two shards at most, whatever the size of the group.
    """
    return F.transform(
        F.sequence(F.lit(0), shards - 1),
        lambda other: F.struct(F.least(shard, other).alias("low"), F.greatest(shard, other).alias("high")),
    )
