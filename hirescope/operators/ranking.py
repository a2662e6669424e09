"""Frequency tables and top-k selections.

Global top-k uses ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition.  Top-k within groups is
done in two stages so that one dominant group never sorts in a single task:
first within (group, hash bucket of the item), then within the group over at
most k rows per bucket.  The union of the per-bucket top-k rows always holds
the group's top-k, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import materialize

DEFAULT_BUCKETS = 64


def value_counts(df: DataFrame, key: str | Column, alias: str | None = None) -> DataFrame:
    """One row per distinct value of ``key`` (null included) with its row count."""
    col = F.col(key) if isinstance(key, str) else key
    name = alias or (key if isinstance(key, str) else "value")
    return df.groupBy(col.alias(name)).agg(F.count(F.lit(1)).alias("count"))


def ranked(counts: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column first."""
    top = counts.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    # The window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *counts.columns)


def top_values(df: DataFrame, key: str, k: int | None, alias: str | None = None) -> DataFrame:
    """rank, value, count of the k most frequent values; ties by value ascending."""
    name = alias or key
    counts = value_counts(df, key, name)
    return ranked(counts, [F.desc("count"), F.asc(name)], k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], item: str, order: Sequence[Column],
                    k: int | Column, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows of ``df`` ranked 1..k within each group by ``order``, with ``rank``.

    ``k`` may be a column (a per-group limit).  ``item`` identifies the row in
    its group and spreads each group over ``buckets`` hash buckets for the
    first stage.
    """
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    staged = df.withColumn("__bucket", bucket)
    first = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    limit = k if isinstance(k, Column) else F.lit(k)
    narrowed = staged.withColumn("__r", F.row_number().over(first)).filter(F.col("__r") <= limit)
    second = Window.partitionBy(*groups).orderBy(*order)
    out = narrowed.withColumn("rank", F.row_number().over(second).cast("int")).filter(F.col("rank") <= limit)
    return out.drop("__bucket", "__r")


def sorted_codes(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of each group 0, 1, 2, ... in ascending order.

    The distinct (group, value) pairs are range-partitioned by (group, value),
    so a group with very many values is spread over many tasks.  Each task
    numbers its own slice, and a small table of per-slice counts (one row per
    slice and group) gives each slice its starting offset.  The slices are
    written first, so that both read the same ones.
    """
    distinct = df.select(group, value).distinct()
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    sliced = materialize(distinct.repartitionByRange(n, group, value).withColumn("__slice", F.spark_partition_id()),
                         "slices")
    local = F.row_number().over(Window.partitionBy("__slice", group).orderBy(value)) - 1
    numbered = sliced.withColumn("__local", local)
    sizes = numbered.groupBy("__slice", group).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    return numbered.join(offsets.select("__slice", group, "__offset"), ["__slice", group]).select(
        group, value, (F.col("__offset") + F.col("__local")).cast("int").alias("code"))
