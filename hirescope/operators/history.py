"""Versions of records that are sent again and again.

A record may have any share of all rows, so its rows are not brought together:
they are range-partitioned by record and feed order, each slice finds its own
changes, and what a slice must know of those before and after it is one row
per slice boundary that falls inside a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.schema import FEED_ORDER
from hirescope.session import materialize


def with_row_before(rows: DataFrame, slices: int | None = None) -> DataFrame:
    """``rows`` (record, place, state, ...) with ``before``, the state of the record's row before, and their ``slice``.

    ``before`` is null for a record's first row.  No record has two rows in one place.
    """
    n = slices or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    sliced = materialize(rows.repartitionByRange(n, "record", "place").withColumn("slice", F.spark_partition_id()),
                         "history_slices")
    inside, across = Window.partitionBy("record", "slice").orderBy("place"), Window.partitionBy("record").orderBy("slice")
    last = sliced.groupBy("record", "slice").agg(F.max_by("state", "place").alias("last"))
    # A slice shares at most its first record with the slices before it, so this has a row per slice at most.
    carried = last.select("record", "slice", F.lag("last").over(across).alias("carried")).where("carried is not null")
    known = sliced.join(F.broadcast(carried), ["record", "slice"], "left")
    before = F.coalesce(F.lag("state").over(inside), F.when(F.row_number().over(inside) == 1, F.col("carried")))
    return known.withColumn("before", before)


def record_versions(rows: DataFrame, key: str, compared: Sequence[str], at: str, keep: Sequence[str] = (),
                    slices: int | None = None) -> DataFrame:
    """One row per version: key, version, valid_from, valid_to, changed and the ``keep`` columns.

    Within a ``key``, in feed order, a row that differs from the one before in
    a ``compared`` column (null equals null) starts the next version, valid
    from its ``at`` time to that of the version after it (null for the last).
    ``changed`` names the columns that differ, ascending.
    """
    order = F.struct(*FEED_ORDER)
    # Only equality matters here, so texts of any length shrink to a digest.
    state = F.struct(*[F.sha2(F.col(c).cast("string"), 256).alias(c) for c in sorted(compared)])
    rows = rows.select(F.struct(F.col(key).alias("id")).alias("record"), order.alias("place"), F.col(at).alias("at"),
                       F.struct(F.lit(0), *keep).alias("kept"), state.alias("state"))
    known = with_row_before(rows, slices)
    inside, across = Window.partitionBy("record", "slice").orderBy("place"), Window.partitionBy("record").orderBy("slice")
    differs = [F.when(~F.col(f"state.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(compared)]
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = known.withColumn("changed", changed).where(F.col("before").isNull() | (F.size("changed") > 0))
    starts = materialize(starts.select("record", "slice", "place", "at", "kept", "changed"), "history_starts")

    counts = starts.groupBy("record", "slice").agg(F.count("*").alias("n"), F.min_by("at", "place").alias("first"))
    earlier = F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1))
    joints = counts.select("record", "slice", earlier.alias("earlier"), F.lead("first").over(across).alias("next"))
    joints = joints.where("earlier is not null or next is not null")  # two rows per slice at most
    found = starts.join(F.broadcast(joints), ["record", "slice"], "left")
    version = F.coalesce("earlier", F.lit(0)) + F.row_number().over(inside)
    return found.select(F.col("record.id").alias(key), version.cast("int").alias("version"), F.col("at").alias("valid_from"),
                        F.coalesce(F.lead("at").over(inside), "next").alias("valid_to"), "changed",
                        *[F.col(f"kept.{c}").alias(c) for c in keep])
