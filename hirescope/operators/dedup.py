"""Keep-first deduplication in feed order.

"First" means the smallest (feed_file, feed_line).  Each step is one
aggregation that keeps, per key, the minimum of a struct that starts with the
order columns and carries the whole row.  Spark combines this map-side, so a
hot key (for example the single group of rows without an ad reference)
shrinks to one row per input partition before the shuffle instead of landing
whole in one task, as a window partitioned by the key would.

Which rows survive is decided on their keys and places in the feed alone; the
whole rows, with their descriptions, are shuffled once, to pick those places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.schema import FEED_ORDER, SOURCE_COLUMNS


def keep_first(df: DataFrame, key: str, order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """One row per distinct ``key`` value (null is one value): the first in order.

    Exact repeats of a row collapse to one row.
    """
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    first = df.groupBy(F.col(key).alias("__key")).agg(F.min(packed).alias("__row"))
    return first.select(*[F.col(f"__row.{c}").alias(c) for c in df.columns])


def feed_rows(raw: DataFrame) -> DataFrame:
    """The columns the cleaning needs: source columns and feed position.

    Dropping the rest before deduplication keeps them out of the shuffle.
    """
    return raw.select(*SOURCE_COLUMNS, *FEED_ORDER)


#: What names a feed row; rows equal in all of these are copies.
PLACE = (*FEED_ORDER, "job_id", "adref")


def first_rows(raw: DataFrame) -> DataFrame:
    """PLACE of the first row of each job_id, and how many rows (``rows``) share that job_id."""
    place = F.struct(*PLACE)
    found = raw.groupBy(F.col("job_id").alias("__key")).agg(F.min(place).alias("place"), F.count("*").alias("rows"))
    return found.select("place.*", "rows")


def first_per_adref(firsts: DataFrame, null_adref: str = "one") -> DataFrame:
    """Those of ``firsts`` that are the first of their adref.

    Rows without an adref count as one group, of which one row stays; with
    ``null_adref="keep"`` all of them stay.
    """
    if null_adref == "keep":
        named = keep_first(firsts.where(F.col("adref").isNotNull()), "adref")
        return named.unionByName(firsts.where(F.col("adref").isNull()))
    return keep_first(firsts, "adref")


def rows_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The rows that ``places`` names, copies once."""
    # A struct equals another one also where both hold nulls.
    marked = rows.withColumn("__place", F.struct(*PLACE))
    kept = marked.join(places.select(F.struct(*PLACE).alias("__place")), "__place", "left_semi")
    # Renamed to themselves, so that the result can be compared or joined with ``rows`` in one query.
    return kept.dropDuplicates(["__place"]).select(*(F.col(c).alias(c) for c in rows.columns))


def dedup_postings(raw: DataFrame, null_adref: str = "one") -> tuple[DataFrame, DataFrame]:
    """Feed rows that survive both steps, and the places of the survivors of step 1.

    Step 1 keeps the first row per job_id; step 2 keeps, among those, the
    first per adref (see :func:`first_per_adref` for rows without one).
    """
    firsts = first_rows(raw)
    return rows_at(feed_rows(raw), first_per_adref(firsts, null_adref)), firsts
