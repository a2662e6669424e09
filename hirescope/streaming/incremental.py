"""Incremental cleaning: merge newly harvested feed files day by day.

Files that no finished batch holds are pending.  They are split into batches by
fetch day, the date in the harvest file name (``harvest-YYYYMMDD-NNNNN.csv``),
and merged in ascending order into an insert-only store
(:mod:`hirescope.streaming.store`).  A batch is recorded as done, with its feed
files and counters, together with its rows and state, so a stopped job resumes at
the first unfinished one and a batch merged twice changes nothing.
Files that arrive late for a finished day form a further batch of that day.

All pending days are merged in one pass, so a first load costs about as much as
cleaning the feed once; each day keeps its own batch and counters.
``days_per_pass`` makes the passes smaller.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import materialize, sub_dir
from hirescope.sources.feed import postings_raw, table_path
from hirescope.streaming import store as posting_store

DAY_PATTERN = r"([0-9]{8})"


def fetch_day(feed_file: Column) -> Column:
    """The fetch day (yyyyMMdd) in a harvest file name."""
    return F.regexp_extract(feed_file, DAY_PATTERN, 1)


def day_key(day: str, part: int = 0) -> str:
    """Name of a fetch day's batch; later ``part``s hold files that came after the day was merged."""
    return f"d{day}_{part:04d}"


def pending_files(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """(feed_file) of the feed's files that no finished batch holds."""
    files = raw.select("feed_file").distinct()
    done = posting_store.finished_files(spark, store)
    return files if done is None else files.join(done, "feed_file", "left_anti")


def merge_days(spark: SparkSession, raw: DataFrame, store: str, days_per_pass: int | None = None,
               max_passes: int | None = None) -> list[str]:
    """Merge pending files of an aligned feed (null tokens applied) into ``store``.

    Returns the days merged by this call.  A pass merges up to ``days_per_pass``
    days, by default all.  ``max_passes`` stops early (as a scheduler would
    between runs); calling again resumes.
    """
    files = materialize(pending_files(spark, raw, store), "pending_files")
    day = fetch_day(F.col("feed_file"))
    # One entry for each calendar day, so these lists stay small whatever the volume.
    todo = sorted(r["day"] for r in files.select(day.alias("day")).distinct().collect())
    done = posting_store.read_part(spark, store, "log") if todo else None
    parts = {} if done is None else {r["day"]: r["n"] for r in done.where(day.isin(todo)).groupBy(day.alias("day")).agg(
        F.count_distinct("batch").alias("n")).collect()}
    late = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[day] if parts else F.lit(None)
    batch_of = F.format_string("d%s_%04d", day, F.coalesce(late.cast("int"), F.lit(0)))
    merged: list[str] = []
    size = days_per_pass or max(1, len(todo))
    for start in range(0, len(todo), size)[:max_passes]:
        group = todo[start:start + size]
        rows = raw if len(group) == len(todo) else raw.where(day.isin(group))
        if done is not None:
            rows = rows.join(files, "feed_file", "left_semi")
        posting_store.merge_rows(spark, store, rows, batch_of)
        merged += group
    return merged


def store_location(spark: SparkSession, base: str) -> str:
    """The store of the feed in folder ``base``: the same after a restart and after new files."""
    name = hashlib.sha1(table_path(base, "postings_raw").encode()).hexdigest()[:16]
    return sub_dir(spark, "incremental", name)


def incremental_merge_postings(spark: SparkSession, base: str, days_per_pass: int | None = None,
                               store: str | None = None) -> DataFrame:
    """Merge the pending feed files of folder ``base`` day by day; the merged postings.

    Resumes where an earlier run stopped (the store lives in the library's
    working folder unless ``store`` is given).
    """
    store = store or store_location(spark, base)
    merge_days(spark, postings_raw(spark, base), store, days_per_pass)
    return posting_store.table(spark, store).select("job_id", "feed_file", "feed_line", "salary_mid", "country_code")
