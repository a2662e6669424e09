"""An insert-only postings table maintained batch by batch, first seen wins.

Each merge writes one run, with a folder ``run=...`` in each part of the store:

* ``rows/``     the cleaned postings it inserted
* ``keys/``     every job_id it was the first to see, in any feed row, and the adref
                (null included) of each inserted posting, dealt to hash buckets
* ``log/``      the batch and the counters of each feed file
* ``monthly/``  posting counts by created month (deltas)
* ``skills/``   posting counts by skill (deltas)

A run counts once the store's state file names it, which is written last.  So a
merge that stops halfway leaves nothing that readers see, and merging a finished
batch again does nothing.  Feeding batches in feed order gives exactly the table
a single cleaning run over the whole feed gives: a row is inserted if it is the
first of its job_id, no earlier batch held that job_id in any row, and no earlier
such row has its adref.

When RUNS_PER_LEVEL runs have one level, they are written together as a run of
the next level.  So a few runs are read however many days pass, and each posting
is rewritten a few times only.  Replaced runs stay for readers that still use
them; :func:`unused_runs` names the folders that may be removed.  A store has one
writer at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.clean import clean_rows
from hirescope.operators.dedup import feed_rows, first_per_adref, first_rows, rows_at
from hirescope.operators.text_mining import drop_empty, explode_items, skill_docs
from hirescope.session import child_names, materialize, read_text, write_text

RUNS_PER_LEVEL = 8
KEY_BUCKETS = 16
COUNTERS = ("rows_in", "rows_new_job_id", "rows_inserted")
#: Runs have (name, level, parts).
EMPTY = {"number": 0, "runs": []}


def _state_path(store: str, number: int) -> str:
    return os.path.join(store, f"state-{number % 2}.json")


def _state(spark: SparkSession, store: str) -> dict:
    """The last complete state; states go to two files in turn, so a half-written one hides nothing."""
    found = [EMPTY]
    for number in (0, 1):
        try:
            found.append(json.loads(read_text(spark, _state_path(store, number)) or "{}"))
        except ValueError:
            pass
    return max(found, key=lambda state: state.get("number", 0))


def _set_runs(spark: SparkSession, store: str, runs: list) -> None:
    number = _state(spark, store)["number"] + 1
    write_text(spark, _state_path(store, number), json.dumps({"number": number, "runs": runs}))


def _folder(store: str, part: str, run: str) -> str:
    return os.path.join(store, part, f"run={run}")


def _read(spark: SparkSession, store: str, part: str, runs: Sequence) -> DataFrame | None:
    folders = [_folder(store, part, name) for name, _, parts in runs if part in parts]
    if not folders:
        return None
    return spark.read.option("basePath", os.path.join(store, part)).parquet(*folders).drop("run")


def read_part(spark: SparkSession, store: str, part: str) -> DataFrame | None:
    """A part of the store as it is now; None if no run has it."""
    return _read(spark, store, part, _state(spark, store)["runs"])


def _key(column: str) -> Column:
    """A value of ``column`` as a key; null is a value of its own."""
    return F.when(F.col(column).isNull(), column).otherwise(F.concat(F.lit(column + ":"), column))


def _with_bucket(keys: DataFrame) -> DataFrame:
    return keys.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(KEY_BUCKETS)).cast("int"))


def _write_run(store: str, run: str, parts: Mapping[str, DataFrame]) -> None:
    for part, rows in parts.items():
        if part == "keys":
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(_folder(store, part, run))
        else:
            rows.hint("rebalance").write.parquet(_folder(store, part, run))


def _merge_levels(spark: SparkSession, store: str, runs: list) -> None:
    """Write runs of one level together until each level has fewer than RUNS_PER_LEVEL."""
    level = 0
    while any(run[1] >= level for run in runs):
        same = [run for run in runs if run[1] == level]
        if len(same) >= RUNS_PER_LEVEL:
            name, parts = _new_name(), sorted({part for run in same for part in run[2]})
            _write_run(store, name, {part: _read(spark, store, part, same) for part in parts})
            runs = [run for run in runs if run[1] != level] + [[name, level + 1, parts]]
            _set_runs(spark, store, runs)
        level += 1


def _new_name() -> str:
    return f"r{uuid.uuid4().hex}"  # starts with a letter, so that partition discovery keeps it as text


def _seen_keys(spark: SparkSession, keys: DataFrame | None, firsts: DataFrame) -> DataFrame:
    """(key) of what the store knows among the job_ids and adrefs of ``firsts``.

    The store's keys are scanned, only in the buckets that matter, and meet a
    table as small as the new rows, so they are not shuffled.
    """
    if keys is None:
        return spark.createDataFrame([], "key string")
    wanted = materialize(_with_bucket(firsts.select(_key("job_id").alias("key")).union(
        firsts.select(_key("adref"))).distinct()), "wanted_keys")
    buckets = [r.bucket for r in wanted.select("bucket").distinct().collect()]
    return materialize(keys.where(F.col("bucket").isin(buckets)).join(wanted, "key", "left_semi").select("key"), "seen_keys")


def merge_rows(spark: SparkSession, store: str, rows: DataFrame, batch_of: Column,
               term_to_skill: Mapping[str, str] | None = None, monthly: bool = True) -> None:
    """Merge feed rows (aligned, null tokens applied) of one or more new batches as one run.

    ``batch_of`` names each row's batch by its ``feed_file``.  What the store holds
    came first, whatever the rows' places in the feed.  ``monthly`` and
    ``term_to_skill`` say whether to keep counts by month and by skill.
    """
    runs, run = _state(spark, store)["runs"], _new_name()
    firsts = materialize(first_rows(rows), "first_rows")
    seen = _seen_keys(spark, _read(spark, store, "keys", runs), firsts)
    new = firsts.withColumn("key", _key("job_id")).join(seen, "key", "left_anti").drop("key")
    new = materialize(new, "new_job_ids") if runs else firsts
    places = first_per_adref(new).withColumn("key", _key("adref")).join(seen, "key", "left_anti").drop("key")
    _write_run(store, run, {"rows": clean_rows(rows_at(feed_rows(rows), places))})
    inserted = spark.read.parquet(_folder(store, "rows", run))

    counts = [source.groupBy("feed_file").agg(*(F.count("*").alias(c) if c == name else F.lit(0).cast("long").alias(c)
                                                for c in COUNTERS))
              for name, source in zip(COUNTERS, (rows, new, inserted))]
    log = counts[0].union(counts[1]).union(counts[2]).groupBy("feed_file").agg(*(F.sum(c).alias(c) for c in COUNTERS))
    parts = {"keys": _with_bucket(new.select(_key("job_id").alias("key")).union(inserted.select(_key("adref")))),
             "log": log.select(batch_of.alias("batch"), "feed_file", *COUNTERS)}
    if monthly:
        parts["monthly"] = inserted.where("created_month is not null").groupBy(F.col("created_month").alias("month")).agg(
            F.count("*").alias("count"))
    if term_to_skill is not None:
        found = skill_docs(inserted, "job_id", "description", term_to_skill).select(explode_items(F.col("skills"), "skill"))
        parts["skills"] = drop_empty(found, "skill").groupBy("skill").agg(F.count("*").alias("count"))
    _write_run(store, run, parts)
    runs = [*runs, [run, 0, ["rows", *parts]]]
    _set_runs(spark, store, runs)
    _merge_levels(spark, store, runs)


def merge_batch(spark: SparkSession, store: str, batch: DataFrame, key: str,
                term_to_skill: Mapping[str, str] | None = None, monthly: bool = True) -> None:
    """Merge one batch named ``key``, unless the store holds it already."""
    log = read_part(spark, store, "log")
    if log is None or log.where(F.col("batch") == key).isEmpty():
        merge_rows(spark, store, batch, F.lit(key), term_to_skill, monthly)


def finished_files(spark: SparkSession, store: str) -> DataFrame | None:
    """(feed_file) of every file that a finished batch holds."""
    log = read_part(spark, store, "log")
    return None if log is None else log.select("feed_file").distinct()


def quality(spark: SparkSession, store: str) -> DataFrame | None:
    """Per batch its feed files and counters: rows in, rows with a new job_id, rows inserted."""
    log = read_part(spark, store, "log")
    return None if log is None else log.groupBy("batch").agg(
        F.sort_array(F.collect_set("feed_file")).alias("files"), *(F.sum(c).alias(c) for c in COUNTERS))


def table(spark: SparkSession, store: str) -> DataFrame:
    """All inserted postings of the store."""
    rows = read_part(spark, store, "rows")
    if rows is None:
        raise FileNotFoundError(f"no postings merged into {store} yet")
    return rows


def _summed(spark: SparkSession, store: str, part: str, by: str) -> DataFrame:
    deltas = read_part(spark, store, part)
    if deltas is None:
        return spark.createDataFrame([], f"{by} string, count bigint")
    return deltas.groupBy(by).agg(F.sum("count").alias("count"))


def monthly_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current posting counts per month: the sum of the runs' deltas."""
    return _summed(spark, store, "monthly", "month")


def skill_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current postings per skill: the sum of the runs' deltas."""
    return _summed(spark, store, "skills", "skill")


def unused_runs(spark: SparkSession, store: str) -> list[str]:
    """Folders of replaced or unfinished runs.

    They may be removed while nothing writes to the store and no reader is older
    than the last merge.
    """
    used = {f"run={run[0]}" for run in _state(spark, store)["runs"]}
    return [os.path.join(store, part, name) for part in ("rows", "keys", "log", "monthly", "skills")
            for name in child_names(spark, os.path.join(store, part)) if name.startswith("run=") and name not in used]
