"""Day-by-day merging and the streaming job give the batch cleaning's rows,
also across stops, restarts and repeated batches."""

import os
import time

import pytest
from pyspark.sql import functions as F

from hirescope.operators.text_mining import skill_counts, skill_docs
from hirescope.plans.analytics import demand_trend_of
from hirescope.plans.silver import postings
from hirescope.sources.feed import align_columns, postings_raw, table_path
from hirescope.sources.lookups import read_skill_map
from hirescope.streaming import feed_stream, incremental
from hirescope.streaming import store as posting_store

COLUMNS = ["job_id", "feed_file", "feed_line", "salary_mid", "country_code", "created_month", "title"]


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_by_day_resumes_after_a_stop(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    raw = postings_raw(spark, sf0001)
    first = incremental.merge_days(spark, raw, store, days_per_pass=7, max_passes=3)
    assert len(first) == 21
    rest = incremental.merge_days(spark, raw, store, days_per_pass=30)
    assert not set(rest) & set(first)
    merged = posting_store.table(spark, store).select(*COLUMNS)
    assert same_rows(merged, postings(spark, sf0001).select(*COLUMNS))
    assert incremental.merge_days(spark, raw, store) == []


def test_merging_a_finished_batch_again_is_idempotent(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    raw = postings_raw(spark, sf0001)
    days = incremental.merge_days(spark, raw, store, days_per_pass=3, max_passes=2)
    rows = sorted(map(tuple, posting_store.table(spark, store).select(*COLUMNS).collect()), key=str)
    for day in (days[0], days[4]):
        batch = raw.filter(incremental.fetch_day(F.col("feed_file")) == day)
        posting_store.merge_batch(spark, store, batch, incremental.day_key(day), monthly=False)
        assert sorted(map(tuple, posting_store.table(spark, store).select(*COLUMNS).collect()), key=str) == rows


def test_late_days_and_late_files_are_merged_once(spark, tmp_path):
    # Made-up feed rows: (job_id, adref, feed_file).
    feed = [("1", "a", "harvest-20240102-00001.csv"), ("2", "b", "harvest-20240102-00001.csv"),
            ("1", "x", "harvest-20240101-00001.csv"), ("3", "c", "harvest-20240101-00001.csv"),
            ("4", "d", "harvest-20240102-00002.csv"), ("2", "y", "harvest-20240102-00002.csv")]
    store = str(tmp_path / "store")

    def merge(rows):
        df = spark.createDataFrame([(*r, i + 2) for i, r in enumerate(rows)],
                                   "job_id string, adref string, feed_file string, feed_line long")
        done = incremental.merge_days(spark, align_columns(df, warn=False), store, days_per_pass=31)
        return done, sorted(r.job_id for r in posting_store.table(spark, store).select("job_id").collect())

    assert merge(feed[:2]) == (["20240102"], ["1", "2"])
    assert merge(feed[:4]) == (["20240101"], ["1", "2", "3"])
    assert merge(feed) == (["20240102"], ["1", "2", "3", "4"])
    assert merge(feed) == ([], ["1", "2", "3", "4"])
    counters = {r.batch: (r.files, r.rows_in, r.rows_new_job_id, r.rows_inserted)
                for r in posting_store.quality(spark, store).collect()}
    assert counters["d20240101_0000"] == (["harvest-20240101-00001.csv"], 2, 1, 1)
    assert counters["d20240102_0001"] == (["harvest-20240102-00002.csv"], 2, 1, 1)


def test_many_merges_leave_few_runs(spark, tmp_path, monkeypatch):
    # Made-up feed rows, one a batch; every third repeats the job_id of the one before.
    monkeypatch.setattr(posting_store, "RUNS_PER_LEVEL", 2)
    store = str(tmp_path / "store")
    rows = [(str(i - (i % 3 == 2)), f"a{i}", f"harvest-202401{i + 1:02d}-00001.csv", 2) for i in range(6)]

    def merge(row, key):
        df = spark.createDataFrame([row], "job_id string, adref string, feed_file string, feed_line long")
        posting_store.merge_batch(spark, store, align_columns(df, warn=False), key)

    for i, row in enumerate(rows):
        merge(row, f"b{i}")
    merge(rows[5], "b5")
    merge(rows[4], "again")
    # Seven runs became one of four, one of two and one of one batch.
    runs = {os.path.dirname(f).split("run=")[1] for f in posting_store.read_part(spark, store, "log").inputFiles()}
    assert len(runs) == 3
    assert len(posting_store.unused_runs(spark, store)) == 4 * 8  # each with rows, keys, log and monthly
    assert sorted(r.job_id for r in posting_store.table(spark, store).collect()) == sorted({r[0] for r in rows})
    assert posting_store.quality(spark, store).count() == 7


def test_a_merge_that_stops_halfway_shows_nothing(spark, sf0001, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    raw = postings_raw(spark, sf0001)
    incremental.merge_days(spark, raw, store, days_per_pass=20, max_passes=1)
    before = posting_store.table(spark, store).count()

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(posting_store, "_set_runs", stop)
        with pytest.raises(InterruptedError):
            incremental.merge_days(spark, raw, store)
    assert posting_store.table(spark, store).count() == before
    with open(os.path.join(store, "state-0.json"), "w") as file:
        file.write('{"number": 2, "ru')  # a state that was being written
    assert posting_store.table(spark, store).count() == before
    assert incremental.merge_days(spark, raw, store)
    assert same_rows(posting_store.table(spark, store).select(*COLUMNS), postings(spark, sf0001).select(*COLUMNS))


def _landing(spark, base, folder):
    raw = spark.read.parquet(table_path(base, "postings_raw"))
    raw.repartition("feed_file").write.partitionBy("feed_file").parquet(folder)
    names = sorted(d for d in os.listdir(folder) if d.startswith("feed_file="))
    for i, name in enumerate(names):
        for f in os.listdir(os.path.join(folder, name)):
            os.utime(os.path.join(folder, name, f), (1_600_000_000 + i, 1_600_000_000 + i))


def test_stream_survives_a_stop(spark, sf0001, tmp_path):
    landing, store, checkpoint = (str(tmp_path / p) for p in ("landing", "store", "checkpoint"))
    _landing(spark, sf0001, landing)
    terms = read_skill_map(spark, sf0001)
    query = feed_stream.start_clean_stream(spark, landing, store, checkpoint, terms, files_per_batch=40,
                                           available_now=False, processing_time="0 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    query.stop()
    feed_stream.run_clean_stream(spark, landing, store, checkpoint, terms, files_per_batch=40)
    names = {r.batch for r in posting_store.quality(spark, store).collect()}
    assert len({n.split("_")[1] for n in names}) == 1 and all(len(n) > 30 for n in names)
    feed_stream.run_clean_stream(spark, landing, store, str(tmp_path / "new_checkpoint"), terms)
    cleaned = postings(spark, sf0001)
    got = feed_stream.cleaned_postings(spark, store).select(*COLUMNS)
    assert same_rows(got, cleaned.select(*COLUMNS))
    monthly = demand_trend_of(cleaned).drop("category")
    assert same_rows(feed_stream.monthly_demand(spark, store), monthly)
    per_skill = skill_counts(skill_docs(cleaned, "job_id", "description", terms)).select(
        "skill", F.col("count").cast("bigint"))
    assert same_rows(feed_stream.skill_counts(spark, store), per_skill)
