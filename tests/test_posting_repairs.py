"""Hand-written rows for histories, quantiles, box plots, symmetric skill terms, literal search and missing ad references."""

from datetime import datetime

from pyspark.sql import functions as F

from hirescope.functions.terms import find_skills
from hirescope.operators.dedup import dedup_postings
from hirescope.operators.distribution import box_stats, quantiles
from hirescope.operators.history import record_versions
from hirescope.plans.analytics import search_of
from hirescope.schema import SEARCH_COLUMNS, SOURCE_COLUMNS


def test_history_of_one_record_over_many_slices(spark):
    day = lambda i: datetime(2024, 1, 1 + i // 24, i % 24)
    hot = [("hot", "f", i, day(i), "same" if i < 20 else str(i // 10), None) for i in range(200)]
    rest = [("a", "f", 500, day(1), "x", 1), ("a", "f", 500, day(1), "x", 1), ("a", "g", 1, day(2), "x", None)]
    rows = spark.createDataFrame(hot + rest, "id string, feed_file string, feed_line long, at timestamp, t string, n int")
    found = record_versions(rows, "id", ["t", "n"], "at", keep=["n"], slices=7).orderBy("id", "version").collect()
    assert [(r.id, r.version, r.changed, r.n) for r in found[:2]] == [("a", 1, [], 1), ("a", 2, ["n"], None)]
    hot = found[2:]
    assert [r.version for r in hot] == list(range(1, 20))
    assert [r.valid_from for r in hot] == [day(0)] + [day(i) for i in range(20, 200, 10)]
    assert [r.valid_to for r in hot] == [r.valid_from for r in hot[1:]] + [None]
    assert all(r.changed == ["t"] for r in hot[1:])


def test_quantiles_and_box(spark):
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 100)] + [(None, 7.0), (None, 8.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.mean, r.m, r.q) for r in quantiles(df, "v", [0.5, 0.25], ["g"], ["m", "q"]).collect()}
    assert got == {"a": (5, 22.0, 3.0, 2.0), None: (2, 7.5, 7.5, 7.25)}
    box = box_stats(df, "v", ["g"]).where("g = 'a'").first()
    assert (box.q1, box.median, box.q3, box.whisker_low, box.whisker_high, box.outliers) == (2, 3, 4, 1, 4, 1)


def test_symmetric_terms(spark):
    terms = {"c++": "C++", "c": "C", "machine": "Machine", "machine learning": "ML"}
    df = spark.createDataFrame([(0, "C++ developer"), (1, "c++11"), (2, "Machine learning in C")], "i int, t string")
    found = [r[0] for r in df.orderBy("i").select(find_skills(F.col("t"), terms, symmetric=True)).collect()]
    assert found == [["C", "C++"], ["C"], ["C", "ML", "Machine"]]


def test_literal_search(spark):
    row = {c: None for c in (*SEARCH_COLUMNS, "description", "location_area", "feed_file", "feed_line")}
    rows = [{**row, "job_id": "1", "title": "C++ Coder"}, {**row, "job_id": "2", "title": "Cook"}]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in row))
    assert [r.job_id for r in search_of(df, role="c++", match="literal").collect()] == ["1"]


def test_postings_without_adref(spark):
    rows = [(j, a, "f", i) for i, (j, a) in enumerate([("1", None), ("2", None), ("3", "x"), ("4", "x"), ("2", "y")])]
    df = spark.createDataFrame(rows + rows[:1], "job_id string, adref string, feed_file string, feed_line long")
    df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS if c not in df.columns])
    ids = lambda **how: sorted(r.job_id for r in dedup_postings(df, **how)[0].collect())
    assert ids() == ["1", "3"]
    assert ids(null_adref="keep") == ["1", "2", "3"]
