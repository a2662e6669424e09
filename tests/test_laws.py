"""Queries without one fixed answer, checked by their laws or against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from hirescope.plans import analytics, charts
from hirescope.plans.silver import postings


def test_hash_sample_is_repeatable_and_whole_rows(spark, sf001):
    first = analytics.hash_sample_postings(spark, sf001)
    rows = first.collect()
    assert len(rows) == 500 and len({r.job_id for r in rows}) == 500
    shuffled = postings(spark, sf001).repartition(5, "title")
    again = analytics.hash_sample_of(shuffled).collect()
    assert sorted(r.job_id for r in again) == sorted(r.job_id for r in rows)
    full = postings(spark, sf001).select("job_id", "description")
    assert first.exceptAll(full).count() == 0


def test_heat_grid_cells_carry_full_counts(spark, sf001):
    cells = analytics.geo_heat_grid(spark, sf001, limit=300)
    assert cells.count() == 300
    everything = analytics.geo_heat_grid(spark, sf001, limit=None)
    assert cells.exceptAll(everything).count() == 0
    total = postings(spark, sf001).filter("latitude IS NOT NULL AND longitude IS NOT NULL").count()
    assert everything.agg(F.sum("job_count")).first()[0] == total


def test_approximate_distinct_companies(spark, sf001):
    approx = {r.month: r.companies for r in analytics.approx_distinct_companies_by_month(spark, sf001).collect()}
    exact = {r.month: r.n for r in postings(spark, sf001)
             .filter("created_month IS NOT NULL AND company <> ''")
             .groupBy(F.col("created_month").alias("month")).agg(F.count_distinct("company").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approximate_quartiles_are_actual_values_near_the_right_rank(spark, sf001):
    approx = analytics.approx_salary_quartiles_by_category(spark, sf001).collect()
    values = {}
    for r in postings(spark, sf001).filter("salary_mid IS NOT NULL").select("category_label", "salary_mid").collect():
        values.setdefault(r.category_label, []).append(r.salary_mid)
    for row in approx:
        v = sorted(values[row.category_label])
        assert row.n == len(v)
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert got in v
            rank = v.index(got) + 1
            allowed = max(1, math.ceil(0.01 * len(v)))
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert min(abs(k - target) for k in ranks) <= allowed, (row.category_label, q, rank, target)
        assert row.p25 <= row.p50 <= row.p75


def test_density_matches_direct_sum(spark, sf001):
    curve = analytics.salary_density_by_category(spark, sf001).toPandas()
    rows = postings(spark, sf001).filter("salary_mid BETWEEN 10000 AND 250000").select(
        "category_label", "salary_mid").toPandas()
    assert curve["category_label"].nunique() == 8
    for label, group in curve.groupby("category_label"):
        v = rows.loc[rows.category_label == label, "salary_mid"].to_numpy()
        h = v.std(ddof=1) * len(v) ** (-0.2)
        x = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        dens = np.exp(-((x[:, None] - v[None, :]) / h) ** 2 / 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        got = group.sort_values("k")
        assert np.allclose(got["x"].to_numpy(), x, rtol=1e-9)
        assert np.allclose(got["density"].to_numpy(), dens, rtol=1e-7, atol=1e-15)
        assert np.isclose(got["median"].iloc[0], np.median(v))


def test_histogram_counts_sum_to_values(spark, sf001):
    total = analytics.salary_histogram(spark, sf001).agg(F.sum("count")).first()[0]
    n = analytics.salary_median_mean(spark, sf001).first().n
    assert total == n


def test_chart_tables_job(spark, sf001, tmp_path):
    def broken(spark, base):
        raise RuntimeError("made-up failure for the test")

    chosen = {"category_distribution": analytics.category_distribution, "broken": broken,
              "salary_histogram": analytics.salary_histogram}
    report = {r.chart: r for r in charts.build_chart_tables(spark, sf001, str(tmp_path), chosen).collect()}
    assert report["category_distribution"].status == "ok" and report["category_distribution"].rows == 12
    assert report["salary_histogram"].rows == 50
    assert report["broken"].status == "failed" and "made-up failure" in report["broken"].error
