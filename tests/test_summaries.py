"""Periods answered from monthly summaries agree with the postings themselves."""

import math

import numpy as np

from hirescope.plans import summaries
from hirescope.plans.silver import postings


def test_rolling_years(spark, sf001):
    rows = postings(spark, sf001).where("created_month is not null").select(
        "category_label", "created_month", "company", "salary_mid").toPandas()
    found = summaries.rolling_year_by_category(spark, sf001).toPandas()
    assert set(zip(found.category_label, found.month)) == set(zip(rows.category_label, rows.created_month))
    number = lambda month: 12 * month.str[:4].astype(int) + month.str[5:].astype(int)
    rows["number"], found["number"] = number(rows.created_month), number(found.month)
    off = []
    for r in found.itertuples():
        own = rows[(rows.category_label == r.category_label) & rows.number.between(r.number - 11, r.number)]
        pay = np.sort(own.salary_mid.dropna())
        assert (r.postings, r.salaried) == (len(own), len(pay))
        true = own.company[own.company != ""].nunique()
        off.append(abs(r.companies - true) / max(1, true) if abs(r.companies - true) > 1 else 0)
        if len(pay):
            low, high = np.searchsorted(pay, r.median_salary, "left") + 1, np.searchsorted(pay, r.median_salary, "right")
            middle, slack = math.ceil(len(pay) / 2), max(1, len(pay) / 100)
            assert high >= low and low - slack <= middle <= high + slack
        else:
            assert np.isnan(r.median_salary)
    assert max(off) <= 0.1 and np.mean(np.array(off) <= 0.05) >= 0.95


def test_any_period(spark, sf001):
    found = summaries.category_period(spark, sf001, "2023-03", "2023-08")
    want = postings(spark, sf001).where("created_month between '2023-03' and '2023-08'").groupBy("category_label").count()
    assert sorted(map(tuple, found.select("category_label", "postings").collect())) == sorted(map(tuple, want.collect()))
