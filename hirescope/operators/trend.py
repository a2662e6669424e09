"""Monthly posting counts, trailing averages and linear-trend forecasts.

The monthly table has one row per month with postings, so its size is set
by the time span of the feed, not by its volume; the windows here run over
that small table only, never over posting rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_counts(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Postings per (group, created_month); rows without a month are left out."""
    return (
        postings.filter(F.col("created_month").isNotNull())
        .groupBy(*by, F.col("created_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def trailing_mean(monthly: DataFrame, periods: int = 3) -> DataFrame:
    """Adds ``rolling``: mean of this month's count and up to periods-1 before it."""
    w = Window.orderBy("month").rowsBetween(-(periods - 1), 0)
    return monthly.withColumn("rolling", F.avg(F.col("count").cast("double")).over(w))


def last_months(monthly: DataFrame, n: int) -> DataFrame:
    """The latest n months, with x = 0..n-1 in ascending month order."""
    latest = monthly.orderBy(F.desc("month")).limit(n)
    return latest.withColumn("x", (F.row_number().over(Window.orderBy("month")) - 1).cast("int"))


def _fit(history: DataFrame) -> DataFrame:
    """One row: least-squares slope and intercept of count on x, n, last month."""
    y, x = F.col("count").cast("double"), F.col("x").cast("double")
    return history.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.max("month").alias("last_month"),
    ).withColumn("__fit", F.lit(0))


def _usable(fit_n: Column, value: Column) -> Column:
    return F.when(fit_n >= 2, value)


def linear_forecast(monthly: DataFrame, history: int = 12, horizon: int = 3) -> DataFrame:
    """History rows and ``horizon`` forecast rows of a linear trend.

    Columns: kind ('history'/'forecast'), step, month, value.  Forecast values
    are truncated toward zero; their months follow the last history month.
    Fewer than two history months give null forecasts.
    """
    hist = last_months(monthly, history)
    fit = _fit(hist)
    past = hist.select(F.lit("history").alias("kind"), F.col("x").alias("step"), "month",
                       F.col("count").cast("bigint").alias("value"))
    ahead = fit.select("n", "slope", "intercept", "last_month",
                       F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("i"))
    step = F.col("n") + F.col("i")
    value = _usable(F.col("n"), (F.col("slope") * step + F.col("intercept")).cast("bigint"))
    month = F.date_format(F.add_months(F.to_date(F.concat(F.col("last_month"), F.lit("-01"))), F.col("i") + 1), "yyyy-MM")
    future = ahead.filter(F.col("last_month").isNotNull()).select(
        F.lit("forecast").alias("kind"), step.cast("int").alias("step"), month.alias("month"), value.alias("value"))
    return past.unionByName(future)


def forecast_band(monthly: DataFrame, history: int = 18, horizon: int = 4, band: float = 0.08) -> DataFrame:
    """History with fitted trend, forecast points and a +/- band, for a chart.

    History rows: step, label = month, actual, trend; the last one also
    carries forecast = actual as the anchor of the forecast line.  Forecast
    rows: label 'Forecast+i', forecast truncated toward zero.  low/high are
    forecast * (1 -/+ band).
    """
    hist = last_months(monthly, history)
    fit = _fit(hist)
    joined = hist.withColumn("__fit", F.lit(0)).join(fit, "__fit")
    trend = _usable(F.col("n"), F.col("slope") * F.col("x") + F.col("intercept"))
    anchor = _usable(F.col("n"), F.when(F.col("x") == F.col("n") - 1, F.col("count").cast("bigint")))
    past = joined.select(F.col("x").cast("int").alias("step"), F.col("month").alias("label"),
                         F.col("count").cast("bigint").alias("actual"), trend.alias("trend"),
                         anchor.alias("forecast"))
    ahead = fit.filter(F.col("n") > 0).select("n", "slope", "intercept",
                                              F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("i"))
    step = F.col("n") + F.col("i") - 1
    future = ahead.select(
        step.cast("int").alias("step"), F.concat(F.lit("Forecast+"), F.col("i").cast("string")).alias("label"),
        F.lit(None).cast("bigint").alias("actual"), F.lit(None).cast("double").alias("trend"),
        _usable(F.col("n"), (F.col("slope") * step + F.col("intercept")).cast("bigint")).alias("forecast"))
    out = past.unionByName(future)
    return out.select("*", (F.col("forecast") * (1 - band)).alias("low"), (F.col("forecast") * (1 + band)).alias("high"))


def forecast_errors(monthly: DataFrame, by: Sequence[str], history: int = 12, horizon: int = 3,
                    band_percent: int = 8) -> DataFrame:
    """How well the linear forecast would have done on past months, per series and step ahead.

    The trend is fitted on every ``history`` months in a row and compared with
    the months after them.  Columns: *by, step, forecasts (comparisons made),
    mae, naive_mae (repeating the last count instead) and in_band, the share
    of counts within ``band_percent`` of their forecast.

    The least-squares line through x = 0..n-1 has whole-number numerators over
    one common denominator, so the forecasts are truncated exactly.
    """
    n, series = history, Window.partitionBy(*by).orderBy("month")
    last = series.rowsBetween(1 - n, 0)
    at = monthly.withColumn("at", F.row_number().over(series).cast("bigint"))
    total, weighted = F.sum("count").over(last), F.sum(F.col("at") * F.col("count")).over(last)
    ahead = F.array(*[F.struct(F.lit(step).alias("step"), F.lead("count", step).over(series).alias("actual"))
                      for step in range(1, horizon + 1)])
    fitted = at.select(*by, "at", "count", total.alias("y"), weighted.alias("xy"), ahead.alias("ahead")).where(F.col("at") >= n)
    fitted = fitted.withColumn("xy", F.col("xy") - (F.col("at") - n + 1) * F.col("y"))  # x counts from 0 in each window
    rows = fitted.select(*by, "count", "y", "xy", F.explode("ahead").alias("a")).select(
        *by, "count", "y", "xy", "a.*").where("actual is not null")
    spread = n * n * (n * n - 1) // 12  # n * sum(x^2) - sum(x)^2
    slope = n * F.col("xy") - n * (n - 1) // 2 * F.col("y")
    value = 2 * spread * F.col("y") + n * (n - 1 + 2 * F.col("step")) * slope
    rows = rows.withColumn("value", value).withColumn("forecast", F.expr(f"value div {2 * spread * n}"))
    low, high = (100 - band_percent) * F.col("forecast"), (100 + band_percent) * F.col("forecast")
    return rows.groupBy(*by, "step").agg(
        F.count("*").alias("forecasts"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("count") - F.col("actual"))).alias("naive_mae"),
        F.avg((100 * F.col("actual")).between(low, high).cast("double")).alias("in_band"))
