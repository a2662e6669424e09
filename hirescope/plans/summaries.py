"""Monthly summaries of each category that add up to any longer period.

Distinct employers and median pay can't be added up from monthly figures, but
sketches of them can.  The summaries are written once for a feed, one row for
each category and month, and periods are answered from them without reading a
posting again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans.silver import artefact_dir, postings
from hirescope.session import path_exists

#: Log of the number of registers of an employer sketch: about 0.8 % standard error, 16 kB at most.
EMPLOYER_PRECISION = 14
#: Size of a pay sketch: ranks are right to about 0.4 %.
PAY_SIZE = 800


def monthly_summaries(spark: SparkSession, base: str) -> DataFrame:
    """category_label, month, postings, salaried, and the sketches ``companies`` and ``pay``."""
    target = artefact_dir(spark, base, "monthly_summaries")
    if not path_exists(spark, target + "/_SUCCESS"):
        rows = postings(spark, base).where("created_month is not null")
        summed = rows.groupBy("category_label", F.col("created_month").alias("month")).agg(
            F.count("*").alias("postings"), F.count("salary_mid").alias("salaried"),
            F.hll_sketch_agg(F.nullif("company", F.lit("")), EMPLOYER_PRECISION).alias("companies"),
            F.kll_sketch_agg_double("salary_mid", PAY_SIZE).alias("pay"))
        summed.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def added_up(summaries: DataFrame, *by: str | Column) -> DataFrame:
    """Postings, estimated employers, salaried postings and estimated median pay of all summaries of a group."""
    total = summaries.groupBy(*by).agg(
        F.sum("postings").alias("postings"), F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("companies"),
        F.sum("salaried").alias("salaried"), F.kll_merge_agg_double(F.when(F.col("salaried") > 0, F.col("pay"))).alias("__pay"))
    median = F.when(F.col("salaried") > 0, F.kll_sketch_get_quantile_double("__pay", F.lit(0.5)))
    return total.withColumn("median_salary", median).drop("__pay")


def category_period(spark: SparkSession, base: str, first_month: str, last_month: str) -> DataFrame:
    """Each category's figures from ``first_month`` to ``last_month`` (yyyy-MM), both included."""
    return added_up(monthly_summaries(spark, base).where(F.col("month").between(first_month, last_month)), "category_label")


def rolling_year_by_category(spark: SparkSession, base: str, months: int = 12) -> DataFrame:
    """Each category's figures over the year up to each month in which it has postings."""
    summaries = monthly_summaries(spark, base)
    # A month counts for itself and for the eleven that follow.
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("__later")
    spread = summaries.select("*", later).withColumn("month", F.date_format(F.add_months(
        F.to_date(F.concat("month", F.lit("-01"))), F.col("__later")), "yyyy-MM"))
    wanted = summaries.select("category_label", "month")
    return added_up(spread.join(wanted, ["category_label", "month"], "left_semi"), "category_label", "month")
