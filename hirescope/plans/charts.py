"""One job that writes every chart dataset as its own table.

A failing chart does not stop the others: its error is recorded and the job
moves on.  The result lists each chart with its status, row count and path.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hirescope.plans import analytics, skills
from hirescope.plans.silver import artefact_dir

log = logging.getLogger(__name__)

CHARTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "category_distribution": analytics.category_distribution,
    "salary_histogram": analytics.salary_histogram,
    "salary_median_mean": analytics.salary_median_mean,
    "salary_box_by_contract": analytics.salary_box_by_contract,
    "trend_rolling_average": analytics.trend_rolling_average,
    "contract_mix_share": analytics.contract_mix_share,
    "tfidf_skill_ranking": skills.tfidf_skill_ranking,
    "salary_density_by_category": analytics.salary_density_by_category,
    "geo_salary_points": analytics.geo_salary_points,
    "forecast_with_band": analytics.forecast_with_band,
    "skill_weights_cloud": skills.skill_weights_cloud,
    "stated_vs_predicted_histogram": analytics.stated_vs_predicted_histogram,
    "stated_vs_predicted_medians": analytics.stated_vs_predicted_medians,
}


def build_chart_tables(spark: SparkSession, base: str, target: str | None = None,
                       charts: dict[str, Callable[[SparkSession, str], DataFrame]] | None = None) -> DataFrame:
    """Write each chart dataset under ``target``/<chart>; one status row per chart."""
    target = target or artefact_dir(spark, base, "charts")
    results = []
    for name, build in (charts or CHARTS).items():
        path = os.path.join(target, name)
        try:
            build(spark, base).write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
            results.append((name, "ok", rows, None, path))
        except Exception as exc:
            log.warning("chart %s failed: %s", name, exc)
            results.append((name, "failed", None, f"{type(exc).__name__}: {exc}", None))
    return spark.createDataFrame(results, "chart string, status string, rows bigint, error string, path string")
