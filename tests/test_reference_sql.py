"""Every query that has a DuckDB statement gives the same rows as that statement."""

import os

import pytest

from hirescope.plans import cleaning
from tests.sql_compare import assert_same, duck


ROUNDED_TO_4 = {"city_intake", "city_map_extent"}


def test_cleaning_with_hot_keys_matches_reference_sql(spark, data_dir, tmp_path):
    """A third of the rows share one job_id and another third have no adref."""
    from pyspark.sql import functions as F

    from hirescope.plans.silver import run_clean_job
    from hirescope.sources.feed import table_path

    source = table_path(os.path.join(data_dir, "sf0.01"), "postings_raw")
    raw = spark.read.parquet(source)
    bucket = F.pmod(F.xxhash64("feed_file", "feed_line"), F.lit(3))
    skewed = raw.withColumn("job_id", F.when(bucket == 0, F.lit("5100000001")).otherwise(F.col("job_id"))) \
        .withColumn("adref", F.when(bucket == 1, F.lit(None).cast("string")).otherwise(F.col("adref")))
    folder = tmp_path / "hot"
    skewed.write.parquet(str(folder / "postings_raw.parquet"))
    cleaned = run_clean_job(spark, str(folder / "postings_raw.parquet"), str(tmp_path / "clean"))
    assert_same(cleaned, duck(str(folder), cleaning.CLEAN_POSTINGS_SQL))
