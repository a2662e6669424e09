"""The cleaning job and the cleaned postings table the queries read.

``run_clean_job`` reads a raw feed, deduplicates and cleans it, writes the
cleaned table as Parquet and records the quality counters of the run.
``postings`` returns that table for a data folder, building it once for the
feed's files: every query of this library reads the written table (with column
pruning and filter push-down), also in later applications, until a feed file is
added or changed.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.clean import clean_rows
from hirescope.operators.dedup import feed_rows, first_per_adref, first_rows, rows_at
from hirescope.session import file_list, materialize, path_exists, sub_dir
from hirescope.sources.feed import read_feed, table_path

log = logging.getLogger(__name__)

#: Raised when the cleaning rules change, so that tables cleaned by older rules are not read.
RULES_VERSION = 2


COUNTER_COLUMNS = (
    "rows_in", "rows_after_job_id", "rows_out", "null_created", "valid_salaries", "valid_coordinates",
)


def _output_counters():
    return [
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("created").isNull()).alias("null_created"),
        F.count_if(F.col("salary_mid").isNotNull()).alias("valid_salaries"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("valid_coordinates"),
    ]


def run_clean_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                  counters_path: str | None = None) -> DataFrame:
    """Batch job: raw feed at ``source`` -> cleaned table at ``target``.

    The quality counters are counted on written rows, so a lost executor
    can't make them count twice, and are written next to the table
    (``<target>_quality``).  Missing source columns and dates that do not
    parse are logged as warnings.  Returns the written table.
    """
    raw = read_feed(spark, source, fmt)
    firsts = materialize(first_rows(raw), "first_rows")
    clean_rows(rows_at(feed_rows(raw), first_per_adref(firsts))).write.mode("overwrite").parquet(target)
    values = {
        **firsts.agg(F.sum("rows").alias("rows_in"), F.count("*").alias("rows_after_job_id")).first().asDict(),
        **spark.read.parquet(target).agg(*_output_counters()).first().asDict(),
    }
    row = tuple(int(values[c] or 0) for c in COUNTER_COLUMNS)
    counters = spark.createDataFrame([row], ", ".join(f"{c} bigint" for c in COUNTER_COLUMNS))
    counters_path = counters_path or target.rstrip("/") + "_quality"
    counters.write.mode("overwrite").parquet(counters_path)
    if values.get("null_created"):
        log.warning("%d cleaned postings have no parseable created time", values["null_created"])
    return spark.read.parquet(target)


def _fingerprint(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file of the tables at ``paths`` is added, removed or written anew."""
    files = [f for path in paths for f in (path, *file_list(spark, path))]
    return hashlib.sha1(repr([RULES_VERSION, *files]).encode()).hexdigest()[:16]


def postings_location(spark: SparkSession, base: str) -> str:
    """Where the cleaned table of a data folder lives; built when there is none for the feed's present files.

    The quality counters are written last, so a table without them is built again.
    """
    source = table_path(base, "postings_raw")
    target = sub_dir(spark, "postings", _fingerprint(spark, source))
    if not path_exists(spark, target + "_quality/_SUCCESS"):
        run_clean_job(spark, source, target)
    return target


def artefact_dir(spark: SparkSession, base: str, name: str, *lookups: str) -> str:
    """Folder for a table or model this library derives from the feed in ``base`` and the ``lookups`` tables beside it."""
    app = spark.sparkContext.applicationId
    sources = [table_path(base, table) for table in ("postings_raw", *lookups)]
    return sub_dir(spark, "artefacts", app, _fingerprint(spark, *sources), name)


def model_dir(spark: SparkSession, base: str, name: str) -> str:
    """Folder of a model trained on the feed in ``base``, the same for every application."""
    return sub_dir(spark, "models", _fingerprint(
        spark, table_path(base, "postings_raw"), table_path(base, "stop_words")), name)


def postings(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned postings table of the feed in folder ``base``."""
    return spark.read.parquet(postings_location(spark, base))


def quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counters recorded when the cleaned table of ``base`` was built."""
    return spark.read.parquet(postings_location(spark, base) + "_quality")
