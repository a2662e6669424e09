"""Readers for the raw postings feed and the lookup tables.

The feed may come as harvested CSV files (read by header name, every column
as text, no type inference pass) or as a Parquet/JSON table that already
holds the text columns.  Either way it is aligned to the 18 source columns
plus the harvest bookkeeping columns, and missing-value tokens become null.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import null_tokens
from hirescope.schema import FEED_COLUMNS, NULL_TOKENS, SOURCE_COLUMNS
from hirescope.sources.csv_records import csv_records

log = logging.getLogger(__name__)


def table_path(base: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_feed_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Harvested CSV files (one or more paths) as text columns, bound by header name.

    Files may differ in column order, miss columns or carry extra ones.  Quoted
    fields may hold line breaks and doubled quotes, and a large file is read by
    many tasks all the same (:mod:`hirescope.sources.csv_records`).  Values come as
    they are; an empty field is null.  Where a file has no ``feed_file`` or
    ``feed_line`` column, these are its name and the record's number in it, the
    header being 1.
    """
    records, names = csv_records(spark, path)
    if not names:
        raise FileNotFoundError(f"no feed files at {path}")
    own = {"feed_file": F.element_at(F.split("file", "/"), -1), "feed_line": F.col("number")}

    def value(name: str) -> Column:
        place = F.array_position("names", name)
        found = F.get("fields", (place - 1).cast("int"))
        return F.when(place > 0, found).otherwise(own[name].cast("string")) if name in own else found

    typed = {"feed_line": value("feed_line").cast("bigint")}
    return records.select(*(typed.get(name, value(name)).alias(name) for name in dict.fromkeys([*names, *own])))


def align_columns(df: DataFrame, warn: bool = True) -> DataFrame:
    """Exactly the 18 source columns (missing ones as null text) + bookkeeping.

    Extra columns are dropped and the order is fixed.  Missing source columns
    are logged, as a file without them usually means a changed export.
    """
    present = set(df.columns)
    missing = [c for c in SOURCE_COLUMNS if c not in present]
    if missing and warn:
        log.warning("feed is missing source columns %s; they are read as null", missing)
    cols: list[Column] = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in SOURCE_COLUMNS
    ]
    cols.append(F.col("feed_file").cast("string").alias("feed_file") if "feed_file" in present
                else F.lit(None).cast("string").alias("feed_file"))
    cols.append(F.col("feed_line").cast("bigint").alias("feed_line") if "feed_line" in present
                else F.lit(None).cast("bigint").alias("feed_line"))
    cols.append(F.col("fetched_at").cast("timestamp").alias("fetched_at") if "fetched_at" in present
                else F.lit(None).cast("timestamp").alias("fetched_at"))
    return df.select(*cols)


def apply_null_tokens(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Source text equal to a missing-value token becomes null."""
    return df.select(*[
        null_tokens(F.col(c), tokens).alias(c) if c in SOURCE_COLUMNS else F.col(c)
        for c in df.columns
    ])


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw feed, aligned and with missing-value tokens as null."""
    if fmt == "csv":
        raw = read_feed_csv(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return apply_null_tokens(align_columns(raw))


def import_feed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Harvested CSV files at ``source`` as a raw feed table at ``target``, without altering a value.

    The table has the source columns as text, the missing ones null, and each
    record's file and number.  Returns the written table.
    """
    align_columns(read_feed_csv(spark, source)).write.parquet(target)
    return spark.read.parquet(target)


def postings_raw(spark: SparkSession, base: str) -> DataFrame:
    """The ``postings_raw`` table of a data folder, ready for cleaning."""
    return read_feed(spark, table_path(base, "postings_raw"))


__all__ = [
    "FEED_COLUMNS", "align_columns", "apply_null_tokens", "import_feed", "postings_raw",
    "read_feed", "read_feed_csv", "read_table", "table_path",
]
