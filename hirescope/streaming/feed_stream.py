"""Structured Streaming job that keeps the cleaned postings current.

Harvested feed files land in a folder; the file source picks up new files
(oldest first), each micro-batch is aligned, null tokens applied and merged
into the insert-only store of :mod:`hirescope.streaming.store` by
``foreachBatch``.  The stream's checkpoint records which files each batch
id covers, and the store which batches of which stream it holds, so a restart
neither loses nor double-counts rows.  A stream started anew with another
checkpoint reads all files again and finds them known.  The store also keeps
monthly and per-skill count deltas, which add up to the current monthly demand
and skill counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from hirescope.schema import SOURCE_COLUMNS
from hirescope.sources.feed import align_columns, apply_null_tokens, read_feed_csv
from hirescope.streaming import store as posting_store

# The feed file layout: the source columns as text plus the harvest columns.
FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in SOURCE_COLUMNS]
    + [StructField("feed_file", StringType()), StructField("feed_line", LongType()),
       StructField("fetched_at", TimestampType())]
)
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def batch_key(batch_id: int, stream: str = "") -> str:
    """Name of a micro-batch in the store; ``stream`` is the id that Spark keeps in the stream's checkpoint."""
    return f"b{batch_id:012d}_{stream}"


def feed_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows (schema fixed up front).

    For CSV it is a stream of file paths: Spark's CSV stream binds columns by
    position, so each batch reads its files by their own headers instead.
    """
    if fmt == "csv":
        reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    else:
        reader = spark.readStream.format(fmt).schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.load(landing)
    return rows.select("path") if fmt == "csv" else rows


def start_clean_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                       term_to_skill: Mapping[str, str] | None = None, fmt: str = "parquet",
                       files_per_batch: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``landing`` into ``store``; returns the running query.

    ``available_now`` processes everything present and stops (a scheduled
    run); otherwise the query keeps running with ``processing_time`` triggers.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if fmt == "csv":
            files = [r.path for r in batch.collect()]
            if not files:
                return
            batch = read_feed_csv(batch.sparkSession, files)
        rows = apply_null_tokens(align_columns(batch, warn=False))
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        posting_store.merge_batch(batch.sparkSession, store, rows, batch_key(batch_id, stream), term_to_skill)

    writer = feed_stream(spark, landing, fmt, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_clean_stream(spark: SparkSession, landing: str, store: str, checkpoint: str,
                     term_to_skill: Mapping[str, str] | None = None, fmt: str = "parquet",
                     files_per_batch: int | None = None) -> None:
    """Process every file now in ``landing`` and return when done."""
    query = start_clean_stream(spark, landing, store, checkpoint, term_to_skill, fmt, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cleaned_postings(spark: SparkSession, store: str) -> DataFrame:
    return posting_store.table(spark, store)


def monthly_demand(spark: SparkSession, store: str) -> DataFrame:
    return posting_store.monthly_counts(spark, store)


def skill_counts(spark: SparkSession, store: str) -> DataFrame:
    return posting_store.skill_counts(spark, store)


