"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: reject text that
compresses too well or hardly at all, reject toxic text, keep one of each group
of near copies, mix sources, languages and topics to their target weights, and
pack what is left into sequences.  A stage is a function of (spark, docs,
folder), where ``docs`` has the columns of ``documents`` and ``folder`` holds
the tables; its result is written as Parquet and read by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.llm import compression, mixing, packing, simhash, toxicity
from hirescope.session import materialize
from hirescope.sources.feed import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the word rules and the compression bands, whose limits are learned from ``labels``."""
    bands = compression.learned_bands(docs, read_table(spark, folder, "labels"))
    return compression.keep_by_compression(docs, bands=bands)


def toxicity_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from ``labels`` doesn't find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose sources, languages and topics have their target weights."""
    return mixing.sample_mixture(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.piece_table(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
