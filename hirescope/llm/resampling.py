"""Draw documents whose wording is like that of a target set.

Features are single words, pairs and triples of consecutive words, each hashed
to a bucket by its CRC-32.  A bucket that is commoner in the target than in the
documents adds to a document's weight, and the documents with the highest weight
plus Gumbel noise are drawn: a weighted sample without replacement.

Most words of a text belong to a small head of the vocabulary.  The CRC-32 of
each head word and of each frequent pair of them is worked out once and goes to
every task; a CRC can be carried on, so the longer features continue from there.
All other features are hashed directly.  Both ways give the same number, so the
head changes how long the work takes and never its result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.common import fresh_name
from hirescope.session import materialize
from hirescope.sources.feed import read_table

BUCKETS = 10_000
#: Shares of the documents to draw, in percent, and the fewest words of a drawn document.
PERCENT = 5
MIN_WORDS = 20
SEED = 42
#: A word or pair belongs to the head if it makes up one part in so many of all; so it has that many at most.
HEAD_WORDS = 50_000
HEAD_PAIRS = 100_000
#: Words counted at once when looking for the head, and bytes of a text hashed at once.
COUNTED_WORDS = 400_000
BLOCK_BYTES = 1 << 20

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GAP = re.compile(rb"[^0-9a-z\x80-\xff]")


def word_runs(text: str | None, size: int = BLOCK_BYTES) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text, A-Z lower-cased, in runs from blocks of ``size`` bytes.

    Each run begins with the last two words of the one before, so no feature is
    lost; the number beside it says how many those are.
    """
    data = (text or "").encode().lower()  # of bytes, lower() changes A-Z only
    at, carried = 0, []
    while True:
        cut = GAP.search(data, at + size)
        end = cut.start() if cut else len(data)
        words = carried + WORD.findall(data, at, end)
        yield words, len(carried)
        if end == len(data):
            return
        at, carried = end, words[-2:]


class Head:
    """CRC-32 of frequent words and of frequent pairs of them.

    The pairs lie in a hash table with one place each; a pair whose place is
    taken is hashed directly like the rare ones.
    """

    def __init__(self, words: list[bytes], pairs: list[tuple[bytes, bytes]]) -> None:
        self.number = {w: i for i, w in enumerate(words)}
        self.crc = np.array([crc32(w) for w in words] + [0], np.uint32)
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.pair_crc = np.zeros(1 << self.bits, np.uint32)
        known = [(a, b) for a, b in pairs if a in self.number and b in self.number]
        keys = np.array([self.number[a] * len(self.crc) + self.number[b] for a, b in known], np.int64)
        places = self.places(keys)
        self.keys[places] = keys
        kept = self.keys[places] == keys
        self.pair_crc[places[kept]] = [crc32(a + b" " + b) for (a, b), k in zip(known, kept) if k]

    def places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def features(self, words: list[bytes], carried: int = 0) -> np.ndarray:
        """CRC-32 of every run of one to three of ``words`` that ends behind the first ``carried``."""
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        one = self.crc[numbers]
        rare = np.flatnonzero(numbers < 0)
        one[rare] = [crc32(words[i]) for i in rare.tolist()]
        following = [b" " + w for w in words]
        keys = numbers[:-1] * len(self.crc) + numbers[1:]
        places = self.places(keys)
        two = self.pair_crc[places]
        rare = np.flatnonzero((self.keys[places] != keys) | (numbers[:-1] < 0) | (numbers[1:] < 0))
        two[rare] = [crc32(following[i + 1], start) for i, start in zip(rare.tolist(), one[rare].tolist())]
        three = np.fromiter(map(crc32, following[2:], two[:-1].tolist()), np.uint32, max(0, len(words) - 2))
        return np.concatenate([one[carried:], two[max(0, carried - 1):], three])


def find_head(texts: DataFrame, text: str, words: int = HEAD_WORDS, pairs: int = HEAD_PAIRS) -> Head:
    """The words and pairs that make up one part in ``words`` (or ``pairs``) of what all ``texts`` say often.

    Each task counts its words in lots and reports those that reach that share of
    a lot.  What is so frequent overall reaches it in some lot, so it is reported.
    No more than ``words`` and ``pairs`` can have such a share of the whole.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, doubles, held = Counter(), Counter(), 0

        def frequent() -> pa.RecordBatch:
            found = [(w, None, n) for w, n in singles.items() if n * words >= held]
            found += [(*p, n) for p, n in doubles.items() if n * pairs >= held and n > 1]
            columns = list(zip(*found)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())],
                ["word", "next", "n"])

        for batch in batches:
            for value in batch.column(0):
                for run, carried in word_runs(value.as_py()):
                    singles.update(run[carried:])
                    doubles.update(zip(run, run[1:]))
                    held += len(run)
                    if held >= COUNTED_WORDS:
                        yield frequent()
                        singles, doubles, held = Counter(), Counter(), 0
        yield frequent()

    found = texts.select(text).mapInArrow(count, "word binary, next binary, n long").groupBy("word", "next").agg(
        F.sum("n").alias("n"))
    found = materialize(found, "frequent_words")
    single = F.col("next").isNull()
    all_singles, all_doubles = found.agg(F.sum(F.when(single, F.col("n"))), F.sum(F.when(~single, F.col("n")))).first()
    share = F.when(single, F.col("n") * words >= (all_singles or 0)).otherwise(F.col("n") * pairs >= (all_doubles or 0))
    # The commonest last, so that they keep their places in the table of pairs.
    rows = sorted(found.where(share).collect(), key=lambda r: r.n)
    return Head([bytes(r.word) for r in rows if r.next is None],
                [(bytes(r.word), bytes(r.next)) for r in rows if r.next is not None])


def bucket_totals(texts: DataFrame, text: str, head: Head, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many features of all ``texts`` fall into each bucket that has any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for run, carried in word_runs(value.as_py()):
                    totals += np.bincount(head.features(run, carried) % buckets, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["bucket", "n"])

    return texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """What each bucket adds to a weight: 1000 times the log of its share in ``target`` over that in ``docs``.

    Both are (bucket, n); every bucket counts one more than it holds.
    """
    rows = docs.select("bucket", F.col("n").alias("s"), F.lit(0).cast("long").alias("t")).union(
        target.select("bucket", F.lit(0).cast("long"), "n")).groupBy("bucket").agg(F.sum("s"), F.sum("t")).collect()
    counts = np.zeros((2, buckets))
    for bucket, s, t in rows:
        counts[:, bucket] = s, t
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def weigh(gains: np.ndarray, head: Head):
    """A column function: text -> struct of its words, its features and its weight."""

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weights(texts: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, value in enumerate(texts):
            for run, carried in word_runs(value.as_py()):
                features = head.features(run, carried)
                found[:, i] += len(run) - carried, len(features), gains[features % len(gains)].sum()
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["n_words", "n_features", "weight"])

    return weights.asNondeterministic()  # so that the planner does not run it once for each use


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel number drawn from the id; a null id draws as an empty one."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def with_place(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows``, which must be written ones, numbered 1, 2, 3, ... in ``order`` in a column ``name``.

    The rows are dealt to tasks by ranges of the order; each task numbers its
    own, and one count a range says where it starts.  Equal rows follow their
    place in the files, so any number of them is spread out too.
    """
    slices = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    file, row = F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__row")
    order = [*order, F.asc("__file"), F.asc("__row")]
    sliced = materialize(rows.select("*", file, row).repartitionByRange(slices, *order).withColumn(
        "__slice", F.spark_partition_id()), "slices")
    sizes = sliced.groupBy("__slice").agg(F.count("*").alias("__size"))
    # One row for each slice.
    before = F.sum("__size").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__slice", F.coalesce(before, F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy("__slice").orderBy(*order))
    return sliced.withColumn("__inside", inside).join(F.broadcast(starts), "__slice").withColumn(
        name, F.col("__start") + F.col("__inside")).drop("__slice", "__start", "__inside", "__file", "__row")


def importance(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
               target_text: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs``.

    Of the rows with ``min_words`` words, ``percent`` of 100 are drawn, those with
    the highest scores first; the others have no rank.  Ties go to the smaller
    id.  Repeated rows count and rank one by one, null texts have no words, and
    an empty target makes all that the documents say often count against them.
    """
    head = find_head(docs, text)
    gains = bucket_gains(bucket_totals(docs, text, head), bucket_totals(target, target_text, head))
    scored = docs.select(F.col(doc_id).alias("doc_id"), weigh(gains, head)(text).alias("found")).select("doc_id", "found.*")
    scored = materialize(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))), "scored")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_place(scored, [F.desc(enough), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ids must be unique.  Options as for :func:`importance`."""
    drawn = importance(docs, target, doc_id, **options).where("rank is not null")
    name = fresh_name(docs, "drawn")
    return docs.join(drawn.select(F.col("doc_id").alias(name)), F.col(doc_id) == F.col(name), "left_semi")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document for a sample that reads like the ``benchmark`` texts."""
    found = importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
