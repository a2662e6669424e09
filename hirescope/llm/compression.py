"""Quality rules on how well a text compresses.

Text that repeats itself compresses far better than prose, and random or
encoded text hardly compresses at all.  Each document is compressed whole and
in fixed chunks; both ratios must stay inside a band that depends on the
length, since short inputs always compress worse.  Where texts are labelled, the
lower limits are set for each length so that nearly all good texts pass, which
rejects most tables, lists and runs of symbols.  Word and line counts, with two
basic rules on them, come from the same pass over the text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.common import fresh_name
from hirescope.operators.distribution import quantiles
from hirescope.session import materialize
from hirescope.sources.feed import read_table

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunks double")


#: Good texts that a length must have for a learned limit.
MIN_GOOD = 100
#: Share of the good texts that a learned limit may reject; it must reject this many times that share of the bad ones.
LOST = 0.002
WORTH = 25
#: Lengths with a limit of their own: two for each doubling.
STEPS = tuple(int(256 * 2 ** (i / 2)) for i in range(30))


@dataclass(frozen=True)
class Bands:
    """Limits on compressed size / size, by input size in bytes.

    ``limits`` lists (smallest size, lowest ratio, highest ratio) in growing
    size; the last entry that fits applies.  A document is rejected if its own
    ratio is out of its band, or if over ``bad_share`` of its chunks of
    ``chunk`` bytes are.  A last chunk under half a chunk counts with the one
    before it.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (0, 0.00, 9.00),
        (200, 0.42, 0.95),
        (500, 0.40, 0.85),
        (1_000, 0.36, 0.74),
        (4_000, 0.32, 0.70),
        (16_000, 0.28, 0.68),
        (64_000, 0.24, 0.66),
    )
    chunk: int = 2_048
    bad_share: float = 0.5
    level: int = 3
    min_words: int = 50
    max_repeat_percent: int = 50

    def band(self, size: int) -> tuple[float, float]:
        return next((low, high) for least, low, high in reversed(self.limits) if size >= least)

    def fits(self, size: int, ratio: float) -> bool:
        low, high = self.band(size)
        return low <= ratio <= high

    def raised(self, lowest: dict[int, float]) -> Bands:
        """These bands with lower limits raised to ``lowest``, which maps some of STEPS to the lowest ratio from that size on."""
        raised = dict.fromkeys((0, *STEPS), 0.0) | lowest
        limits = []
        for size in sorted({*raised, *(least for least, _, _ in self.limits)}):
            low, high = self.band(size)
            limits.append((size, max(low, raised[max(s for s in raised if s <= size)]), high))
        return replace(self, limits=tuple(limits))


def repeated_word_count(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs at least twice in ``words``."""
    n = len(words) - 2
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # three numbers would overflow 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:n + shift] |= repeated
    return int(covered.sum())


def duplicate_line_count(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression_ratio(compressor: zstandard.ZstdCompressor, data: bytes) -> float:
    return len(compressor.compress(data)) / len(data)


def measure(text: str | None, bands: Bands, compressor: zstandard.ZstdCompressor) -> tuple:
    """One row of RESULT for a whole text; a null text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes split at exactly the six characters of SPACES
    n = len(words)
    repeats = repeated_word_count(words)
    failed = n < bands.min_words or 100 * repeats > bands.max_repeat_percent * n
    ratio, bad = None, 0.0
    if data:
        ratio = compression_ratio(compressor, data)
        starts = range(0, max(1, len(data) - bands.chunk // 2), bands.chunk)
        if len(starts) > 1:
            ends = [*starts[1:], len(data)]
            bad = sum(not bands.fits(e - s, compression_ratio(compressor, data[s:e]))
                      for s, e in zip(starts, ends)) / len(starts)
    kept = not failed and bands.fits(len(data), ratio) and bad <= bands.bad_share
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            duplicate_line_count(text), repeats, failed, kept, ratio, bad)


def compression_rules(bands: Bands = Bands()):
    """A column function: text -> struct of RESULT."""

    @F.arrow_udf(RESULT)
    def rules(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        columns = zip(*(measure(t.as_py(), bands, compressor) for t in texts))
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)] or [pa.array([], k) for k in kinds]
        return pa.StructArray.from_arrays(arrays, [part.split()[0] for part in RESULT.split(", ")])

    return rules.asNondeterministic()  # so that the planner does not run it once for each use


def learned_bands(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  bands: Bands = Bands()) -> Bands:
    """``bands`` with lower limits raised to what good texts of each length reach.

    They are learned from all texts labelled in ``labels`` (doc_id, quality 0/1).  Null
    labels and texts that fail the basic rules anyway are left out.  A length with few
    good texts, or whose bad ones compress like them, keeps its limits.
    """
    size = F.octet_length(text)
    step = F.array_max(F.filter(F.array(*map(F.lit, STEPS)), lambda least: least <= size)).alias("step")
    # Texts are measured where they are; only their numbers meet the labels.
    found = docs.select(F.col(doc_id).alias("id"), step, compression_rules(bands)(F.col(text)).alias("found"))
    found = found.where("not found.base_failed").select("id", "step", "found.ratio")
    good = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good")).dropna()
    known = materialize(found.where(F.col("step") < STEPS[-1]).join(good, "id").drop("id"), "compression_ratios")
    fine = quantiles(known.where("good"), "ratio", [LOST], ["step"], ["lowest"]).where(F.col("n") >= MIN_GOOD)
    telling = known.where("not good").join(fine.select("step", "lowest"), "step").groupBy("step", "lowest").agg(
        F.avg((F.col("ratio") < F.col("lowest")).cast("double")).alias("rejected")).where(F.col("rejected") >= WORTH * LOST)
    return bands.raised({r.step: r.lowest for r in telling.collect()})


def keep_by_compression(docs: DataFrame, text: str = "text", bands: Bands = Bands()) -> DataFrame:
    """The rows of ``docs`` that pass the basic rules and the compression bands.

    All columns stay, whatever their names; repeated rows are judged alike.  A
    null or empty text has too few words and goes.
    """
    found = fresh_name(docs, "compression")
    judged = docs.withColumn(found, compression_rules(bands)(F.col(text)))
    return judged.where(F.col(found)["kept"]).drop(found)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts, compression ratios and the verdict of every document.

    ``ratio`` is null for an empty text; ``bad_chunks`` is the share of chunks
    outside their band.
    """
    docs = read_table(spark, folder, "documents")
    bands = learned_bands(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", compression_rules(bands)(F.col("text")).alias("found")).select("doc_id", "found.*")
