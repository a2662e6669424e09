"""Pack tokenised documents into training sequences of a fixed length.

The documents of one lot are packed together.  What exceeds whole sequences
leaves one rest per document.  Shallow combinations of two or three rest
lengths that fill a sequence are enumerated, and non-negative least squares
finds how often to use each so that together they use up the lengths there
are.  The counts are rounded and met with actual documents; what is left is
packed greedily, cut where a sequence is full.  The very last tokens of a lot
go to sequences whose length is a power of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.feed import read_table

SEQUENCE = 2_048
END_ID = 1
#: Tokens packed together; bounds the memory of a task.
LOT = 12_000_000
SEQUENCES_PER_TASK = 1 << 40
COMMON_LENGTHS = 64
SOLVER_STEPS = 300

#: How the vocabulary splits a text, as its authors publish it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = "\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Coarser pieces that the split never joins: a word with its marks and one space before it, or white space.
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50_256
REMEMBERED_PIECES = 400_000


class _Pieces(dict):
    """The ids of pieces seen before, as bytes."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = np.array(self.encode(piece), "<u2").tobytes()
        self[piece] = ids
        return ids


def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function text -> ids for the byte-level vocabulary in the rank file ``ranks``.

    The end-of-text marker is one id wherever it stands in a text.
    """
    pairs = (line.split() for line in ranks.splitlines() if line)
    own = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    pieces = _Pieces(own.encode_ordinary)
    marker = np.array([END_OF_TEXT_ID], "<u2").tobytes()

    def encode(text: str) -> np.ndarray:
        parts = (b"".join(map(pieces.__getitem__, PIECE.findall(part))) for part in text.split(END_OF_TEXT))
        return np.frombuffer(marker.join(parts), "<u2")

    return encode


def combinations_filling(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of three lengths that add up to ``size``; a pair has 0 as its third.

    ``lengths`` holds the number of rests of each length from 0 to ``size`` - 1.
    All pairs are listed, and triples of which two are among the commonest.
    """
    there = np.flatnonzero(lengths)
    there = there[there > 0]
    low = there[2 * there <= size]
    low = low[lengths[size - low] > 0]
    pairs = np.stack([low, size - low, np.zeros_like(low)], axis=1)
    common = there[np.argsort(-lengths[there], kind="stable")[:COMMON_LENGTHS]]
    a, b = (x.ravel() for x in np.meshgrid(common, common))
    c = size - a - b
    fits = (a <= b) & (c > 0)
    a, b, c = a[fits], b[fits], c[fits]
    fits = lengths[c] > 0
    return np.unique(np.sort(np.concatenate([pairs, np.stack([a, b, c], axis=1)[fits]]), axis=1)[:, ::-1], axis=0)


def repeat_counts(combos: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to match ``lengths``.

    Each step moves every count by its own safe step size, so the error never grows.
    """
    wanted = lengths.astype(float)
    wanted[0] = 0
    used = (combos > 0).astype(float)
    add = lambda x: np.bincount(combos.ravel(), (x[:, None] * used).ravel(), len(lengths))
    per_combo = (add(np.ones(len(combos)))[combos] * used).sum(axis=1)
    counts = np.zeros(len(combos))
    for _ in range(SOLVER_STEPS if len(combos) else 0):
        miss = wanted - add(counts)
        counts = np.maximum(0, counts + (miss[combos] * used).sum(axis=1) / per_combo)
    return counts


@dataclass
class Pieces:
    """Cut documents: row i is ``length`` ids of ``doc`` from ``start``, at ``offset`` of ``sequence``."""

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan(sizes: np.ndarray, size: int = SEQUENCE) -> Pieces:
    """Where each of the documents with ``sizes`` ids (at least 1 each) goes; ``size`` is a power of two."""
    parts: list[tuple[np.ndarray, ...]] = []
    whole = sizes // size
    doc = np.repeat(np.arange(len(sizes)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * size
    sequences = len(doc)
    parts.append((doc, start, np.full(len(doc), size), np.arange(sequences), np.zeros(len(doc), np.int64)))

    rest = sizes % size
    order = np.argsort(rest, kind="stable")
    lengths = np.bincount(rest, minlength=size)
    first = np.cumsum(lengths) - lengths
    taken = np.zeros(size, np.int64)
    combos = combinations_filling(lengths, size)
    counts = repeat_counts(combos, lengths)
    for i in np.argsort(-counts, kind="stable"):
        members = [int(m) for m in combos[i] if m]
        free = min((lengths[m] - taken[m]) // members.count(m) for m in members)
        times = int(min(round(counts[i]), free))
        at = 0
        for m in members if times else ():
            docs = order[first[m] + taken[m]:][:times]
            taken[m] += times
            parts.append((docs, sizes[docs] - m, np.full(times, m), sequences + np.arange(times), np.full(times, at)))
            at += m
        sequences += times

    left = np.concatenate([order[first[m] + taken[m]:first[m] + lengths[m]] for m in range(size - 1, 0, -1)]
                          or [np.zeros(0, np.int64)])
    ends = np.cumsum(rest[left])
    total = int(ends[-1]) if len(left) else 0
    last = [b for b in (1 << i for i in reversed(range(size.bit_length() - 1))) if total % size & b]
    bounds = np.concatenate([np.arange(0, total - total % size + 1, size),
                             total - total % size + np.cumsum(last, dtype=np.int64)]).astype(np.int64)
    cuts = np.union1d(ends, bounds[bounds > 0])
    begins = np.concatenate([[0], cuts[:-1]]).astype(np.int64) if total else np.zeros(0, np.int64)
    which = np.searchsorted(ends, begins, "right")
    into = np.searchsorted(bounds, begins, "right") - 1
    docs = left[which] if total else np.zeros(0, np.int64)
    parts.append((docs, sizes[docs] - (ends[which] - begins), cuts[:len(begins)] - begins, sequences + into,
                  begins - bounds[into]))
    return Pieces(*(np.concatenate(column).astype(np.int64) for column in zip(*parts)))


def pack_documents(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE, lot: int = LOT) -> DataFrame:
    """One row for each piece of a document, with its ids and its place in a sequence.

    Every document ends with END_ID, so an empty or null text has one id.  Rows
    with a null or repeated id are packed like others.  ``ids`` are
    little-endian unsigned 32-bit numbers.  Lots do not depend on each other,
    so a lost task is simply packed again, with the same result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequences = encoder(ranks), TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences
            name = pa.chunked_array(names).combine_chunks()
            sizes = np.array([len(x) for x in ids])
            found = plan(sizes, size)
            for at in range(0, len(found.doc), 4_096):
                doc, start, length, sequence, offset = (
                    x[at:at + 4_096] for x in (found.doc, found.start, found.length, found.sequence, found.offset))
                data = [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)]
                yield pa.RecordBatch.from_arrays(
                    [name.take(pa.array(doc)), *map(pa.array, (start, length, sizes[doc], sequences + sequence, offset)),
                     pa.array(data, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequences += int(found.sequence.max()) + 1

        for batch in batches:
            begin = 0
            for i, value in enumerate(batch.column("text")):
                ids.append(np.append(encode(value.as_py() or ""), np.uint16(END_ID)))
                held += len(ids[-1])
                if held >= lot or i == batch.num_rows - 1:
                    names.append(batch.column("doc_id").slice(begin, i + 1 - begin))
                    begin = i + 1
                if held >= lot:
                    yield from packed()
                    names, ids, held = [], [], 0
        if ids:
            yield from packed()

    return rows.mapInArrow(pack, schema)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of the 50k byte-level vocabulary in ``folder``, by default $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def piece_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the documents lies, with a checksum in place of its ids."""
    pieces = pack_documents(docs, read_ranks(tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return piece_table(read_table(spark, folder, "documents"))
