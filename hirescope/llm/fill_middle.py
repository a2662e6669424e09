"""Fill-in-the-middle training texts: the middle of a text moves to its end.

A text is cut into prefix, middle and suffix at token borders drawn from its
id, and written as prefix, suffix, middle (or suffix first), each part after
its marker.  All texts of a batch lie one after another in one byte array.
Every part moves as a whole, so a difference array with one entry for each part
says how far its bytes move, the running sum gives every byte its displacement,
and one scatter writes all outputs.  Restoring finds the markers and gathers the
bytes back by the same sums.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.feed import read_table

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = 0, 1, 2
FORMS = ["plain", "psm", "spm"]
#: Bytes of text moved at once, besides the last text of a slice, which is never cut.
SLICE_BYTES = 4 << 20
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Layout:
    """The parts' markers, and of 100 texts how many are rearranged and how many of those start with the suffix.

    A text that holds a marker stays as it is, and no marker may overlap another,
    so each stands exactly once in a rearranged text.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1

    def __post_init__(self) -> None:
        marks = [self.prefix, self.suffix, self.middle]
        if not all(marks) or len(set(marks)) < 3 or any(
                a in b and a != b or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b))))
                for a, b in product(marks, marks)):
            raise ValueError("markers must be three different texts that don't overlap")


@dataclass(frozen=True)
class Texts:
    """Texts as one byte array; text i lies from ``ends[i]`` to ``ends[i + 1]``."""

    data: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        return cls(data, ends - ends[0])

    def to_arrow(self) -> pa.Array:
        return pa.StringArray.from_buffers(len(self.ends) - 1, pa.py_buffer(self.ends.astype(np.int32)), pa.py_buffer(self.data))


def displacements(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes the shift of the last part that starts at or before it.

    ``starts`` ascend; an empty part starts where the next one does.
    """
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def token_borders(texts: Texts) -> np.ndarray:
    """Where tokens start: a run of the letters A-Z and a-z is one token, any other character is one."""
    letter = ((texts.data | 32) - np.uint8(97)) < 26
    border = (texts.data & 0xC0) != 0x80
    inside = letter[1:] & letter[:-1]
    border[1:] &= ~inside
    border[texts.ends[:-1][np.diff(texts.ends) > 0]] = True
    return np.flatnonzero(border)


def _sequence(parts: list[np.ndarray]) -> np.ndarray:
    """Values of each text's parts, text by text."""
    return np.stack(parts, axis=1).ravel()


def rearrange(texts: Texts, draws: np.ndarray, whole: np.ndarray, layout: Layout) -> tuple[Texts, dict[str, np.ndarray]]:
    """The rearranged texts, and each one's form and sizes.

    ``draws`` has four random numbers a text; texts marked in ``whole`` stay plain.
    """
    begin, end = texts.ends[:-1], texts.ends[1:]
    borders = np.append(token_borders(texts), len(texts.data))
    first = np.searchsorted(borders, begin)
    n = np.searchsorted(borders, end) - first
    cuts = np.sort(draws[:, :2].astype(np.int64) % (n + 1)[:, None], axis=1)
    one, two = borders[first + cuts[:, 0]], borders[first + cuts[:, 1]]
    form = np.where(draws[:, 3] % 100 < layout.suffix_first, SUFFIX_FIRST, PREFIX_FIRST)
    form[whole | (begin == end) | (draws[:, 2] % 100 >= layout.rearranged)] = PLAIN

    marks = [np.frombuffer(m.encode(), np.uint8) for m in (layout.prefix, layout.suffix, layout.middle)]
    p, s, m = (np.where(form == PLAIN, 0, len(mark)) for mark in marks)
    ends = np.concatenate([[0], np.cumsum(end - begin + p + s + m)])
    # Where each part's marker goes in the output; the part follows it.
    psm = form != SUFFIX_FIRST
    prefix_at = ends[:-1] + np.where(psm, 0, s + end - two)
    suffix_at = ends[:-1] + np.where(psm, p + one - begin, 0)
    middle_at = ends[1:] - (two - one) - m
    plain = form == PLAIN
    shifts = _sequence([prefix_at + p - begin,
                        np.where(plain, ends[:-1] - begin, middle_at + m - one),
                        np.where(plain, ends[:-1] - begin, suffix_at + s - two)])
    moved = displacements(_sequence([begin, one, two]), shifts, len(texts.data))
    out = np.empty(ends[-1], np.uint8)
    moved += np.arange(len(moved))
    out[moved] = texts.data
    for mark, at in zip(marks, (prefix_at, suffix_at, middle_at)):
        out[at[~plain][:, None] + np.arange(len(mark))] = mark

    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    return Texts(out, ends), {"n": n, "form": form, "prefix_chars": chars[one] - chars[begin],
                              "middle_chars": chars[two] - chars[one]}


def _mark_places(texts: Texts, mark: bytes, rearranged: np.ndarray) -> np.ndarray:
    """Where ``mark`` stands in each text; the text's start if it isn't ``rearranged``."""
    found = np.ones(max(0, len(texts.data) - len(mark) + 1), bool)
    for i, byte in enumerate(mark):
        found &= texts.data[i:i + len(found)] == byte
    at = np.flatnonzero(found)
    owner = np.searchsorted(texts.ends, at, "right") - 1
    own = rearranged[owner] & (at + len(mark) <= texts.ends[owner + 1])
    at, owner = at[own], owner[own]
    if not np.array_equal(owner, np.flatnonzero(rearranged)):
        raise ValueError(f"a rearranged text must hold {mark.decode()!r} once")
    places = texts.ends[:-1].copy()
    places[owner] = at
    return places


def restore(texts: Texts, form: np.ndarray, layout: Layout) -> Texts:
    """The texts that :func:`rearrange` was given, from its output and the forms alone."""
    begin, end = texts.ends[:-1], texts.ends[1:]
    moved = form != PLAIN
    marks = [mark.encode() for mark in (layout.prefix, layout.suffix, layout.middle)]
    prefix_at, suffix_at, middle_at = (_mark_places(texts, mark, moved) for mark in marks)
    p, s, m = (np.where(moved, len(mark), 0) for mark in marks)
    psm = form != SUFFIX_FIRST
    prefix = np.where(moved, np.where(psm, suffix_at, middle_at) - prefix_at - p, end - begin)
    suffix = np.where(moved, np.where(psm, middle_at, prefix_at) - suffix_at - s, 0)
    middle = np.where(moved, end - middle_at - m, 0)
    ends = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    one = ends[:-1] + prefix
    two = one + middle
    shifts = _sequence([prefix_at + p - ends[:-1], middle_at + m - one, suffix_at + s - two])
    source = displacements(_sequence([ends[:-1], one, two]), shifts, int(ends[-1]))
    source += np.arange(len(source))
    return Texts(texts.data[source], ends)


def _slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Runs of texts of about ``size`` bytes; at least one, so that empty input has a result too."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)])]


def fill_in_middle(layout: Layout = Layout()) -> Callable[[str | Column, str | Column], Column]:
    """A column function: (id, text) -> struct of ``RESULT``.

    ``n`` counts the text's tokens, ``form`` is plain, psm or spm, and the sizes
    are in characters, null for plain texts.  A null text is an empty one, a null
    id counts as empty text, and equal ids draw equal cuts.
    """
    marks = [layout.prefix, layout.suffix, layout.middle]

    @F.arrow_udf(RESULT)
    def results(texts: pa.Array, digests: pa.Array) -> pa.Array:
        found = []
        for part in _slices(texts):
            some = texts[part]
            whole = np.zeros(len(some), bool)
            for mark in marks:
                whole |= pc.fill_null(pc.match_substring(some, mark), False).to_numpy(zero_copy_only=False)
            draws = np.frombuffer(b"".join(digests[part].to_pylist()), ">u4").reshape(-1, 8)[:, :4]
            output, facts = rearrange(Texts.of(some), draws, whole, layout)
            plain = facts["form"] == PLAIN
            found.append(pa.StructArray.from_arrays(
                [pa.array(facts["n"]), pa.array(FORMS).take(pa.array(facts["form"])),
                 pa.array(facts["prefix_chars"], mask=plain), pa.array(facts["middle_chars"], mask=plain),
                 output.to_arrow()], ["n", "form", "prefix_chars", "middle_chars", "output"]))
        return pa.concat_arrays(found)

    def column(doc_id: str | Column, text: str | Column) -> Column:
        doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
        named = F.concat(F.lit(f"{layout.seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
        return results.asNondeterministic()(text, F.unhex(F.sha2(named.cast("binary"), 256)))

    return column


def original_text(layout: Layout = Layout()) -> Callable[[str | Column, str | Column], Column]:
    """A column function: (output, form) -> the text it was made from."""

    @F.arrow_udf("string")
    def originals(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.concat_arrays([
            restore(Texts.of(outputs[part]), pc.index_in(forms[part], pa.array(FORMS)).to_numpy(zero_copy_only=False),
                    layout).to_arrow() for part in _slices(outputs)])

    return originals.asNondeterministic()


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with checksums of its output and of the text restored from it."""
    docs = read_table(spark, folder, "documents")
    made = docs.select("doc_id", fill_in_middle()("doc_id", "text").alias("made")).select("doc_id", "made.*")
    restored = original_text()("output", "form")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
