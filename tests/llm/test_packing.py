"""Packing is an exact round trip: every id lies in one piece, sequences have no gaps."""

import functools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirescope.llm import packing as p

TEXTS = [None, "", " ", "Hello  world,\n\n it's  x y z ", "a<|endoftext|>b <|endoftext|>", "\x1c\x1d tab\t\tend ",
         "déjà vu \U0001f600‍ 你好 12345 10,000", "we'll  've ' s", "word " * 3000, "\r\n \r\n", "x" * 5000]


@functools.cache
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@functools.cache
def encode():
    return p.encoder(p.read_ranks())


def check(sizes, found, size):
    for d, n in enumerate(sizes):
        spans = sorted((s, s + k) for s, k, x in zip(found.start, found.length, found.doc) if x == d)
        assert spans[0][0] == 0 and spans[-1][1] == n and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    filled = {}
    for q, o, k in sorted(zip(found.sequence, found.offset, found.length)):
        assert k > 0 and filled.get(q, 0) == o
        filled[q] = o + k
    assert all(n == size or n & (n - 1) == 0 for n in filled.values())
    assert sum(n < size for n in filled.values()) < size.bit_length()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=80))
def test_plan_places_every_id_once(sizes):
    check(sizes, p.plan(np.array(sizes), 64), 64)


def test_combinations_keep_documents_whole():
    sizes = np.random.default_rng(0).integers(1, 64, 4000)
    found = p.plan(sizes, 64)
    check(sizes, found, 64)
    assert len(found.doc) < 1.05 * len(sizes)


def test_repeat_counts_match_the_lengths():
    lengths = np.bincount([10] * 30 + [54] * 30 + [20] * 8 + [24] * 4, minlength=64)
    combos = p.combinations_filling(lengths, 64)
    counts = {tuple(c): n for c, n in zip(combos.tolist(), p.repeat_counts(combos, lengths))}
    assert counts[54, 10, 0] == pytest.approx(30, abs=0.5) and counts[24, 20, 20] == pytest.approx(4, abs=0.5)


@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("  \n\t\x85\xa0\u2003\u3000\x1f'sab1!")), max_size=60))
def test_ids_equal_the_tokenizer_file(text):
    assert encode()(text).tolist() == reference().encode(text, add_special_tokens=False).ids


def test_documents_come_back(spark):
    rows = [(i if i != 3 else None, t) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    pieces = p.pack_documents(docs, p.read_ranks(), lot=4_000).collect()
    back = {}
    for r in sorted(pieces, key=lambda r: r.start):
        back.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    ids = lambda t: reference().encode(t or "", add_special_tokens=False).ids + [1]
    for i, t in rows:
        want = ids(t)
        if i != 5:
            got = np.concatenate([np.frombuffer(r.ids, "<u4") for r in back[i, len(want)]])
            assert got.tolist() == want
    assert sum(r.length for r in pieces) == sum(len(ids(t)) for _, t in rows)
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert all(n & (n - 1) == 0 and n <= 2048 for n in filled.values())
    table = p.piece_table(docs).collect()
    assert all(r.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes()) for r in table if r.doc_tokens == 1)
    assert p.piece_table(docs.limit(0)).count() == 0
