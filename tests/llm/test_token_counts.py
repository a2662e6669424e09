"""Counts equal the number of ids that the tokenizer libraries give for the whole text."""

import functools
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import token_counts as t

FOLDER = os.environ["TOKENIZER_DIR"]
TEXT = st.text(st.one_of(st.characters(exclude_categories=["Cs"]),
                         st.sampled_from("  \n\t\r\x85\xa0 　\x1f'sab1!<|>中。，")), max_size=80)


@functools.cache
def content(name):
    with open(os.path.join(FOLDER, name), "rb") as file:
        return file.read()


@functools.cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(FOLDER, name))


@functools.cache
def piece_model(name):
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT, max_size=5), size=st.integers(1, 20))
def test_cut_texts_have_as_many_tokens_as_whole_ones(name, texts, size):
    whole = tokenizer(name)
    texts = [*texts, "end <|endoftext|> of<|endoftext|>text we'll  go"]
    want = [len(whole.encode(x, add_special_tokens=False)) for x in texts]
    assert t.count_tokens(pa.array(texts), content(name), batch_bytes=30, part_chars=size).tolist() == want


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "word", "the", " ", "  ", "\n", "Ab", "naïve", ".", "中", "12"]), max_size=40),
       st.integers(1, 20))
def test_sentence_pieces_are_counted_too(words, size):
    name, text = "piece_bpe_32k.model", " ".join(words)
    got = t.count_tokens(pa.array([text, None]), content(name), True, part_chars=size)
    assert got.tolist() == [len(piece_model(name).encode(text)), 0]


def test_column_takes_nulls_long_texts_and_any_columns(spark):
    texts = [None, "", " ", "one two", "one two", "x" * 200_000, "a long text, " * 30_000, "中文。" * 40_000]
    rows = spark.createDataFrame([(i, x, 7) for i, x in enumerate(texts)], "doc_id long, text string, counts int")
    got = {r.doc_id: r.n for r in rows.select("*", t.token_count()("text").alias("n")).collect()}
    whole = tokenizer(t.VOCABULARY)
    assert got == {i: len(whole.encode(x or "", add_special_tokens=False)) for i, x in enumerate(texts)}
    assert rows.limit(0).select(t.token_count()("text")).count() == 0


def test_every_document_is_counted(spark, sf0001):
    rows = t.document_tokens(spark, sf0001)
    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert rows.count() == documents.count()
    assert rows.where((F.col("n_tokens") > F.col("n_bytes")) | (F.col("over_limit") != (F.col("n_tokens") > 1024))).count() == 0
