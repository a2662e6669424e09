"""Outputs equal those of a plain string version, and every text comes back from its output."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm import fill_middle as f

TOKEN = re.compile("[A-Za-z]+|[^A-Za-z]")


def plain_version(doc_id, text):
    """The same rule, text by text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    tokens = TOKEN.findall(text)
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXT = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("ab Z<>PSM@[`{é中\U0001f600\n\0")), max_size=30)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), TEXT), max_size=12))
def test_outputs_and_round_trip(rows):
    layout = f.Layout()
    texts = pa.array([t for _, t in rows], pa.string())
    draws = np.array([np.frombuffer(hashlib.sha256(f"1:{i}".encode()).digest()[:16], ">u4") for i, _ in rows]).reshape(-1, 4)
    whole = np.array([any(m in t for m in ("<P>", "<S>", "<M>")) for _, t in rows], bool)
    output, facts = f.rearrange(f.Texts.of(texts), draws, whole, layout)
    want = [plain_version(i, t) for i, t in rows]
    assert output.to_arrow().to_pylist() == [w[4] for w in want]
    assert [f.FORMS[x] for x in facts["form"]] == [w[1] for w in want]
    assert facts["n"].tolist() == [w[0] for w in want]
    back = f.restore(f.Texts.of(output.to_arrow()), facts["form"], layout)
    assert back.to_arrow().to_pylist() == texts.to_pylist()


def test_columns_for_odd_rows(spark):
    texts = [None, "", "a", "half <P>", "a <", "S> b <", "über \U0001f600 99", "same", "same", "word, " * 900_000, "end"]
    rows = [(None if i == 6 else 7 if t == "same" else i, t, "x") for i, t in enumerate(texts * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").coalesce(2)
    made = docs.select("doc_id", "text", f.fill_in_middle()("doc_id", "text").alias("m")).select("doc_id", "text", "m.*")
    got = made.withColumn("back", f.original_text()("output", "form")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == set(f.FORMS)
    assert docs.limit(0).select(f.fill_in_middle()("doc_id", "text")).count() == 0


def test_other_markers(spark):
    layout = f.Layout("<|prefix|>", "<|suffix|>", "<|middle|>", rearranged=100, suffix_first=50)
    docs = spark.range(200).selectExpr("id", "concat('text ', id, ' with some words') text")
    made = docs.select("text", f.fill_in_middle(layout)("id", "text").alias("m")).select("text", "m.*")
    got = made.withColumn("back", f.original_text(layout)("output", "form")).collect()
    assert all(r.back == r.text and r.form != "plain" for r in got)
    assert 60 < sum(r.form == "spm" for r in got) < 140
    for bad in (("<P>", "<P>", "<M>"), ("<P>", "><S", "<M>"), ("", "<S>", "<M>"), ("<P>", "P", "<M>")):
        with pytest.raises(ValueError):
            f.Layout(*bad)


def test_output_that_lost_a_marker_is_refused():
    texts = f.Texts.of(pa.array(["<P>a<M>b"]))
    with pytest.raises(ValueError, match="<S>"):
        f.restore(texts, np.array([f.PREFIX_FIRST]), f.Layout())


def test_every_document_comes_back(spark, sf0001):
    rows = f.rearranged_documents(spark, sf0001).collect()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(plain_version(r.doc_id, texts[r.doc_id])[4].encode()).hexdigest()
