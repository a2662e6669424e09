"""Weights, scores and ranks equal a plain count of all features."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.llm import resampling as r

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = WORD.findall((text or "").translate(UPPER))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def buckets(text):
    return [crc32(f.encode()) % 10_000 for f in features(text)[1]]


def plain_version(docs, target):
    """(doc_id, n_features, weight, score, rank) by the definition, for ids that are all there."""
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
                     for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, features(text)[0] >= 20])
    enough = sorted((row for row in rows if row[5]), key=lambda row: (-row[3], row[0]))
    for i, row in enumerate(enough[:5 * len(enough) // 100]):
        row[4] = i + 1
    return sorted((tuple(row[:5]) for row in rows), key=str)


TEXT = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aB 1 éİ.\n")), max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, max_size=6), st.integers(1, 15), st.data())
def test_features_with_any_head(texts, size, data):
    words = sorted({w.encode() for t in texts for w in features(t)[1] if " " not in w})
    chosen = data.draw(st.lists(st.sampled_from(words), unique=True)) if words else []
    head = r.Head(chosen, [(a, b) for a in chosen for b in words[:3]])
    for text in texts:
        found = [int(x) for run, carried in r.word_runs(text, size) for x in head.features(run, carried)]
        assert Counter(found) == Counter(crc32(f.encode()) for f in features(text)[1])


def test_documents_equal_the_plain_version(spark, sf0001):
    read = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    docs = [(x.doc_id, x.text) for x in read("documents").select("doc_id", "text").collect()]
    found = sorted(map(tuple, r.documents_like_benchmark(spark, sf0001).collect()), key=str)
    assert found == plain_version(docs, [x.text for x in read("benchmark").select("text").collect()])


def test_odd_rows_and_tables(spark):
    text = "how many words does this text have when it is counted by hand and then by a machine again and again"
    rows = [(1, text), (1, text), (None, text), (None, text), (2, None), (3, ""), (4, "Short"), (5, text * 4_000)]
    docs = spark.createDataFrame([(*x, "x") for x in rows * 10], "doc_id long, text string, rank string").coalesce(3)
    target = spark.createDataFrame([(text,), (None,)], "text string")
    found = r.importance(docs, target).collect()
    assert len(found) == 80 and sorted(x.rank for x in found if x.rank) == [1, 2]
    assert all(x.n_features == 0 == x.weight for x in found if x.doc_id in (2, 3))
    assert len({(x.weight, x.score) for x in found if x.doc_id == 1}) == 1
    assert r.importance(docs.limit(0), target).count() == 0
    assert r.importance(docs, target.limit(0)).count() == 80


def test_sample_reads_like_the_target(spark):
    docs = spark.range(2_000).selectExpr(
        "id as doc_id", "concat(repeat(if(id % 10 = 0, 'law court judge ', 'goal match team '), 10), id) as text", "1 as drawn")
    drawn = r.resample(docs, spark.createDataFrame([("the judge of a law court",)], "text string"))
    assert drawn.columns == docs.columns and drawn.count() == 100
    assert drawn.where("doc_id % 10 = 0").count() == 100
