"""Counts against plain definitions, and the verdict on prose, repeats and noise."""

import base64
import random
import re

import pytest
import zstandard

from hirescope.llm.compression import Bands, compression_rules, keep_by_compression, learned_bands, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def prose(words, seed=0):
    pick = random.Random(seed)
    syllables = ["lo", "ri", "ven", "ta", "mo", "sel", "ka", "du", "pri", "on", "est", "al", "ge", "tor"]
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))


ODD = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "x\n\nx\n \nx y\nx", " a b # $%\x1c c",
       "é\u0000 \U0001f600 <b>|</b>\r\nz", "w " * 300, prose(40), prose(400)]


@pytest.mark.parametrize("text", ODD)
def test_counts_equal_their_definitions(text):
    got = measure(text, Bands(), zstandard.ZstdCompressor(level=3))
    assert got[:5] == plain_counts(text)
    assert got[5] == (got[0] < 50 or 100 * got[4] > 50 * got[0])


def test_prose_stays_and_repeats_and_noise_go():
    verdict = lambda text: measure(text, Bands(), zstandard.ZstdCompressor(level=3))[6]
    noise = base64.b64encode(random.Random(1).randbytes(6000)).decode()
    lines = "\n".join(f"{i % 7} {i % 3} buy the {['red', 'blue'][i % 2]} one now {i}" for i in range(600))
    assert all(verdict(prose(n, n)) for n in (60, 200, 2_000, 30_000))
    assert not verdict(" ".join(noise[i:i + 60] for i in range(0, len(noise), 60)))
    assert not verdict(lines)


def test_rows_columns_and_names_stay(spark):
    rows = [(1, prose(100), "a"), (1, prose(100), "a"), (2, None, "b"), (None, prose(90, 3), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Compression string")
    kept = keep_by_compression(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted((r for r in docs.collect() if r.text), key=str)
    assert keep_by_compression(docs.limit(0)).count() == 0


def test_column_function_keeps_each_row(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    got = docs.select("text", compression_rules()("text").alias("m")).select("text", "m.*").collect()
    assert sorted((r.text or "", *r[1:6]) for r in got) == sorted((t or "", *plain_counts(t)) for t in ODD)


def made_up_texts(seed, count):
    """(text, good): prose of invented words, and tables of the same words."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("bcdfglmnprst", k=1) + pick.choices("aeiou", k=1) + pick.choices("lmnrstaeiou", k=pick.randint(0, 5)))
             for _ in range(3_000)]
    for i in range(count):
        chosen = [pick.choice(words) for _ in range(pick.randint(200, 700))]
        yield (" ".join(chosen), True) if i % 4 else (" | ".join(chosen), False)


def test_learned_limits_tell_tables_from_prose(spark):
    rows = [(i, t, int(good)) for i, (t, good) in enumerate(made_up_texts(1, 3_000))]
    docs = spark.createDataFrame(rows + [(None, None, 1), (-1, "", 0)], "doc_id long, text string, quality int")
    bands = learned_bands(docs, docs.select("doc_id", "quality"))
    new = spark.createDataFrame(list(made_up_texts(1, 3_400))[3_000:], "text string, good boolean")
    kept = keep_by_compression(new, bands=bands)
    assert keep_by_compression(new).count() == new.count() == 400
    assert kept.where("good").count() >= 0.97 * 300 and kept.where("not good").count() <= 0.1 * 100
    nothing = docs.select("doc_id", "quality").limit(0)
    same = learned_bands(docs, nothing)
    assert all(same.band(size) == Bands().band(size) for size in range(0, 200_000, 37))


def test_limits_are_learned_from_all_labelled_texts(spark):
    telling = spark.createDataFrame([(i, t, int(good)) for i, (t, good) in enumerate(made_up_texts(2, 1_000))],
                                    "doc_id long, text string, quality int")
    short = spark.range(10_000, 410_000).selectExpr("id as doc_id", "'too short' as text", "1 as quality")
    bands = learned_bands(telling.union(short), telling.union(short).select("doc_id", "quality"))
    assert bands == learned_bands(telling, telling.select("doc_id", "quality")) != learned_bands(telling, telling.limit(0))
