"""Held-out accuracy on invented texts with invented insults, and odd rows."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from hirescope.llm import toxicity as t

# Made-up words stand for insults; "gnurf" takes many endings.
INSULTS = ["blorp", "zukkit", "wexler", "gnurf"]


def made_up_rows(n, seed=0):
    pick = random.Random(seed)
    plain = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 7))) for _ in range(800)]
    for i in range(n):
        words = pick.choices(plain, k=pick.randint(5, 80))
        toxic = pick.random() < 0.15
        for _ in range(pick.randint(1, 3) if toxic else 0):
            insult = pick.choice(INSULTS)
            words.insert(pick.randrange(len(words)), insult + ("".join(pick.choices("xyz", k=3)) if insult == "gnurf" else ""))
        yield i, " ".join(words), int(toxic)


def test_held_out_accuracy(spark, tmp_path):
    rows = list(made_up_rows(3_000))
    extra = [(90_000, None, 0), (90_001, "", 0), (90_002, "BLORP! " * 5_000, None)]
    spark.createDataFrame([r[:2] for r in rows + extra], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, _, y in rows + extra], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in t.toxicity_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + 3
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert np.mean([p == y for p, y in held]) > 0.99
    assert got[90_000].score == got[90_001].score < 0.5 < got[90_002].score


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "blorp", "x")] * 2, "doc_id long, text string, toxicity string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert t.drop_toxic(docs, t.fit(docs, none)).collect() == docs.collect()


def test_terms_that_clean_texts_hold_too_still_count(spark):
    pick = random.Random(3)
    weak = ["".join(pick.choices("bdgkpvwz", k=6)) for _ in range(12)]  # made-up words, each in 8% of toxic and 0.2% of other texts
    rows = []
    for i in range(6_000):
        toxic = i % 5 == 0
        words = [pick.choice(weak)] if toxic else [w for w in weak if pick.random() < 0.002]
        rows.append((i, " ".join(["some", "plain", "text", *words]), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = t.fit(docs, docs).scorer()
    assert all(score(f"some plain text {w}") > 0.5 for w in weak) and score("some plain text") < 0.5


def test_without_telling_terms_nothing_is_toxic(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "'same words' as text", "cast(id % 4 > 0 as int) as toxic")
    assert t.drop_toxic(docs, t.fit(docs, docs)).count() == 400


def test_voters_that_repeat_each_other_count_once():
    pick = np.random.default_rng(0)
    truth = pick.random(4_000) < 0.2
    speak = lambda hit, alarm: (pick.random(4_000) < np.where(truth, hit, alarm)).astype(np.float32)
    one, two = speak(0.5, 0.01), speak(0.4, 0.02)
    votes = np.stack([one, one, one, two], axis=1)
    model = t.fit_label_model(*np.nonzero(votes), 4, truth, 50)
    assert np.allclose(model.weight, [1 / 3] * 3 + [1], atol=0.05)
    assert abs(model.hit[0] - 0.5) < 0.1 and model.false_alarm[0] < 0.05


def test_shared_rows_equal_the_product_of_all_votes():
    votes = np.random.default_rng(1).random((300, 40)) < np.linspace(0, 0.6, 40)
    one, two, together = t.voters_together(*np.nonzero(votes), *votes.shape)
    product, speaks = votes.astype(int).T @ votes.astype(int), votes.sum(axis=0)
    expected = np.where(product > t.REPEATS / 2 * np.sqrt(np.outer(speaks, speaks)), product, 0)
    got = np.zeros_like(product)
    got[one, two] = together
    assert (got == expected).all() and (got.diagonal() == speaks).all()
