"""Raked weights meet their targets, and the sample meets the weights."""

import numpy as np
from pyspark.sql import functions as F

from hirescope.llm import mixing as m


def table(spark, shares):
    return spark.createDataFrame(list(shares.items()), "value string, target double")


def test_weights_meet_all_margins(spark):
    pick = np.random.default_rng(1)
    rows = [(s, l, t, float(pick.integers(1, 500))) for s in ("a", "b", None) for l in ("x", "y") for t in ("p", "q")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens double")
    want = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"x": 0.6, "y": 0.4}, "topic": {"p": 0.25, "q": 0.75}}
    got = m.rake(cells, {k: table(spark, v) for k, v in want.items()}).toPandas()
    got["source"] = got["source"].where(got["source"].notna(), None)
    for margin, shares in want.items():
        for value, share in shares.items():
            mine = got[got[margin].isna()] if value is None else got[got[margin] == value]
            assert abs(mine["weight"].sum() - share) < 1e-3
    plain = np.array([r[3] for r in rows]).reshape(3, 2, 2)
    for _ in range(200):
        for axis, shares in enumerate(want.values()):
            now = plain.sum(axis=tuple(a for a in range(3) if a != axis), keepdims=True)
            plain = plain * np.array(list(shares.values())).reshape([-1 if a == axis else 1 for a in range(3)]) / now
    key = {(s, l, t): w for (s, l, t, _), w in zip(rows, plain.ravel())}
    assert all(abs(key[r.source, r.lang, r.topic] - r.weight) < 1e-3 for r in got.itertuples())


def test_sample_follows_the_weights(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("word " * 20).alias("text"),
        F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"), F.lit("en").alias("lang"))
    even = {"source": table(spark, {"big": 0.5, "small": 0.5})}
    mixed, found = m.mix(docs, m.document_margins(), keep=0.3, targets=even)
    got = {r.source: r["count"] for r in mixed.where(F.col(found)["kept"]).groupBy("source").count().collect()}
    assert abs(got["big"] - 6_000) < 350 and abs(got["small"] - 6_000) < 350


def test_default_sample_meets_all_targets(spark):
    pick = lambda seed, *shares: F.element_at(F.array(*(F.lit(v) for v, n in shares for _ in range(n))), (
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(100)) + 1).cast("int"))
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), pick(1, ("word " * 20, 96), ("a | b | c " * 10, 4)).alias("text"),
        pick(2, ("web", 90), ("books", 7), ("code", 3)).alias("source"), pick(3, ("en", 92), ("es", 8)).alias("lang"))
    odd = spark.createDataFrame([(-1, "a|b", "rare", "xx")], docs.schema)  # must not shrink the sample
    mixed, found = m.mix(docs.union(odd), m.document_margins())
    rows = mixed.select(f"{found}.*").toPandas()
    kept = rows[rows["kept"]]
    assert kept["tokens"].sum() > 0.3 * rows["tokens"].sum()
    for margin, evenness in m.EVENNESS.items():
        want = rows.groupby(margin)["tokens"].sum() ** evenness
        want /= want.sum()
        expected = (rows["tokens"] * rows["probability"]).groupby(rows[margin]).sum()
        assert (expected / expected.sum() - want).abs().max() < 0.003
        assert (kept.groupby(margin)["tokens"].sum() / kept["tokens"].sum() - want).abs().max() < 0.01


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, None, None, None, "a"), (1, None, None, None, "a"), (2, "", "s", "en", None), (None, "x|y|z", "s", "de", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, Mix string")
    kept = m.sample_mixture(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} <= set(rows)
    mixed, found = m.mix(docs, m.document_margins(), keep=1.0)
    assert mixed.where(F.col(found)["kept"]).count() == 4
    assert m.sample_mixture(docs.limit(0)).count() == 0
