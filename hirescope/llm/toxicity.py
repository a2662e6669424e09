"""Toxicity scores from weak supervision.

Voters are words and word beginnings that mark toxic text, found in labelled
rows.  Each votes on a document or abstains.  A generative label model learns
how accurate each voter is and which voters repeat each other, and turns a
document's votes into a posterior label.  A linear classifier over the text's
telling terms then learns those posteriors.

The model is fitted on a bounded sample of labelled rows; scoring reads every
text whole and looks at nothing but the text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.common import fresh_name
from hirescope.session import materialize
from hirescope.sources.feed import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Rows whose id's checksum leaves no remainder are never learned from.
FOLDS = 5
REMEMBERED_WORDS = 200_000
#: One learning row in so many tries the limits of ``min_lifts``.
TRIALS = 4
#: Log odds of every text if nothing tells toxic texts from others.
NOTHING_KNOWN = math.log(0.01)
#: Correlation within the classes from which two voters count as one.
REPEATS = 0.5


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled rows that the model is fitted on.

    A voter speaks on ``min_support`` toxic sample rows at least and is so many
    times as frequent among toxic rows as among others as one of ``min_lifts``
    says: the one that does best on a part of the sample kept for that.  Beginnings
    of ``stems`` letters stand for words that take many endings.  The linear
    classifier sees the same terms.  The sample bounds their number.
    """

    sample: int = 20_000
    min_support: int = 5
    min_lifts: tuple[float, ...] = (5.0, 20.0, 60.0)
    stems: tuple[int, ...] = (4, 5, 6)
    passes: int = 50
    steps: int = 600
    ridge: float = 1e-4


def word_terms(word: str, stems: tuple[int, ...]) -> list[str]:
    """A lower-case word and its beginnings, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in stems if len(word) > n)]


def text_terms(text: str | None, stems: tuple[int, ...]) -> set[str]:
    return {t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w, stems)}


@dataclass(frozen=True)
class LabelModel:
    """How often each voter speaks on toxic and on other texts, and its weight.

    A voter that repeats k others has the weight 1 / (1 + k).  A silent voter
    abstains, since toxic texts hold few of the terms each; only when all are
    silent does that count, as ``silence``.
    """

    prior: float
    hit: np.ndarray
    false_alarm: np.ndarray
    weight: np.ndarray
    silence: float

    def posterior(self, rows: np.ndarray, voters: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of the toxic class for each of ``n_rows`` rows; ``voters`` speak on ``rows``."""
        evidence = np.bincount(rows, (self.weight * np.log(self.hit / self.false_alarm))[voters], n_rows)
        evidence[np.bincount(rows, minlength=n_rows) == 0] = self.silence
        odds = math.log(self.prior / (1 - self.prior)) + evidence
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def voters_together(rows: np.ndarray, voters: np.ndarray, n_rows: int, n_voters: int) -> np.ndarray:
    """(voter, other voter, rows on which both speak) for voters that share enough rows to repeat each other."""
    by_row, by_voter = np.argsort(rows, kind="stable"), np.argsort(voters, kind="stable")
    of_row = np.split(voters[by_row], np.cumsum(np.bincount(rows, minlength=n_rows))[:-1])
    speaks = np.bincount(voters, minlength=n_voters)
    found = [np.zeros((3, 0), np.int64)]
    for voter, spoken in enumerate(np.split(rows[by_voter], np.cumsum(speaks)[:-1])):
        if len(spoken):
            shared = np.bincount(np.concatenate([of_row[r] for r in spoken]), minlength=n_voters)
            others = np.flatnonzero(shared > REPEATS / 2 * np.sqrt(speaks * len(spoken)))
            found.append(np.stack([np.full(len(others), voter), others, shared[others]]))
    return np.concatenate(found, axis=1)


def fit_label_model(rows: np.ndarray, voters: np.ndarray, n_voters: int, start: np.ndarray, passes: int) -> LabelModel:
    """Expectation maximisation from a first guess of each row's label; ``voters`` speak on ``rows``.

    Two voters repeat each other if they agree far beyond what the classes explain.
    """
    n = len(start)
    belief = np.clip(start.astype(float), 0.01, 0.99)
    prior, silent = float(belief.mean()), np.bincount(rows, minlength=n) == 0
    one, two, together = voters_together(rows, voters, n, n_voters)
    itself = one == two
    for _ in range(passes):
        classes = np.stack([belief, 1 - belief])
        spoken, mass = np.stack([np.bincount(voters, c[rows], n_voters) for c in classes]), classes.sum(axis=1)
        hit = np.clip((spoken[0] + 0.1) / (mass[0] + 1), 1e-4, 0.99)
        alarm = np.clip((spoken[1] + 0.05) / (mass[1] + 1), 1e-5, 0.99)
        # Agreement that is left when each voter's rate in the two classes is taken away.
        rates = np.stack([hit, alarm])
        explained = lambda a, b: (spoken[:, a] * rates[:, b]).sum(axis=0)
        unexplained = together - explained(one, two) - explained(two, one) + (
            rates[:, one] * (classes @ classes.T @ rates)[:, two]).sum(axis=0)
        spread = np.full(n_voters, 1e-9)
        spread[one[itself]] += np.sqrt(np.maximum(unexplained[itself], 0))
        shared = np.where(itself, 1, np.clip(unexplained / (spread[one] * spread[two]), 0, 1))
        weight = 1 / np.maximum(1, np.bincount(one, np.where(shared > REPEATS, shared, 0), n_voters))
        silence = math.log((belief @ silent + 0.1) / (mass[0] + 1) / (((1 - belief) @ silent + 0.1) / (mass[1] + 1)))
        model = LabelModel(prior, hit, alarm, weight, silence)
        before, belief = belief, model.posterior(rows, voters, n)
        if np.abs(belief - before).max() < 1e-6:
            break
    return model


def fit_linear(rows: np.ndarray, terms: np.ndarray, n_terms: int, target: np.ndarray,
               steps: int, ridge: float) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on 0/1 features given as (row, term) pairs, by Adam steps."""
    weights, bias, n = np.zeros(n_terms), math.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)), len(target)
    first, second = np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    for step in range(1, steps + 1):
        total = bias + np.bincount(rows, weights[terms], n)
        off = 1 / (1 + np.exp(-np.clip(total, -40, 40))) - target
        slope = np.append(np.bincount(terms, off[rows], n_terms) / n + ridge * weights, off.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the telling terms; the logistic function of their sum is the score."""

    weights: dict[str, float]
    bias: float
    stems: tuple[int, ...]

    def scorer(self):
        """A function text -> score that remembers which words tell nothing."""
        telling: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> float:
            found: set[str] = set()
            for word in set(WORD.findall((text or "").lower())):
                hits = telling.get(word)
                if hits is None:
                    if len(telling) >= REMEMBERED_WORDS:
                        telling.clear()
                    hits = telling[word] = tuple(t for t in word_terms(word, self.stems) if t in self.weights)
                found.update(hits)
            total = self.bias + sum(self.weights[t] for t in sorted(found))
            return 1 / (1 + math.exp(-min(40.0, max(-40.0, total))))

        return score

    def column(self, text: Column) -> Column:
        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            score = self.scorer()
            return pa.array([score(t.as_py()) for t in texts], pa.float64())

        return scores.asNondeterministic()(text)  # so that the planner does not run it once for each use


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept away from learning, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learning_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, settings: Settings) -> DataFrame:
    """(toxic, trial, terms) of up to ``settings.sample`` labelled rows, chosen by a hash of their id."""
    chosen = (labels.select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("toxic"))
              .where(F.col("toxic").isNotNull() & F.col("id").isNotNull() & ~held_out(F.col("id")))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(settings.sample))
    stems = settings.stems

    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_terms(t.as_py(), stems)) for t in texts], pa.list_(pa.string()))

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = rows.join(F.broadcast(chosen), "id")  # the sample's size bounds it
    trial = F.crc32(F.concat(F.lit("trial"), F.col("id").cast("string")).cast("binary")) % TRIALS == 0
    return materialize(rows.select("toxic", trial.alias("trial"), terms.asNondeterministic()("text").alias("terms")), "labelled")


def telling_terms(sample: DataFrame, settings: Settings) -> dict[str, float]:
    """Terms with at least the smallest of ``min_lifts``, and the lift of each."""
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return {}
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum(F.col("toxic").cast("int")).alias("inside"), F.count("*").alias("seen"))
    lift = (F.col("inside") / n_toxic) / ((F.col("seen") - F.col("inside") + 0.5) / (n - n_toxic))
    telling = counts.where(F.col("inside") >= settings.min_support).withColumn("lift", lift).where(
        F.col("lift") >= min(settings.min_lifts))
    return {r.term: r.lift for r in telling.select("term", "lift").orderBy("term").collect()}


def learn(found: list[tuple[bool, list[str]]], names: list[str], settings: Settings) -> ToxicityModel:
    """The model of the terms ``names`` from rows of (toxic, terms)."""
    if not names:
        return ToxicityModel({}, NOTHING_KNOWN, settings.stems)
    number, n = {t: i for i, t in enumerate(names)}, len(found)
    known = [[number[t] for t in terms if t in number] for _, terms in found]
    rows = np.repeat(np.arange(n), [len(k) for k in known])
    terms = np.array([t for k in known for t in k], np.int64)
    label_model = fit_label_model(rows, terms, len(names), np.array([toxic for toxic, _ in found]), settings.passes)
    weights, bias = fit_linear(rows, terms, len(names), label_model.posterior(rows, terms, n), settings.steps, settings.ridge)
    return ToxicityModel(dict(zip(names, weights.tolist())), float(bias), settings.stems)


def mistakes(model: ToxicityModel, found: list[tuple[bool, list[str]]]) -> float:
    """The share of toxic rows that a model misses plus the share of others that it takes for toxic."""
    wrong, n = [0, 0], [0, 0]
    for toxic, terms in found:
        n[toxic] += 1
        wrong[toxic] += (model.bias + sum(model.weights.get(t, 0.0) for t in terms) >= 0) != toxic
    return sum(w / max(1, k) for w, k in zip(wrong, n))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        settings: Settings = Settings()) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1); held-out rows and null labels are left out.

    If no term tells toxic rows from others, every text scores low.
    """
    sample = learning_sample(docs, labels, doc_id, text, settings)
    lifts, early = telling_terms(sample, settings), telling_terms(sample.where("not trial"), settings)
    if not lifts:
        return ToxicityModel({}, NOTHING_KNOWN, settings.stems)
    # Few terms of a text tell anything, so what comes to the driver is small.
    terms = F.array_intersect("terms", F.lit(sorted({*lifts, *early})))
    found = sample.select("toxic", "trial", terms.alias("terms")).collect()
    learned, tried = ([(r.toxic, r.terms) for r in found if r.trial == trial] for trial in (False, True))
    above = lambda limit, terms: [t for t, lift in terms.items() if lift >= limit]
    best = min(sorted(settings.min_lifts), key=lambda limit: mistakes(learn(learned, above(limit, early), settings), tried))
    return learn(learned + tried, above(best, lifts), settings)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    score = fresh_name(docs, "toxicity")
    return docs.withColumn(score, model.column(F.col(text))).where(F.col(score) < threshold).drop(score)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document and whether it was held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
