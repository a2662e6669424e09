"""Mix documents from many sources to target token weights.

Iterative proportional fitting ("raking") scales the token weights of every
(source, language, topic) cell until their sums agree with the target shares of
each source, each language and each topic.  Documents are then kept with
probabilities that give every cell its weight.  Everything is DataFrame
operations on built-in functions; the loops run over the small table of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.common import fresh_name
from hirescope.session import materialize
from hirescope.sources.feed import read_table

BYTES_PER_TOKEN = 4
#: Target share of a value ~ (its share of the corpus) ** EVENNESS: 1 keeps the corpus as it is, 0 makes values equal.
EVENNESS = {"source": 0.8, "lang": 0.8, "topic": 0.8}
#: Share of the kept tokens that may be missing in cells too small for their weight, so that a few odd documents don't
#: decide how much of the corpus is kept.
MISSING = 0.002
PASSES = 30
TOLERANCE = 1e-4


def token_estimate(text: Column) -> Column:
    """Tokens of a text by its UTF-8 size, at least 1; a null text has 1 as well."""
    return F.greatest(F.lit(1), F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN).cast("double")


def text_topic(text: Column) -> Column:
    """What kind of text it is: tables, marked-up text, notes, articles or books."""
    size = F.greatest(F.lit(1), F.length(text))
    marks = lambda signs: (size - F.length(F.translate(text, signs, ""))) / size
    return (F.when(text.isNull() | (F.trim(text) == ""), "none").when(marks("|\t") > 0.04, "tables")
            .when(marks("#*$%&<>{}[]=") > 0.1, "markup").when(size < 1_000, "notes")
            .when(size < 10_000, "articles").otherwise("books"))


def target_shares(cells: DataFrame, margin: str, evenness: float) -> DataFrame:
    """(value, target) of one margin: its smoothed shares of all tokens, adding up to 1."""
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("size"))
    return sums.join(F.broadcast(sums.agg(F.sum("size").alias("all"))), how="cross").select(  # one row
        "value", (F.col("size") / F.col("all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], passes: int = PASSES,
         tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (margin columns, tokens) with ``weight``, whose sums meet the targets.

    Each target table has (value, target) with shares that add up to 1; null is
    a value like others.  A value without a target gets the weight 0.  The last
    margin is met exactly, the others within ``tolerance`` where the targets
    can be met together.
    """
    goal = "{}_target".format
    for margin, target in targets.items():
        cells = cells.join(target.select("value", F.col("target").alias(goal(margin))),
                           F.col(margin).eqNullSafe(F.col("value")), "left").drop("value")
    cells = materialize(cells.withColumns({"weight": F.col("tokens"), "off": F.lit(0.0)}), "cells")
    for _ in range(passes):
        off = F.lit(0.0)
        for margin in targets:
            # Written after each margin: the next one reads the weights twice, and the plan would double each time.
            sums = cells.groupBy(F.col(margin).alias("value")).agg(F.sum("weight").alias("now"))
            factor = F.coalesce(F.try_divide(goal(margin), "now"), F.lit(0.0))
            gap = F.abs(F.coalesce(goal(margin), F.lit(0.0)) - F.col("now"))
            cells = materialize(cells.join(sums, F.col(margin).eqNullSafe(F.col("value"))).select(
                *targets, *map(goal, targets), "tokens", (F.col("weight") * factor).alias("weight"),
                F.greatest(off, gap).alias("off")), "cells")
            off = F.col("off")
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return cells.select(*targets, "tokens", "weight")


def keep_probabilities(cells: DataFrame, keep: float | None = None) -> DataFrame:
    """``cells`` with ``probability``, so that the tokens that stay are mixed by ``weight``.

    A cell is kept in proportion to weight / tokens, but none more than whole.
    By default as much is kept as the weights allow: cells that would have to be
    more than whole lack at most ``MISSING`` of all tokens asked for.  With
    ``keep``, about that share of all tokens stays, even if the weights are missed.
    The common factor is found by trying 64 values at once and closing in.
    """
    ratio = F.try_divide("weight", "tokens")
    total, weight, least = cells.where("weight > 0").agg(F.sum("tokens"), F.sum("weight"), F.min(ratio)).first()
    if not total:
        return cells.withColumn("probability", F.lit(0.0))
    goal = None if keep is None else keep * cells.agg(F.sum("tokens")).first()[0]
    low, high = 0.0, 1 / least  # at 1 / least every cell is kept whole
    for _ in range(5):
        tries = [low + (high - low) * i / 64 for i in range(1, 65)]
        amounts = F.transform(F.lit(tries), lambda t: F.col("tokens") * F.least(F.lit(1.0), ratio * t))
        kept = dict(cells.select(F.posexplode(amounts)).groupBy("pos").agg(F.sum("col")).collect())
        enough = lambda i: kept[i] < (1 - MISSING) * weight * tries[i] if goal is None else kept[i] >= goal
        first = next((i for i in range(64) if enough(i)), 63)
        low, high = ([low] + tries)[first], tries[first]
    return cells.withColumn("probability", F.least(F.lit(1.0), F.coalesce(ratio, F.lit(0.0)) * high))


def mix(docs: DataFrame, margins: dict[str, Column], text: str = "text", keep: float | None = None,
        evenness: dict[str, float] | None = None, targets: dict[str, DataFrame] | None = None) -> tuple[DataFrame, str]:
    """``docs`` with a struct of (margins, tokens, probability, kept), and that column's name.

    ``targets`` overrides the smoothed shares of single margins.  As much is kept
    as meets the targets; a share given as ``keep`` goes before them.  A document is
    kept if a hash of its columns falls below its probability, so a repeated
    run keeps the same ones and repeated rows share their fate.
    """
    evenness = EVENNESS if evenness is None else evenness
    found = fresh_name(docs, "mix")
    marked = docs.withColumn(found, F.struct(*(c.alias(m) for m, c in margins.items()),
                                             token_estimate(F.col(text)).alias("tokens")))
    cells = materialize(marked.groupBy(*(F.col(found)[m].alias(m) for m in margins)).agg(
        F.sum(F.col(found)["tokens"]).alias("tokens")), "cells")
    shares = {m: materialize(target_shares(cells, m, evenness.get(m, 1.0)), "targets") for m in margins}
    cells = materialize(keep_probabilities(rake(cells, shares | (targets or {})), keep), "probabilities")
    cells = cells.select(F.struct(*margins).alias("cell"), F.col("probability").alias("cell_probability"))
    cell, chance = fresh_name(docs, "cell"), fresh_name(docs, "cell_probability")
    cells = cells.toDF(cell, chance)
    draw = F.pmod(F.xxhash64(*(docs[c] for c in docs.columns)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chosen = marked.join(cells, F.struct(*(F.col(found)[m].alias(m) for m in margins)).eqNullSafe(F.col(cell)))
    return chosen.select(*docs.columns, F.col(found).withField("probability", F.col(chance)).withField(
        "kept", draw < F.col(chance)).alias(found)), found


def document_margins(text: str = "text") -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic(F.col(text))}


def sample_mixture(docs: DataFrame) -> DataFrame:
    """The documents that the mixture keeps, with all their columns."""
    mixed, found = mix(docs, document_margins())
    return mixed.where(F.col(found)["kept"]).drop(found)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cell, tokens and probability, and whether the mixture keeps it."""
    docs = read_table(spark, folder, "documents")
    mixed, found = mix(docs, document_margins())
    return mixed.select("doc_id", f"{found}.*")
