"""Skill extraction, skill frequencies and co-occurrence, TF-IDF rankings.

Per-document work (matching the taxonomy, tokenising, building grams,
counting a document's own terms) happens inside the row with JVM
expressions and Spark ML feature transformers; only small per-term results
are shuffled, after map-side combining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.terms import TOKEN_PATTERN, find_skills
from hirescope.session import materialize


def skill_docs(docs: DataFrame, id_col: str, text_col: str, term_to_skill: Mapping[str, str],
               keep: Sequence[str] = ()) -> DataFrame:
    """id, ``skills`` (sorted distinct skill names found in the text) and the ``keep`` columns."""
    return docs.select(F.col(id_col), find_skills(F.col(text_col), term_to_skill).alias("skills"), *keep)


def explode_items(items: Column, name: str) -> Column:
    """One row per array element, for use with :func:`drop_empty`.

    ``explode`` would make the optimiser add a "non-empty array" filter below
    the projection, evaluating an expensive array expression (a regular
    expression scan, a tokenisation) twice; ``explode_outer`` plus a null
    filter on the generated column evaluates it once.
    """
    return F.explode_outer(items).alias(name)


def drop_empty(df: DataFrame, name: str) -> DataFrame:
    return df.filter(F.col(name).isNotNull())


def skill_counts(doc_skills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Documents per skill (each document counts once per skill)."""
    exploded = drop_empty(doc_skills.select(*by, explode_items(F.col("skills"), "skill")), "skill")
    return exploded.groupBy(*by, "skill").agg(F.count(F.lit(1)).alias("count"))


def skill_pairs(skills: Column) -> Column:
    """Every unordered pair (a < b) of a sorted distinct skill array."""
    n = F.size(skills)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(
            F.sequence(i + 1, F.greatest(n, i + 1)),
            lambda j: F.struct(F.element_at(skills, i).alias("skill_a"), F.element_at(skills, j).alias("skill_b")),
        ),
    ))


def top_pairs(doc_skills: DataFrame, k: int, first: int = 64) -> DataFrame:
    """Counts of all skill pairs that may be among the ``k`` most frequent ones.

    A pair is never more frequent than its rarer skill.  So the k-th count among
    the pairs of the ``first`` most named skills says how frequent a skill must be
    to matter at all, and only pairs of such skills are made.
    """
    counts = skill_counts(doc_skills).orderBy(F.desc("count"), "skill")
    named = [(r["skill"], r["count"]) for r in counts.limit(first + 1).collect()]
    if len(named) <= first:
        return pair_counts(doc_skills)

    def among(skills: Column) -> DataFrame:
        chosen = doc_skills.withColumn("__chosen", skills)
        return pair_counts(chosen.select(F.array_intersect("skills", "__chosen").alias("skills")))

    found = among(F.array(*(F.lit(skill) for skill, _ in named[:first])))
    best = [r["count"] for r in found.orderBy(F.desc("count")).limit(k).collect()]
    least = best[-1] if len(best) == k else 1
    if named[first][1] < least:
        return found
    return among(counts.where(F.col("count") >= least).select(F.collect_list("skill")).scalar())


def pair_counts(doc_skills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Documents per skill pair (and ``by`` columns), over documents naming at least two skills.

    The pairs of one document are bounded by its distinct skills (at most
    the taxonomy size), and the per-pair counts combine map-side.
    """
    multi = doc_skills.withColumn("__pairs", F.when(F.size("skills") >= 2, skill_pairs(F.col("skills"))))
    pairs = drop_empty(multi.select(*by, explode_items(F.col("__pairs"), "p")), "p").select(*by, "p.*")
    return pairs.groupBy(*by, "skill_a", "skill_b").agg(F.count(F.lit(1)).alias("count"))


def gram_docs(docs: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str],
              keep: Sequence[str] = ()) -> DataFrame:
    """id, ``grams``: lower-cased tokens (2+ word characters) without stop
    words, followed by each pair of consecutive remaining tokens."""
    base = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"), *keep)
    tok = RegexTokenizer(inputCol="__text", outputCol="__tok", pattern=TOKEN_PATTERN, gaps=False,
                         toLowercase=True, minTokenLength=1)
    stop = StopWordsRemover(inputCol="__tok", outputCol="__kept", stopWords=list(stop_words), caseSensitive=True)
    pairs = NGram(n=2, inputCol="__kept", outputCol="__pairs")
    out = pairs.transform(stop.transform(tok.transform(base)))
    return out.select(F.col(id_col), F.concat("__kept", "__pairs").alias("grams"), *keep)


def _term_frequencies(grams: Column, terms: Column) -> Column:
    """array<struct<term, tf>> of the given terms occurring in the grams."""
    present = F.array_intersect(grams, terms)
    return F.transform(present, lambda t: F.struct(
        t.alias("term"), F.size(F.filter(grams, lambda g: g == t)).alias("tf")))


def _unit_weights(docs: DataFrame, tfs: str, idf: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """keep, term, weight: tf * idf of each document's terms, scaled to unit length inside the row.

    ``idf`` (term, idf) is small; it reaches every row as one map.
    """
    of_term = idf.select(F.map_from_entries(F.collect_list(F.struct("term", "idf")))).scalar()
    weighted = docs.withColumn("__idf", of_term).select(*keep, F.transform(tfs, lambda t: F.struct(
        t["term"].alias("term"), (t["tf"] * F.col("__idf")[t["term"]]).alias("w"))).alias("__w"))
    squares = F.aggregate("__w", F.lit(0.0), lambda total, t: total + t["w"] * t["w"], F.sqrt)
    exploded = drop_empty(weighted.select(*keep, squares.alias("__norm"), explode_items(F.col("__w"), "__t")), "__t")
    return exploded.select(*keep, "__t.term", (F.col("__t.w") / F.col("__norm")).alias("weight"))


def tfidf_term_scores(docs: DataFrame, id_col: str, taxonomy: Mapping[str, str] | DataFrame) -> DataFrame:
    """skill, tfidf_score (mean normalised TF-IDF over all documents), mentions.

    ``docs`` holds one ``grams`` array per document, keyed by a unique id.
    idf = ln((1+N)/(1+df))+1, w = tf*idf scaled to unit length per document
    over the taxonomy terms, score = sum of w / N over all N documents (empty
    ones included).  ``taxonomy`` is either a bounded term -> skill mapping
    (a document's terms are found, weighted and scaled inside its row) or a
    (term, skill) table of any size (grams are joined with it).  The
    per-document term counts are written once, since both the document
    frequencies and the weights read them.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar().cast("double")
    idf_of = (F.log((1 + n_docs) / (1 + F.col("df"))) + 1).alias("idf")
    if isinstance(taxonomy, DataFrame):
        names = taxonomy.select("term", "skill")
        grams = drop_empty(docs.select(F.col(id_col).alias("__doc"), explode_items(F.col("grams"), "term")), "term")
        counted = materialize(grams.join(names.select("term"), "term").groupBy("__doc", "term").agg(
            F.count(F.lit(1)).alias("tf")), "term_frequencies")
        dfs = counted.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        weighted = counted.join(dfs.select("term", idf_of), "term").withColumn("w", F.col("tf") * F.col("idf"))
        norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("__doc")))
        weights = weighted.select("term", (F.col("w") / norm).alias("weight"))
    else:
        names = None
        terms = F.array(*[F.lit(t) for t in sorted(taxonomy)])
        counted = materialize(docs.select(_term_frequencies(F.col("grams"), terms).alias("tfs")), "term_frequencies")
        dfs = drop_empty(counted.select(explode_items(F.col("tfs.term"), "term")), "term").groupBy("term").agg(
            F.count(F.lit(1)).alias("df"))
        weights = _unit_weights(counted, "tfs", dfs.select("term", idf_of))
    sums = weights.groupBy("term").agg(F.sum("weight").alias("__sum"), F.count(F.lit(1)).alias("df"))
    if names is not None:
        named = sums.join(names, "term")
        skill = F.col("skill")
    else:
        named = sums
        skill = F.create_map(*[F.lit(x) for kv in sorted(taxonomy.items()) for x in kv])[F.col("term")]
    scored = named.select(
        skill.alias("skill"),
        F.round(F.col("__sum") / n_docs, 6).alias("tfidf_score"),
        F.col("df").cast("bigint").alias("mentions"),
    )
    return scored.filter(F.col("tfidf_score") > 0)


def gram_vocabulary(docs: DataFrame, size: int) -> DataFrame:
    """The ``size`` grams with most occurrences: term, total, df, idf, index.

    Ties go by gram ascending.  Each document contributes its occurrences
    and, once per distinct gram, its document count, in one aggregation: its
    grams are followed by its distinct grams, and a place tells which is which.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar().cast("double")
    listed = F.concat("grams", F.array_distinct("grams"))
    exploded = drop_empty(docs.select(F.size("grams").alias("n"), F.posexplode_outer(listed).alias("place", "term")), "term")
    totals = exploded.groupBy("term").agg(F.count_if(F.col("place") < F.col("n")).alias("total"),
                                          F.count_if(F.col("place") >= F.col("n")).alias("df"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(size)
    return top.select(
        "term", "total", "df",
        (F.log((1 + n_docs) / (1 + F.col("df"))) + 1).alias("idf"),
    )


def tfidf_weights(docs: DataFrame, id_col: str, vocabulary: DataFrame) -> DataFrame:
    """id, term, weight: unit-length TF-IDF weights over a fitted vocabulary.

    ``vocabulary`` holds (term, idf) and is small (a fitted top-k list).
    """
    terms = vocabulary.select(F.collect_list("term")).scalar()
    counted = docs.withColumn("__terms", terms).select(id_col, _term_frequencies(F.col("grams"), F.col("__terms")).alias("tfs"))
    return _unit_weights(counted, "tfs", vocabulary, [id_col]).filter(F.col("weight") > 0)


# Maximal runs of word characters or of other characters: a text's pieces.
PIECE_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+"


def skill_docs_by_join(docs: DataFrame, id_col: str, text_col: str, skill_terms: DataFrame,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Same result as :func:`skill_docs`, for a taxonomy of any size.

    A term occurs under the boundary rules exactly when its pieces (maximal
    runs of word and of other characters) equal consecutive pieces of the
    lower-cased text.  So each text yields its runs of 1..L consecutive
    pieces (L = most pieces in a term), and an equi-join with the taxonomy
    finds the terms; the planner broadcasts the taxonomy when it is small
    and shuffles both sides otherwise.
    """
    terms = skill_terms.select(F.col("term"), F.col("skill"),
                               F.size(F.regexp_extract_all(F.col("term"), F.lit(PIECE_PATTERN), 0)).alias("pieces"))
    longest = terms.select(F.max("pieces")).scalar()
    pieces = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(PIECE_PATTERN), 0)
    base = docs.select(F.col(id_col), pieces.alias("__p"), longest.alias("__longest"), *keep)
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("__p"), F.lit(1))),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.greatest(F.least(F.col("__longest"), F.size("__p") - i + 1), F.lit(1))),
            lambda n: F.array_join(F.slice(F.col("__p"), i, n), ""),
        ),
    ))
    candidates = drop_empty(base.select(F.col(id_col), explode_items(grams, "term")), "term")
    hits = candidates.join(terms.select("term", "skill"), "term").select(id_col, "skill")
    found = hits.groupBy(id_col).agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    out = docs.select(F.col(id_col), *keep).join(found, id_col, "left")
    return out.select(F.col(id_col), F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"),
                      *keep)
