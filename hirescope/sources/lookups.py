"""Small lookup tables the jobs take as parameters.

The skill taxonomy and the stop-word list shape the expressions of a job
(a match pattern, a filter list), so they are read into the driver; their
size is checked first.  Beyond the bound, skill matching switches to a join
with the taxonomy table; other uses fail clearly instead of producing an
unbounded plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.sources.feed import read_table

# Largest lookup table that is turned into literal expressions.
MAX_LOOKUP_ROWS = 20_000


class LookupTooLarge(ValueError):
    pass


def _bounded_rows(df: DataFrame, what: str, limit: int | None = None) -> list:
    limit = MAX_LOOKUP_ROWS if limit is None else limit
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"{what} has more than {limit} rows; it is meant to be a small lookup table")
    return rows


def skill_map(skill_terms: DataFrame) -> dict[str, str]:
    """term -> display skill name, from a (term, skill) table."""
    rows = _bounded_rows(skill_terms.select("term", "skill").dropna(), "skill taxonomy")
    return {r["term"]: r["skill"] for r in rows}


def stop_word_list(stop_words: DataFrame) -> list[str]:
    rows = _bounded_rows(stop_words.select("word").dropna(), "stop-word list")
    return sorted({r["word"] for r in rows})


def read_skill_map(spark: SparkSession, base: str) -> dict[str, str]:
    return skill_map(read_table(spark, base, "skill_terms"))


def read_stop_words(spark: SparkSession, base: str) -> list[str]:
    return stop_word_list(read_table(spark, base, "stop_words"))
