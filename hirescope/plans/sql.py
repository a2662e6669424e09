"""DuckDB SQL statements of the queries, used as independent checks.

Each query's statement sits next to its Spark code as a top-level constant.
They run over the feed tables registered as views under their own names;
``with_cleaned`` puts the cleaning statement (``cleaned_postings.sql``) in
front as a common table ``cleaned``.
"""

from __future__ import annotations

from pathlib import Path

CLEANED_POSTINGS_SQL = (Path(__file__).with_name("cleaned_postings.sql")).read_text()


def with_cleaned(body: str) -> str:
    """``body`` with the cleaned postings available as table ``cleaned``.

    A body starting with a comma adds its own common tables after ``cleaned``.
    """
    glue = "" if body.lstrip().startswith(",") else "\n"
    return f"WITH cleaned AS MATERIALIZED (\n{CLEANED_POSTINGS_SQL}\n){glue}{body}"
