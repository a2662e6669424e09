"""Column expressions for text cleaning; all run inside the JVM (no UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: Java's ASCII \s plus NEL, no-break space, the Unicode
# space separators, line/paragraph separators and the information separators
# U+001C..U+001F, which Python's str.isspace() also treats as space.
WHITESPACE_CLASS = (
    r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# White space other than a single plain space.  Most characters are visible
# ASCII ones, which one quick look rules out before the long class is tried.
_VISIBLE = r"[!-~]"
UNEVEN_SPACE = (rf"(?!{_VISIBLE})(?: (?!{_VISIBLE}){WHITESPACE_CLASS}+"
                 rf"|(?! ){WHITESPACE_CLASS}+)")

# A word character: any Unicode letter or digit, or underscore.
WORD_CLASS = r"[\p{L}\p{N}_]"


def null_tokens(col: Column, tokens: Iterable[str]) -> Column:
    """Null where the value equals one of the missing-value tokens exactly."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Null to '', every run of Unicode white space to one space, then trim."""
    collapsed = F.regexp_replace(F.coalesce(col, F.lit("")), UNEVEN_SPACE, " ")
    return F.trim(collapsed)


def title_case(col: Column) -> Column:
    """Title case by letter runs: first letter of each run upper, rest lower.

    Splits the text into maximal runs of letters and of non-letters and
    capitalises each run, so ``it's`` becomes ``It'S`` and ``3d`` becomes
    ``3D``; non-letters are left as they are.
    """
    pieces = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.array_join(capitalised, "")


def first_two_words(col: Column) -> Column:
    """Text up to, not including, the second space (all of it if fewer)."""
    return F.substring_index(col, " ", 2)
