"""Typed parsing of feed text: numbers and posting times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import WHITESPACE_CLASS, strip_ws

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent; surrounding white space allowed.
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^{WHITESPACE_CLASS}*({_NUMBER}){WHITESPACE_CLASS}*$"


def number_text(col: Column) -> Column:
    """The number of plain decimal text without surrounding space; '' if not one."""
    return F.regexp_extract(col, NUMBER_PATTERN, 1)


def finite_double(text: Column) -> Column:
    """Double of a :func:`number_text` result; null for '' or a non-finite value."""
    value = F.when(text != "", text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_decimal(col: Column) -> Column:
    """Finite double from plain decimal text; anything else is null.

    Thousands separators, words, 'inf' and 'NaN' give null, as does a number
    too large to be finite.
    """
    return finite_double(number_text(col))


def parse_flag(col: Column) -> Column:
    """Integer flag: a number truncated toward zero, otherwise 0."""
    value = parse_decimal(col)
    return F.coalesce(value.try_cast("int"), F.lit(0))


# Accepted created layouts: date, then optionally 'T' time with optional 'Z',
# or ' ' time.  Group 1 = date, group 3 = time.
_CREATED_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2}:[0-9]{2})Z?| ([0-9]{2}:[0-9]{2}:[0-9]{2}))?$"


def created_text(col: Column) -> Column:
    """Canonical 'yyyy-MM-dd HH:mm:ss' text for accepted layouts, else null.

    Expects text already stripped of surrounding white space.
    """
    time = F.when(F.length(col) > 10, F.substring(col, 12, 8)).otherwise(F.lit("00:00:00"))
    return F.when(col.rlike(_CREATED_PATTERN), F.concat(F.substring(col, 1, 10), F.lit(" "), time))


def timestamp_of_text(text: Column) -> Column:
    """UTC timestamp of canonical 'yyyy-MM-dd HH:mm:ss' text; impossible dates give null."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def parse_created(col: Column) -> Column:
    """UTC timestamp of the created text; impossible dates give null.

    The explicit UTC offset makes the result independent of the session
    time zone.
    """
    return timestamp_of_text(created_text(strip_ws(col)))
