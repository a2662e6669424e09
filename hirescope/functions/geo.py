"""Country extraction from area paths.

Areas come either as a delimited path ('US › Texas › Austin'), as the text of
a list (``['US', 'Texas', 'Austin']``) or as a bare code ('UK').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.schema import AREA_DELIMITER, UNKNOWN_COUNTRY

_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
# A readable list of quoted strings, e.g. ['US', 'Texas'] or ["O'Vale", 'x'].
_LIST = rf"^\[\s*{_QUOTED}(?:\s*,\s*{_QUOTED})*\s*,?\s*\]$"
_FIRST = r"""^\[\s*(?:'([^']*)'|"([^"]*)")"""
_EMPTY_LIST = r"^\[\s*\]$"


def country_from_area(area: Column) -> Column:
    """Text before the first delimiter, trimmed; 'Unknown' for ''.

    A list-style area has no delimiter and so keeps its whole text.
    """
    head = F.trim(F.substring_index(area, AREA_DELIMITER, 1))
    return F.when(area == "", F.lit(UNKNOWN_COUNTRY)).otherwise(head)


def country_code_from_area(area: Column) -> Column:
    """Country of an area, reading list-style areas element by element.

    For a list: its first element without quotes, trimmed; 'Unknown' for an
    empty or unreadable list.  Otherwise as :func:`country_from_area`.
    """
    single = F.regexp_extract(area, _FIRST, 1)
    double = F.regexp_extract(area, _FIRST, 2)
    first = F.trim(F.when(area.rlike(r"^\[\s*'"), single).otherwise(double))
    listed = (
        F.when(area.rlike(_EMPTY_LIST), F.lit(UNKNOWN_COUNTRY))
        .when(area.rlike(_LIST), first)
        .otherwise(F.lit(UNKNOWN_COUNTRY))
    )
    return F.when(area.startswith("["), listed).otherwise(country_from_area(area))


def places_of_area(area: Column) -> Column:
    """Every level of an area: the parts of a path, or a list's elements (none if it can't be read)."""
    listed = F.transform(F.regexp_extract_all(area, F.lit(_QUOTED), 0), lambda e: F.substring(e, 2, F.length(e) - 2))
    listed = F.when(area.rlike(_LIST), listed).otherwise(F.array().cast("array<string>"))
    return F.when(area.startswith("["), listed).otherwise(F.split(area, AREA_DELIMITER))
