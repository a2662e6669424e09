"""Cleaning steps that turn surviving feed rows into typed postings.

Every step is a projection of built-in column expressions, run right after
deduplication in the same stage; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.geo import country_code_from_area, country_from_area
from hirescope.functions.parse import (
    created_text,
    finite_double,
    number_text,
    parse_created,
    parse_decimal,
    timestamp_of_text,
)
from hirescope.functions.text import collapse_ws, strip_ws, title_case
from hirescope.operators.dedup import dedup_postings
from hirescope.schema import (
    CONTRACT_TIME_MAP,
    CONTRACT_TYPE_MAP,
    LATITUDE_BOUNDS,
    LONGITUDE_BOUNDS,
    SALARY_MAX_BOUNDS,
    SALARY_MIN_BOUNDS,
    ENTRY_BELOW,
    MID_UP_TO,
    SENIOR_UP_TO,
    SILVER_COLUMNS,
    TEXT_COLUMNS,
    TITLE_CASE_COLUMNS,
    UNKNOWN_CONTRACT,
    UNKNOWN_TIER,
)


def _within(col: Column, bounds: tuple[float, float]) -> Column:
    lo, hi = bounds
    return F.when(col.between(lo, hi), col)


def salary_tier(mid: Column) -> Column:
    """Tier of a salary midpoint; null is Unknown."""
    return (
        F.when(mid.isNull(), UNKNOWN_TIER)
        .when(mid < ENTRY_BELOW, "Entry")
        .when(mid <= MID_UP_TO, "Mid")
        .when(mid <= SENIOR_UP_TO, "Senior")
        .otherwise("Executive")
    )


def canonical_word(col: Column, mapping: dict[str, str]) -> Column:
    """The canonical form of a free-form contract word."""
    lookup = F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])
    key = F.lower(strip_ws(col))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(UNKNOWN_CONTRACT))


_NUMERIC = ("salary_min", "salary_max", "salary_is_predicted", "latitude", "longitude")


def clean_rows(survivors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed postings (the 29 table columns) from surviving feed rows, and their ``keep`` columns as they are.

    Three projections: the first runs every regular expression once per
    value (white space, number and date layouts), the second types the
    results, the third derives dependent columns.  Keeping them apart stops
    the optimiser from copying a costly expression into each place its
    result is used.
    """
    c = F.col
    first = survivors.select(
        "job_id", "redirect_url", "adref", "feed_file", "feed_line", *keep,
        *[collapse_ws(c(name)).alias(f"__t_{name}") for name in TEXT_COLUMNS],
        strip_ws(c("created")).alias("__created"),
        *[number_text(c(name)).alias(f"__n_{name}") for name in _NUMERIC],
        canonical_word(c("contract_time"), CONTRACT_TIME_MAP).alias("contract_time"),
        canonical_word(c("contract_type"), CONTRACT_TYPE_MAP).alias("contract_type"),
    )
    second = first.select(
        "job_id", "redirect_url", "adref", "feed_file", "feed_line", "contract_time", "contract_type", *keep,
        *[(title_case(c(f"__t_{name}")) if name in TITLE_CASE_COLUMNS else c(f"__t_{name}")).alias(name)
          for name in TEXT_COLUMNS],
        created_text(c("__created")).alias("__created_text"),
        _within(finite_double(c("__n_salary_min")), SALARY_MIN_BOUNDS).alias("__lo"),
        _within(finite_double(c("__n_salary_max")), SALARY_MAX_BOUNDS).alias("__hi"),
        F.coalesce(finite_double(c("__n_salary_is_predicted")).try_cast("int"), F.lit(0)).alias("salary_is_predicted"),
        _within(finite_double(c("__n_latitude")), LATITUDE_BOUNDS).alias("latitude"),
        _within(finite_double(c("__n_longitude")), LONGITUDE_BOUNDS).alias("longitude"),
    )
    swap = c("__lo").isNotNull() & c("__hi").isNotNull() & (c("__lo") > c("__hi"))
    third = second.select(
        "*",
        timestamp_of_text(c("__created_text")).alias("created"),
        F.when(swap, c("__hi")).otherwise(c("__lo")).alias("salary_min"),
        F.when(swap, c("__lo")).otherwise(c("__hi")).alias("salary_max"),
        F.length(c("description")).alias("desc_length"),
        country_from_area(c("location_area")).alias("country"),
        country_code_from_area(c("location_area")).alias("country_code"),
    )
    valid = c("created").isNotNull()
    mid = (c("salary_min") + c("salary_max")) / 2
    fourth = third.select(
        "*",
        F.when(valid, F.to_date(F.substring(c("__created_text"), 1, 10))).alias("created_date"),
        F.when(valid, F.substring(c("__created_text"), 1, 7)).alias("created_month"),
        F.when(valid, F.substring(c("__created_text"), 1, 4).cast("int")).alias("created_year"),
        mid.alias("salary_mid"),
        (c("salary_max") - c("salary_min")).alias("salary_range"),
    ).withColumn("salary_tier", salary_tier(c("salary_mid")))
    return fourth.select(*SILVER_COLUMNS, *keep)


def clean_postings(raw: DataFrame) -> DataFrame:
    """Deduplicate an aligned feed (null tokens applied) and clean the survivors."""
    survivors, _ = dedup_postings(raw)
    return clean_rows(survivors)


def rejected_values(survivors: DataFrame) -> DataFrame:
    """Source values of ``survivors`` that :func:`clean_rows` throws away, each with the reason.

    One row per posting and field whose text is there but gives no value:
    'out_of_range' for a number beyond its bounds, 'unknown_word' for contract
    words, else 'unreadable'.  ``value`` is the text as it came.  Salaries are
    judged before reversed pairs are swapped.
    """
    c = F.col
    bounds = {"salary_min": SALARY_MIN_BOUNDS, "salary_max": SALARY_MAX_BOUNDS,
              "latitude": LATITUDE_BOUNDS, "longitude": LONGITUDE_BOUNDS}
    words = {"contract_time": CONTRACT_TIME_MAP, "contract_type": CONTRACT_TYPE_MAP}
    place = ["job_id", "feed_file", "feed_line"]
    read = survivors.select(*place, "created", *bounds, *words, parse_created(c("created")).alias("__created"),
                            *[parse_decimal(c(name)).alias(f"__n_{name}") for name in bounds])
    reasons = {"created": F.when(c("__created").isNull(), "unreadable")}
    for name, (low, high) in bounds.items():
        number = c(f"__n_{name}")
        reasons[name] = F.when(number.isNull(), "unreadable").when(~number.between(low, high), "out_of_range")
    for name, mapping in words.items():
        reasons[name] = F.when(canonical_word(c(name), mapping) == UNKNOWN_CONTRACT, "unknown_word")
    found = F.array(*[F.struct(F.lit(name).alias("field"), c(name).alias("value"),
                               F.when(c(name).isNotNull(), reason).alias("reason")) for name, reason in reasons.items()])
    rows = read.select(*place, F.explode(found).alias("r")).where("r.reason is not null")
    return rows.select("job_id", "r.*", "feed_file", "feed_line")
