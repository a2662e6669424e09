"""Writers for query results handed to services and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def scrub_non_finite(df: DataFrame) -> DataFrame:
    """NaN and +/-infinity in floating columns become null (JSON has no such values)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row (column ``json``), non-finite numbers as null."""
    clean = scrub_non_finite(df)
    return clean.select(F.to_json(F.struct(*clean.columns)).alias("json"))


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, non-finite numbers as null."""
    scrub_non_finite(df).write.mode("overwrite").json(path)
