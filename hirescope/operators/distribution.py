"""Distribution summaries: histograms, quantiles, box plots, densities.

Statistics per group (bounds, quartiles) are aggregated first and broadcast to
the rows, so that a large group is never shuffled to one task.  The groups of
histograms, box plots and densities must therefore be few, as contract times,
flags and top-k lists are; quantiles take any number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import materialize


#: Width of a density's boxes in bandwidths, and how many moments each has.
BOX = 0.25
MOMENTS = 12


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Group columns to use; a constant key stands in for "no grouping"."""
    if by:
        return df, list(by)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def _bin_index(v: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin of v for edges lo + i*width; the last bin is closed on the right.

    The first estimate from the division is corrected against the edges
    themselves, so a value equal to an edge lands in the bin that edge opens.
    """
    guess = F.least(F.greatest(F.floor((v - lo) / width).cast("int"), F.lit(0)), F.lit(bins - 1))
    down = F.when((guess > 0) & (v < lo + guess * width), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (v >= lo + (down + 1) * width), down + 1).otherwise(down)
    return up


def histogram(values: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram per group from the group's least to greatest value.

    Bin i covers [lo + i*w, lo + (i+1)*w) with w = (hi-lo)/bins; the last bin
    also holds hi.  When all values are equal, the range is value +/- 0.5.
    Every bin appears, empty ones with count 0.  Columns: *by, bin, lower,
    upper, count.
    """
    values, by = _grouped(values, by)
    v = F.col(value)
    stats = values.groupBy(*by).agg(F.min(v).alias("__lo"), F.max(v).alias("__hi"))
    stats = stats.select(
        *by,
        F.when(F.col("__hi") > F.col("__lo"), F.col("__lo")).otherwise(F.col("__lo") - 0.5).alias("__lo"),
        F.when(F.col("__hi") > F.col("__lo"), F.col("__hi")).otherwise(F.col("__hi") + 0.5).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / bins)
    joined = values.join(F.broadcast(stats), by)
    counted = joined.groupBy(*by, _bin_index(v, F.col("__lo"), F.col("__w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "__lo", "__hi", "__w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counted, [*by, "bin"], "left")
    lower = F.col("__lo") + F.col("bin") * F.col("__w")
    upper = F.when(F.col("bin") == bins - 1, F.col("__hi")).otherwise(F.col("__lo") + (F.col("bin") + 1) * F.col("__w"))
    out = out.select(*by, F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                     F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    return out.drop("__all")


def quantiles(values: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
              names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position q * (n - 1), with n and mean, per group.

    Values are counted, range-partitioned in order of group and value, and each
    slice is told how many values of the group come before it.  So a group with
    any number of distinct values is spread over all tasks.  Nulls don't count;
    a group without values has no row.
    """
    names = list(names or [f"q{int(q * 100)}" for q in qs])
    group = F.struct(F.lit(0).alias("__all"), *by).alias("__g")  # structs are equal also where both hold nulls
    counts = values.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("__v")).agg(
        F.count("*").alias("__c"))
    slices = max(1, values.sparkSession.sparkContext.defaultParallelism)
    sliced = materialize(counts.repartitionByRange(slices, "__g", "__v").withColumn("__slice", F.spark_partition_id()),
                         "value_counts")
    sizes = sliced.groupBy("__g", "__slice").agg(F.sum("__c").alias("__size"), F.sum(F.col("__v") * F.col("__c")).alias("__sum"))
    group_of = Window.partitionBy("__g")
    before = F.sum("__size").over(group_of.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("__g", "__slice", F.coalesce(before, F.lit(0)).alias("__before"), F.sum("__size").over(group_of).alias("n"),
                         (F.sum("__sum").over(group_of) / F.sum("__size").over(group_of)).alias("mean"))
    placed = sliced.join(sizes, ["__g", "__slice"])
    end = F.col("__before") + F.sum("__c").over(Window.partitionBy("__g", "__slice").orderBy("__v"))
    placed = placed.withColumn("__end", end).withColumn("__start", F.col("__end") - F.col("__c"))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("__start") <= position) & (position < F.col("__end")), F.col("__v")))

    spots = [(F.col("n") - 1) * F.lit(float(q)) for q in qs]
    ends = [x for i, spot in enumerate(spots)
            for x in (value_at(F.floor(spot)).alias(f"__low{i}"), value_at(F.ceil(spot)).alias(f"__high{i}"))]
    found = placed.groupBy("__g").agg(F.first("n").alias("n"), F.first("mean").alias("mean"), *ends)
    between = [F.col(f"__low{i}") + (F.col(f"__high{i}") - F.col(f"__low{i}")) * (spot - F.floor(spot))
               for i, spot in enumerate(spots)]
    return found.select(*[F.col("__g")[c].alias(c) for c in by], "n", "mean",
                        *[x.alias(name) for x, name in zip(between, names)])


def box_stats(values: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5*IQR whiskers at actual values, outlier count and notch."""
    by = list(by)
    v = F.col(value)
    q = materialize(quantiles(values, value, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"]), "quartiles")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(*by, (F.col("q1") - 1.5 * F.col("iqr")).alias("__low"), (F.col("q3") + 1.5 * F.col("iqr")).alias("__high"))
    # The whiskers end at the outermost values inside the fences, so what is beyond a fence is beyond a whisker.
    whiskers = values.join(F.broadcast(fences), by).groupBy(*by).agg(
        F.min(F.when(v >= F.col("__low"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("__high"), v)).alias("whisker_high"),
        F.count_if((v < F.col("__low")) | (v > F.col("__high"))).alias("outliers"))
    out = q.join(whiskers, by)
    half_notch = 1.57 * F.col("iqr") / F.sqrt(F.col("n"))
    return out.select(
        *by, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outliers").cast("bigint"),
        (F.col("median") - half_notch).alias("notch_low"),
        (F.col("median") + half_notch).alias("notch_high"),
    )


def gaussian_density(values: DataFrame, value: str, by: Sequence[str], points: int = 100,
                     cut: float = 2.0) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced x per group.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation); x runs from
    min - cut*h to max + cut*h.  A group whose h is 0 or undefined gives one row
    k = 0 at its value with null density.

    This is a fast Gauss transform: each value adds its powers to the moments of
    a box of width BOX * h, and the curve is summed over the boxes, of which there
    are some hundreds whatever the number of values.  With MOMENTS powers, what a
    value within 7 h of x adds is right to one part in 10^9.
    """
    by = list(by)
    v = F.col(value)
    stats = values.groupBy(*by).agg(
        F.count(v).alias("__n"), F.stddev_samp(v).alias("__s"), F.min(v).alias("__min"), F.max(v).alias("__max"))
    stats = stats.withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    ok = F.col("__h").isNotNull() & (F.col("__h") > 0)
    stats = stats.withColumn("__x0", F.col("__min") - cut * F.col("__h")).withColumn(
        "__step", ((F.col("__max") + cut * F.col("__h")) - (F.col("__min") - cut * F.col("__h"))) / (points - 1))
    scaled = values.join(F.broadcast(stats.filter(ok).select(*by, "__min", "__h")), by).select(
        *by, ((v - F.col("__min")) / F.col("__h")).alias("__u"))
    boxed = scaled.select(*by, F.floor(F.col("__u") / BOX).alias("__box"), "__u")
    off = F.col("__u") - (F.col("__box") + 0.5) * BOX
    boxes = boxed.groupBy(*by, "__box").agg(F.array(*(F.sum(F.pow(off, F.lit(k))) / math.factorial(k)
                                                      for k in range(MOMENTS))).alias("__moments"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    placed = boxes.join(F.broadcast(stats), by).select(*by, "__box", "__moments", "__x0", "__step", "__min", "__h", "__n", grid.alias("k"))
    x = F.col("__x0") + F.col("k") * F.col("__step")
    placed = placed.withColumn("__z", (x - F.col("__min")) / F.col("__h") - (F.col("__box") + 0.5) * BOX)

    # Hermite polynomials, each from the two before it.
    start = F.struct(F.lit(0.0).alias("before"), F.lit(1.0).alias("now"), F.lit(0.0).alias("total"), F.lit(0.0).alias("k"))
    series = F.aggregate("__moments", start, lambda a, moment: F.struct(
        a["now"].alias("before"), (F.col("__z") * a["now"] - a["k"] * a["before"]).alias("now"),
        (a["total"] + a["now"] * moment).alias("total"), (a["k"] + 1).alias("k")), lambda a: a["total"])
    norm = F.col("__n") * F.col("__h") * math.sqrt(2 * math.pi)
    curve = placed.groupBy(*by, "k").agg(F.sum(F.exp(-F.col("__z") * F.col("__z") / 2) * series).alias("__sum"),
                                         F.first(norm).alias("__norm"), F.first(x).alias("x"))
    curve = curve.select(*by, F.col("k").cast("int"), "x", (F.col("__sum") / F.col("__norm")).alias("density"))
    flat = stats.filter(~ok).select(*by, F.lit(0).cast("int").alias("k"), F.col("__min").alias("x"),
                                    F.lit(None).cast("double").alias("density"))
    return curve.unionByName(flat)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, one row per column."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("e")).select("e.*")
    stats = stacked.groupBy("column_name").agg(
        F.count("v").cast("bigint").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = quantiles(stacked, "v", [0.25, 0.5, 0.75], ["column_name"], ["p25", "p50", "p75"]).drop("n", "mean")
    return stats.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def share(counts: DataFrame, count_col: str = "count", by: Sequence[str] = ()) -> DataFrame:
    """Adds ``share``: the row's count as percent of its group's total."""
    counts, keys = _grouped(counts, by)
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("__total"))
    joined = counts.join(totals, keys)
    return joined.withColumn("share", F.col(count_col) / F.col("__total") * 100).drop("__total", "__all")
