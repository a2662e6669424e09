"""Analyst queries over the cleaned postings: headline figures, breakdowns,
search, salary distributions, demand trends and the map datasets.

Each public function takes the session and the folder holding the feed
tables (plus optional parameters) and returns a DataFrame.  The ``*_of``
helpers take a cleaned postings DataFrame instead, so that other jobs can
compose them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.operators.distribution import box_stats, describe, gaussian_density, histogram, quantiles, share
from hirescope.operators.ranking import ranked, top_k_per_group, top_values, value_counts
from hirescope.operators.trend import forecast_band, forecast_errors, linear_forecast, monthly_counts, trailing_mean
from hirescope.plans.silver import artefact_dir, postings
from hirescope.plans.sql import with_cleaned
from hirescope.schema import DEFAULT_SEED, SEARCH_COLUMNS
from hirescope.functions.geo import places_of_area
from hirescope.functions.text import first_two_words
from hirescope.session import materialize
from hirescope.sources.feed import read_table


def _ci_equals(col: str, value: str) -> Column:
    """Case-insensitive equality with a parameter."""
    return F.lower(F.col(col)) == value.lower()


def _salaried(p: DataFrame) -> DataFrame:
    return p.filter(F.col("salary_mid").isNotNull())


# ---------------------------------------------------------------- headline

def eda_stats_of(p: DataFrame) -> DataFrame:
    return p.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_postings"),
        F.count_distinct("company").cast("bigint").alias("unique_companies"),
        F.count_distinct("category_label").cast("bigint").alias("unique_categories"),
        F.coalesce(F.avg("salary_min"), F.lit(0.0)).alias("avg_salary_min"),
        F.coalesce(F.avg("salary_max"), F.lit(0.0)).alias("avg_salary_max"),
        F.coalesce(F.avg("salary_is_predicted") * 100, F.lit(0.0)).alias("salary_predicted_pct"),
    )


def eda_stats(spark: SparkSession, base: str) -> DataFrame:
    """Totals, distinct companies and categories, mean salary bounds, predicted share."""
    return eda_stats_of(postings(spark, base))


def headline_average_salary(spark: SparkSession, base: str) -> DataFrame:
    """Mean of average minimum and maximum salary, rounded half up to an integer."""
    stats = eda_stats_of(postings(spark, base))
    mid = (F.col("avg_salary_min") + F.col("avg_salary_max")) / 2
    return stats.select(F.floor(mid + 0.5).cast("bigint").alias("avg_salary"))


def contract_time_counts(spark: SparkSession, base: str) -> DataFrame:
    """Postings per canonical contract time."""
    return value_counts(postings(spark, base), "contract_time").select("contract_time", F.col("count").cast("bigint"))


def contract_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Postings per canonical contract type."""
    return value_counts(postings(spark, base), "contract_type").select("contract_type", F.col("count").cast("bigint"))


def top_categories(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most frequent category labels with counts and rank."""
    return top_values(postings(spark, base), "category_label", k)


def category_distribution(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Chart data: the k most frequent category labels."""
    return top_values(postings(spark, base), "category_label", k)


def salary_describe(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of salary_min, salary_max, salary_mid."""
    return describe(postings(spark, base), ["salary_min", "salary_max", "salary_mid"])


def contract_mix_share(spark: SparkSession, base: str) -> DataFrame:
    """Percent of postings per contract time value and per contract type value."""
    p = postings(spark, base)
    stacked = p.select(F.explode(F.array(
        F.struct(F.lit("contract_time").alias("field"), F.col("contract_time").alias("value")),
        F.struct(F.lit("contract_type").alias("field"), F.col("contract_type").alias("value")),
    )).alias("e")).select("e.*")
    counts = stacked.groupBy("field", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return share(counts, "count", ["field"]).select("field", "value", "count", "share")


def top_companies_of(p: DataFrame, category: str | None = None, k: int = 10) -> DataFrame:
    rows = p.filter(F.col("company") != "")
    if category:
        rows = rows.filter(_ci_equals("category_label", category))
    return top_values(rows, "company", k)


def top_companies(spark: SparkSession, base: str, category: str | None = None, k: int = 10) -> DataFrame:
    """The k employers with most postings, optionally within one category."""
    return top_companies_of(postings(spark, base), category, k)


def salary_by_category(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Mean salary midpoint of the k categories with most salaried postings."""
    rows = _salaried(postings(spark, base)).filter(F.col("category_label") != "")
    grouped = rows.groupBy(F.col("category_label").alias("category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"), F.avg("salary_mid").alias("avg_salary"))
    return ranked(grouped, [F.desc("postings"), F.asc("category")], k)


# ---------------------------------------------------------------- search

def _found_in(cols: list[str], wanted: str, match: str = "pattern") -> Column:
    """Whether ``wanted`` occurs in one of the lower-cased columns, as a regular expression or as literal text."""
    def occurs(c: str) -> Column:
        text = F.lower(F.col(c))
        return text.contains(wanted.lower()) if match == "literal" else text.rlike(wanted.lower())

    return reduce(lambda a, b: a | b, [F.coalesce(occurs(c), F.lit(False)) for c in cols])


def search_of(p: DataFrame, location: str | None = None, role: str | None = None,
              category: str | None = None, contract_time: str | None = None, limit: int = 50,
              match: str = "pattern") -> DataFrame:
    """Rows matching every given filter, first ``limit`` in feed order.

    location, role and category are regular expressions searched in the
    lower-cased columns, or with ``match="literal"`` plain text, so that
    'c++' can be searched for; contract_time must equal the column.
    """
    preds = []
    if location:
        preds.append(_found_in(["location_display", "location_area"], location, match))
    if role:
        preds.append(_found_in(["title", "company", "description"], role, match))
    if category:
        preds.append(_found_in(["category_label"], category, match))
    if contract_time:
        preds.append(F.lower(F.col("contract_time")) == contract_time.lower())
    rows = p.filter(reduce(lambda a, b: a & b, preds)) if preds else p
    top = rows.orderBy("feed_file", "feed_line").limit(limit)
    return top.select(*SEARCH_COLUMNS)


SEARCH_DEFAULTS = dict(location="uk", role="engineer", category="it jobs", contract_time="full_time", limit=50)


def search_postings(spark: SparkSession, base: str, **params) -> DataFrame:
    """Filtered search by location, role, category and contract time."""
    return search_of(postings(spark, base), **{**SEARCH_DEFAULTS, **params})


def search_insight(spark: SparkSession, base: str, **params) -> DataFrame:
    """Rows returned by a search and their mean salary midpoint (missing bounds as 0)."""
    rows = search_postings(spark, base, **params)
    mid = (F.coalesce(F.col("salary_min"), F.lit(0.0)) + F.coalesce(F.col("salary_max"), F.lit(0.0))) / 2
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("result_count"),
                    F.coalesce(F.avg(mid), F.lit(0.0)).alias("avg_mid"))


def search_salary_bars(spark: SparkSession, base: str, **params) -> DataFrame:
    """Short title label and salary bounds in thousands for each search row."""
    rows = search_postings(spark, base, **params)
    return rows.select("job_id", first_two_words(F.col("title")).alias("label"),
                       (F.col("salary_min") / 1000).alias("min_k"), (F.col("salary_max") / 1000).alias("max_k"))


def location_suggestions(spark: SparkSession, base: str, fragment: str = "ton", k: int = 6) -> DataFrame:
    """Up to k most frequent location display values containing the fragment."""
    rows = postings(spark, base).filter(F.col("location_display") != "")
    rows = rows.filter(F.lower(F.col("location_display")).contains(fragment.lower()))
    counts = rows.groupBy("location_display").agg(F.count(F.lit(1)).cast("bigint").alias("postings"))
    return ranked(counts, [F.desc("postings"), F.asc("location_display")], k)


# ---------------------------------------------------------------- salaries

def _mids_within(p: DataFrame, lo: float, hi: float) -> DataFrame:
    return _salaried(p).filter(F.col("salary_mid").between(lo, hi))


def salary_histogram(spark: SparkSession, base: str, bins: int = 50, lo: float = 10_000, hi: float = 300_000) -> DataFrame:
    """Equal-width bins of salary midpoints within [lo, hi]."""
    return histogram(_mids_within(postings(spark, base), lo, hi).select("salary_mid"), "salary_mid", bins)


def salary_median_mean(spark: SparkSession, base: str, lo: float = 10_000, hi: float = 300_000) -> DataFrame:
    """n, median and mean salary midpoint within [lo, hi]."""
    mids = _mids_within(postings(spark, base), lo, hi)
    found = quantiles(mids, "salary_mid", [0.5], names=["median"])
    # Adds the row of an empty selection: n is 0, the rest null.
    return found.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"), F.max("median").alias("median"),
                     F.max("mean").alias("mean"))


def salary_box_by_contract(spark: SparkSession, base: str, lo: float = 10_000, hi: float = 300_000) -> DataFrame:
    """Box-plot statistics of salary midpoint per contract time."""
    mids = _mids_within(postings(spark, base), lo, hi).select("contract_time", "salary_mid")
    return box_stats(mids, "salary_mid", ["contract_time"])


def salary_density_by_category(spark: SparkSession, base: str, k: int = 8, lo: float = 10_000,
                               hi: float = 250_000, points: int = 100) -> DataFrame:
    """Gaussian density curve and quartiles of salary for the k largest categories."""
    mids = _mids_within(postings(spark, base), lo, hi).select("category_label", "salary_mid")
    largest = ranked(value_counts(mids, "category_label"), [F.desc("count"), F.asc("category_label")], k)
    # The join key set is a top-k list, so its size is bounded by k.
    kept = mids.join(F.broadcast(largest.select("category_label")), "category_label", "left_semi")
    curve = gaussian_density(kept, "salary_mid", ["category_label"], points)
    q = quantiles(kept, "salary_mid", [0.25, 0.5, 0.75], ["category_label"], ["q1", "median", "q3"])
    return curve.join(q.drop("n", "mean"), "category_label").select(
        "category_label", "k", "x", "density", "q1", "median", "q3")


def _by_flag(p: DataFrame, lo: float, hi: float) -> DataFrame:
    mids = _mids_within(p, lo, hi).filter(F.col("salary_is_predicted").isin(0, 1))
    return mids.select(F.col("salary_is_predicted").alias("flag"), "salary_mid")


def stated_vs_predicted_histogram(spark: SparkSession, base: str, bins: int = 40, lo: float = 10_000,
                                  hi: float = 250_000) -> DataFrame:
    """Per salary flag (0 stated, 1 predicted), equal-width bins of salary midpoint."""
    return histogram(_by_flag(postings(spark, base), lo, hi), "salary_mid", bins, ["flag"])


def stated_vs_predicted_medians(spark: SparkSession, base: str, lo: float = 10_000, hi: float = 250_000) -> DataFrame:
    """Median salary midpoint per salary flag."""
    mids = _by_flag(postings(spark, base), lo, hi)
    return quantiles(mids, "salary_mid", [0.5], ["flag"], ["median"]).select("flag", "n", "median")


def salary_tier_mix_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Postings per salary tier within each parsed country code, with shares."""
    counts = postings(spark, base).groupBy("country_code", "salary_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    return share(counts, "count", ["country_code"]).select("country_code", "salary_tier", "count", "share")


def salary_by_country_and_tier(spark: SparkSession, base: str) -> DataFrame:
    """Salaried postings, mean and median salary midpoint per parsed country code and tier."""
    rows = _salaried(postings(spark, base))
    found = quantiles(rows, "salary_mid", [0.5], ["country_code", "salary_tier"], ["median"])
    return found.select("country_code", "salary_tier", F.col("n").alias("postings"), "mean", "median")


def salary_tier_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Postings per salary tier and month, with the tier's share of the month."""
    rows = postings(spark, base).filter(F.col("created_month").isNotNull())
    counts = rows.groupBy(F.col("created_month").alias("month"), "salary_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))
    return share(counts, "count", ["month"]).select("month", "salary_tier", "count", "share")


def monthly_salary_median_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Median and mean salary midpoint per category and month."""
    rows = _salaried(postings(spark, base)).filter(F.col("created_month").isNotNull())
    found = quantiles(rows.withColumnRenamed("created_month", "month"), "salary_mid", [0.5], ["category_label", "month"],
                      ["median"])
    return found.select("category_label", "month", "n", "median", "mean")


def approx_salary_quartiles_by_category(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles per category (bounded memory per group)."""
    rows = _salaried(postings(spark, base))
    q = F.percentile_approx("salary_mid", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return rows.groupBy("category_label").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q")).select(
        "category_label", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def contract_mix_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Postings per (category, contract time, contract type)."""
    return postings(spark, base).groupBy("category_label", "contract_time", "contract_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))


def top_companies_by_category(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For every category, its k employers with most postings."""
    rows = postings(spark, base).filter(F.col("company") != "")
    counts = rows.groupBy("category_label", "company").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    top = top_k_per_group(counts, ["category_label"], "company", [F.desc("count"), F.asc("company")], k)
    return top.select("category_label", "rank", "company", "count")


def approx_distinct_companies_by_month(spark: SparkSession, base: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct employers per month (HyperLogLog++)."""
    rows = postings(spark, base).filter(F.col("created_month").isNotNull() & (F.col("company") != ""))
    return rows.groupBy(F.col("created_month").alias("month")).agg(
        F.approx_count_distinct("company", rsd).cast("bigint").alias("companies"))


# ---------------------------------------------------------------- trends

def demand_trend_of(p: DataFrame, category: str | None = None) -> DataFrame:
    rows = p.filter(_ci_equals("category_label", category)) if category else p
    monthly = monthly_counts(rows)
    return monthly.select(F.lit(category).cast("string").alias("category"), "month",
                          F.col("count").cast("bigint"))


def demand_trend(spark: SparkSession, base: str, categories: tuple = (None, "it jobs")) -> DataFrame:
    """Monthly posting counts, overall (category null) and per requested category."""
    p = postings(spark, base)
    return reduce(DataFrame.unionByName, [demand_trend_of(p, c) for c in categories])


def trend_rolling_average(spark: SparkSession, base: str, periods: int = 3) -> DataFrame:
    """Monthly counts with a trailing average over the last ``periods`` months with postings."""
    monthly = monthly_counts(postings(spark, base))
    return trailing_mean(monthly, periods).select("month", F.col("count").cast("bigint"), "rolling")


def hiring_forecast(spark: SparkSession, base: str, history: int = 12, horizon: int = 3) -> DataFrame:
    """Last ``history`` months and a ``horizon``-month linear-trend forecast."""
    return linear_forecast(monthly_counts(postings(spark, base)), history, horizon).select(
        "kind", F.col("step").cast("int"), "month", F.col("value").cast("bigint"))


def forecast_with_band(spark: SparkSession, base: str, history: int = 18, horizon: int = 4,
                       band: float = 0.08) -> DataFrame:
    """Chart data: counts, fitted trend, forecast and a +/- band."""
    return forecast_band(monthly_counts(postings(spark, base)), history, horizon, band)


def hiring_forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the hiring forecast on past months, overall and per category, against repeating the last count."""
    by_category = demand_trend_by_category_of(postings(spark, base)).withColumn("level", F.lit("category"))
    overall = by_category.groupBy("month").agg(F.sum("count").alias("count")).withColumns(
        {"level": F.lit("all"), "category_label": F.lit("")})
    return forecast_errors(by_category.unionByName(overall), ["level", "category_label"])


def demand_trend_by_category_of(p: DataFrame) -> DataFrame:
    return monthly_counts(p, ["category_label"]).select("category_label", "month", F.col("count").cast("bigint"))


def demand_trend_by_category(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Monthly counts of every category in one pass, written partitioned by category.

    The dashboard reads one category's folder instead of recomputing.  The
    written table is returned; the empty label, which a folder name cannot
    hold, comes back as ''.
    """
    target = target or artefact_dir(spark, base, "demand_by_category")
    demand_trend_by_category_of(postings(spark, base)).write.mode("overwrite").partitionBy(
        "category_label").parquet(target)
    # A given schema keeps the partition values as text (no type inference).
    written = spark.read.schema("month string, count bigint, category_label string").parquet(target)
    return written.select(F.coalesce(F.col("category_label"), F.lit("")).alias("category_label"), "month", "count")


# ---------------------------------------------------------------- geography

def geo_top_countries(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k delimiter-based country values with most postings, Unknown excluded."""
    rows = postings(spark, base).filter(F.col("country") != "Unknown")
    return top_values(rows, "country", k)


def geo_top_cities(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """The k location display values with most postings, empty excluded."""
    rows = postings(spark, base).filter(F.col("location_display") != "")
    return top_values(rows, "location_display", k, alias="city")


def country_intake(spark: SparkSession, base: str) -> DataFrame:
    """Postings per known country code, with name and map centre."""
    counts = value_counts(postings(spark, base), "country_code", "code")
    meta = read_table(spark, base, "country_meta")
    # No broadcast hint: the planner broadcasts the dimension when its size is
    # under the broadcast threshold and falls back to a shuffle join otherwise.
    return counts.join(meta.select("code", "name", "lat", "lon"), "code").select(
        "code", F.col("name").alias("country"), "lat", "lon", F.col("count").cast("bigint"))


CITY_LIMITS = {"US": 30, "UK": 15}


def city_intake_of(p: DataFrame, meta: DataFrame, limits: dict[str, int] = CITY_LIMITS) -> DataFrame:
    rows = p.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                    & (F.col("location_display") != "") & F.col("country_code").isin(list(limits)))
    grouped = rows.groupBy(F.col("location_display").alias("city"), F.col("country_code").alias("code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    limit = F.create_map(*[F.lit(x) for kv in sorted(limits.items()) for x in kv])[F.col("code")]
    top = top_k_per_group(grouped, ["code"], "city", [F.desc("count"), F.asc("city")], limit)
    named = top.join(meta.select("code", "name"), "code", "left")
    return named.select("city", "code", F.col("name").alias("country"), F.bround("lat", 4).alias("lat"),
                        F.bround("lon", 4).alias("lon"), "count")


def city_intake(spark: SparkSession, base: str) -> DataFrame:
    """Top US and UK towns by postings with their mean coordinates."""
    return city_intake_of(postings(spark, base), read_table(spark, base, "country_meta"))


def city_map_intensity(spark: SparkSession, base: str) -> DataFrame:
    """Each town's count scaled to 0..1 over the towns on the map."""
    towns = city_intake(spark, base)
    # city_intake holds at most 45 rows, so a window over all of them is cheap.
    everything = Window.partitionBy()
    lo, hi = F.min("count").over(everything), F.max("count").over(everything)
    intensity = F.when(hi == lo, F.lit(1.0)).otherwise((F.col("count") - lo) / (hi - lo))
    return towns.select("city", "code", "count", intensity.cast("double").alias("intensity"))


def city_map_extent(spark: SparkSession, base: str) -> DataFrame:
    """Bounding box of the towns on the map."""
    towns = city_intake(spark, base)
    return towns.agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                     F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"))


def geo_heat_grid(spark: SparkSession, base: str, limit: int | None = 2000, digits: int = 2,
                  seed: int = DEFAULT_SEED, location: str | None = None, match: str = "pattern") -> DataFrame:
    """Postings per rounded coordinate cell; at most ``limit`` cells by a seeded hash order
    (all cells when ``limit`` is None), of postings in ``location`` if it is given."""
    rows = postings(spark, base).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if location:
        rows = rows.filter(_found_in(["location_display", "location_area"], location, match))
    cells = rows.groupBy(F.bround("latitude", digits).alias("latitude"),
                         F.bround("longitude", digits).alias("longitude")).agg(
        F.count(F.lit(1)).cast("bigint").alias("job_count"))
    if limit is None:
        return cells
    order = F.xxhash64(F.lit(seed), F.col("latitude"), F.col("longitude"))
    return cells.orderBy(order, "latitude", "longitude").limit(limit)


def heat_map_by_place(spark: SparkSession, base: str, digits: int = 2) -> DataFrame:
    """Heat-map cells of every country, region and town, so that the map can be filtered by place.

    A posting counts once for each place that its location names, in any case.
    """
    rows = postings(spark, base).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    named = F.concat(F.array("location_display"), places_of_area(F.col("location_area")))
    named = F.array_distinct(F.transform(named, lambda x: F.lower(F.trim(x))))
    cells = rows.select(F.explode(named).alias("place"), F.bround("latitude", digits).alias("latitude"),
                        F.bround("longitude", digits).alias("longitude")).where("place != ''")
    return cells.groupBy("place", "latitude", "longitude").agg(F.count("*").alias("job_count"))


def fill_posting_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """A position for every posting: its own, else the median of its town's, else its country's centre.

    Only postings with both coordinates count for a town; a town is a location
    display value within a country code.
    """
    town = ["location_display", "country_code"]
    p = postings(spark, base).select("job_id", *town, "latitude", "longitude")
    own = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    placed = p.where(own & (F.col("location_display") != ""))
    middle = [quantiles(placed, c, [0.5], town, [f"town_{c}"]).drop("n", "mean") for c in ("latitude", "longitude")]
    towns = materialize(middle[0].join(middle[1], town), "towns")
    countries = read_table(spark, base, "country_meta").select(F.col("code").alias("country_code"), "lat", "lon")
    found = p.join(towns, town, "left").join(countries, "country_code", "left")
    source = (F.when(own, "own").when(F.col("town_latitude").isNotNull(), "town")
              .when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), "country").otherwise("none"))
    found = found.withColumn("source", source)

    def position(own: str, country: str) -> Column:
        return F.when(F.col("source") == "own", F.col(own)).when(F.col("source") == "town", F.col(f"town_{own}")).when(
            F.col("source") == "country", F.col(country)).alias(own)

    return found.select("job_id", position("latitude", "lat"), position("longitude", "lon"), "source")


def geo_salary_points(spark: SparkSession, base: str, lat_limit: float = 80.0, lo: float = 10_000,
                      hi: float = 200_000) -> DataFrame:
    """Postings with coordinates and salary for the salary map, colour value clipped."""
    rows = postings(spark, base).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("salary_mid").isNotNull()
        & F.col("latitude").between(-lat_limit, lat_limit))
    colour = F.least(F.greatest(F.col("salary_mid"), F.lit(lo)), F.lit(hi))
    return rows.select("job_id", "longitude", "latitude", "salary_mid", colour.alias("colour_value"))


# ---------------------------------------------------------------- samples

def hash_sample_of(p: DataFrame, n: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """n postings in the order of a seeded hash of job_id: repeatable, uniform,
    independent of partitioning."""
    order = F.xxhash64(F.lit(seed), F.col("job_id"))
    return p.select("job_id", "description").orderBy(order, "job_id").limit(n)


def hash_sample_postings(spark: SparkSession, base: str, n: int = 500, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeatable random sample of n cleaned postings (job_id, description)."""
    return hash_sample_of(postings(spark, base), n, seed)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _top_sql(key: str, alias: str, k: int, where: str = "TRUE") -> str:
    return with_cleaned(f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, {alias}) AS INTEGER) AS rank, {alias}, count
FROM (SELECT {key} AS {alias}, count(*) AS count FROM cleaned WHERE {where} GROUP BY 1)
QUALIFY rank <= {k}
""")


EDA_STATS_SQL = with_cleaned("""
SELECT count(*) AS total_postings, count(DISTINCT company) AS unique_companies,
       count(DISTINCT category_label) AS unique_categories,
       coalesce(avg(salary_min), 0.0) AS avg_salary_min, coalesce(avg(salary_max), 0.0) AS avg_salary_max,
       coalesce(avg(salary_is_predicted) * 100, 0.0) AS salary_predicted_pct
FROM cleaned
""")
HEADLINE_AVERAGE_SALARY_SQL = with_cleaned("""
SELECT CAST(floor((coalesce(avg(salary_min), 0.0) + coalesce(avg(salary_max), 0.0)) / 2 + 0.5) AS BIGINT) AS avg_salary
FROM cleaned
""")
CONTRACT_TIME_COUNTS_SQL = with_cleaned("SELECT contract_time, count(*) AS count FROM cleaned GROUP BY 1")
CONTRACT_TYPE_COUNTS_SQL = with_cleaned("SELECT contract_type, count(*) AS count FROM cleaned GROUP BY 1")
TOP_CATEGORIES_SQL = _top_sql("category_label", "category_label", 10)
CATEGORY_DISTRIBUTION_SQL = _top_sql("category_label", "category_label", 12)
TOP_COMPANIES_SQL = _top_sql("company", "company", 10, "company <> ''")
GEO_TOP_COUNTRIES_SQL = _top_sql("country", "country", 10, "country <> 'Unknown'")
GEO_TOP_CITIES_SQL = _top_sql("location_display", "city", 12, "location_display <> ''")

SALARY_DESCRIBE_SQL = with_cleaned("\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       max({c}) AS max
FROM cleaned""" for c in ("salary_min", "salary_max", "salary_mid")))

CONTRACT_MIX_SHARE_SQL = with_cleaned("""
SELECT 'contract_time' AS field, contract_time AS value, count(*) AS count,
       count(*) * 100.0 / (SELECT count(*) FROM cleaned) AS share
FROM cleaned GROUP BY contract_time
UNION ALL
SELECT 'contract_type', contract_type, count(*), count(*) * 100.0 / (SELECT count(*) FROM cleaned)
FROM cleaned GROUP BY contract_type
""")

SALARY_BY_CATEGORY_SQL = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY postings DESC, category) AS INTEGER) AS rank, category, postings, avg_salary
FROM (SELECT category_label AS category, count(*) AS postings, avg(salary_mid) AS avg_salary
      FROM cleaned WHERE salary_mid IS NOT NULL AND category_label <> '' GROUP BY 1)
QUALIFY rank <= 10
""")

_SEARCH_BODY = """
SELECT job_id, title, company, location_display, contract_time, contract_type, salary_min, salary_max,
       salary_is_predicted, category_label, redirect_url, created, latitude, longitude
FROM cleaned
WHERE (regexp_matches(lower(location_display), 'uk') OR regexp_matches(lower(location_area), 'uk'))
  AND (regexp_matches(lower(title), 'engineer') OR regexp_matches(lower(company), 'engineer')
       OR regexp_matches(lower(description), 'engineer'))
  AND regexp_matches(lower(category_label), 'it jobs')
  AND lower(contract_time) = 'full_time'
ORDER BY feed_file, feed_line
LIMIT 50
"""
SEARCH_POSTINGS_SQL = with_cleaned(_SEARCH_BODY)
SEARCH_INSIGHT_SQL = with_cleaned(f"""
SELECT count(*) AS result_count,
       coalesce(avg((coalesce(salary_min, 0) + coalesce(salary_max, 0)) / 2), 0.0) AS avg_mid
FROM ({_SEARCH_BODY})
""")
SEARCH_SALARY_BARS_SQL = with_cleaned(f"""
SELECT job_id, array_to_string(string_split(title, ' ')[1:2], ' ') AS label,
       salary_min / 1000 AS min_k, salary_max / 1000 AS max_k
FROM ({_SEARCH_BODY})
""")

LOCATION_SUGGESTIONS_SQL = with_cleaned("""
SELECT CAST(row_number() OVER (ORDER BY postings DESC, location_display) AS INTEGER) AS rank, location_display, postings
FROM (SELECT location_display, count(*) AS postings FROM cleaned
      WHERE location_display <> '' AND contains(lower(location_display), 'ton') GROUP BY 1)
QUALIFY rank <= 6
""")


def _histogram_sql(bins: int, lo: float, hi: float, by_flag: bool) -> str:
    flag = "salary_is_predicted" if by_flag else "0"
    keep = "AND salary_is_predicted IN (0, 1)" if by_flag else ""
    out_flag = "CAST(s.flag AS INTEGER) AS flag, " if by_flag else ""
    return with_cleaned(f"""
, vals AS (
  SELECT {flag} AS flag, salary_mid AS v FROM cleaned
  WHERE salary_mid IS NOT NULL AND salary_mid BETWEEN {lo} AND {hi} {keep}
), stats AS (
  SELECT flag,
         CASE WHEN max(v) > min(v) THEN min(v) ELSE min(v) - 0.5 END AS lo,
         CASE WHEN max(v) > min(v) THEN max(v) ELSE max(v) + 0.5 END AS hi
  FROM vals GROUP BY flag
), edges AS (
  SELECT s.flag, b.i, s.lo + b.i * ((s.hi - s.lo) / {bins}) AS lower,
         CASE WHEN b.i = {bins - 1} THEN s.hi ELSE s.lo + (b.i + 1) * ((s.hi - s.lo) / {bins}) END AS upper
  FROM stats s, (SELECT range AS i FROM range({bins})) b
)
SELECT {out_flag.replace('s.flag', 'e.flag')}CAST(e.i AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM vals v WHERE v.flag = e.flag AND v.v >= e.lower
          AND (v.v < e.upper OR (e.i = {bins - 1} AND v.v <= e.upper))) AS count
FROM edges e
""")


SALARY_HISTOGRAM_SQL = _histogram_sql(50, 10000, 300000, False)
STATED_VS_PREDICTED_HISTOGRAM_SQL = _histogram_sql(40, 10000, 250000, True)

SALARY_MEDIAN_MEAN_SQL = with_cleaned("""
SELECT count(*) AS n, median(salary_mid) AS median, avg(salary_mid) AS mean
FROM cleaned WHERE salary_mid IS NOT NULL AND salary_mid BETWEEN 10000 AND 300000
""")
STATED_VS_PREDICTED_MEDIANS_SQL = with_cleaned("""
SELECT CAST(salary_is_predicted AS INTEGER) AS flag, count(*) AS n, median(salary_mid) AS median
FROM cleaned WHERE salary_mid IS NOT NULL AND salary_mid BETWEEN 10000 AND 250000 AND salary_is_predicted IN (0, 1)
GROUP BY 1
""")

SALARY_BOX_BY_CONTRACT_SQL = with_cleaned("""
, vals AS (
  SELECT contract_time, salary_mid AS v FROM cleaned WHERE salary_mid IS NOT NULL AND salary_mid BETWEEN 10000 AND 300000
), q AS (
  SELECT contract_time, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY contract_time
), w AS (
  SELECT q.contract_time, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
         max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
  FROM vals JOIN q USING (contract_time) GROUP BY q.contract_time
)
SELECT q.contract_time, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM vals x WHERE x.contract_time = q.contract_time
          AND (x.v < w.whisker_low OR x.v > w.whisker_high)) AS outliers,
       median - 1.57 * (q3 - q1) / sqrt(n) AS notch_low, median + 1.57 * (q3 - q1) / sqrt(n) AS notch_high
FROM q JOIN w USING (contract_time)
""")

SALARY_TIER_MIX_BY_COUNTRY_SQL = with_cleaned("""
SELECT country_code, salary_tier, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY country_code) AS share
FROM cleaned GROUP BY country_code, salary_tier
""")
MONTHLY_SALARY_MEDIAN_BY_CATEGORY_SQL = with_cleaned("""
SELECT category_label, created_month AS month, count(*) AS n, median(salary_mid) AS median, avg(salary_mid) AS mean
FROM cleaned WHERE salary_mid IS NOT NULL AND created_month IS NOT NULL GROUP BY 1, 2
""")
CONTRACT_MIX_BY_CATEGORY_SQL = with_cleaned("""
SELECT category_label, contract_time, contract_type, count(*) AS count FROM cleaned GROUP BY 1, 2, 3
""")
TOP_COMPANIES_BY_CATEGORY_SQL = with_cleaned("""
SELECT category_label, CAST(row_number() OVER (PARTITION BY category_label ORDER BY count DESC, company) AS INTEGER)
         AS rank, company, count
FROM (SELECT category_label, company, count(*) AS count FROM cleaned WHERE company <> '' GROUP BY 1, 2)
QUALIFY rank <= 10
""")
DEMAND_TREND_SQL = with_cleaned("""
SELECT CAST(NULL AS VARCHAR) AS category, created_month AS month, count(*) AS count
FROM cleaned WHERE created_month IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'it jobs', created_month, count(*)
FROM cleaned WHERE created_month IS NOT NULL AND lower(category_label) = 'it jobs' GROUP BY 2
""")
DEMAND_TREND_BY_CATEGORY_SQL = with_cleaned("""
SELECT category_label, created_month AS month, count(*) AS count FROM cleaned WHERE created_month IS NOT NULL GROUP BY 1, 2
""")
TREND_ROLLING_AVERAGE_SQL = with_cleaned("""
SELECT month, count, avg(count) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling
FROM (SELECT created_month AS month, count(*) AS count FROM cleaned WHERE created_month IS NOT NULL GROUP BY 1)
""")
HIRING_FORECAST_SQL = with_cleaned("""
, monthly AS (
  SELECT created_month AS month, count(*) AS count FROM cleaned WHERE created_month IS NOT NULL GROUP BY 1
), hist AS (
  SELECT month, count, row_number() OVER (ORDER BY month) - 1 AS x
  FROM (SELECT * FROM monthly ORDER BY month DESC LIMIT 12)
), fit AS (
  SELECT count(*) AS n, regr_slope(count, x) AS slope, regr_intercept(count, x) AS intercept, max(month) AS last_month
  FROM hist
)
SELECT 'history' AS kind, CAST(x AS INTEGER) AS step, month, CAST(count AS BIGINT) AS value FROM hist
UNION ALL
SELECT 'forecast', CAST(n + i AS INTEGER),
       strftime(strptime(last_month || '-01', '%Y-%m-%d') + to_months(CAST(i + 1 AS INTEGER)), '%Y-%m'),
       CASE WHEN n >= 2 THEN CAST(trunc(slope * (n + i) + intercept) AS BIGINT) END
FROM fit, range(3) t(i) WHERE last_month IS NOT NULL
""")
FORECAST_WITH_BAND_SQL = with_cleaned("""
, monthly AS (
  SELECT created_month AS month, count(*) AS count FROM cleaned WHERE created_month IS NOT NULL GROUP BY 1
), hist AS (
  SELECT month, count, row_number() OVER (ORDER BY month) - 1 AS x
  FROM (SELECT * FROM monthly ORDER BY month DESC LIMIT 18)
), fit AS (
  SELECT count(*) AS n, regr_slope(count, x) AS slope, regr_intercept(count, x) AS intercept FROM hist
), rows AS (
  SELECT CAST(x AS INTEGER) AS step, month AS label, CAST(count AS BIGINT) AS actual,
         CASE WHEN n >= 2 THEN slope * x + intercept END AS trend,
         CASE WHEN n >= 2 AND x = n - 1 THEN CAST(count AS BIGINT) END AS forecast
  FROM hist, fit
  UNION ALL
  SELECT CAST(n + i - 1 AS INTEGER), 'Forecast+' || CAST(i AS VARCHAR), NULL, NULL,
         CASE WHEN n >= 2 THEN CAST(trunc(slope * (n + i - 1) + intercept) AS BIGINT) END
  FROM fit, range(1, 5) t(i) WHERE n > 0
)
SELECT step, label, actual, trend, forecast, forecast * 0.92 AS low, forecast * 1.08 AS high FROM rows
""")

COUNTRY_INTAKE_SQL = with_cleaned("""
SELECT m.code, m.name AS country, m.lat, m.lon, c.count
FROM (SELECT country_code AS code, count(*) AS count FROM cleaned GROUP BY 1) c JOIN country_meta m ON m.code = c.code
""")
_CITY_BODY = """
SELECT city, code, m.name AS country, round(g.mean_lat, 4) AS lat, round(g.mean_lon, 4) AS lon, count
FROM (
  SELECT location_display AS city, country_code AS code, count(*) AS count, avg(latitude) AS mean_lat,
         avg(longitude) AS mean_lon
  FROM cleaned
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND location_display <> '' AND country_code IN ('US', 'UK')
  GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY count DESC, city)
          <= CASE code WHEN 'US' THEN 30 ELSE 15 END
) g LEFT JOIN country_meta m USING (code)
"""
CITY_INTAKE_SQL = with_cleaned(_CITY_BODY)
CITY_MAP_INTENSITY_SQL = with_cleaned(f"""
SELECT city, code, count,
       CASE WHEN max(count) OVER () = min(count) OVER () THEN 1.0
            ELSE (count - min(count) OVER ()) * 1.0 / (max(count) OVER () - min(count) OVER ()) END AS intensity
FROM ({_CITY_BODY})
""")
CITY_MAP_EXTENT_SQL = with_cleaned(f"""
SELECT min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon FROM ({_CITY_BODY})
""")
GEO_SALARY_POINTS_SQL = with_cleaned("""
SELECT job_id, longitude, latitude, salary_mid, least(greatest(salary_mid, 10000), 200000) AS colour_value
FROM cleaned
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND salary_mid IS NOT NULL AND latitude BETWEEN -80 AND 80
""")

SALARY_BY_COUNTRY_AND_TIER_SQL = with_cleaned("""
SELECT country_code, salary_tier, count(*) AS postings, avg(salary_mid) AS mean, median(salary_mid) AS median
FROM cleaned WHERE salary_mid IS NOT NULL GROUP BY 1, 2
""")

SALARY_TIER_BY_MONTH_SQL = with_cleaned("""
SELECT created_month AS month, salary_tier, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY created_month) AS share
FROM cleaned WHERE created_month IS NOT NULL GROUP BY 1, 2
""")

HEAT_MAP_BY_PLACE_SQL = with_cleaned(r"""
, named AS (
  SELECT latitude, longitude, list_distinct(list_transform(list_concat([location_display],
    CASE WHEN NOT starts_with(location_area, '[') THEN string_split(location_area, '›')
         WHEN regexp_full_match(location_area, '\[\s*(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*\s*,?\s*\]')
         THEN list_transform(regexp_extract_all(location_area, '''[^'']*''|"[^"]*"'), lambda e: e[2:-2])
         ELSE [] END), lambda p: lower(trim(p)))) AS places
  FROM cleaned WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT place, round_even(latitude::DECIMAL(18, 12), 2)::DOUBLE AS latitude,
       round_even(longitude::DECIMAL(18, 12), 2)::DOUBLE AS longitude, count(*) AS job_count
FROM (SELECT latitude, longitude, unnest(places) AS place FROM named) WHERE place <> '' GROUP BY 1, 2, 3
""")

HIRING_FORECAST_BACKTEST_SQL = with_cleaned("""
, series AS (
  SELECT 'all' AS level, '' AS category_label, created_month AS month, count(*) AS n
  FROM cleaned WHERE created_month IS NOT NULL GROUP BY 3
  UNION ALL
  SELECT 'category', category_label, created_month, count(*) FROM cleaned WHERE created_month IS NOT NULL GROUP BY 2, 3
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY level, category_label ORDER BY month) AS i FROM series
), fits AS (
  SELECT e.level, e.category_label, e.i, e.n AS last, regr_slope(h.n, h.i) AS slope, regr_intercept(h.n, h.i) AS intercept
  FROM placed e JOIN placed h ON h.level = e.level AND h.category_label = e.category_label AND h.i BETWEEN e.i - 11 AND e.i
  WHERE e.i >= 12 GROUP BY ALL
), compared AS (
  SELECT f.level, f.category_label, CAST(a.i - f.i AS INTEGER) AS step, a.n AS actual, f.last, slope * a.i + intercept AS v
  FROM fits f JOIN placed a ON a.level = f.level AND a.category_label = f.category_label AND a.i BETWEEN f.i + 1 AND f.i + 3
), whole AS (
  SELECT *, CASE WHEN abs(v - round(v)) < 0.000001 THEN round(v) ELSE trunc(v) END AS forecast FROM compared
)
SELECT level, category_label, step, count(*) AS forecasts, avg(abs(forecast - actual)) AS mae,
       avg(abs(last - actual)) AS naive_mae,
       avg(CASE WHEN 100 * actual BETWEEN 92 * forecast AND 108 * forecast THEN 1.0 ELSE 0.0 END) AS in_band
FROM whole GROUP BY 1, 2, 3
""")

FILL_POSTING_COORDINATES_SQL = with_cleaned(""",
towns AS (
  SELECT location_display, country_code, median(latitude) AS lat, median(longitude) AS lon FROM cleaned
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND location_display <> '' GROUP BY ALL
)
SELECT job_id,
  CASE source WHEN 'own' THEN latitude WHEN 'town' THEN town_lat WHEN 'country' THEN country_lat END AS latitude,
  CASE source WHEN 'own' THEN longitude WHEN 'town' THEN town_lon WHEN 'country' THEN country_lon END AS longitude, source
FROM (SELECT c.job_id, c.latitude, c.longitude, t.lat AS town_lat, t.lon AS town_lon, m.lat AS country_lat, m.lon AS country_lon,
        CASE WHEN c.latitude IS NOT NULL AND c.longitude IS NOT NULL THEN 'own' WHEN t.lat IS NOT NULL THEN 'town'
             WHEN m.lat IS NOT NULL THEN 'country' ELSE 'none' END AS source
      FROM cleaned c LEFT JOIN towns t ON t.location_display = c.location_display AND t.country_code = c.country_code
      LEFT JOIN country_meta m ON m.code = c.country_code)
""")
