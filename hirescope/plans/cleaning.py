"""Jobs over the cleaning itself: the cleaned table, its parts and its quality.

Every function takes the Spark session and the folder holding the feed
tables and returns a DataFrame.  They read the cleaned postings table that
:mod:`hirescope.plans.silver` builds once per feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.operators.clean import clean_rows, rejected_values
from hirescope.operators.dedup import PLACE, feed_rows, first_rows, rows_at
from hirescope.operators.history import record_versions, with_row_before
from hirescope.plans.silver import artefact_dir, postings, quality
from hirescope.plans.sql import CLEANED_POSTINGS_SQL, with_cleaned
from hirescope.functions.text import collapse_ws, title_case
from hirescope.schema import FEED_ORDER, SILVER_SCHEMA, TEXT_COLUMNS
from hirescope.session import materialize
from hirescope.sources.feed import postings_raw


def clean_postings(spark: SparkSession, base: str) -> DataFrame:
    """The analysis-ready postings table: one row per surviving posting."""
    return postings(spark, base)


def dedup_postings(spark: SparkSession, base: str) -> DataFrame:
    """Which feed row survives for each kept posting (job_id, feed_file, feed_line)."""
    return postings(spark, base).select("job_id", "feed_file", "feed_line")


def normalise_posting_text(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned text columns of each kept posting."""
    return postings(spark, base).select("job_id", *TEXT_COLUMNS)


def parse_posting_dates(spark: SparkSession, base: str) -> DataFrame:
    """Posting time (UTC) with its date, month and year."""
    return postings(spark, base).select("job_id", "created", "created_date", "created_month", "created_year")


def clean_posting_salaries(spark: SparkSession, base: str) -> DataFrame:
    """Checked salary bounds, midpoint, range, predicted flag and tier."""
    return postings(spark, base).select(
        "job_id", "salary_min", "salary_max", "salary_mid", "salary_range", "salary_is_predicted", "salary_tier")


def clean_posting_geo(spark: SparkSession, base: str) -> DataFrame:
    """Checked coordinates of each kept posting."""
    return postings(spark, base).select("job_id", "latitude", "longitude")


def normalise_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Canonical contract time and type of each kept posting."""
    return postings(spark, base).select("job_id", "contract_time", "contract_type")


def posting_features(spark: SparkSession, base: str) -> DataFrame:
    """Description length, delimiter country and parsed country code."""
    return postings(spark, base).select("job_id", "desc_length", "country", "country_code")


def clean_quality_counters(spark: SparkSession, base: str) -> DataFrame:
    """Rows in and out of deduplication and validity counts of one cleaning run."""
    return quality(spark, base)


def dataset_health(spark: SparkSession, base: str) -> DataFrame:
    """Health check: status and number of cleaned postings."""
    return postings(spark, base).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit("ok").alias("status"), "rows")


def null_counts_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Null values per column of the cleaned table, in one pass."""
    table = postings(spark, base)
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in SILVER_SCHEMA])
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                     F.col(c).cast("bigint").alias("null_count")) for c, t in SILVER_SCHEMA]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_adref_report(spark: SparkSession, base: str) -> DataFrame:
    """Ad references used by several job_ids in the raw feed, and which one was kept."""
    raw = postings_raw(spark, base).filter(F.col("adref").isNotNull())
    shared = raw.groupBy("adref").agg(
        F.count_distinct("job_id").alias("job_ids"), F.count(F.lit(1)).alias("raw_rows"),
    ).filter(F.col("job_ids") >= 2)
    kept = postings(spark, base).filter(F.col("adref").isNotNull()).select("adref", F.col("job_id").alias("kept_job_id"))
    return shared.join(kept, "adref", "left").select(
        "adref", F.col("job_ids").cast("bigint"), F.col("raw_rows").cast("bigint"), "kept_job_id")


def company_repost_share(spark: SparkSession, base: str) -> DataFrame:
    """Per employer (company text cleaned as in the postings table): raw feed rows
    (exact copies once), distinct job_ids, and the share of rows that repeat a
    job_id seen before; a feed-quality signal for employers that re-post."""
    raw = postings_raw(spark, base)
    rows = raw.groupBy("feed_file", "feed_line").agg(F.first("job_id").alias("job_id"),
                                                     F.first("company").alias("company"))
    named = rows.select("job_id", title_case(collapse_ws(F.col("company"))).alias("company"))
    per = named.groupBy("company").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                       F.count_distinct("job_id").cast("bigint").alias("job_ids"))
    return per.select("company", "rows", "job_ids",
                      ((F.col("rows") - F.col("job_ids")) / F.col("rows")).alias("repost_share"))


def repost_delay_by_category(spark: SparkSession, base: str) -> DataFrame:
    """How long after a posting's first feed row its re-posts arrive, per category.

    Per job_id (exact copies of a row counted once): the rows after the
    first in feed order are re-posts, and each one's delay is its fetch time
    minus the first row's, in days.  The category is the first row's,
    cleaned as in the postings table.  Everything is aggregated per job_id
    (no join back to the rows), so a job_id re-posted very often adds no hot
    partition.  Columns: category_label, reposted_jobs, reposts,
    mean_delay_days, max_delay_days.
    """
    raw = postings_raw(spark, base)
    rows = raw.groupBy("feed_file", "feed_line").agg(
        F.first("job_id").alias("job_id"), F.first("category_label").alias("category_label"),
        F.first("fetched_at").alias("fetched_at"))
    seconds = F.unix_micros(F.col("fetched_at")) / 1_000_000
    order = F.struct("feed_file", "feed_line")
    per_job = rows.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(seconds).alias("total"), F.max(seconds).alias("latest"),
        F.min_by(seconds, order).alias("first"), F.min_by(F.col("category_label"), order).alias("category_label"),
    ).filter(F.col("n") > 1)
    per_job = per_job.select(
        title_case(collapse_ws(F.col("category_label"))).alias("category_label"),
        (F.col("n") - 1).alias("reposts"),
        ((F.col("total") - F.col("n") * F.col("first")) / 86400).alias("delay_days"),
        ((F.col("latest") - F.col("first")) / 86400).alias("max_days"))
    return per_job.groupBy("category_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("reposted_jobs"), F.sum("reposts").cast("bigint").alias("reposts"),
        (F.sum("delay_days") / F.sum("reposts")).alias("mean_delay_days"), F.max("max_days").alias("max_delay_days"))


def _written(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def recover_postings_without_adref(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Postings that the cleaning drops only because they have no ad reference, cleaned and written as a table.

    Of all postings without one, the cleaned table keeps the first.  These are
    the others, with the same columns, so the two tables can be read together.
    """
    raw = postings_raw(spark, base)
    unnamed = materialize(first_rows(raw).where(F.col("adref").isNull()), "first_rows")
    place = F.struct(*FEED_ORDER)
    others = unnamed.where(place != unnamed.select(F.min(place)).scalar())
    return _written(clean_rows(rows_at(feed_rows(raw), others)),
                    target or artefact_dir(spark, base, "postings_without_adref"))


def quarantine_bad_values(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Source values of the cleaned postings that the cleaning threw away, with the reason, written as a table."""
    fields = ["created", "salary_min", "salary_max", "latitude", "longitude", "contract_time", "contract_type"]
    rows = rows_at(postings_raw(spark, base).select(*PLACE, *fields), postings(spark, base))
    return _written(rejected_values(rows), target or artefact_dir(spark, base, "rejected_values"))


#: A re-post that differs in one of these is a new version of its posting.
VERSION_COLUMNS = ("title", "company", "location_display", "description", "category_label", "contract_time",
                   "contract_type", "salary_min", "salary_max")


def posting_change_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every version of every posting across its re-posts: validity, changed columns and salary, written as a table.

    All feed rows count, also those of postings that the cleaned table leaves out.
    """
    rows = clean_rows(postings_raw(spark, base), keep=["fetched_at"])
    versions = record_versions(rows, "job_id", VERSION_COLUMNS, "fetched_at", keep=["salary_min", "salary_max"])
    return _written(versions, target or artefact_dir(spark, base, "posting_versions"))


def repost_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per category, how many re-posts raise or lower a posting's salary midpoint, and by how much on average.

    Every feed row after the first of its job_id is a re-post, compared with the row just before it.
    """
    rows = clean_rows(postings_raw(spark, base)).select(
        F.struct("job_id").alias("record"), F.struct(*FEED_ORDER).alias("place"), F.struct("category_label", "salary_mid").alias("state"))
    reposts = with_row_before(rows.distinct()).where("before is not null")
    change = F.col("state.salary_mid") / F.col("before.salary_mid") - 1
    changes = reposts.select("state.category_label", change.alias("change"))
    up, down = F.col("change") > 0, F.col("change") < 0
    return changes.groupBy("category_label").agg(
        F.count("*").alias("reposts"), F.count("change").alias("compared"), F.count_if(up).alias("raised"),
        F.count_if(down).alias("lowered"), F.avg(F.when(up, F.col("change"))).alias("mean_raise"),
        F.avg(F.when(down, F.col("change"))).alias("mean_cut"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CLEAN_POSTINGS_SQL = with_cleaned("SELECT * FROM cleaned")
DEDUP_POSTINGS_SQL = with_cleaned("SELECT job_id, feed_file, feed_line FROM cleaned")
NORMALISE_POSTING_TEXT_SQL = with_cleaned(
    "SELECT job_id, title, company, location_display, location_area, description, category_label, category_tag "
    "FROM cleaned")
PARSE_POSTING_DATES_SQL = with_cleaned(
    "SELECT job_id, created, created_date, created_month, created_year FROM cleaned")
CLEAN_POSTING_SALARIES_SQL = with_cleaned(
    "SELECT job_id, salary_min, salary_max, salary_mid, salary_range, salary_is_predicted, salary_tier FROM cleaned")
CLEAN_POSTING_GEO_SQL = with_cleaned("SELECT job_id, latitude, longitude FROM cleaned")
NORMALISE_CONTRACTS_SQL = with_cleaned("SELECT job_id, contract_time, contract_type FROM cleaned")
POSTING_FEATURES_SQL = with_cleaned("SELECT job_id, desc_length, country, country_code FROM cleaned")
DATASET_HEALTH_SQL = with_cleaned("SELECT 'ok' AS status, count(*) AS rows FROM cleaned")

CLEAN_QUALITY_COUNTERS_SQL = with_cleaned("""
SELECT
  (SELECT count(*) FROM postings_raw) AS rows_in,
  (SELECT count(*) FROM (
     SELECT CASE WHEN job_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                 THEN NULL ELSE job_id END AS k
     FROM postings_raw GROUP BY k)) AS rows_after_job_id,
  count(*) AS rows_out,
  count(*) FILTER (WHERE created IS NULL) AS null_created,
  count(*) FILTER (WHERE salary_mid IS NOT NULL) AS valid_salaries,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS valid_coordinates
FROM cleaned
""")

NULL_COUNTS_BY_COLUMN_SQL = with_cleaned("\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, '{kind}' AS data_type, count(*) FILTER (WHERE {name} IS NULL) AS null_count "
    f"FROM cleaned" for name, kind in SILVER_SCHEMA))

DUPLICATE_ADREF_REPORT_SQL = with_cleaned("""
, tokens AS (
  SELECT
    CASE WHEN job_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE job_id END AS job_id,
    CASE WHEN adref IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE adref END AS adref
  FROM postings_raw
), shared AS (
  SELECT adref, count(DISTINCT job_id) AS job_ids, count(*) AS raw_rows
  FROM tokens WHERE adref IS NOT NULL GROUP BY adref HAVING count(DISTINCT job_id) >= 2
)
SELECT s.adref, s.job_ids, s.raw_rows, c.job_id AS kept_job_id
FROM shared s LEFT JOIN cleaned c ON c.adref = s.adref
""")

COMPANY_REPOST_SHARE_SQL = """
WITH rows AS (
  SELECT feed_file, feed_line,
         any_value(CASE WHEN job_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                        THEN NULL ELSE job_id END) AS job_id,
         any_value(CASE WHEN company IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                        THEN NULL ELSE company END) AS company
  FROM postings_raw GROUP BY feed_file, feed_line
), named AS (
  SELECT job_id,
         array_to_string(list_transform(regexp_extract_all(
           trim(regexp_replace(coalesce(company, ''), '[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g')),
           '(\\pL+|\\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS company
  FROM rows
)
SELECT company, count(*) AS rows, count(DISTINCT job_id) AS job_ids,
       (count(*) - count(DISTINCT job_id)) / count(*) AS repost_share
FROM named GROUP BY company
"""

REPOST_DELAY_BY_CATEGORY_SQL = r"""
WITH rows AS (
  SELECT feed_file, feed_line,
         any_value(CASE WHEN job_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                        THEN NULL ELSE job_id END) AS job_id,
         any_value(CASE WHEN category_label IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
                        THEN NULL ELSE category_label END) AS category_label,
         any_value(epoch_us(fetched_at)) / 1000000.0 AS t
  FROM postings_raw GROUP BY feed_file, feed_line
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY feed_file, feed_line) AS rn,
         first_value(t) OVER (PARTITION BY job_id ORDER BY feed_file, feed_line) AS t0,
         first_value(category_label) OVER (PARTITION BY job_id ORDER BY feed_file, feed_line) AS c0
  FROM rows
), later AS (
  SELECT job_id,
         array_to_string(list_transform(regexp_extract_all(
           trim(regexp_replace(coalesce(c0, ''), '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')),
           '(\pL+|\PL+)'), lambda w: upper(w[1]) || lower(w[2:])), '') AS category_label,
         (t - t0) / 86400 AS delay
  FROM ranked WHERE rn > 1
)
SELECT category_label, count(DISTINCT job_id) AS reposted_jobs, count(*) AS reposts,
       avg(delay) AS mean_delay_days, max(delay) AS max_delay_days
FROM later GROUP BY category_label
"""

_NO_VALUE = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"

QUARANTINE_BAD_VALUES_SQL = with_cleaned(f"""
, pairs AS (
  SELECT DISTINCT c.job_id, c.feed_file, c.feed_line, u.*
  FROM cleaned c JOIN postings_raw r ON r.feed_file = c.feed_file AND r.feed_line = c.feed_line,
  LATERAL (VALUES
    ('created', r.created, c.created IS NULL, NULL, NULL),
    ('salary_min', r.salary_min, TRUE, 5000, 500000), ('salary_max', r.salary_max, TRUE, 5000, 800000),
    ('latitude', r.latitude, TRUE, -90, 90), ('longitude', r.longitude, TRUE, -180, 180),
    ('contract_time', r.contract_time, c.contract_time = 'unknown', NULL, NULL),
    ('contract_type', r.contract_type, c.contract_type = 'unknown', NULL, NULL)
  ) u(field, value, bad, low, high)
  WHERE u.value NOT IN {_NO_VALUE}
), judged AS (
  SELECT *, CASE WHEN isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS number FROM pairs
)
SELECT job_id, field, value,
       CASE WHEN starts_with(field, 'contract') THEN 'unknown_word' WHEN low IS NULL OR number IS NULL THEN 'unreadable'
            ELSE 'out_of_range' END AS reason, feed_file, feed_line
FROM judged WHERE bad AND (low IS NULL OR number IS NULL OR number NOT BETWEEN low AND high)
""")

# The cleaning statement without its two deduplication steps, or with the second one turned round.
_FIRST_STEP, _SECOND_STEP, _REST = CLEANED_POSTINGS_SQL.split("WHERE rn = 1")

RECOVER_POSTINGS_WITHOUT_ADREF_SQL = (
    _FIRST_STEP + "WHERE rn = 1" + _SECOND_STEP + "WHERE rn > 1 AND adref IS NULL" + _REST)

POSTING_CHANGE_HISTORY_SQL = f"""
WITH cleaned AS MATERIALIZED ({_FIRST_STEP + _SECOND_STEP + _REST}
), times AS (
  SELECT DISTINCT feed_file, feed_line, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM postings_raw
), compared AS (
  SELECT c.*, t.fetched_at, row_number() OVER w AS i, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in VERSION_COLUMNS)}
  FROM (SELECT DISTINCT * FROM cleaned) c JOIN times t USING (feed_file, feed_line)
  WINDOW w AS (PARTITION BY job_id ORDER BY feed_file, feed_line)
), marked AS (
  SELECT *, CASE WHEN i = 1 THEN [] ELSE list_filter([
    {", ".join(f"CASE WHEN {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in sorted(VERSION_COLUMNS))}
  ], lambda x: x IS NOT NULL) END AS changed FROM compared
)
SELECT job_id, CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from,
       lead(fetched_at) OVER w AS valid_to, changed, salary_min, salary_max
FROM marked WHERE i = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY job_id ORDER BY feed_file, feed_line)
"""

REPOST_PRICE_CHANGES_SQL = f"""
WITH cleaned AS MATERIALIZED ({_FIRST_STEP + _SECOND_STEP + _REST}
), steps AS (
  SELECT category_label, salary_mid, lag(salary_mid) OVER w AS old, row_number() OVER w AS i
  FROM (SELECT DISTINCT job_id, feed_file, feed_line, category_label, salary_mid FROM cleaned)
  WINDOW w AS (PARTITION BY job_id ORDER BY feed_file, feed_line)
)
SELECT category_label, count(*) AS reposts, count(salary_mid - old) AS compared,
       count(*) FILTER (salary_mid > old) AS raised, count(*) FILTER (salary_mid < old) AS lowered,
       avg(salary_mid / old - 1) FILTER (salary_mid > old) AS mean_raise,
       avg(salary_mid / old - 1) FILTER (salary_mid < old) AS mean_cut
FROM steps WHERE i > 1 GROUP BY category_label
"""
