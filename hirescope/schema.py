"""Column lists, value rules and constants shared by every job.

The raw feed carries 18 source columns as text plus the harvest bookkeeping
columns; the cleaned ("silver") postings table has 29 typed columns.
"""

from __future__ import annotations

# The 18 columns of a harvested postings CSV, in source order.
SOURCE_COLUMNS = (
    "job_id", "title", "company", "location_display", "location_area",
    "description", "created", "contract_time", "contract_type",
    "salary_min", "salary_max", "salary_is_predicted", "redirect_url",
    "category_label", "category_tag", "latitude", "longitude", "adref",
)

# Bookkeeping columns the harvester adds to every feed row.
FEED_COLUMNS = ("feed_file", "feed_line", "fetched_at")

# Text values that mean "missing" in the feed (exact match, no trimming).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Text columns: nulls become '', whitespace is collapsed.
TEXT_COLUMNS = (
    "title", "company", "location_display", "location_area",
    "description", "category_label", "category_tag",
)
# Of those, the display fields that are title-cased.
TITLE_CASE_COLUMNS = ("title", "company", "location_display", "category_label")

# Salary bounds: values outside become null, the edges stay.
SALARY_MIN_BOUNDS = (5_000.0, 500_000.0)
SALARY_MAX_BOUNDS = (5_000.0, 800_000.0)

# Coordinate bounds per axis.
LATITUDE_BOUNDS = (-90.0, 90.0)
LONGITUDE_BOUNDS = (-180.0, 180.0)

# Salary tiers by salary midpoint: below 30,000 Entry; 30,000 to 60,000
# inclusive Mid; above 60,000 up to 100,000 inclusive Senior; above 100,000
# Executive; null Unknown.
ENTRY_BELOW = 30_000.0
MID_UP_TO = 60_000.0
SENIOR_UP_TO = 100_000.0
UNKNOWN_TIER = "Unknown"

# Canonical contract values: lower-cased, trimmed input -> canonical value.
CONTRACT_TIME_MAP = {
    "full_time": "full_time", "fulltime": "full_time", "full time": "full_time",
    "part_time": "part_time", "parttime": "part_time", "part time": "part_time",
}
CONTRACT_TYPE_MAP = {
    "permanent": "permanent", "perm": "permanent",
    "contract": "contract", "contractor": "contract",
    "temporary": "temporary", "temp": "temporary",
}
UNKNOWN_CONTRACT = "unknown"

# Accepted layouts of the created text, after trimming; all read as UTC.
CREATED_LAYOUTS = (
    "yyyy-MM-ddTHH:mm:ssZ",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)

# Delimiter of area paths such as 'US › Texas › Austin'.
AREA_DELIMITER = "›"
UNKNOWN_COUNTRY = "Unknown"

# The cleaned postings table: (name, Spark type) in table order.
SILVER_SCHEMA = (
    ("job_id", "string"),
    ("title", "string"),
    ("company", "string"),
    ("location_display", "string"),
    ("location_area", "string"),
    ("description", "string"),
    ("created", "timestamp"),
    ("contract_time", "string"),
    ("contract_type", "string"),
    ("salary_min", "double"),
    ("salary_max", "double"),
    ("salary_is_predicted", "int"),
    ("redirect_url", "string"),
    ("category_label", "string"),
    ("category_tag", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("adref", "string"),
    ("created_date", "date"),
    ("created_month", "string"),
    ("created_year", "int"),
    ("salary_mid", "double"),
    ("salary_range", "double"),
    ("desc_length", "int"),
    ("country", "string"),
    ("salary_tier", "string"),
    ("country_code", "string"),
    ("feed_file", "string"),
    ("feed_line", "bigint"),
)
SILVER_COLUMNS = tuple(name for name, _ in SILVER_SCHEMA)

# Columns a search returns.
SEARCH_COLUMNS = (
    "job_id", "title", "company", "location_display", "contract_time",
    "contract_type", "salary_min", "salary_max", "salary_is_predicted",
    "category_label", "redirect_url", "created", "latitude", "longitude",
)

# Feed order: first seen means smallest (feed_file, feed_line).
FEED_ORDER = ("feed_file", "feed_line")

# Default seed of repeatable samples and splits.
DEFAULT_SEED = 42
