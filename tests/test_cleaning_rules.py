"""Hand-built feed rows with the awkward cases of each cleaning rule."""

import datetime as dt

from pyspark.sql import functions as F

from hirescope.functions.geo import country_code_from_area, country_from_area
from hirescope.functions.parse import parse_created, parse_decimal, parse_flag
from hirescope.functions.text import UNEVEN_SPACE, collapse_ws, title_case
from hirescope.operators.clean import clean_postings
from hirescope.plans import silver
from hirescope.schema import SILVER_COLUMNS, SOURCE_COLUMNS
from hirescope.sources.feed import align_columns, apply_null_tokens


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_title_case_by_letter_runs(spark):
    got = one_column(spark, ["IT Jobs", "front-end it's c++/c# 3d", "saint-port o'x", "élan vital", ""], title_case)
    assert got == ["It Jobs", "Front-End It'S C++/C# 3D", "Saint-Port O'X", "Élan Vital", ""]


def test_whitespace_collapse_handles_unicode_spaces(spark):
    got = one_column(spark, ["  data \t\n scientist ", "a  b", None, " x　y "], collapse_ws)
    assert got == ["data scientist", "a b", "", "x y"]


def test_plain_decimal_numbers_only(spark):
    values = ["45000", " 45000.5 ", "45,000", "n/k", "inf", "NaN", "", "1e3", "-.5", "1e999", "competitive", "5."]
    got = one_column(spark, values, parse_decimal)
    assert got == [45000.0, 45000.5, None, None, None, None, None, 1000.0, -0.5, None, None, 5.0]


def test_predicted_flag_truncates(spark):
    got = one_column(spark, ["0", "1", "1.0", "0.9", "x", "", None, "-0.5"], parse_flag)
    assert got == [0, 1, 1, 0, 0, 0, 0, 0]


def test_created_layouts(spark):
    values = ["2024-03-05T10:11:12Z", "2024-03-05T10:11:12", "2024-03-05 10:11:12", "2024-03-05",
              " 2024-03-05 ", "2024-13-45T00:00:00Z", "05/03/2024 10:11", "yesterday", "2023-02-29", None]
    got = one_column(spark, values, parse_created)
    stamp = dt.datetime(2024, 3, 5, 10, 11, 12)
    midnight = dt.datetime(2024, 3, 5)
    assert got == [stamp, stamp, stamp, midnight, midnight, None, None, None, None, None]


def test_country_from_delimiter_and_list(spark):
    areas = ["US › NY", "", "['US', 'NY']", "› X", "UK", "[]", "[\"Port O'Vale\", 'x']", "['broken"]
    assert one_column(spark, areas, country_from_area) == [
        "US", "Unknown", "['US', 'NY']", "", "UK", "[]", "[\"Port O'Vale\", 'x']", "['broken"]
    assert one_column(spark, areas, country_code_from_area) == [
        "US", "Unknown", "US", "", "UK", "Unknown", "Port O'Vale", "Unknown"]


def _feed(spark, rows):
    """Feed rows given as dicts of source columns; the rest are null."""
    full = []
    for line, row in enumerate(rows, start=2):
        values = {c: None for c in SOURCE_COLUMNS}
        values.update(row)
        full.append(tuple(values[c] for c in SOURCE_COLUMNS) + (row.get("_file", "harvest-20240101-00000.csv"), line))
    schema = ", ".join(f"{c} string" for c in SOURCE_COLUMNS) + ", feed_file string, feed_line bigint"
    return apply_null_tokens(align_columns(spark.createDataFrame(full, schema)))


def test_dedup_first_by_job_then_adref(spark):
    feed = _feed(spark, [
        {"job_id": "1", "adref": "a"}, {"job_id": "1", "adref": "b"}, {"job_id": "2", "adref": "a"},
        {"job_id": "3", "adref": None}, {"job_id": "4", "adref": "N/A"},
    ])
    kept = {(r.job_id, r.adref) for r in clean_postings(feed).collect()}
    assert kept == {("1", "a"), ("3", None)}


def test_dedup_follows_feed_order_not_row_order(spark):
    feed = _feed(spark, [
        {"job_id": "7", "title": "later", "_file": "harvest-20240102-00001.csv"},
        {"job_id": "7", "title": "first", "_file": "harvest-20240101-00000.csv", "adref": "z"},
    ])
    rows = clean_postings(feed).collect()
    assert [r.title for r in rows] == ["First"]


def test_salary_bounds_swap_and_tier(spark):
    feed = _feed(spark, [
        {"job_id": "1", "adref": "1", "salary_min": "4999", "salary_max": "800000"},
        {"job_id": "2", "adref": "2", "salary_min": "5000", "salary_max": "800001"},
        {"job_id": "3", "adref": "3", "salary_min": "500001", "salary_max": "60000"},
        {"job_id": "4", "adref": "4", "salary_min": "60000", "salary_max": "40000"},
        {"job_id": "5", "adref": "5", "salary_min": "60000", "salary_max": None},
        {"job_id": "6", "adref": "6", "salary_min": "100000", "salary_max": "100000"},
        {"job_id": "7", "adref": "7", "salary_min": "29999.99", "salary_max": "29999.99"},
    ])
    got = {r.job_id: (r.salary_min, r.salary_max, r.salary_mid, r.salary_range, r.salary_tier)
           for r in clean_postings(feed).collect()}
    assert got["1"] == (None, 800000.0, None, None, "Unknown")
    assert got["2"] == (5000.0, None, None, None, "Unknown")
    assert got["3"] == (None, 60000.0, None, None, "Unknown")
    assert got["4"] == (40000.0, 60000.0, 50000.0, 20000.0, "Mid")
    assert got["5"] == (60000.0, None, None, None, "Unknown")
    assert got["6"][4] == "Senior"
    assert got["7"][4] == "Entry"


def test_coordinates_and_contracts(spark):
    feed = _feed(spark, [
        {"job_id": "1", "adref": "1", "latitude": "95", "longitude": "10", "contract_time": " PartTime ",
         "contract_type": "Contractor"},
        {"job_id": "2", "adref": "2", "latitude": "90", "longitude": "-180", "contract_time": "shift",
         "contract_type": "freelance"},
        {"job_id": "3", "adref": "3", "latitude": "abc", "longitude": "-180.5", "contract_time": "full  time",
         "contract_type": "TEMP"},
    ])
    got = {r.job_id: (r.latitude, r.longitude, r.contract_time, r.contract_type) for r in clean_postings(feed).collect()}
    assert got == {
        "1": (None, 10.0, "part_time", "contract"),
        "2": (90.0, -180.0, "unknown", "unknown"),
        "3": (None, None, "unknown", "temporary"),
    }


def test_cleaning_again_changes_nothing(spark, sf0001):
    from hirescope.plans.silver import postings
    first = postings(spark, sf0001)
    as_feed = first.select(*[F.col(c).cast("string") for c in SOURCE_COLUMNS], "feed_file", "feed_line")
    again = clean_postings(apply_null_tokens(align_columns(as_feed)))
    text = ["job_id", "title", "company", "location_display", "location_area", "description", "category_label",
            "category_tag", "contract_time", "contract_type", "salary_min", "salary_max", "latitude", "longitude",
            "country", "country_code", "salary_tier", "desc_length"]
    a = first.select(*text).exceptAll(again.select(*text)).count()
    b = again.select(*text).exceptAll(first.select(*text)).count()
    assert (a, b) == (0, 0)


def test_missing_and_extra_columns(spark):
    df = spark.createDataFrame([("9", "x", "y")], "job_id string, title string, surprise string")
    aligned = align_columns(df.withColumn("feed_file", F.lit("f")).withColumn("feed_line", F.lit(2)))
    assert aligned.columns == list(SOURCE_COLUMNS) + ["feed_file", "feed_line", "fetched_at"]
    row = clean_postings(apply_null_tokens(aligned)).first()
    assert row.contract_time == "unknown" and row.company == ""
    assert clean_postings(apply_null_tokens(aligned)).columns == list(SILVER_COLUMNS)


def test_csv_feed_reads_by_header(spark, tmp_path):
    # Made-up postings for the test, with a quoted newline and doubled quotes.
    text = ('title,job_id,adref,description,feed_file\n'
            '"senior ""lead"" dev",11,a1,"line one\nline two",harvest-20240101-00000.csv\n'
            'nurse,12,a2,plain,harvest-20240101-00000.csv\n')
    path = tmp_path / "harvest.csv"
    path.write_text(text)
    from hirescope.sources.feed import read_feed
    rows = clean_postings(read_feed(spark, str(path), "csv")).orderBy("job_id").collect()
    assert [r.title for r in rows] == ['Senior "Lead" Dev', "Nurse"]
    assert rows[0].description == "line one line two"
    assert [r.feed_line for r in rows] == [2, 3]


def test_csv_files_with_different_headers(spark, tmp_path):
    # Made-up postings for the test: three files with other column orders,
    # one without adref and one with an extra column.
    (tmp_path / "harvest-20240101-00000.csv").write_text("job_id,title,adref\n1,data analyst,a1\n")
    (tmp_path / "harvest-20240102-00001.csv").write_text("adref,job_id,title,extra\na2,2,nurse,zzz\n")
    (tmp_path / "harvest-20240103-00002.csv").write_text("title,job_id\ncook,3\n")
    from hirescope.sources.feed import read_feed
    rows = clean_postings(read_feed(spark, str(tmp_path), "csv")).orderBy("job_id").collect()
    assert [(r.job_id, r.title, r.adref) for r in rows] == [("1", "Data Analyst", "a1"), ("2", "Nurse", "a2"),
                                                            ("3", "Cook", None)]
    assert [r.feed_file for r in rows] == ["harvest-20240101-00000.csv", "harvest-20240102-00001.csv",
                                           "harvest-20240103-00002.csv"]


def test_a_new_feed_file_is_counted_by_the_next_query(spark, tmp_path):
    # Made-up feed rows.
    schema = "job_id string, adref string, feed_file string, feed_line long"
    table = f"{tmp_path}/postings_raw.parquet"
    spark.createDataFrame([("1", "a", "harvest-20240101-00001.csv", 2)], schema).write.parquet(table)
    assert silver.postings(spark, str(tmp_path)).count() == 1
    spark.createDataFrame([("2", "b", "harvest-20240102-00001.csv", 2)], schema).write.mode("append").parquet(table)
    assert silver.postings(spark, str(tmp_path)).count() == 2


def test_single_spaces_are_not_replaced(spark):
    texts = ["a plain text with even spaces", "two  spaces", "\tx \u00a0 y\n", " "]
    matches = one_column(spark, texts, lambda text: F.regexp_count(text, F.lit(UNEVEN_SPACE)))
    assert matches == [0, 1, 3, 0]
    assert one_column(spark, texts, collapse_ws) == ["a plain text with even spaces", "two spaces", "x y", ""]
