"""Large CSV files are read by many tasks, with the records and numbers that one reader gives."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirescope.sources.csv_records import open_after
from hirescope.sources.feed import read_feed_csv

# Made-up field values with everything that CSV has to quote.
VALUES = ["", "plain", "a,b", 'say "so"', "two\nlines", "\r\nframed\r\n", '"', ' pad ', 'back\\slash', "N/A", 'end,"\n",',
          "ünï code", "\n\n\n", 'x"\n"y', "a\rb", "long " * 40]


def write(path, rows, line_end="\n"):
    text = io.StringIO()
    csv.writer(text, lineterminator=line_end).writerows(rows)
    path.write_bytes(text.getvalue().encode())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(VALUES), min_size=1, max_size=6))
def test_open_fields_are_followed_line_by_line(row):
    text = io.StringIO()
    csv.writer(text, lineterminator="").writerow(row)
    lines, inside = text.getvalue().split("\n"), False
    for i, line in enumerate(lines):
        inside = open_after(line, inside)
        assert inside == (i < len(lines) - 1)


def test_quotes_inside_plain_fields_are_text():
    assert not open_after('5" pipe,6" pipe,x', False)
    assert open_after('5" pipe,"6', False) and not open_after('7",8"', True)


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_across_blocks(spark, tmp_path, small_blocks, line_end):
    rows = [[str(i), VALUES[i % len(VALUES)], VALUES[(i * 7 + i // 16) % len(VALUES)]] for i in range(600)]
    rows[300][1] = "over many blocks\n" * 300
    write(tmp_path / "a.csv", [["job_id", "title", "description"], *rows], line_end)
    write(tmp_path / "b.csv", [["description", "extra", "job_id"], ["d\n", "e", "900"]], line_end)
    (tmp_path / "c.csv").write_text("")
    found = read_feed_csv(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() > 20
    assert {"job_id", "title", "description", "extra", "feed_file", "feed_line"} == set(found.columns)
    got = {(r.feed_file, r.feed_line): (r.job_id, r.title, r.description, r.extra) for r in found.collect()}
    want = {("a.csv", i + 2): (job, title or None, text or None, None) for i, (job, title, text) in enumerate(rows)}
    assert got == want | {("b.csv", 2): ("900", None, "d\n", "e")}
    assert found.count() == 601


def test_no_files(spark, tmp_path):
    (tmp_path / "_hidden.csv").write_text("job_id\n1\n")
    with pytest.raises(FileNotFoundError):
        read_feed_csv(spark, str(tmp_path))
