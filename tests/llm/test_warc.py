"""Archives are an exact round trip, also for other gzip readers."""

import glob
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from hirescope.llm import warc

LONG = "<p>" + "é\r\n\r\n☃" * 40_000
ROWS = [(1, "http://a.test/%0A?x\ny", "<p>same</p>" * 20), (2, None, "<p>same</p>" * 20), (3, "http://b.test", None), (4, "", ""),
        (5, "u", "short"), (6, "u", "short"), (7, "http://ü.test", LONG), (0, "z", "<p>same</p>" * 20), (None, "n", "x")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc.register(spark)
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path_factory.mktemp("warc") / "out")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def test_payloads_and_headers_come_back(spark, archive):
    got = {r.record_id: r for r in spark.read.format("warc").load(archive).collect()}
    assert len(got) == len(ROWS)
    for page, url, html in ROWS:
        data = (html or "").encode()
        r = got[f"<urn:page:{'' if page is None else page}>"]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha256(data).hexdigest())
        if page in (1, 2):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "<urn:page:0>", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)


def test_filters_reach_the_reader(spark, archive):
    records = spark.read.format("warc").option("payload", "digest").load(archive)
    assert records.where("record_type = 'revisit'").count() == 2
    assert [r.payload_bytes for r in records.where("url = 'http://ü.test' and payload_bytes > 1").collect()] == [len(LONG.encode())]
    assert records.where(F.col("record_id").isin("<urn:page:5>", "<urn:page:6>")).select("payload_digest").distinct().count() == 1
    reader = warc.WarcReader(archive, "none")
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) == []
    assert sum(len(list(reader.read(p))) for p in reader.partitions()) == 2


def test_any_gzip_reader_can_read_the_files(archive):
    text = b"".join(gzip.open(f).read() for f in glob.glob(f"{archive}/*.warc.gz"))
    assert text.count(b"WARC/1.1\r\n") == len(ROWS) and LONG.encode() in text


def test_an_id_with_several_payloads_loses_none(spark):
    a, b, c = ("<p>%s</p>" % x * 50 for x in "abc")
    rows = [(1, "u", a), (2, "u", b), (5, "v", a), (5, "v", b), (6, "w", b), (6, "w", c)]
    got = warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    name, digest = "<urn:page:{}>".format, lambda html: hashlib.sha256(html.encode()).hexdigest()
    assert sorted((r.record_id, r.payload_digest, r.refers_to or "") for r in got) == sorted([
        (name(1), digest(a), ""), (name(2), digest(b), ""), (name(5), digest(a), name(1)), (name(5), digest(b), name(2)),
        (name(6), digest(b), name(2)), (name(6), digest(c), "")])
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {a, b, c}


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0


# A made-up archive as other programs write it.
PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: x\r\n\r\n<p>Hello</p>\r\n\r\nthere" + b"!" * 100_000
FOREIGN = [(b"warcinfo", b"", b"application/warc-fields", b"software: crawler\r\n"),
           (b"request", b"http://a.test/%25x", b"application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.test\r\n\r\n"),
           (b"response", b"http://a.test/%25x", b"application/http;msgtype=response", PAGE),
           (b"resource", b"file://b.txt", b"text/plain", b"plain \x1f\x8b text"), (b"metadata", b"urn:x", b"text/plain", b"")]


def foreign_records():
    for kind, url, content, block in FOREIGN:
        yield (b"WARC/1.0\r\nwarc-type: " + kind + b"\r\nWARC-Target-URI:" + url + b"\r\nContent-Type: " + content
               + b"\r\nContent-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")


@pytest.mark.parametrize("name,write", [
    ("a.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
    ("one_member.warc.gz", lambda records: gzip.compress(b"".join(records))),
    ("plain.warc", b"".join)])
def test_archives_of_other_writers(spark, tmp_path, name, write):
    warc.register(spark)
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / name).write_bytes(write(foreign_records()))
    (tmp_path / "notes.txt").write_text("not an archive")
    got = spark.read.format("warc").load(str(tmp_path)).collect()
    bodies = [block.partition(b"\r\n\r\n")[2] if b"http" in content else block for _, _, content, block in FOREIGN]
    assert [(r.record_type, r.url, bytes(r.payload), r.payload_bytes) for r in got] == [
        (kind.decode(), url.decode(), body, len(body)) for (kind, url, _, _), body in zip(FOREIGN, bodies)]
    records = spark.read.format("warc").option("payload", "none").load(str(tmp_path / "2024" / name))
    assert [r.url for r in records.where("record_type = 'resource'").collect()] == ["file://b.txt"]
    assert spark.read.format("warc").load(str(tmp_path)).where("payload_bytes = 0").count() == 2


def test_an_archive_cut_short_is_an_error(tmp_path):
    whole = b"".join(foreign_records())
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_records(io.BytesIO(whole[:-60_000]), lambda row: False, "full"))


def test_storage_names():
    names = {"s3a://bucket/x": "s3://bucket/x", "dbfs:/mnt/x": "file:///dbfs/mnt/x", "file:/tmp/x": "file:///tmp/x",
             "file:///tmp/x": "file:///tmp/x", "/tmp/x": "/tmp/x", "gs://b/x": "gs://b/x"}
    assert {path: warc._with_scheme(path) for path in names} == names
