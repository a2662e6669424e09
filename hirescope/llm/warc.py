"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` reads records,
``df.write.format("warc").save(folder)`` writes them.  Archives of other writers are
read too, compressed or not.  Files are written as gzip members, one for each
record, so any WARC reader can read them.  Each member also notes its own
compressed size in the gzip header.  The reader inflates the headers of a record
first; if the pushed-down filters reject it, or no payload is wanted, it jumps to
the next record without inflating the rest.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from hirescope.session import materialize, sub_dir
from hirescope.sources.feed import read_table

#: Column -> WARC header of the same meaning.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
}
SCHEMA = ("record_type string, record_id string, url string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"
GZIP_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
#: Extra gzip field: length of the field, name "sl", length of its data, compressed and plain size of the member.
EXTRA = struct.Struct("<H2sHQQ")
LEVEL = 3
#: Bytes of a member's start up to the end of that field, bytes inflated at once, and bytes read at once.
GZIP_HEAD = len(GZIP_START) + EXTRA.size
PIECE = 1 << 12
READ_AHEAD = 1 << 16
SAVE_SUFFIX = ".warc.gz"
SUFFIXES = (SAVE_SUFFIX, ".warc")
#: How Spark and Arrow name the same storage.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def _clean(value: object) -> str:
    """A header value on one line; other line ends and ``%`` itself are percent-encoded."""
    return str(value).replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _original(value: str) -> str:
    return value.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%")


def to_member(row: dict) -> bytes:
    """One record as a gzip member.  A revisit has headers only, any other record its payload."""
    revisit = row["record_type"] == "revisit"
    block = b"" if revisit else HTTP_HEAD + (row["payload"] or b"")
    lines = ["WARC/1.1", f"WARC-Date: {DATE}", f"Content-Length: {len(block)}",
             "Content-Type: application/http; msgtype=response"]
    lines += [f"{header}: {_clean(row[name])}" for name, header in HEADERS.items() if row[name] is not None]
    if revisit:
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    plain = "\r\n".join(lines).encode() + END + block + END
    deflate = zlib.compressobj(LEVEL, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(plain) + deflate.flush()
    size = len(GZIP_START) + EXTRA.size + len(body) + 8
    return b"".join([GZIP_START, EXTRA.pack(EXTRA.size - 2, b"sl", 16, size, len(plain)), body,
                     struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)])


class Content:
    """The plain content of an archive file, compressed or not, from front to back."""

    def __init__(self, file: io.IOBase) -> None:
        self.file, self.raw, self.read_to = file, b"", 0
        self.plain = b""
        self.zipped: bool | None = None
        self.inflate = None
        self.next_member: int | None = None

    def _more(self) -> bool:
        """Add a piece to ``plain``; false at the end of the file."""
        if len(self.raw) < GZIP_HEAD:
            new = self.file.read(READ_AHEAD)
            self.raw, self.read_to = self.raw + new, self.read_to + len(new)
            if not self.raw:
                return False
        if self.zipped is None:
            self.zipped = self.raw[:2] == GZIP_START[:2]
        if not self.zipped:
            self.plain, self.raw = self.plain + self.raw, b""
            return True
        if self.inflate is None:
            self.inflate, self.next_member = zlib.decompressobj(zlib.MAX_WBITS | 16), None
            if len(self.raw) >= GZIP_HEAD and self.raw[3] & 4:
                _, name, _, size, _ = EXTRA.unpack_from(self.raw, len(GZIP_START))
                if name == b"sl":
                    self.next_member = self.read_to - len(self.raw) + size
        piece, self.raw = self.raw[:PIECE], self.raw[PIECE:]
        self.plain += self.inflate.decompress(piece)
        if self.inflate.eof:
            self.raw, self.inflate = self.inflate.unused_data + self.raw, None
        return True

    def head(self) -> bytes | None:
        """The headers of the next record; None at the end."""
        while END not in (rest := self.plain.lstrip(b"\r\n")):  # records are separated by empty lines
            if not self._more():
                if rest:
                    raise ValueError("the archive's last record is cut short")
                return None
        head, _, self.plain = rest.partition(END)
        return head

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size > 0:
            if not self.plain and not self._more():
                raise ValueError("the archive's last record is cut short")
            piece, self.plain = self.plain[:size], self.plain[size:]
            size -= len(piece)
            yield piece

    def skip(self, size: int) -> None:
        """Pass over the rest of a record, without inflating it where its member tells its size."""
        if self.next_member is None:
            for _ in self.take(size):
                pass
        elif len(self.plain) < size:
            self.file.seek(self.next_member)
            self.read_to, self.raw, self.plain, self.inflate = self.next_member, b"", b"", None
        else:
            self.plain = self.plain[size:]


def parse_headers(head: bytes) -> tuple[dict[str, object], dict[str, str]]:
    """The columns of SCHEMA that a record's headers give, absent ones null, and all headers by lower-case name."""
    lines = (line.partition(":")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    found = {name.strip().lower(): value.strip(" \t") for name, value in lines}
    own = HEADERS["payload_bytes"].lower() in found  # only this module's writer encodes values
    row: dict[str, object] = {name: found.get(h.lower()) for name, h in HEADERS.items()}
    row = {name: _original(value) if own and value is not None else value for name, value in row.items()}
    row["payload_bytes"] = int(str(row["payload_bytes"])) if own else None
    return row, found


def read_records(file: io.IOBase, wanted: Callable[[dict], bool], payload: str) -> Iterator[dict]:
    """Records of one archive for whose header columns ``wanted`` is true.

    ``payload`` is "full" to return payloads, "digest" to measure their size
    and SHA-256, or "none" to believe the headers.  The payload of an HTTP
    message is its body as it was sent, that of other records all they hold.
    """
    content = Content(file)
    while (head := content.head()) is not None:
        row, headers = parse_headers(head)
        row["payload"], size = None, int(headers.get("content-length") or 0)
        if not wanted(row):
            content.skip(size)
        elif payload == "none" or row["record_type"] == "revisit":
            content.skip(size)
            yield row
        else:
            body = b"".join(content.take(size))
            if headers.get("content-type", "").lower().startswith("application/http"):
                body = body.partition(END)[2]
            row["payload_bytes"] = len(body)
            row |= {"payload": body} if payload == "full" else {"payload_digest": hashlib.sha256(body).hexdigest()}
            yield row


@dataclass
class ArchiveFile(InputPartition):
    """One archive; a task reads it from end to end."""

    path: str


class WarcReader(DataSourceReader):
    """Plans one partition for each file and tests equality filters on header columns itself."""

    def __init__(self, folder: str, payload: str) -> None:
        self.folder, self.payload = folder, payload
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            measured = f.attribute[0] == "payload_bytes" or self.payload == "digest" and f.attribute[0] == "payload_digest"
            if isinstance(f, EqualTo | In) and f.attribute[0] in HEADERS and not measured:
                self.allowed.append((f.attribute[0], tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = fs.FileSystem.from_uri(self.folder)
        one = system.get_file_info(path)
        files = [one] if one.is_file else system.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
        found = [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path) if f.is_file and f.path.endswith(SUFFIXES)]
        return found or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        system, _ = fs.FileSystem.from_uri(self.folder)
        wanted = lambda row: all(row[name] in values for name, values in self.allowed)
        with system.open_input_file(partition.path) as file:
            for row in read_records(file, wanted, self.payload):
                yield tuple(row[name] for name in (*HEADERS, "payload"))


@dataclass
class Written(WriterCommitMessage):
    """The name under which a task's archive waits, or none for a task without rows."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a passing name; the commit gives it its own."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = fs.FileSystem.from_uri(self.folder)
        name, out = f"part-{uuid.uuid4().hex}", None
        try:
            for batch in iterator:
                for at in range(0, batch.num_rows, 256):
                    if out is None:
                        system.create_dir(path, recursive=True)
                        out = system.open_output_stream(f"{path}/{name}.open", compression=None)
                    for row in batch.slice(at, 256).to_pylist():
                        out.write(to_member(row))
        finally:
            if out is not None:
                out.close()
        return Written(name if out is not None else None)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            if message and message.name:
                system.move(f"{path}/{message.name}.open", f"{path}/{message.name}{SAVE_SUFFIX}")


class WarcSource(DataSource):
    """Format ``warc``.  The option ``payload`` is full (the default), digest or none."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(_with_scheme(self.options["path"]), self.options.get("payload", "full"))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(_with_scheme(self.options["path"]))


def _with_scheme(path: str) -> str:
    """A path as Arrow's file systems name it: ``s3a://x`` as ``s3://x``, ``file:/x`` as ``file:///x``."""
    for spark_name, name in SCHEMES.items():
        if path.startswith(spark_name):
            return name + path.removeprefix(spark_name).lstrip("/")
    return "file:///" + path[6:].lstrip("/") if path.startswith("file:/") else path


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 min_bytes: int = 100) -> DataFrame:
    """One record for each page, in the columns of SCHEMA.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    smallest id holds the payload and the others revisit it; all others hold
    theirs.  A null page counts as empty.
    """
    content = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.sha2(content, 256).alias("digest"), F.length(content).alias("size"))
    rows = materialize(rows.where(F.col("size") >= min_bytes).select("id", "digest"), "digests")
    first = materialize(rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
                        .select("digest", "first"), "first_pages")
    # Only pages that revisit another one are joined to the wide rows, with their digest, as an id may have several payloads.
    revisits = materialize(rows.join(first, "digest").where("id != first").distinct(), "revisits")
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    wide = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), content.alias("payload"),
                        F.sha2(content, 256).alias("digest"))
    return wide.join(revisits, ["id", "digest"], "left").select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.coalesce(name(F.col("id")), F.lit("<urn:page:>")).alias("record_id"), "url", name(F.col("first")).alias("refers_to"),
        F.col("digest").alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archives.

    Sizes and digests of responses are measured on the archived payloads.
    """
    register(spark)
    target = sub_dir(spark, "warc", uuid.uuid4().hex)
    page_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(target)
    records = spark.read.format("warc").option("payload", "digest").load(target)
    page = lambda c: F.regexp_extract(c, "<urn:page:(.*)>", 1).try_cast("long")
    return records.select(page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page(F.col("refers_to")).alias("refers_to"), "url")
