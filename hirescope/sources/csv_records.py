"""Records of CSV files whose fields may hold line breaks, each file read by many tasks.

Spark's line reader splits a file into blocks, but whether a line begins a record
depends on all quotes before it.  So a first pass reads each block twice over: as
if it began between records, and as if it began inside a quoted field.  The
blocks of a file are then chained, one small row for each, which tells how every
block really begins and how many records come before it.  A second pass puts the
lines together to records.  Only records that run from one block into another
are collected from several tasks.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import materialize

#: The rest of a quoted field with its closing quote; quotes inside it are doubled.
CLOSING = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')
BLOCK = ["file", "block"]
OUTLINE = "file string, block long, first string, begun long, begun_inside long, open boolean, open_inside boolean"
CHAINED = "file string, block long, inside boolean, shared boolean, before long, names array<string>"


def open_after(line: str, inside: bool) -> bool:
    """Whether a quoted field is still open after ``line``; ``inside`` says whether one was before it.

    A quote opens a field only at the field's start; elsewhere it is text.
    """
    at = 0 if inside else _field_after(line, -1)
    while at >= 0:
        closed = CLOSING.match(line, at)
        if not closed:
            return True
        at = _field_after(line, closed.end())
    return False


def _field_after(line: str, end: int) -> int:
    """Where the text of the next quoted field begins after ``end``, -1 being before the line; -1 if there is none."""
    if end < 0 and line.startswith('"'):
        return 1
    found = line.find(',"', max(0, end))
    return found + 2 if found >= 0 else -1


def _blank(line: str) -> bool:
    return line in ("", "\r")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block: its first line, and for both ways to begin the number of records begun and how it ends."""
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
    names = [*BLOCK, "first", "begun", "begun_inside", "open", "open_inside"]
    now, first, begun, state = None, None, [0, 0], [False, True]

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*now, first, *begun, *state), types)], names)

    for *block, line in _rows(batches):
        if block != now:
            if now:
                yield row()
            now, first, begun, state = block, None, [0, 0], [False, True]
        if first is None and not _blank(line):
            first = line
        for i, inside in enumerate(state):
            begun[i] += not inside and not _blank(line)
        if '"' in line:
            state = [open_after(line, inside) for inside in state]
    if now:
        yield row()


def _chain(blocks: pd.DataFrame) -> pd.DataFrame:
    """How each block of one file begins, the records begun before it, and the file's column names."""
    rows, inside, before = [], False, 0
    blocks = blocks.sort_values("block")
    first = blocks["first"].iloc[0]
    names = next(csv.reader([first.removeprefix("\ufeff").rstrip("\r")])) if first else []
    for block in blocks.itertuples():
        ends = block.open_inside if inside else block.open
        rows.append((block.file, block.block, inside, bool(inside or ends), before, names))
        before += block.begun_inside if inside else block.begun
        inside = ends
    return pd.DataFrame(rows, columns=["file", "block", "inside", "shared", "before", "names"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records as (file, number, part, text); ``part`` is the block of an incomplete one, else null."""
    now, inside, number, held, whole, found = None, False, 0, [], True, []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            list(zip(*found)) or [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))], ["file", "number", "part", "text"])

    for file, block, begins_inside, before, line in _rows(batches):
        if (file, block) != now:
            if held:
                found.append((now[0], number, now[1], "\n".join(held)))
            now, inside, number, held, whole = (file, block), begins_inside, before, [], not begins_inside
        if not inside:
            if _blank(line):
                continue
            number, whole = number + 1, True
        held.append(line)
        inside = open_after(line, inside) if '"' in line else inside
        if not inside:
            found.append((file, number, None if whole else block, "\n".join(held).removesuffix("\r")))
            held = []
            if len(found) >= 4_096:
                yield batch()
                found = []
    if held:
        found.append((now[0], number, now[1], "\n".join(held)))
    yield batch()


def csv_records(spark: SparkSession, paths: str | list[str]) -> tuple[DataFrame, list[str]]:
    """(file, number, names, fields) of every record below ``paths``, and all column names.

    ``number`` counts a file's records, its header being 1; blank lines don't count.
    ``names`` is the file's header and ``fields`` the record's values in the same
    order, as they stand in the file; an empty field is null.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"), "value")
    blocks = materialize(lines.select(*BLOCK, "value").mapInArrow(_outline, OUTLINE).groupBy("file").applyInPandas(
        _chain, CHAINED), "csv_blocks")
    names = [r.name for r in blocks.where("block = 0").select(F.explode("names").alias("name")).distinct().orderBy("name").collect()]
    width = blocks.agg(F.max(F.size("names"))).first()[0] or 1

    def records(wanted: DataFrame) -> DataFrame:
        told = lines.join(wanted.select(*BLOCK, "inside", "before"), BLOCK).sortWithinPartitions(*BLOCK, "place")
        return told.select(*BLOCK, "inside", "before", "value").mapInArrow(
            _assemble, "file string, number long, part long, text string")

    parts = records(blocks.where("shared")).where("part is not null").groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
    joined = parts.select("file", "number", F.array_join("parts.text", "\n").alias("text"))
    found = records(blocks).where("part is null").select("file", "number", "text").union(joined).where("number > 1")
    columns = [f"c{i}" for i in range(width)]
    options = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    parsed = found.select("file", "number", F.from_csv("text", ", ".join(f"{c} string" for c in columns), options).alias("row"))
    headers = blocks.where("block = 0").select("file", "names")
    return parsed.select("file", "number", F.array(*(F.col(f"row.{c}") for c in columns)).alias("fields")).join(
        headers, "file"), names
