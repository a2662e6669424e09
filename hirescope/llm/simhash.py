"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of the text's word shingles.  Texts whose fingerprints differ in few
bits are near copies.

Distinct fingerprints are indexed in BK-trees, whose nodes keep their children
by Hamming distance, so that a search within radius r follows only the edges
from d - r to d + r.  One tree over the corpus would not fit anywhere, so the
fingerprints are dealt to many small trees: cut into blocks of bits, two
fingerprints within the radius agree in all but r of the blocks, and for each
choice of agreeing blocks those bits name the tree.  A crowded tree is split
into shards of bounded size, and the tiles of a split tree pair every two
shards once, so no link is lost and no task gets more than two shards at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.common import fresh_name, shards_of, tiles
from hirescope.llm.components import connected_components
from hirescope.session import materialize
from hirescope.sources.feed import read_table

BITS = 64
HASH_SEED = 42
#: Shingle length in words and largest number of differing bits of a link.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints in one shard of a tree.
TREE_SIZE = 1_024
COUNTED_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit number; zero for a text without words.

    A-Z are lower-cased and words split at ASCII white space.  A text shorter
    than one shingle is hashed as a whole.
    """
    words = (text or "").encode().lower().split()  # bytes: both rules hold for ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle_words, len(words)) - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans), np.uint64, last)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS):
    """A column function: text -> fingerprint."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints.asNondeterministic()  # so that the planner does not run it once for each use


class BKTree:
    """Fingerprints as unsigned numbers, children keyed by distance to their parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored value at most ``radius`` bits from ``value``."""
        waiting = [self.root] if self.root else []
        while waiting:
            stored, children = waiting.pop()
            distance = (stored ^ value).bit_count()
            if distance <= radius:
                yield stored
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    waiting.append(child)


def spanning_links(low: list[int], high: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``radius`` in one tile, without closing a circle.

    ``low`` and ``high`` are the tile's two shards; one shard alone is compared
    with itself.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    tree, found = BKTree(), []
    for value in low if high else ():
        tree.add(value)
    for value in high or low:
        for near in tree.within(value, radius):
            a, b = root(value), root(near)
            if a != b:
                parent[a] = b
                found.append((value, near))
        if not high:
            tree.add(value)
    return found


def _tree_names(blocks: int, agreeing: int) -> Column:
    """For each choice of ``agreeing`` of the blocks: its number and its bits."""
    width = -(-BITS // blocks)
    masks = [((1 << min(width, BITS - i * width)) - 1) << i * width for i in range(blocks)]
    signed = [m - (1 << BITS) if m >> BITS - 1 else m for m in
              (sum(chosen) for chosen in combinations(masks, agreeing))]
    return F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)))


def linked_fingerprints(fingerprints: DataFrame, radius: int = MAX_DISTANCE, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs of distinct fingerprints that connect all those within ``radius`` bits.

    Two fingerprints within the radius are joined by a chain of the returned
    pairs, each within the radius itself.
    """
    blocks = radius + 2
    named = fingerprints.select("fingerprint", F.explode(_tree_names(blocks, 2)).alias("tree"))
    named = named.select("fingerprint", "tree.choice", "tree.bits")
    crowds = materialize(named.groupBy("choice", "bits").agg(F.count("*").alias("members")).where("members > 1")
                         .select("choice", "bits", shards_of(F.col("members"), tree_size).alias("shards")), "trees")
    dealt = named.join(crowds, ["choice", "bits"]).withColumn(
        "shard", F.pmod(F.xxhash64("fingerprint"), F.col("shards")).cast("int"))
    dealt = dealt.select("choice", "bits", "shard", "fingerprint",
                         F.explode(tiles(F.col("shard"), F.col("shards"))).alias("tile"))
    keys = ["choice", "bits", "low", "high"]
    dealt = dealt.select("choice", "bits", "tile.low", "tile.high", "shard", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(of, low, high):
            pairs = spanning_links(low, high, radius) if of[2] == of[3] or (low and high) else []
            signed = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(signed[:, 0]), pa.array(signed[:, 1])], ["a", "b"])

        now, low, high = None, [], []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in [*keys, "shard"]]
            values = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            for *tile, shard, value in zip(*columns, values):
                if tile != now:
                    if len(low) + len(high) > 1:
                        yield links(now, low, high)
                    now, low, high = tile, [], []
                (low if shard == tile[2] else high).append(value)
        if len(low) + len(high) > 1:
            yield links(now, low, high)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long")


def fingerprint_groups(rows: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, group) of every distinct fingerprint in ``rows``; near ones share a group."""
    distinct = materialize(rows.select("fingerprint").distinct(), "fingerprints")
    linked = connected_components(linked_fingerprints(distinct, radius)).toDF("fingerprint", "component")
    return distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id.

    Every row counts by itself, so of repeated rows one stays too.  A null id
    comes after all others; texts without words form one group.  All columns
    stay, whatever their names.
    """
    mark, part, place = (fresh_name(docs, x) for x in ("fingerprint", "row_file", "row_place"))
    marked = materialize(docs.withColumn(mark, fingerprint(shingle_words)(F.col(text))), "fingerprinted")
    # The written files give each row a name that does not depend on its columns.
    marked = marked.withColumns({part: F.col("_metadata.file_name"), place: F.col("_metadata.row_index")})
    rows = marked.select(F.col(mark).alias("fingerprint"), F.struct(
        F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(part).alias("file"),
        F.col(place).alias("place")).alias("row"))
    firsts = rows.groupBy("fingerprint").agg(F.min("row").alias("row"))
    kept = firsts.join(fingerprint_groups(rows, radius), "fingerprint").groupBy("group").agg(F.min("row").alias("row"))
    kept = kept.select(F.col("row.file").alias(part), F.col("row.place").alias(place))
    return marked.join(kept, [part, place], "left_semi").select(*(marked[c] for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    doc_id that can be reached over links of up to two differing bits.
    """
    docs = read_table(spark, folder, "documents")
    marked = materialize(docs.select("doc_id", fingerprint()(F.col("text")).alias("fingerprint")), "marked")
    groups = materialize(fingerprint_groups(marked), "groups")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    named = firsts.groupBy("group").agg(F.min("first").alias("component_id")).join(groups, "group")
    named = materialize(named.select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
