"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import materialize

MAX_PASSES = 100


def _hang_on_lowest(links: DataFrame, downhill: bool) -> DataFrame:
    """Join every node's neighbours to the lowest one it knows (itself included).

    Uphill, each node moves its higher neighbours; downhill, itself and its
    lower ones.  Either step keeps the components as they are.
    """
    known = links if downhill else links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    known = known.toDF("node", "other")
    # Written first, so that the join below can split a node with very many links over tasks.
    lowest = materialize(known.groupBy("node").agg(F.min("other").alias("least"))
                         .select("node", F.least("node", "least").alias("least")), "lowest")
    moved = known.join(lowest, "node")
    if downhill:
        return moved.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            lowest.select("node", "least")).where("high != low").distinct()
    return moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node of ``links``.

    ``links`` has two long columns, in any order and with any repeats; a null
    end or a link of a node to itself says nothing.  The component is its
    smallest node.  Nodes without links are left out.  Two steps alternate
    until every node hangs on its component's smallest one; the number of
    passes grows with the logarithm of the longest chain.
    """
    links = links.toDF("a", "b").where("a != b")
    links = materialize(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
                        "links")
    before = None
    for _ in range(MAX_PASSES):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct())
        before = state
        links = materialize(_hang_on_lowest(_hang_on_lowest(links, downhill=False), downhill=True), "links")
    raise RuntimeError(f"components did not settle in {MAX_PASSES} passes")
