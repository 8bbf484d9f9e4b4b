"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpointed


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, directly or not.

    ``links`` holds two 64-bit columns in any order, repeats allowed; nodes
    without a link are left out. Each pass links all larger neighbours of a node
    to its smallest neighbour, then each node to the smallest of its smaller
    ones, until nothing changes; the number of passes grows with the logarithm
    of the longest chain. Minima are combined before each shuffle, joins on
    popular nodes can be split by adaptive execution, and every pass is written
    to the shared checkpoint folder.
    """
    links = checkpointed(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where("high <> low").distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(smallest, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high")
        links = checkpointed(
            small.select(F.explode(F.array(
                F.struct("high", F.col("least").alias("low")),
                F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"))
            .select("link.*").where("high <> low").distinct())
        before, state = state, _fingerprint(links)
        if state == before:
            break
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links, to see whether a pass changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
