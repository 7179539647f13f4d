"""Connected components by alternating star contractions.

Each round hangs every node's neighbours on the smallest node next to it, first
the larger neighbours, then the smaller ones. Links only ever move towards the
smallest node of their component, so the rounds end with one star per component,
after a number of rounds that grows with the logarithm of the longest path.

A node that a third of all links share costs no task more than any other: the
smallest neighbour is a partial aggregate, and its join with the links runs on
two plain written tables, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.common import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    ``left`` and ``right`` are long columns. Links with a NULL end, repeated links
    and links of a node with itself change nothing; such a node is not returned.
    """
    a, b = F.col(left), F.col(right)
    stars = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    state = _state(stars)
    while True:
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        larger = _with_smallest(both).where(F.col("root") > F.col("node")).select(
            F.col("root").alias("node"), F.least("node", "smallest").alias("root"))
        larger = materialize(larger.distinct(), "links")
        joined = _with_smallest(larger)
        smaller = joined.select(F.col("node"), F.col("smallest").alias("root")).union(
            joined.where(F.col("root") != F.col("smallest")).select(F.col("root"), F.col("smallest")))
        stars = materialize(smaller.distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).union(roots)


def _with_smallest(links: DataFrame) -> DataFrame:
    smallest = materialize(links.groupBy("node").agg(F.min("root").alias("smallest")), "smallest")
    return links.join(smallest, "node")


def _state(stars: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.cast("decimal(38,0)"))).first())
