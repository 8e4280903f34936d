"""Connected components of a link table, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipframe.llm.common import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it is linked with.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, over to the smallest neighbour. Every
    step is a partial minimum for each node and one join, so a node with very
    many links isn't gathered in one task. Roots themselves have no row.
    Null ends, links of a node to itself and repeated links count for nothing.
    """
    links = links.where("a is not null and b is not null and a <> b")
    links = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = (
            both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        )
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        moved = larger.join(smallest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = saved(moved.union(smallest).distinct(), "links")
    return links
