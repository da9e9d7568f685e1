"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.llm.shared import settled


def _towards_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace every node's links by links to the smallest node of its neighbourhood.

    With ``larger_only`` the larger neighbours are moved, otherwise the
    smaller ones and the node itself.  The minimum is aggregated before the
    join, so a node with very many neighbours stays spread over many tasks.
    """
    if larger_only:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low"))
    if larger_only:
        moved = (near.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    else:
        moved = (near.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.where("a <> b").distinct()


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with a link; ``root`` is the smallest node reachable.

    Alternates two local steps that pull links towards smaller nodes until
    only stars are left, which takes a number of rounds that grows with the
    logarithm of the longest chain.  Links from a node to itself and links
    with a null end are ignored; an empty graph gives no rows.
    """
    links = settled(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                    .where("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        links = settled(_towards_minimum(_towards_minimum(links, True), False))
