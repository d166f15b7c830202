"""Connected components of a link table, by alternating star contraction.

Every round points each node's neighbours at the smallest of them, first the
larger neighbours, then the smaller ones. The table never grows, each round
ends in stored files, and the rounds needed grow with the logarithm of the
longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.storage import stored


def _contract(pairs: DataFrame, larger: bool) -> DataFrame:
    """One star step over pairs (a, b), a > b; returns such pairs again."""
    if larger:
        near = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = pairs
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = near.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return out.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of links (a, b) between nodes of one orderable type.

    Returns (node, component): each node that has a link to another one, with
    the smallest node of its component. Links in either direction, repeated
    links, links of a node to itself and links with a null end are all allowed;
    the latter two say nothing. Without links the result is empty.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stored(pairs, "components")
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        pairs = stored(_contract(_contract(pairs, True), False), "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
