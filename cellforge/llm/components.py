"""Connected components of links that live in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.session import stage_table


def _star(pairs: DataFrame, of_larger: bool) -> DataFrame:
    """Tie the larger, or else the smaller, neighbours of each node to its smallest neighbour."""
    both = pairs.select("u", "v")
    if of_larger:
        both = both.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least.hint("merge"), "u")
    moved = joined.where("v > u" if of_larger else "v < u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved if of_larger else moved.unionByName(least.select("u", F.col("m").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates the two star operations of Kiveris et al., which take a number of rounds that grows with the logarithm of the
    number of nodes. Each round is written to the shared checkpoint folder. Rows with a null end are left out.
    """
    pairs = stage_table(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = state
        pairs = stage_table(_star(_star(pairs, True).where("u <> v").distinct(), False).where("u <> v").distinct())
