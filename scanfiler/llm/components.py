"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfiler.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link ``(a, b)`` with the smallest ``b`` of its ``a`` beside it."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named after its smallest node.

    Large-star and small-star steps alternate until each node hangs on the
    smallest of its component, after a number of steps that grows with the
    logarithm of the longest chain. Smallest neighbours are found by partial
    aggregation; no node's links are gathered, and none reach the driver.
    """

    def signed(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    sign = signed(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = _to_smallest(large)
        pairs = F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
        current = stored(small.select(pairs.alias("link")).select("link.*").where("a != b").distinct(), "links")
        before, sign = sign, signed(current)
        if sign == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
