"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.session import materialize


def join_on_hot_key(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that adaptive execution can split a key with many rows.

    It only splits a side that is shuffled for the join itself. The extra key, a function of
    the first, keeps a side from reusing the partitions of an aggregation before it.
    """
    # Longer than the name of any column, so it clashes with none.
    extra, part = F.xxhash64(key) % 1024, "_" * (1 + max(map(len, left.columns + right.columns)))
    return left.withColumn(part, extra).join(right.withColumn(part, extra), [key, part], how).drop(part)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of the component of every node of ``links`` (columns ``a``, ``b``).

    Each round links every node's neighbours to the smallest of them, first the larger
    neighbours and then the smaller ones, until each component is a star around its smallest
    member. Distances shrink geometrically, and no node's neighbours are ever gathered in one
    place. Nodes without a link have no row.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        # Larger neighbours of each node go to the smallest neighbour, or to the node itself.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = join_on_hot_key(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Then each node and its smaller neighbours go to the smallest of those.
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = join_on_hot_key(links, least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).where("a != b").distinct())
