"""Order in a directed graph that may hold loops: groups of nodes that depend on each other,
and the wave in which each group can be worked on.

Links are a table with columns ``src`` and ``dst``: ``dst`` depends on ``src``. All steps are
joins and aggregations over that table; the driver only sees row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.operators.reachability import shortest_hops
from lineloom.session import materialize


def _trimmed(links: DataFrame) -> DataFrame:
    """Links that may lie on a loop: something leads to their start, and their end leads on."""
    links = materialize(links)
    size = links.count()
    while size:
        entered = links.select(F.col("dst").alias("src")).distinct()
        left = links.select(F.col("src").alias("dst")).distinct()
        links = materialize(links.join(entered, "src", "left_semi").join(left, "dst", "left_semi"))
        before, size = size, links.count()
        if size == before:
            break
    return links


def _first_ancestors(links: DataFrame) -> DataFrame:
    """``node, first``: the smallest node that leads to each node, itself included."""
    both = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    found, before = materialize(both.withColumn("first", F.col("node"))), None
    while True:
        state = found.agg(F.bit_xor(F.xxhash64("node", "first"))).first()
        if state == before:
            return found
        before = state
        passed_on = links.join(found, F.col("src") == F.col("node")).select(F.col("dst").alias("node"), "first")
        found = materialize(found.unionByName(passed_on).groupBy("node").agg(F.min("first").alias("first")))


def mutual_groups(links: DataFrame) -> DataFrame:
    """``node, group``: nodes that lead to each other share a group, named after its smallest node.

    Nodes on no loop have no row. Each pass spreads the smallest ancestor along the links. A
    node that is its own smallest ancestor closes a group with all nodes that have the same one
    and lead back to it. Found groups are removed and the rest is searched again. A pass takes as many
    rounds as the longest of the shortest paths inside the loops.
    """
    links = links.where("src != dst").select("src", "dst").distinct()
    groups = []
    while True:
        links = _trimmed(links)
        if links.isEmpty():
            break
        first = _first_ancestors(links)
        start = first.select(F.col("node").alias("src"), F.col("first").alias("src_first"))
        end = first.select(F.col("node").alias("dst"), F.col("first").alias("dst_first"))
        inside = links.join(start, "src").join(end, "dst").where("src_first = dst_first")
        roots = first.where("node = first").select("node", F.lit(0).alias("hops"))
        back = shortest_hops(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")), roots, label_cols=())
        found = materialize(back.select("node").join(first, "node").withColumnRenamed("first", "group"))
        groups.append(found)
        done = found.select("node")
        links = links.join(done, F.col("src") == F.col("node"), "left_anti").join(done, F.col("dst") == F.col("node"), "left_anti")
    if not groups:
        return links.select(F.col("src").alias("node"), F.col("src").alias("group"))
    found = reduce(DataFrame.unionByName, groups)
    # A root that nothing leads back to is a group of one, like the nodes on no loop.
    several = found.groupBy("group").count().where("count > 1").select("group")
    return found.join(several, "group", "left_semi").select("node", "group")


def waves(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, wave, group, members`` for every row of ``nodes`` (column ``node``, distinct).

    A group of mutually dependent nodes shares one wave; every other node is its own group. The
    wave is 1 for groups that depend on no other, else one more than the latest wave they
    depend on. Links to or from nodes that are not listed are ignored.
    """
    listed = lambda column: nodes.select(F.col("node").alias(column))
    links = materialize(links.select("src", "dst").distinct().join(listed("src"), "src", "left_semi").join(listed("dst"), "dst", "left_semi"))
    grouped = materialize(
        nodes.join(mutual_groups(links), "node", "left").withColumn("group", F.coalesce("group", "node")).select("node", "group")
    )
    of = lambda column: grouped.select(F.col("node").alias(column), F.col("group").alias(f"{column}_group"))
    between = materialize(
        links.join(of("src"), "src").join(of("dst"), "dst").where("src_group != dst_group").select("src_group", "dst_group").distinct()
    )
    # Groups with an incoming path of k links, for growing k; the last k that a group appears for decides.
    reached = [grouped.groupBy("group").agg(F.count("*").alias("members")).withColumn("wave", F.lit(1))]
    front = between.select(F.col("src_group").alias("group")).distinct()
    while True:
        front = materialize(front.join(between, F.col("group") == F.col("src_group")).select(F.col("dst_group").alias("group")).distinct())
        if front.isEmpty():
            break
        reached.append(front.select("group", F.lit(0).cast("long").alias("members"), F.lit(len(reached) + 1).alias("wave")))
    placed = reduce(DataFrame.unionByName, reached).groupBy("group").agg(F.max("wave").alias("wave"), F.max("members").alias("members"))
    return grouped.join(placed, "group").select("node", "wave", "group", "members")
