"""The operation graph of each plan: what the write depends on, and its defects.

A plan is one bounded document, so its graph is walked inside its own row with Spark's
higher-order array functions: a breadth-first search over the plan's operations runs on the
executor holding the row, with no shuffle and no driver loop, however many plans there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.catalog import written_ids

# Ids of all operations of a plan: entries of ``other`` and of ``reads``.
OPS_SQL = (
    "filter(array_distinct(concat("
    "transform(coalesce(other, array()), o -> o.id), "
    "transform(coalesce(reads, array()), r -> r.id))), x -> x IS NOT NULL)"
)

# Write-side entry points of the graph.
WRITE_CHILDREN_SQL = "coalesce(write_children, cast(array() AS array<string>))"


def bfs_sql(start: str, ops: str = "op_ids", links: str = "coalesce(other, array())", tag: str = "") -> str:
    """SQL for a breadth-first search from ``start`` (an array of operation ids).

    Links run from each entry of ``links`` to its ``childIds``; ids that name no operation
    (not in the ``ops`` column, by default ``op_ids`` from :func:`with_op_ids`) are dropped. Returns ``array<struct<op_id, depth>>`` with the smallest depth of every
    reached operation, ``start`` being depth 1. Cycles end because reached ids are skipped.
    ``tag`` keeps lambda variables apart when searches are nested.
    """
    t = tag
    start0 = f"array_distinct(filter({start}, c{t} -> array_contains({ops}, c{t})))"
    step = (
        f"array_distinct(filter(flatten(transform("
        f"filter({links}, l{t} -> array_contains(acc{t}.frontier, l{t}.id)), "
        f"l{t} -> coalesce(l{t}.childIds, cast(array() AS array<string>)))), "
        f"c{t} -> array_contains({ops}, c{t}) AND NOT exists(acc{t}.seen, s{t} -> s{t}.op_id = c{t})))"
    )
    return (
        f"aggregate(sequence(1, greatest(size({ops}), 1)), "
        f"named_struct('seen', transform({start0}, c{t} -> named_struct('op_id', c{t}, 'depth', 1)), "
        f"'frontier', {start0}), "
        f"(acc{t}, i{t}) -> IF(size(acc{t}.frontier) = 0, acc{t}, transform(array({step}), n{t} -> "
        f"named_struct('seen', concat(acc{t}.seen, transform(n{t}, c{t} -> "
        f"named_struct('op_id', c{t}, 'depth', i{t} + 1))), 'frontier', n{t}))[0])).seen"
    )


_NAME_OF = "get(filter(coalesce(other, array()), o -> o.id = s.op_id), 0).name"


def with_op_ids(plans: DataFrame) -> DataFrame:
    """Add ``op_ids``, the plan's operation ids, once per row, for lookups inside lambdas."""
    return plans if "op_ids" in plans.columns else plans.withColumn("op_ids", F.expr(OPS_SQL))


def with_reachable(plans: DataFrame) -> DataFrame:
    """Add ``reachable``: ``array<struct<op_id, depth, name>>`` of operations the write
    depends on, each with its smallest distance (the write's children are depth 1) and its
    name (NULL for reads); also ``reach_ids``, the reachable ids alone."""
    bfs = bfs_sql(WRITE_CHILDREN_SQL)
    named = f"transform({bfs}, s -> named_struct('op_id', s.op_id, 'depth', s.depth, 'name', {_NAME_OF}))"
    reach = with_op_ids(plans).withColumn("reachable", F.expr(named))
    return reach.withColumn("reach_ids", F.expr("transform(reachable, s -> s.op_id)"))


def upstream_operations(plans: DataFrame) -> DataFrame:
    """``plan_id, op_id, name, depth`` for every operation reachable from the write."""
    return with_reachable(plans).select("plan_id", F.inline("reachable")).select(
        "plan_id", "op_id", "name", "depth"
    )


def orphan_operations(plans: DataFrame) -> DataFrame:
    """Entries of ``other`` that the write does not reach: ``plan_id, op_id, name``."""
    orphans = F.expr(
        "filter(coalesce(other, array()), o -> o.id IS NOT NULL AND NOT array_contains(reach_ids, o.id))"
    )
    rows = with_reachable(plans).select("plan_id", F.posexplode(orphans).alias("pos", "o"))
    return rows.groupBy("plan_id", F.col("o.id").alias("op_id")).agg(
        F.min_by("o.name", "pos").alias("name")
    )


def dangling_references(plans: DataFrame) -> DataFrame:
    """Child links naming no recorded operation: ``plan_id, parent_id, child_id``."""
    links = F.expr(
        f"concat(array(named_struct('parent_id', 'write', 'children', {WRITE_CHILDREN_SQL})), "
        "transform(coalesce(other, array()), o -> named_struct('parent_id', o.id, "
        "'children', coalesce(o.childIds, cast(array() AS array<string>)))))"
    )
    missing = F.expr("filter(link.children, c -> c IS NOT NULL AND NOT array_contains(op_ids, c))")
    rows = with_op_ids(plans).select("plan_id", "op_ids", F.explode(links).alias("link"))
    return (
        rows.select("plan_id", F.col("link.parent_id").alias("parent_id"), F.explode(missing).alias("child_id"))
        .distinct()
    )


def cyclic_plans(plans: DataFrame) -> DataFrame:
    """Plans where an operation reachable from the write reaches itself: ``plan_id, cycle_ops``.

    A plan can only hold a cycle if some reachable link does not lead one level deeper, so only
    those plans search again from every reachable operation.
    """
    suspicious = (
        "exists(coalesce(other, array()), l -> array_contains(reach_ids, l.id) "
        "AND exists(coalesce(l.childIds, cast(array() AS array<string>)), "
        "c -> try_element_at(depth_map, c) <= try_element_at(depth_map, l.id)))"
    )
    children_of_u = (
        "flatten(transform(filter(coalesce(other, array()), l2 -> l2.id = u.op_id), "
        "l2 -> coalesce(l2.childIds, cast(array() AS array<string>))))"
    )
    on_cycle = (
        f"filter(reachable, u -> array_contains(transform({bfs_sql(children_of_u, tag='_u')}, "
        "x -> x.op_id), u.op_id))"
    )
    reach = with_reachable(plans).withColumn(
        "depth_map", F.expr("map_from_entries(transform(reachable, s -> struct(s.op_id, s.depth)))")
    ).where(F.expr(suspicious))
    return (
        reach.select("plan_id", F.size(F.expr(on_cycle)).cast("int").alias("cycle_ops"))
        .where(F.col("cycle_ops") > 0)
    )


def plan_shape_stats(plans: DataFrame) -> DataFrame:
    """Size and depth of every plan."""
    reach = written_ids(with_reachable(plans))
    return reach.select(
        "plan_id",
        F.col("n_reads").cast("int").alias("reads"),
        F.col("n_operations").cast("int").alias("operations"),
        F.col("n_attributes").cast("int").alias("attributes"),
        F.col("n_functions").cast("int").alias("functions"),
        F.size("reachable").cast("int").alias("reachable"),
        F.expr("array_max(transform(reachable, s -> s.depth))").cast("int").alias("max_depth"),
        F.coalesce(F.size("written"), F.lit(0)).cast("int").alias("written"),
    )


def operation_name_counts(plans: DataFrame) -> DataFrame:
    """How often each operation name occurs in ``other``: ``name, operations, plans``."""
    ops = plans.select("plan_id", F.explode("other").alias("o"))
    return ops.groupBy(F.col("o.name").alias("name")).agg(
        F.count(F.lit(1)).alias("operations"), F.count_distinct("plan_id").alias("plans")
    )
