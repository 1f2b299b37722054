"""All input columns behind each written column, through expressions nested to any depth.

Column lineage follows one source per column, so it explains renamed columns only. Here every
branch is followed: an output column depends on the reference its projection gives at the same
position, a reference to an expression on everything the expression refers to. The walk runs
inside the plan's own row over one sorted list of dependencies, without joins or shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.catalog import name_sql, source_sql, with_lookups, written_ids
from lineloom.plans.graph import with_reachable
from lineloom.plans.lineage import PAIRS_SQL, PROJECTS_SQL

# Attributes and expressions are told apart by their first letter.
_ATTRIBUTE, _EXPRESSION = "concat('a', {})", "concat('e', {})"
_NONE = "cast(array() AS array<struct<from:string,to:string>>)"

_PROJECTED = f"""
flatten(transform({PROJECTS_SQL}, p -> coalesce(transform({PAIRS_SQL}, pair -> named_struct(
  'from', {_ATTRIBUTE.format("pair.`1`")},
  'to', coalesce({_ATTRIBUTE.format("pair.`0`.__attrId")}, {_EXPRESSION.format("pair.`0`.__exprId")}))), {_NONE})))
"""
_COMPUTED = f"""
flatten(transform(coalesce(functions, array()), f -> coalesce(flatten(transform(f.childRefs, c -> array(
  named_struct('from', {_EXPRESSION.format("f.id")}, 'to', {_ATTRIBUTE.format("c.__attrId")}),
  named_struct('from', {_EXPRESSION.format("f.id")}, 'to', {_EXPRESSION.format("c.__exprId")})))), {_NONE})))
"""

# What one id depends on: its entries lie side by side in the sorted list.
_BEHIND = """
IF(array_contains(link_from, x), slice(link_to, array_position(link_from, x),
   size(link_from) + 2 - array_position(link_from, x) - array_position(link_from_reversed, x)), cast(array() AS array<string>))
"""
# Everything that the written id depends on, itself included; ids met before are not followed again.
_CLOSURE = f"""
aggregate(sequence(0, size(link_from)),
  named_struct('seen', array(concat('a', w)), 'front', array(concat('a', w))),
  (found, i) -> IF(size(found.front) = 0, found, transform(
    array(array_except(flatten(transform(found.front, x -> {_BEHIND})), found.seen)),
    fresh -> named_struct('seen', concat(found.seen, fresh), 'front', fresh))[0]),
  found -> transform(filter(found.seen, x -> startswith(x, 'a')), x -> substr(x, 2)))
"""


def column_dependencies(plans: DataFrame, key: Sequence[str] = ("plan_id",)) -> DataFrame:
    """``key..., position, from_column, input_source, to_column, output_source``.

    One row per written column and distinct input column it is made from. Loops end. A column
    without inputs, such as a literal or an aggregate's result, has one row with neither.
    """
    links = F.expr(f"array_sort(filter(array_distinct(concat({_PROJECTED}, {_COMPUTED})), l -> l.from IS NOT NULL AND l.to IS NOT NULL))")
    walked = (
        with_lookups(written_ids(with_reachable(plans)))
        .withColumn("links", links)
        .select(
            *key,
            "output_source",
            "written",
            "listed_ids",
            "listed_names",
            F.col("links.from").alias("link_from"),
            F.reverse("links.from").alias("link_from_reversed"),
            F.col("links.to").alias("link_to"),
            "read_ids",
            "read_sources",
        )
    )
    inputs = (
        f"array_distinct(transform(filter({_CLOSURE}, x -> array_contains(read_ids, x)), "
        f"x -> named_struct('from_column', {name_sql('x')}, 'input_source', {source_sql('x')})))"
    )
    columns = F.expr(f"transform(written, w -> named_struct('to_column', {name_sql('w')}, 'inputs', {inputs}))")
    return (
        walked.select(*key, "output_source", F.posexplode(columns).alias("position", "column"))
        .select(*key, "output_source", "position", "column.to_column", F.explode_outer("column.inputs").alias("input"))
        .select(*key, F.col("position").cast("int"), "input.from_column", "input.input_source", "to_column", "output_source")
    )
