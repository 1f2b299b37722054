"""Lookup tables derived from each plan: attribute names, read sources, expression inputs,
and the columns a write emits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attribute_catalog(plans: DataFrame) -> DataFrame:
    """Name of each attribute id: ``plan_id, attr_id, attr_name``; a later listing wins."""
    listed = plans.select("plan_id", F.posexplode("attributes").alias("pos", "a")).where(
        F.col("a.id").isNotNull()
    )
    return listed.groupBy("plan_id", F.col("a.id").alias("attr_id")).agg(
        F.max_by("a.name", "pos").alias("attr_name")
    )


def input_columns(plans: DataFrame) -> DataFrame:
    """Source of each column a plan reads: ``plan_id, attr_id, input_source``.

    A column maps to the first input URI of its read (NULL if the read lists none); when two
    reads emit one id the later read wins.
    """
    reads = plans.select("plan_id", F.posexplode("reads").alias("read_pos", "r"))
    cols = reads.select(
        "plan_id",
        "read_pos",
        F.get(F.col("r.inputSources"), 0).alias("input_source"),
        F.explode("r.output").alias("attr_id"),
    ).where(F.col("attr_id").isNotNull())
    return cols.groupBy("plan_id", "attr_id").agg(
        F.max_by("input_source", "read_pos").alias("input_source")
    )


def expression_inputs(plans: DataFrame) -> DataFrame:
    """Last direct attribute child of each function: ``plan_id, expr_id, attr_id``.

    References to other expressions are not followed; a function without an attribute child
    gives no row. A function listed twice takes the child of its last listing that has one.
    """
    funcs = plans.select("plan_id", F.posexplode("functions").alias("fpos", "f"))
    last_attr = F.expr("try_element_at(filter(f.childRefs, r -> r.__attrId IS NOT NULL), -1).__attrId")
    rows = funcs.select("plan_id", "fpos", F.col("f.id").alias("expr_id"), last_attr.alias("attr_id"))
    return (
        rows.where(F.col("expr_id").isNotNull() & F.col("attr_id").isNotNull())
        .groupBy("plan_id", "expr_id")
        .agg(F.max_by("attr_id", "fpos").alias("attr_id"))
    )


# The write's first child, searched among the other operations first, then among the reads.
_WRITTEN_SQL = """
CASE WHEN exists(coalesce(other, array()), o -> o.id = get(write_children, 0))
     THEN get(filter(other, o -> o.id = get(write_children, 0)), 0).output
     ELSE get(filter(coalesce(reads, array()), r -> r.id = get(write_children, 0)), 0).output END
"""


def written_ids(plans: DataFrame) -> DataFrame:
    """Plans with ``written``: the output ids of the write's first child (NULL if none)."""
    return plans.withColumn("written", F.expr(_WRITTEN_SQL))


def output_columns(plans: DataFrame) -> DataFrame:
    """Columns each plan writes: ``plan_id, position, attr_id, output_source``."""
    return written_ids(plans).select(
        "plan_id", F.posexplode("written").alias("position", "attr_id"), "output_source"
    )


def with_lookups(plans: DataFrame) -> DataFrame:
    """Add the catalogs as arrays of the plan's own row, for :func:`name_sql` and :func:`source_sql`.

    Later listings and reads come first, so that the first match is the one that counts.
    """
    attributes = "reverse(coalesce(attributes, cast(array() AS array<struct<id:string,name:string>>)))"
    reads = (
        "reverse(flatten(transform(coalesce(reads, array()), r -> coalesce(transform(r.output, o -> "
        "named_struct('id', o, 'source', get(r.inputSources, 0))), cast(array() AS array<struct<id:string,source:string>>)))))"
    )
    found = plans.withColumns({"listed": F.expr(attributes), "read_columns": F.expr(reads)})
    return found.withColumns(
        {
            "listed_ids": F.col("listed.id"),
            "listed_names": F.col("listed.name"),
            "read_ids": F.col("read_columns.id"),
            "read_sources": F.col("read_columns.source"),
        }
    ).drop("listed", "read_columns")


def lookup_sql(values: str, keys: str, key: str) -> str:
    """SQL for the entry of array ``values`` where ``keys`` first holds ``key``, else NULL."""
    return f"get({values}, cast(array_position({keys}, {key}) AS int) - 1)"


def name_sql(attr_id: str) -> str:
    """SQL for the name of an attribute, as in :func:`attribute_catalog`."""
    return lookup_sql("listed_names", "listed_ids", attr_id)


def source_sql(attr_id: str) -> str:
    """SQL for the input file of a column that is read, as in :func:`input_columns`."""
    return lookup_sql("read_sources", "read_ids", attr_id)
