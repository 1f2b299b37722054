"""Column lineage: from each written column back through projections to its input file.

Rules (one row per written column):

1. Only operations named exactly ``Project`` move a column; filters, joins and aggregates are
   walked through and add nothing.
2. A projection pairs its ``projectList`` with its ``output`` by position, up to the shorter
   list. An attribute reference is the source; an expression reference is the last direct
   attribute child of that expression (NULL when it has none: a computed column).
3. From the written id, repeatedly move along an edge whose output is the current id and whose
   source differs, the nearest projection first (then operation id, then position); stop at a
   NULL source or at an id already visited.
4. ``computed``: the walk reached a NULL source. ``resolved``: the written id is the output of
   some projection edge and the final id is a read column with a known input file.
   ``unresolved``: anything else, such as the result of an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.catalog import (
    attribute_catalog,
    lookup_sql,
    name_sql,
    output_columns,
    source_sql,
    with_lookups,
    written_ids,
)
from lineloom.plans.graph import with_reachable

PROJECTS_SQL = (
    "transform(filter(reachable, s -> s.name = 'Project'), s -> named_struct("
    "'op_id', s.op_id, 'depth', s.depth, "
    "'op', get(filter(coalesce(other, array()), o -> o.id = s.op_id), 0)))"
)
PAIRS_SQL = (
    "arrays_zip(slice(p.op.params.projectList, 1, least(size(p.op.params.projectList), size(p.op.output))), "
    "slice(p.op.output, 1, least(size(p.op.params.projectList), size(p.op.output))))"
)


# Last direct attribute child of each function, later listings first.
_EXPRESSION_INPUTS_SQL = """
reverse(filter(transform(coalesce(functions, array()), f -> named_struct('id', f.id,
  'attr', try_element_at(filter(f.childRefs, r -> r.__attrId IS NOT NULL), -1).__attrId)), x -> x.id IS NOT NULL AND x.attr IS NOT NULL))
"""
_EDGE_TYPE = "array<struct<out:string,depth:int,op_id:string,position:int,src:string>>"
_EDGES_SQL = f"""
flatten(transform({PROJECTS_SQL}, p -> coalesce(transform({PAIRS_SQL}, (pair, i) -> named_struct(
  'out', pair.`1`, 'depth', p.depth, 'op_id', p.op_id, 'position', i,
  'src', coalesce(pair.`0`.__attrId, {lookup_sql("computed.attr", "computed.id", "pair.`0`.__exprId")}))), cast(array() AS {_EDGE_TYPE}))))
"""


def with_edges(plans: DataFrame) -> DataFrame:
    """Add ``edges``: what each output of each reachable ``Project`` comes from, in the plan's own row."""
    return with_reachable(plans).withColumn("computed", F.expr(_EXPRESSION_INPUTS_SQL)).withColumn("edges", F.expr(_EDGES_SQL))


def projection_edges(plans: DataFrame) -> DataFrame:
    """For each reachable ``Project``: ``plan_id, op_id, position, out_attr, src_attr``."""
    edges = with_edges(plans).select("plan_id", F.inline("edges"))
    return edges.select("plan_id", "op_id", "position", F.col("out").alias("out_attr"), F.col("src").alias("src_attr"))


# Walk of one written id ``w``. The nearest edge that moves an id comes first in ``next``.
_WALK_SQL = f"""
aggregate(sequence(0, size(next_out)),
  named_struct('cur', w, 'seen', array(w), 'done', false, 'computed', false),
  (st, i) -> IF(st.done, st, transform(
     array(IF(array_contains(next_out, st.cur), named_struct('src', {lookup_sql("next_src", "next_out", "st.cur")}), NULL)), nx ->
     CASE WHEN nx IS NULL
            THEN named_struct('cur', st.cur, 'seen', st.seen, 'done', true, 'computed', false)
          WHEN nx.src IS NULL
            THEN named_struct('cur', st.cur, 'seen', st.seen, 'done', true, 'computed', true)
          WHEN array_contains(st.seen, nx.src)
            THEN named_struct('cur', nx.src, 'seen', st.seen, 'done', true, 'computed', false)
          ELSE named_struct('cur', nx.src, 'seen', concat(st.seen, array(nx.src)), 'done', false,
                            'computed', false) END)[0]))
"""


def column_lineage(plans: DataFrame) -> DataFrame:
    """``plan_id, position, from_column, input_source, to_column, output_source, status``.

    A plan holds all that its lineage needs, so every step works inside its row.
    """
    moving = F.expr("array_sort(filter(edges, e -> e.out IS NOT NULL AND NOT (e.src <=> e.out)))")
    prepared = with_lookups(written_ids(with_edges(plans))).withColumn("next", moving).select(
        "plan_id",
        "output_source",
        "written",
        "listed_ids",
        "listed_names",
        "read_ids",
        "read_sources",
        F.col("next.out").alias("next_out"),
        F.col("next.src").alias("next_src"),
        F.expr("filter(edges.out, x -> x IS NOT NULL)").alias("moved"),
    )
    columns = F.expr(f"""
    transform(transform(written, w -> named_struct('w', w, 'end', {_WALK_SQL})), r -> named_struct(
      'to_column', {name_sql("r.w")}, 'computed', r.end.computed, 'moved', coalesce(array_contains(moved, r.w), false),
      'final_name', {name_sql("r.end.cur")}, 'final_source', {source_sql("r.end.cur")}))
    """)
    rows = prepared.select("plan_id", "output_source", F.posexplode(columns).alias("position", "c")).select(
        "plan_id", "output_source", "position", "c.*"
    )
    status = (
        F.when(F.col("computed"), F.lit("computed"))
        .when(F.col("moved") & F.col("final_source").isNotNull(), F.lit("resolved"))
        .otherwise(F.lit("unresolved"))
    )
    return rows.select(
        "plan_id",
        F.col("position").cast("int").alias("position"),
        F.when(~F.col("computed"), F.col("final_name")).alias("from_column"),
        F.when(status == "resolved", F.col("final_source")).alias("input_source"),
        "to_column",
        "output_source",
        status.alias("status"),
    )


def csv_field(col: str):
    """One report field: ``-1`` for NULL, quoted with doubled quotes when it holds a comma,
    a quote or a line break."""
    c = F.col(col)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("-1")).when(c.rlike('[,"\\r\\n]'), quoted).otherwise(c)


def report_lines(lineage: DataFrame) -> DataFrame:
    """Add ``line``: ``from_column,input_source,to_column,output_source`` as one CSV line."""
    fields = [csv_field(c) for c in ("from_column", "input_source", "to_column", "output_source")]
    return lineage.withColumn("line", F.concat_ws(",", *fields))


def lineage_status_summary(lineage: DataFrame) -> DataFrame:
    """Per output source: ``plans`` and counts of resolved, computed and unresolved columns."""

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    return lineage.groupBy("output_source").agg(
        F.count_distinct("plan_id").alias("plans"), n("resolved"), n("computed"), n("unresolved")
    )


def source_impact(lineage: DataFrame) -> DataFrame:
    """Per input file traced by resolved columns: ``plans, columns, outputs``."""
    return (
        lineage.where(F.col("status") == "resolved")
        .groupBy("input_source")
        .agg(
            F.count_distinct("plan_id").alias("plans"),
            F.count(F.lit(1)).alias("columns"),
            F.count_distinct("output_source").alias("outputs"),
        )
    )


def table_lineage_edges(plans: DataFrame) -> DataFrame:
    """File-level edges ``input_source -> output_source`` with the number of plans giving them."""
    srcs = plans.select(
        "plan_id", "output_source", F.explode(F.expr("flatten(transform(coalesce(reads, array()), r -> coalesce(r.inputSources, cast(array() AS array<string>))))")).alias("input_source")
    )
    return (
        srcs.where(F.col("input_source").isNotNull() & F.col("output_source").isNotNull())
        .groupBy("input_source", "output_source")
        .agg(F.count_distinct("plan_id").alias("plans"))
    )


def source_column_catalog(plans: DataFrame) -> DataFrame:
    """Columns each input file is read with: ``input_source, column_name, plans``."""
    reads = plans.select("plan_id", F.explode("reads").alias("r"))
    pairs = reads.select(
        "plan_id",
        F.explode("r.inputSources").alias("input_source"),
        F.col("r.output").alias("output"),
    ).where(F.col("input_source").isNotNull())
    cols = pairs.select("plan_id", "input_source", F.explode("output").alias("attr_id"))
    names = attribute_catalog(plans).where(F.col("attr_name").isNotNull())
    return (
        cols.join(names, ["plan_id", "attr_id"])
        .groupBy("input_source", F.col("attr_name").alias("column_name"))
        .agg(F.count_distinct("plan_id").alias("plans"))
    )


def output_schema_drift(plans: DataFrame) -> DataFrame:
    """Per output source: ``plans`` writing it and ``schemas``, distinct written name lists."""
    names = attribute_catalog(plans)
    cols = output_columns(plans).join(names, ["plan_id", "attr_id"], "left")
    schema = cols.groupBy("plan_id").agg(
        F.expr("transform(array_sort(collect_list(struct(position, attr_name))), x -> x.attr_name)").alias("schema")
    )
    per_plan = plans.select("plan_id", "output_source").join(schema, "plan_id", "left").select(
        "plan_id", "output_source", F.coalesce("schema", F.expr("cast(array() AS array<string>)")).alias("schema")
    )
    return per_plan.groupBy("output_source").agg(
        F.count_distinct("plan_id").alias("plans"), F.count_distinct("schema").alias("schemas")
    )
