"""Lineage jobs over the stored plan documents: catalogs, graphs, column and file lineage."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators.layers import waves
from lineloom.operators.reachability import grouped_hops, shortest_hops
from lineloom.plans import catalog, dependencies, graph
from lineloom.plans import lineage as lin
from lineloom.session import materialize, output_dir
from lineloom.sources.messages import plan_messages
from lineloom.sources.plan_documents import distinct_plans, parse_documents, plans_from_documents, quarantine_parsed, typed_plans
from lineloom.sources.plan_documents import read_plans as read_plan_documents
from lineloom.sources.tables import read_table

LINEAGE_COLUMNS = ["plan_id", "position", "from_column", "input_source", "to_column", "output_source", "status"]
# Parts of column names that mark personal data.
PERSONAL_WORDS = ("customer", "user", "account")


def _plans(spark: SparkSession, tables_dir: str, shared: bool = True) -> DataFrame:
    """Stored plans, one row per plan id.

    ``shared``: the job reads the plans in several branches, so they are parsed once into
    the checkpoint folder; a job with one branch reads them straight from the documents.
    """
    plans = plans_from_documents(read_table(spark, tables_dir, "plan_files"), with_json=False)
    return materialize(plans) if shared else plans


def read_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored plan with its target, sizes and the number of files holding it.

    Writes ``plans``, each with its full JSON text, and ``rejected``, the documents without a
    plan, with path and reason.
    """
    root = output_dir(spark, "read_plans")
    plans, rejected = read_plan_documents(read_table(spark, tables_dir, "plan_files"))
    kept = plans.select(
        "plan_id",
        "output_source",
        F.col("n_reads").cast("int").alias("reads"),
        F.col("n_operations").cast("int").alias("operations"),
        F.col("n_attributes").cast("int").alias("attributes"),
        "files",
        "plan_json",
    )
    kept.write.parquet(f"{root}/plans")
    rejected.write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/plans").drop("plan_json")


def attribute_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of each attribute id in each plan."""
    return catalog.attribute_catalog(_plans(spark, tables_dir, shared=False))


def input_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input file behind each column a plan reads."""
    return catalog.input_columns(_plans(spark, tables_dir, shared=False))


def expression_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last direct attribute child of each expression."""
    return catalog.expression_inputs(_plans(spark, tables_dir, shared=False))


def output_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each plan writes, by position, with the write target."""
    return catalog.output_columns(_plans(spark, tables_dir, shared=False)).select(
        "plan_id", F.col("position").cast("int"), "attr_id", "output_source"
    )


def upstream_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every operation a plan's write depends on, with its distance from the write."""
    return graph.upstream_operations(_plans(spark, tables_dir, shared=False)).select(
        "plan_id", "op_id", "name", F.col("depth").cast("int")
    )


def projection_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source column of each output column of each reachable projection."""
    return lin.projection_edges(_plans(spark, tables_dir, shared=False)).select(
        "plan_id", "op_id", F.col("position").cast("int"), "out_attr", "src_attr"
    )


def column_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input column and file behind each written column of every stored plan."""
    return lin.column_lineage(_plans(spark, tables_dir, shared=False))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input column behind each written column, through nested expressions."""
    return dependencies.column_dependencies(_plans(spark, tables_dir, shared=False))


def _lineage_outputs(spark: SparkSession, tables_dir: str, job: str, with_quarantine: bool) -> DataFrame:
    root = output_dir(spark, job)
    docs = read_table(spark, tables_dir, "plan_files")
    # Parsed once for the plans and the quarantine, kept until both are written.
    parsed = parse_documents(docs).persist()
    try:
        plans = plans_from_documents(docs, with_json=False, parsed=parsed)
        lin.report_lines(lin.column_lineage(plans)).write.mode("overwrite").parquet(f"{root}/lineage")
        if with_quarantine:
            quarantine_parsed(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    finally:
        parsed.unpersist()
    stored = spark.read.parquet(f"{root}/lineage")
    stored.select("line").write.mode("overwrite").text(f"{root}/report")
    return stored


def lineage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column lineage as report lines ``from,input,to,output`` with -1 for unknowns; the lines
    are also written as a text folder without header."""
    return _lineage_outputs(spark, tables_dir, "lineage_report", False).select("plan_id", "position", "line")


def column_lineage_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lineage table with report lines; writes the table, the text report and the
    quarantined documents."""
    return _lineage_outputs(spark, tables_dir, "column_lineage_dump", True).select(*LINEAGE_COLUMNS, "line")


def lineage_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved, computed and unresolved written columns per output target."""
    return lin.lineage_status_summary(lin.column_lineage(_plans(spark, tables_dir, shared=False)))


def source_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans, written columns and outputs traced back to each input file."""
    return lin.source_impact(lin.column_lineage(_plans(spark, tables_dir, shared=False)))


def table_lineage_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which input sources each output source was written from."""
    return lin.table_lineage_edges(_plans(spark, tables_dir, shared=False))


def personal_data_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every written column made from personal data, computed columns and chains of jobs included.

    An input column is personal if its name holds one of ``PERSONAL_WORDS``. ``hops`` is the
    fewest written columns from there on, this one included.
    """
    behind = column_dependencies(spark, tables_dir).dropna(subset=["from_column", "input_source", "to_column", "output_source"])
    links = materialize(
        behind.select(
            F.struct(F.col("input_source").alias("source"), F.col("from_column").alias("column")).alias("src"),
            F.struct(F.col("output_source").alias("source"), F.col("to_column").alias("column")).alias("dst"),
        ).distinct()
    )
    name = F.translate("src.column", string.ascii_uppercase, string.ascii_lowercase)
    personal = reduce(lambda a, b: a | b, (F.contains(name, F.lit(word)) for word in PERSONAL_WORDS))
    first = links.where(personal).select(F.col("dst").alias("node"), F.lit(1).alias("hops"))
    return shortest_hops(links, first, label_cols=()).select(
        F.col("node.source").alias("output_source"), F.col("node.column").alias("to_column"), F.col("hops").cast("int")
    )


def rebuild_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wave in which each output can be rebuilt, after the outputs it is made from.

    Outputs that are made from each other share a group and its wave.
    """
    plans = materialize(_plans(spark, tables_dir, shared=False).select("plan_id", "output_source", "reads"))
    outputs = plans.where("output_source IS NOT NULL").select(F.col("output_source").alias("node")).distinct()
    links = lin.table_lineage_edges(plans).select(F.col("input_source").alias("src"), F.col("output_source").alias("dst"))
    return waves(outputs, links).select(
        F.col("node").alias("output_source"), "wave", F.col("group").alias("group_source"), "members"
    )


def transitive_table_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All upstream sources of every output source, across plans, with the fewest hops."""
    edges = materialize(
        lin.table_lineage_edges(_plans(spark, tables_dir, shared=False)).select(
            F.col("input_source").alias("src"), F.col("output_source").alias("dst")
        )
    )
    seeds = edges.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    reach = shortest_hops(edges, seeds)
    return reach.select(
        F.col("node").alias("output_source"), F.col("start").alias("upstream_source"), F.col("hops").cast("int")
    )


def transitive_column_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upstream file column behind each written column, across jobs."""
    reach = _written_columns_behind(_plans(spark, tables_dir, shared=False))
    return reach.select("node", "hops", F.explode("written").alias("written")).select(
        F.col("written.source").alias("output_source"),
        F.col("written.column").alias("to_column"),
        F.col("node.source").alias("upstream_source"),
        F.col("node.column").alias("upstream_column"),
        F.col("hops").cast("int"),
    )


def column_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact of each input column across jobs, for checking a change before making it.

    Per upstream (source, column) of the transitive column lineage: ``written_columns``, the
    distinct written (output, column) pairs that depend on it, ``outputs``, the distinct
    output sources among them, and ``max_hops``, the longest of their shortest chains.
    """
    reach = _written_columns_behind(_plans(spark, tables_dir, shared=False))
    sources = F.explode(F.array_distinct("written.source")).alias("output_source")
    per_output = (
        reach.select("node", "hops", "written", sources)
        .select("node", "hops", "output_source", F.expr("size(filter(written, w -> w.source = output_source))").alias("columns"))
        .groupBy("node", "output_source")
        .agg(F.sum("columns").alias("columns"), F.max("hops").alias("hops"))
    )
    return (
        per_output.groupBy("node")
        .agg(F.sum("columns").alias("written_columns"), F.count("*").alias("outputs"), F.max("hops").cast("int").alias("max_hops"))
        .select(F.col("node.source").alias("upstream_source"), F.col("node.column").alias("upstream_column"), "written_columns", "outputs", "max_hops")
    )


def _written_columns_behind(plans: DataFrame) -> DataFrame:
    """``node, hops, written``: arrays of written columns that depend on the column ``node``, across jobs.

    Each dependent column stands in one row of the node, that of its fewest hops.
    """
    resolved = lin.column_lineage(plans).where(F.col("status") == "resolved")
    links = materialize(
        resolved.dropna(subset=["input_source", "from_column", "output_source", "to_column"])
        .select(
            F.struct(F.col("output_source").alias("source"), F.col("to_column").alias("column")).alias("src"),
            F.struct(F.col("input_source").alias("source"), F.col("from_column").alias("column")).alias("dst"),
        )
        .distinct()
    )
    # Searched from the written columns back, so that what depends on one column is in its own rows.
    seeds = links.select(F.col("src").alias("written"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    return grouped_hops(links, seeds, ["written"]).select("node", "hops", F.col("labels.written").alias("written"))


def operation_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each operation name across all plans."""
    return graph.operation_name_counts(_plans(spark, tables_dir, shared=False))


def plan_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of every plan."""
    return graph.plan_shape_stats(_plans(spark, tables_dir, shared=False))


def orphan_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations a plan records that its write does not depend on."""
    return graph.orphan_operations(_plans(spark, tables_dir, shared=False))


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child links pointing to no recorded operation."""
    return graph.dangling_references(_plans(spark, tables_dir, shared=False))


def cyclic_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plans whose graph, as reached from the write, holds a cycle."""
    return graph.cyclic_plans(_plans(spark, tables_dir, shared=False))


def output_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct written column lists per output target."""
    return lin.output_schema_drift(_plans(spark, tables_dir))


def source_column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each input file is read with, across all plans."""
    return lin.source_column_catalog(_plans(spark, tables_dir))


def write_mode_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output sources that some plans append to and others overwrite.

    Two jobs sharing a target with different write modes usually means one of them clobbers
    or duplicates the other's data. Counts distinct plans (one per plan id) per mode.
    """
    plans = _plans(spark, tables_dir, shared=False).where(
        F.col("output_source").isNotNull() & F.col("write_append").isNotNull()
    )
    return (
        plans.groupBy("output_source")
        .agg(
            F.count(F.when(F.col("write_append"), 1)).alias("append_plans"),
            F.count(F.when(~F.col("write_append"), 1)).alias("overwrite_plans"),
        )
        .where((F.col("append_plans") > 0) & (F.col("overwrite_plans") > 0))
    )


def lost_lineage_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs and outputs that belong together although jobs write their paths differently.

    Lineage joins paths as stored, so it misses these links. For the comparison s3a and s3n count
    as s3, and one ``/`` at the end is dropped. ``link``: the paths are then the ``same``, or the
    input lies ``inside`` the output or ``around`` it. ``plans`` read the input.
    """
    plans = _plans(spark, tables_dir)
    sources = "flatten(transform(coalesce(reads, array()), r -> coalesce(r.inputSources, cast(array() AS array<string>))))"
    even = lambda path: F.regexp_replace(F.regexp_replace(path, "^s3[an]://", "s3://"), r"/\z", "")
    read = plans.select(F.explode(F.array_distinct(F.expr(sources))).alias("input_source")).where("input_source IS NOT NULL")
    inputs = read.groupBy("input_source").agg(F.count("*").alias("plans")).withColumn("input", even("input_source"))
    outputs = plans.where("output_source IS NOT NULL").select("output_source").distinct().withColumn("output", even("output_source"))

    def folders(path: str) -> Column:
        """The path itself and every folder above it."""
        parts = F.split(path, "/")
        return F.explode(F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/")))

    within = inputs.withColumn("output", folders("input")).join(outputs, "output").where("input_source != output_source")
    around = outputs.withColumn("input", folders("output")).where("input != output").join(inputs, "input")
    link = F.when(F.col("input") == F.col("output"), "same").otherwise("inside")
    return within.select("input_source", "output_source", link.alias("link"), "plans").unionByName(
        around.select("input_source", "output_source", F.lit("around").alias("link"), "plans")
    )


def lineage_by_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the lineage of each application's plans resolves.

    Plans are the distinct plan messages whose body is a plan; a plan id sent twice is one
    plan. Per sending application: ``plans`` it sent and the ``resolved``, ``computed`` and
    ``unresolved`` written columns of those plans.
    """
    sent = plan_messages(read_table(spark, tables_dir, "listener_messages"))
    senders = sent.select("application_id", F.col("body_plan_id").alias("plan_id")).distinct()
    plans = distinct_plans(typed_plans(sent).drop("plan_json"))

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(status)

    per_plan = lin.column_lineage(plans).groupBy("plan_id").agg(n("resolved"), n("computed"), n("unresolved"))
    joined = senders.join(per_plan, "plan_id", "left")
    return joined.groupBy("application_id").agg(
        F.count_distinct("plan_id").alias("plans"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("resolved", "computed", "unresolved")],
    )
