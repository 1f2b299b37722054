"""Jobs that follow data from run to run: who wrote what a run read, and what that implies.

A run is a plan message with its outcome. Runs are ordered by the time their plan was
received, then application and sequence number. Sources compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.jobs.messages import outcomes
from lineloom.operators.archive import commit_versioned, run_envelopes
from lineloom.operators.timeline import in_stretches, latest_before, running_count, running_min
from lineloom.plans.catalog import name_sql, with_lookups, written_ids
from lineloom.plans.dependencies import column_dependencies
from lineloom.session import materialize, output_dir
from lineloom.sources.messages import plan_messages
from lineloom.sources.plan_documents import typed_plans
from lineloom.sources.tables import read_table

RUN = ["application_id", "seq"]
ORDER = ["received_at", *RUN]

_READ_SOURCES = (
    "filter(array_distinct(flatten(transform(coalesce(reads, array()), "
    "r -> coalesce(r.inputSources, cast(array() AS array<string>))))), s -> s IS NOT NULL)"
)


def recorded_runs(messages: DataFrame, with_columns: bool = False) -> DataFrame:
    """One row per run, stored for the branches of a job.

    ``application_id, seq, received_at, plan_id, outcome, duration_ns``, then from the plan
    ``output_source``, ``appends`` (it adds to the data already there) and ``sources`` (distinct
    sources it reads). ``with_columns`` adds ``columns``, the distinct names it writes.
    """
    plans = typed_plans(plan_messages(messages), keep=tuple(ORDER)).drop("plan_id", "plan_json")
    found = [F.coalesce("write_append", F.lit(False)).alias("appends"), F.expr(_READ_SOURCES).alias("sources")]
    if with_columns:
        plans = with_lookups(written_ids(plans))
        names = f"array_distinct(filter(transform(coalesce(written, array()), w -> {name_sql('w')}), n -> n IS NOT NULL))"
        found.append(F.expr(names).alias("columns"))
    return materialize(plans.select(*ORDER, "output_source", *found).join(outcomes(messages), RUN))


def source_events(runs: DataFrame) -> DataFrame:
    """Every read and write of a source in order; a run reads before it writes.

    ``source``, the order columns, ``writes`` (0 or 1), ``overwrites`` and ``outcome``.
    """
    reads = runs.select(F.explode("sources").alias("source"), *ORDER, F.lit(0).alias("writes"), F.lit(False).alias("overwrites"), "outcome")
    writes = runs.where("output_source IS NOT NULL").select(
        F.col("output_source").alias("source"), *ORDER, F.lit(1).alias("writes"), (~F.col("appends")).alias("overwrites"), "outcome"
    )
    return in_stretches(reads.unionByName(writes), ["source"], [*ORDER, "writes"])


def last_writers(runs: DataFrame) -> DataFrame:
    """For every run and source it reads, ``writer``: the run that had last written the source, or NULL."""
    writer = F.when(F.col("writes") == 1, F.struct(*RUN, "outcome"))
    found = latest_before(source_events(runs), ["source"], [*ORDER, "writes"], writer, "writer")
    return found.where("writes = 0").select(*RUN, "source", "writer")


def run_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run and each source it read, the run that had last written that source."""
    found = last_writers(recorded_runs(read_table(spark, tables_dir, "listener_messages")))
    return found.select(
        *RUN,
        F.col("source").alias("input_source"),
        F.col("writer.application_id").alias("writer_application_id"),
        F.col("writer.seq").alias("writer_seq"),
        F.col("writer.outcome").alias("writer_outcome"),
    )


def suspect_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed runs and all later runs that read what they wrote, with the fewest hops to a failure."""
    runs = recorded_runs(read_table(spark, tables_dir, "listener_messages"))
    return runs.join(suspicion(runs), RUN).select(*RUN, "plan_id", "output_source", F.col("hops").cast("int"))


def suspicion(runs: DataFrame) -> DataFrame:
    """``application_id, seq, hops`` of every run whose data cannot be trusted.

    A failed run has 0 hops, any other one more than the least suspect writer of what it reads;
    appending counts as reading. Runs that build on the output they write form chains that can be
    very long, so suspicion runs down a whole chain at once, as a running minimum. The number of
    rounds is that of the passages from one output to another.
    """
    writers = materialize(last_writers(runs.withColumn("sources", F.expr(
        "IF(appends AND output_source IS NOT NULL, array_union(sources, array(output_source)), sources)"
    ))).where("writer IS NOT NULL"))
    own = runs.select(*RUN, F.col("output_source").alias("source"))
    builds_on = writers.join(own, [*RUN, "source"], "left_semi").select(*RUN, F.lit(True).alias("builds_on"))
    others = materialize(
        writers.join(own, [*RUN, "source"], "left_anti").select(*RUN, F.col("writer.application_id").alias("w_app"), F.col("writer.seq").alias("w_seq"))
    )
    # A run that builds on no earlier one starts a chain; runs without an output are chains of one.
    output = F.coalesce(F.concat(F.lit("="), "output_source"), F.lit("none"))
    placed = runs.join(builds_on, RUN, "left").select(
        *ORDER, output.alias("output"), (F.col("outcome") == "failed").alias("failed"), F.col("builds_on").isNull().alias("starts")
    )
    placed = running_count(in_stretches(placed, ["output"], ORDER), ["output"], ORDER, F.col("starts"), "chain")
    chains = materialize(running_count(placed, ["output"], ORDER, F.lit(True), "place"))

    hops, before = chains.where("failed").select(*RUN, F.lit(0).cast("long").alias("hops")), None
    while True:
        # Passed on from other outputs, then down the chain.
        passed = others.join(hops.toDF("w_app", "w_seq", "w_hops"), ["w_app", "w_seq"]).groupBy(*RUN).agg((F.min("w_hops") + 1).alias("passed"))
        begun = chains.join(passed, RUN, "left").withColumn("begun", F.when(F.col("failed"), 0).otherwise(F.col("passed")) - F.col("place"))
        spread = running_min(begun, ["output", "chain"], ORDER, F.col("begun"), "least")
        hops = materialize(spread.where("least IS NOT NULL").select(*RUN, (F.col("least") + F.col("place")).alias("hops")))
        state = hops.agg(F.count("*"), F.sum("hops")).first()
        if state == before:
            return hops
        before = state


def unread_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output, how many runs and how much run time went into data that no later run read.

    An overwrite begins a new version of its source. A write is read when its version is read
    after it, so only the last read of each version matters. A run does not read its own write.
    """
    runs = recorded_runs(read_table(spark, tables_dir, "listener_messages"))
    this = F.struct(*ORDER)
    overwrite = F.when(F.col("overwrites"), this)
    events = latest_before(source_events(runs), ["source"], [*ORDER, "writes"], overwrite, "version")
    events = materialize(events.withColumn("version", F.coalesce(overwrite, "version")))
    last_reads = events.where("writes = 0").groupBy("source", "version").agg(F.max(this).alias("last_read"))
    # Versions older than the first known overwrite are NULL.
    writes = events.where("writes = 1").select(*ORDER, "source", "version").alias("w")
    read = writes.join(last_reads.alias("r"), F.expr("w.source = r.source AND w.version <=> r.version"), "left")
    unread = read.select(
        "w.source", *RUN, (F.col("last_read").isNull() | (F.col("last_read") <= this)).alias("unread")
    ).join(runs.select(*RUN, "duration_ns"), RUN)
    return unread.groupBy(F.col("source").alias("output_source")).agg(
        F.count("*").alias("runs"),
        F.count(F.when(F.col("unread"), 1)).alias("unread_runs"),
        F.sum(F.when(F.col("unread"), F.col("duration_ns"))).alias("unread_duration_ns"),
    )


def output_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and input sources added or removed from one write of an output to the next."""
    runs = recorded_runs(read_table(spark, tables_dir, "listener_messages"), with_columns=True).where("output_source IS NOT NULL")
    ordered = in_stretches(runs.select("output_source", *ORDER), ["output_source"], ORDER)
    pairs = latest_before(ordered, ["output_source"], ORDER, F.struct(*RUN), "previous").where("previous IS NOT NULL")
    earlier = runs.select(F.struct(*RUN).alias("previous"), F.col("columns").alias("old_columns"), F.col("sources").alias("old_sources"))
    both = pairs.select(*RUN, "previous").join(runs, RUN).join(earlier, "previous")
    sides = {
        "column_added": F.array_except("columns", "old_columns"),
        "column_removed": F.array_except("old_columns", "columns"),
        "input_added": F.array_except("sources", "old_sources"),
        "input_removed": F.array_except("old_sources", "sources"),
    }
    changes = F.array(*(F.struct(F.lit(change).alias("change"), items.alias("items")) for change, items in sides.items()))
    return both.select(*RUN, "output_source", F.inline(changes)).select(*RUN, "output_source", "change", F.explode("items").alias("item"))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All outputs with their columns, the input columns behind each, and who last wrote them and when.

    The last run that succeeded describes its output. The catalogue is written as a table and
    replaces the one before only once it is complete.
    """
    messages, apps = (read_table(spark, tables_dir, t) for t in ("listener_messages", "app_runs"))
    root = output_dir(spark, "data_dictionary")
    version = commit_versioned(spark, root, lambda folder: dictionary(messages, apps).write.parquet(folder))
    return spark.read.parquet(f"{root}/data/{version}")


def dictionary(messages: DataFrame, app_runs: DataFrame) -> DataFrame:
    """The catalogue itself, one row per written column and distinct input column behind it."""
    plans = materialize(typed_plans(plan_messages(messages), keep=tuple(ORDER)).drop("plan_id", "plan_json"))
    succeeded = outcomes(messages).where("outcome = 'succeeded'").select(*RUN)
    written = plans.where("output_source IS NOT NULL").select(*ORDER, "output_source").join(succeeded, RUN)
    last = written.groupBy("output_source").agg(F.max(F.struct(*ORDER)).alias("run")).select("run.*")
    labels = run_envelopes(messages, app_runs).select(*RUN, "application")
    found = column_dependencies(plans.join(last.select(*RUN), RUN, "left_semi"), key=ORDER)
    return found.join(labels, RUN).select(
        "output_source",
        "position",
        F.col("to_column").alias("column_name"),
        "from_column",
        "input_source",
        "application",
        "application_id",
        F.col("received_at").alias("written_at"),
    )
