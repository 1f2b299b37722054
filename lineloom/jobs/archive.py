"""Archive jobs: run envelopes, archive and sidecar dispatch, stored-document housekeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators import archive as arc
from lineloom.session import materialize, output_dir
from lineloom.sources.messages import plan_messages
from lineloom.sources.plan_documents import archive_elements, document_plans, parse_documents, quarantine
from lineloom.sources.tables import read_table

ENVELOPE_COLUMNS = ["application_id", "seq", "plan_id", "application", "timestamp", "run_date"]
PATH_COLUMNS = ["application_id", "seq", "path", "fs_uri", "fs_path"]
DISPATCH_COLUMNS = ENVELOPE_COLUMNS + ["path", "fs_uri", "fs_path"]
SIDECAR_COLUMNS = ["path", "kind", "plan_id", "application_id", "seq"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "listener_messages"), read_table(spark, tables_dir, "app_runs")


def run_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan message wrapped with its application label, timestamp text and run date."""
    return arc.run_envelopes(*_inputs(spark, tables_dir)).select(*ENVELOPE_COLUMNS)


def archive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target file path of each archived run, split into bucket URI and key for object stores."""
    return arc.run_envelopes(*_inputs(spark, tables_dir)).select(*PATH_COLUMNS)


def write_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every run envelope as JSON grouped by run date; return the archive read back."""
    folder = output_dir(spark, "write_archive")
    arc.write_archive(arc.run_envelopes(*_inputs(spark, tables_dir)), folder)
    return arc.read_archive(spark, folder).select("plan_id", "application", "application_id", "timestamp", "run_date", "path")


def lineage_archive_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the plans of applications configured for the archive writer.

    The stored folder is a plan archive again: ``operators.archive.archive_documents`` turns
    it into documents for the plan reader.
    """
    folder = output_dir(spark, "lineage_archive_dispatch")
    envelopes = arc.run_envelopes(*_inputs(spark, tables_dir), dispatcher="aws")
    arc.write_archive(envelopes, folder)
    return envelopes.select(*DISPATCH_COLUMNS)


def write_sidecars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write paired plans beside their data and bare plans at the configured file."""
    return _sidecars(spark, tables_dir, None, "write_sidecars")


def sidecar_lineage_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sidecar writes for applications configured for the sidecar writer; rejected events are
    kept as a side output."""
    return _sidecars(spark, tables_dir, "s3", "sidecar_lineage_dispatch")


def _sidecars(spark: SparkSession, tables_dir: str, dispatcher: str | None, job: str) -> DataFrame:
    root = output_dir(spark, job)
    writes, rejected = arc.sidecar_writes(*_inputs(spark, tables_dir), dispatcher=dispatcher)
    final = arc.last_writes(writes)
    final.write.mode("overwrite").parquet(f"{root}/writes")
    stored = spark.read.parquet(f"{root}/writes")
    arc.store_files(stored, f"{root}/files").write.mode("overwrite").parquet(f"{root}/stored")
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    return stored.select(*SIDECAR_COLUMNS)


def plan_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lineage documents that yield no plan, with the reason."""
    return quarantine(read_table(spark, tables_dir, "plan_files"))


def latest_plan_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every bare or sidecar lineage file, with its version count."""
    docs = read_table(spark, tables_dir, "plan_files")
    found = document_plans(parse_documents(docs)).where(F.col("layout").isin("bare", "sidecar"))
    rows = found.select(
        "path", "modified_at", F.expr("try_variant_get(plan, '$.id', 'string')").alias("plan_id")
    )
    return rows.groupBy("path").agg(
        F.max_by(F.struct("plan_id", "modified_at"), F.struct("modified_at", "plan_id")).alias("w"),
        F.count(F.lit(1)).alias("versions"),
    ).select("path", "w.plan_id", "w.modified_at", "versions")


def _distinct_runs(docs: DataFrame) -> DataFrame:
    return archive_elements(docs).dropDuplicates(["plan_id", "application_id", "timestamp"])


def runs_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived runs and distinct plans per run date and application."""
    runs = _distinct_runs(read_table(spark, tables_dir, "plan_files"))
    return runs.groupBy("run_date", "application_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("plan_id").alias("plans")
    )


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge scattered archive files into one archive, one envelope per run."""
    root = output_dir(spark, "archive_compaction")
    arc.compact_archive(spark, read_table(spark, tables_dir, "plan_files"), root)
    return arc.read_compacted(spark, root)


def existing_envelopes(documents: DataFrame) -> DataFrame:
    """Envelopes already stored in archive documents, in the archive's line layout."""
    elements = archive_elements(documents)
    return elements.select(
        F.col("lineage").alias("plan"),
        "application",
        "application_id",
        "timestamp",
        "run_date",
        "path",
    )


def append_to_archive(spark: SparkSession, messages: DataFrame, app_runs: DataFrame, folder: str) -> DataFrame:
    """Append the run envelopes of ``messages`` to the archive in ``folder``.

    Files already in the folder are left untouched. Returns the whole archive read back with
    ``origin`` 'existing' or 'new'.
    """
    # Lists the files without reading them: no column of their content is asked for.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    before = materialize(listed.select(F.col("_metadata.file_path").alias("file"), F.lit("existing").alias("origin")))
    arc.append_archive(arc.run_envelopes(messages, app_runs), folder)
    stored = arc.read_archive(spark, folder).join(before, "file", "left")
    return stored.select(
        "plan_id",
        "application_id",
        "application",
        "timestamp",
        "run_date",
        F.coalesce("origin", F.lit("new")).alias("origin"),
    )


def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application configured for the archive writer: distinct plans it sent, how many of
    them are found in the stored lineage documents (any layout), and how many are missing."""
    msgs, apps = _inputs(spark, tables_dir)
    archived_apps = arc.distinct_apps(apps).where(F.col("dispatcher") == "aws").select("application_id")
    sent = (
        plan_messages(msgs)
        .join(arc.checked_broadcast(archived_apps), "application_id", "left_semi")
        .select("application_id", F.col("body_plan_id").alias("plan_id"))
        .distinct()
    )
    stored = (
        document_plans(parse_documents(read_table(spark, tables_dir, "plan_files")))
        .select(F.expr("try_variant_get(plan, '$.id', 'string')").alias("plan_id"), F.lit(True).alias("found"))
        .distinct()
    )
    counted = sent.join(stored, "plan_id", "left").groupBy("application_id").agg(
        F.count(F.lit(1)).alias("sent"), F.count("found").alias("stored")
    )
    return counted.withColumn("missing", F.col("sent") - F.col("stored"))
