"""Lineage archive: stamp plans with run metadata, store them as JSON, keep sidecars.

The archive is a folder of JSON Lines grouped by run date (``run_date=yyyyMMdd``). Each line
is one run envelope ``{lineage, application, applicationId, timestamp, runDate, path}``, with
the whole plan under ``lineage`` and its per-run file name under ``path``.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.json import whole_document
from lineloom.functions.paths import archive_file_path, object_store_key, object_store_uri, sidecar_path
from lineloom.functions.text import run_date_text, run_timestamp_text
from lineloom.operators.pairing import pair_events
from lineloom.operators.relational import checked_broadcast
from lineloom.session import materialize
from lineloom.sources.messages import dedup_messages, plan_messages
from lineloom.sources.plan_documents import archive_elements, parse_documents, quarantine_parsed

ARCHIVE_SCHEMA = (
    "lineage STRING, application STRING, applicationId STRING, timestamp STRING, "
    "runDate STRING, path STRING, run_date STRING"
)


def distinct_apps(app_runs: DataFrame) -> DataFrame:
    """One row per application id (registrations repeated as exact copies count once)."""
    return app_runs.dropDuplicates(["application_id"])


def run_envelopes(
    messages: DataFrame, app_runs: DataFrame, dispatcher: str | None = None, deduplicate: bool = True
) -> DataFrame:
    """One envelope per distinct plan message whose body is a plan.

    Columns: ``application_id, seq, plan_id, application, timestamp, run_date, path, fs_uri,
    fs_path, received_at, plan`` (the plan VARIANT) and ``dispatcher``. ``application`` is the
    configured program name unless blank or unknown, then the application id. With
    ``dispatcher`` given, only applications configured with it are kept (inner lookup).
    ``deduplicate=False`` leaves redeliveries to the caller (a stream drops them itself).
    """
    apps = distinct_apps(app_runs).select(
        "application_id", "app_name", "program_name", "archive_folder", "sidecar_file", "dispatcher"
    )
    if dispatcher is not None:
        apps = apps.where(F.col("dispatcher") == dispatcher)
    plans = plan_messages(messages, deduplicate=deduplicate)
    joined = plans.join(checked_broadcast(apps), "application_id", "inner" if dispatcher else "left")
    program = F.col("program_name")
    application = F.when(program.isNull() | (F.trim(program) == ""), F.col("application_id")).otherwise(program)
    with_path = joined.withColumn(
        "path", archive_file_path("archive_folder", "app_name", "application_id", "received_at")
    )
    return with_path.select(
        "application_id",
        "seq",
        F.col("body_plan_id").alias("plan_id"),
        application.alias("application"),
        run_timestamp_text("received_at").alias("timestamp"),
        run_date_text("received_at").alias("run_date"),
        "path",
        object_store_uri("path").alias("fs_uri"),
        object_store_key("path").alias("fs_path"),
        "received_at",
        "plan",
        "dispatcher",
        "sidecar_file",
    )


def envelope_lines(envelopes: DataFrame) -> DataFrame:
    """Columns in stored order, plus ``run_date`` for the folder grouping."""
    return envelopes.select(
        F.col("plan").alias("lineage"),
        "application",
        F.col("application_id").alias("applicationId"),
        "timestamp",
        F.col("run_date").alias("runDate"),
        "path",
        "run_date",
    )


def write_archive(envelopes: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Store envelopes as UTF-8 JSON Lines under ``folder/run_date=<yyyyMMdd>/``."""
    envelope_lines(envelopes).hint("rebalance", "run_date").write.mode(mode).partitionBy("run_date").option("encoding", "UTF-8").json(folder)


def append_archive(envelopes: DataFrame, folder: str) -> None:
    """Add envelopes as new files; existing files stay untouched and duplicates stay."""
    write_archive(envelopes, folder, mode="append")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The stored envelopes: ``plan_id, application, application_id, timestamp, run_date,
    path, lineage`` (plan JSON text) and ``file`` (the file holding the line)."""
    raw = spark.read.schema(ARCHIVE_SCHEMA).json(folder)
    return raw.select(
        F.expr("try_variant_get(try_parse_json(lineage), '$.id', 'string')").alias("plan_id"),
        "application",
        F.col("applicationId").alias("application_id"),
        "timestamp",
        F.col("runDate").alias("run_date"),
        "path",
        "lineage",
        F.col("_metadata.file_path").alias("file"),
    )


def archive_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as lineage documents ``path, body, modified_at`` for the plan reader.

    Each stored line is one envelope, so it is read as a one-element archive list.
    """
    lines = spark.read.text(folder)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.concat(F.lit("["), F.col("value"), F.lit("]")).alias("body"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    )


# Versioned outputs: data goes to data/<version>/, and a version counts only once its name
# is appended to commits/ after the data write finished. Readers take the newest committed one.


def commit_versioned(spark: SparkSession, root: str, write) -> str:
    """Run ``write(folder)`` into a new version folder, then commit it; returns the version."""
    version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    write(f"{root.rstrip('/')}/data/{version}")
    spark.createDataFrame([(version,)], "value STRING").coalesce(1).write.mode("append").text(
        f"{root.rstrip('/')}/commits"
    )
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest committed version name under ``root``."""
    row = spark.read.text(f"{root.rstrip('/')}/commits").agg(F.max("value")).first()
    return row[0] if row else None


def compact_archive(spark: SparkSession, documents: DataFrame, root: str) -> tuple[str, DataFrame]:
    """Merge archive documents into one archive, one envelope per run, grouped by run date.

    A run is a distinct ``(plan id, application id, timestamp)``. The merged archive is
    written as a new version and replaces the previous one only once complete. Documents that
    do not parse go to ``root/quarantine/<version>``. Returns ``(version, quarantined)``.
    """
    # Parsed once for both the merge and the quarantine, kept until both are written.
    parsed = parse_documents(documents).persist()
    bad = quarantine_parsed(parsed).where(F.col("reason") != "no_plan")
    runs = archive_elements(documents, parsed).dropDuplicates(["plan_id", "application_id", "timestamp"])
    merged = runs.select(
        "lineage",
        "application",
        F.col("application_id").alias("applicationId"),
        "timestamp",
        F.col("run_date").alias("runDate"),
        F.col("path"),
        F.coalesce("run_date", F.lit("unknown")).alias("run_date_dir"),
    )

    def write(folder: str) -> None:
        merged.hint("rebalance", "run_date_dir").write.mode("overwrite").partitionBy("run_date_dir").json(folder)

    try:
        version = commit_versioned(spark, root, write)
        bad.write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantine/{version}")
    finally:
        parsed.unpersist()
    return version, spark.read.parquet(f"{root.rstrip('/')}/quarantine/{version}")


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The current merged archive: ``plan_id, application_id, timestamp, application, run_date``."""
    version = current_version(spark, root)
    raw = spark.read.schema(
        "lineage STRING, application STRING, applicationId STRING, timestamp STRING, runDate STRING, path STRING"
    ).json(f"{root.rstrip('/')}/data/{version}")
    return raw.select(
        F.expr("try_variant_get(try_parse_json(lineage), '$.id', 'string')").alias("plan_id"),
        F.col("applicationId").alias("application_id"),
        "timestamp",
        "application",
        F.col("runDate").alias("run_date"),
    )


# Sidecars: files named after the data a plan wrote.


def sidecar_writes(messages: DataFrame, app_runs: DataFrame, dispatcher: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Every sidecar and bare-plan write with its content, and the rejected events.

    Returns ``(writes, rejected)``. ``writes`` has ``path, kind, plan_id, application_id, seq,
    received_at, content``: a paired event writes ``{executionPlan, executionEvent}`` beside its
    plan's output; each plan message writes its plan to the configured file.
    """
    msgs = dedup_messages(messages)
    if dispatcher is not None:
        apps = distinct_apps(app_runs).where(F.col("dispatcher") == dispatcher).select("application_id")
        msgs = msgs.join(checked_broadcast(apps), "application_id", "left_semi")
    envelopes = run_envelopes(msgs, app_runs).where(F.col("sidecar_file").isNotNull())
    plans = envelopes.select(
        "application_id",
        F.col("seq").alias("plan_seq"),
        "plan_id",
        "plan",
        "sidecar_file",
        F.expr("try_variant_get(plan, '$.operations.write.outputSource', 'string')").alias("output_source"),
    )
    # Both the writes and the rejected events come from one pairing.
    pairs = materialize(pair_events(msgs))
    events = msgs.where(F.col("kind") == "event").select("application_id", "seq", "received_at", "body")
    paired = (
        pairs.where(F.col("status") == "paired")
        .select("application_id", "seq", "plan_seq")
        .join(events, ["application_id", "seq"])
        .join(plans, ["application_id", "plan_seq"])
    )
    sidecar = paired.select(
        sidecar_path("output_source", "sidecar_file").alias("path"),
        F.lit("sidecar").alias("kind"),
        "plan_id",
        "application_id",
        "seq",
        "received_at",
        F.to_json(
            F.struct(F.col("plan").alias("executionPlan"), F.expr(whole_document("body")).alias("executionEvent"))
        ).alias("content"),
    ).where(F.col("path").isNotNull())
    bare = envelopes.select(
        F.col("sidecar_file").alias("path"),
        F.lit("bare").alias("kind"),
        "plan_id",
        "application_id",
        "seq",
        "received_at",
        F.to_json("plan").alias("content"),
    )
    rejected = pairs.where(F.col("status") == "rejected")
    return sidecar.unionByName(bare), rejected


def last_writes(writes: DataFrame) -> DataFrame:
    """For each path, the write that lands last (by received_at, application id, seq)."""
    order = F.struct("received_at", "application_id", "seq")
    last = writes.groupBy("path").agg(
        F.max_by(F.struct("kind", "plan_id", "application_id", "seq", "content"), order).alias("w")
    )
    return last.select("path", "w.*")


def store_files(files: DataFrame, root: str, open_root: Callable[[str], tuple[FileSystem, str]] | None = None) -> DataFrame:
    """Write each row's ``content`` to the file standing for its ``path`` under ``root``.

    ``root`` is a folder that every executor mounts, or a URI of a store that pyarrow reaches
    (``hdfs``, ``s3``, ``gs``, ``abfss``), with credentials from the executors' environment. Other
    stores can be given as ``open_root``, a function from the root to a pyarrow file system and the
    folder in it. Distinct paths go to distinct files: what a folder name can't hold is
    percent-encoded, and ``%`` stands for an empty name, so ``s3://b/x`` is ``s3%3A/%/b/x``. Runs on the executors; writing a file again gives the
    same content, so a retried task is harmless. Any file that cannot be written fails the job.
    Returns ``path, file``.
    """

    # Everything the tasks run is defined here, so it travels with the task and executors
    # need no copy of this package.
    def open_uri(uri: str) -> tuple[FileSystem, str]:
        scheme, separator, rest = uri.partition(":")
        if not separator or len(scheme) < 2 or "/" in scheme:
            return LocalFileSystem(), os.path.abspath(uri)
        if scheme == "file":
            return LocalFileSystem(), "/" + rest.lstrip("/")
        return FileSystem.from_uri("s3:" + rest if scheme in ("s3a", "s3n") else uri)

    def folder_name(part: str) -> str:
        # An empty name and names of dots alone mean something else to a file system.
        part = part.replace("%", "%25").replace(":", "%3A")
        return part.replace(".", "%2E") if part.strip(".") == "" and part else part or "%"

    def write_batch(batches):
        store, base = (open_root or open_uri)(root)
        for batch in batches:
            written = []
            for path, content in zip(*(batch.column(c).to_pylist() for c in ("path", "content"))):
                if content is None:
                    raise ValueError(f"no content for {path}")
                target = "/".join([base.rstrip("/"), *map(folder_name, path.split("/"))])
                store.create_dir(target.rpartition("/")[0], recursive=True)
                with store.open_output_stream(target) as out:
                    out.write(content.encode())
                written.append(target)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(written, pa.string())], names=["path", "file"])

    return files.select("path", "content").mapInArrow(write_batch, "path STRING, file STRING")
