"""Listener-message jobs: pairing, run outcomes and per-application statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators.pairing import pair_events as pair
from lineloom.sources.messages import dedup_messages, event_messages, plan_messages
from lineloom.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listener_messages")


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (application_id, seq): redeliveries removed."""
    return dedup_messages(_messages(spark, tables_dir))


def pair_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event paired with the pending plan of its application, or rejected."""
    return pair(_messages(spark, tables_dir))


def _paired(messages: DataFrame) -> DataFrame:
    return pair(messages).where(F.col("status") == "paired").select("application_id", "seq", "plan_seq")


def unpaired_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan messages that no event was paired with."""
    msgs = _messages(spark, tables_dir)
    plans = dedup_messages(msgs).where(F.col("kind") == "plan").select("application_id", "seq", "plan_id")
    used = _paired(msgs).select("application_id", F.col("plan_seq").alias("seq"))
    return plans.join(used, ["application_id", "seq"], "left_anti")


def pairing_rejections_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: events, and how many were paired or rejected."""
    return pair(_messages(spark, tables_dir)).groupBy("application_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == "paired", 1)).alias("paired"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
    )


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution events whose body reports an error text."""
    events = event_messages(_messages(spark, tables_dir))
    return events.where(F.col("event_ok") & F.col("error").isNotNull()).select(
        "application_id", "seq", "plan_id", "error", "event_ms"
    )


def event_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: count, min, max and mean of durationNs, and failed events."""
    events = event_messages(_messages(spark, tables_dir)).where(F.col("event_ok") & F.col("duration_ns").isNotNull())
    return events.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("duration_ns").alias("min_ns"),
        F.max("duration_ns").alias("max_ns"),
        F.avg("duration_ns").cast("double").alias("avg_ns"),
        F.count("error").alias("failed"),
    )


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan run: succeeded, failed or unpaired, with the duration of its event."""
    return outcomes(_messages(spark, tables_dir))


def outcomes(msgs: DataFrame) -> DataFrame:
    """``application_id, seq, plan_id, outcome, duration_ns`` of every plan message."""
    plans = dedup_messages(msgs).where(F.col("kind") == "plan").select("application_id", "seq", "plan_id")
    events = event_messages(msgs).select("application_id", "seq", "event_ok", "error", "duration_ns")
    decided = _paired(msgs).join(events, ["application_id", "seq"]).select(
        "application_id", F.col("plan_seq").alias("seq"), "event_ok", "error", "duration_ns", F.lit(True).alias("has_event")
    )
    joined = plans.join(decided, ["application_id", "seq"], "left")
    outcome = (
        F.when(F.col("has_event").isNull(), F.lit("unpaired"))
        .when(F.col("event_ok") & F.col("error").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("succeeded"))
    )
    return joined.select("application_id", "seq", "plan_id", outcome.alias("outcome"), "duration_ns")


def approx_event_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application: paired events and estimated median and 95th percentile of the delay
    from the plan message to its paired event, in milliseconds."""
    msgs = _messages(spark, tables_dir)
    times = dedup_messages(msgs).select("application_id", "seq", "received_at")
    plan_times = times.select("application_id", F.col("seq").alias("plan_seq"), F.col("received_at").alias("plan_at"))
    lat = (
        _paired(msgs)
        .join(times, ["application_id", "seq"])
        .join(plan_times, ["application_id", "plan_seq"])
        .select("application_id", (F.expr("timestampdiff(MICROSECOND, plan_at, received_at)") / 1000.0).alias("latency_ms"))
    )
    q = F.percentile_approx("latency_ms", [0.5, 0.95], 10000)
    return lat.groupBy("application_id").agg(F.count(F.lit(1)).alias("paired"), q.alias("q")).select(
        "application_id", "paired", F.col("q")[0].cast("double").alias("p50_ms"), F.col("q")[1].cast("double").alias("p95_ms")
    )


def _write_targets(msgs: DataFrame) -> DataFrame:
    plans = plan_messages(msgs)
    return plans.select(
        "application_id",
        "seq",
        "received_at",
        "body_plan_id",
        F.expr("try_variant_get(plan, '$.operations.write.outputSource', 'string')").alias("output_source"),
        F.expr("try_variant_get(plan, '$.operations.reads', 'array<struct<inputSources:array<string>>>')").alias("reads"),
    )


def conflicting_writers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output targets written by plans of two or more applications."""
    targets = _write_targets(_messages(spark, tables_dir)).where(F.col("output_source").isNotNull())
    return (
        targets.groupBy("output_source")
        .agg(F.count_distinct("application_id").alias("applications"), F.count_distinct("body_plan_id").alias("plans"))
        .where(F.col("applications") >= 2)
    )


def approx_distinct_sources_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct input files per application (HyperLogLog++, 1% relative error)."""
    targets = _write_targets(_messages(spark, tables_dir))
    srcs = targets.select(
        "application_id", F.explode(F.expr("flatten(transform(coalesce(reads, array()), r -> coalesce(r.inputSources, cast(array() AS array<string>))))")).alias("src")
    ).where(F.col("src").isNotNull())
    return srcs.groupBy("application_id").agg(F.approx_count_distinct("src", 0.01).cast("bigint").alias("sources"))


def stale_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output targets whose most recent run failed or never reported completion.

    Runs are the plan messages whose body is a plan with a write target; the most recent per
    target is the one received last (ties to the greater application id, then seq). A target
    whose latest run is 'failed' or 'unpaired' may hold stale or partial data.
    """
    msgs = _messages(spark, tables_dir)
    targets = _write_targets(msgs).select("application_id", "seq", "output_source", "received_at").where(
        F.col("output_source").isNotNull()
    )
    runs = targets.join(outcomes(msgs), ["application_id", "seq"])
    order = F.struct("received_at", "application_id", "seq")
    latest = runs.groupBy("output_source").agg(
        F.max_by(F.struct("application_id", "seq", "plan_id", "outcome", "received_at"), order).alias("r")
    )
    return latest.select("output_source", "r.*").where(F.col("outcome").isin("failed", "unpaired"))
