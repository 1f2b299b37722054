"""Pair each execution event with the latest plan of its application.

Each application holds at most one pending plan. A plan message makes its id pending,
replacing any. An event naming the pending plan is ``paired`` and clears it; any other event
is ``rejected`` and leaves the pending plan as it was (the state survives a rejection).

As sets: an event is paired exactly when it names the latest plan before it and is the first
event after that plan to do so. That needs the latest plan before each message, a running
maximum in ``seq`` order. One application may send a large share of all messages, so the scan
is not one window over an application: messages are cut into fixed ``seq`` ranges, each range
is scanned on its own (bounded work per task), and a small table of per-range summaries
carries the latest plan from earlier ranges forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_RANGE = 4096


def latest_plan_before(ranged: DataFrame) -> DataFrame:
    """Add ``prev_plan``: ``struct(seq, plan_id)`` of the latest plan message before each row.

    ``ranged`` holds distinct messages with their ``seq_range``, partitioned by
    ``(application_id, seq_range)``: each range is scanned where it lies.
    """
    plan_mark = F.when(F.col("kind") == "plan", F.struct("seq", "plan_id"))
    per_range = ranged.groupBy("application_id", "seq_range").agg(F.max(plan_mark).alias("range_last"))
    earlier = Window.partitionBy("application_id").orderBy("seq_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_range.select(
        "application_id", "seq_range", F.max("range_last").over(earlier).alias("carried")
    )
    within = Window.partitionBy("application_id", "seq_range").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("local_prev", F.max(plan_mark).over(within))
    return (
        local.join(carry, ["application_id", "seq_range"], "left")
        .withColumn("prev_plan", F.coalesce("local_prev", "carried"))
        .drop("local_prev", "carried", "seq_range")
    )


def ranged_messages(messages: DataFrame, range_size: int = DEFAULT_RANGE) -> DataFrame:
    """Distinct messages with their ``seq_range``, partitioned by application and range.

    Copies of a message share its sequence number, so they meet in one partition and the
    same partitioning serves the dedup, the per-range scan and the range summaries.
    """
    keyed = messages.select("application_id", "seq", "kind", "plan_id").where(F.col("application_id").isNotNull())
    ranged = keyed.withColumn("seq_range", F.expr(f"seq div {range_size}"))
    return ranged.repartition("application_id", "seq_range").distinct()


def pair_events(messages: DataFrame, range_size: int = DEFAULT_RANGE) -> DataFrame:
    """``application_id, seq, plan_id, plan_seq, status`` for every distinct event message."""
    events = latest_plan_before(ranged_messages(messages, range_size)).where(F.col("kind") == "event")
    names_it = F.col("plan_id") == F.col("prev_plan.plan_id")
    matching = events.where(names_it)
    first = matching.groupBy("application_id", F.col("prev_plan.seq").alias("plan_seq")).agg(
        F.min("seq").alias("seq")
    )
    paired = first.select("application_id", "seq", "plan_seq", F.lit("paired").alias("status"))
    return events.join(paired, ["application_id", "seq"], "left").select(
        "application_id",
        "seq",
        "plan_id",
        "plan_seq",
        F.coalesce("status", F.lit("rejected")).alias("status"),
    )
