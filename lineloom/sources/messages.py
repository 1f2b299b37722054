"""Listener messages: what each application's lineage listener received.

Rows equal in ``(application_id, seq)`` are redeliveries of one message and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.json import is_string, whole_document, whole_number

KEY = ["application_id", "seq"]


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(application_id, seq)``.

    Redeliveries are exact copies, so dropping repeated rows is the same as keeping one row
    per key; it runs as a hash aggregation that already merges copies before the shuffle.
    Every message has a sender, which is stated here so that all uses of the result share
    one plan.
    """
    return messages.where(F.col("application_id").isNotNull()).distinct()


def plan_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct plan messages whose body is a JSON object with a string id.

    Adds ``plan`` (the parsed body) and ``body_plan_id`` (its id).
    """
    msgs = dedup_messages(messages) if deduplicate else messages
    parsed = msgs.where(F.col("kind") == "plan").withColumn(
        "plan", F.expr(whole_document("body"))
    )
    return parsed.where(F.expr(is_string("try_variant_get(plan, '$.id')"))).withColumn(
        "body_plan_id", F.expr("try_variant_get(plan, '$.id', 'string')")
    )


def unparsable_plans(messages: DataFrame) -> DataFrame:
    """Plan messages whose body is not one JSON object with a string id, as they are."""
    parsed = messages.where(F.col("kind") == "plan").withColumn("plan", F.expr(whole_document("body")))
    return parsed.where("NOT " + is_string("try_variant_get(plan, '$.id')")).drop("plan")


def event_messages(messages: DataFrame) -> DataFrame:
    """Distinct event messages with fields read from their body.

    ``event_ok`` tells whether the body is a JSON object; ``error`` is the error text when it
    is a string; ``duration_ns`` and ``event_ms`` are whole numbers or NULL.
    """
    events = dedup_messages(messages).where(F.col("kind") == "event").withColumn(
        "ev", F.expr(whole_document("body"))
    )
    err = "try_variant_get(ev, '$.error')"
    return events.select(
        "*",
        F.expr("try_variant_get(ev, '$', 'map<string,variant>') IS NOT NULL").alias("event_ok"),
        F.expr(f"CASE WHEN {is_string(err)} THEN try_variant_get(ev, '$.error', 'string') END").alias("error"),
        F.expr(whole_number("try_variant_get(ev, '$.durationNs')")).alias("duration_ns"),
        F.expr(whole_number("try_variant_get(ev, '$.timestamp')")).alias("event_ms"),
    ).drop("ev")
