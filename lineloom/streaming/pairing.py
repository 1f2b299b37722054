"""Event pairing on the message stream.

Messages of one application can arrive in any order, with gaps in their numbers, and more than
once. Each micro-batch is added to a log. A new message can only change the events between the
plan before it and the plan after it, so that stretch of its application is paired again by the
batch operator, which spreads a busy application over many tasks. The reader takes the newest
result of each event. Every output of a batch lies in its own folder and is replaced if the
batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineloom.operators.pairing import pair_events

MESSAGE = ["application_id", "seq", "kind", "plan_id"]


def touched_stretches(log: DataFrame, fresh: DataFrame) -> DataFrame:
    """Messages of ``log`` that decide the events which the ``fresh`` messages may change.

    Per application that is everything from the last plan before its first fresh message to the
    first plan after its last one.
    """
    bounds = fresh.groupBy("application_id").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    near = log.join(bounds, "application_id")
    is_plan = F.col("kind") == "plan"
    ends = near.groupBy("application_id").agg(
        F.max(F.when(is_plan & (F.col("seq") < F.col("low")), F.col("seq"))).alias("begin"),
        F.min(F.when(is_plan & (F.col("seq") > F.col("high")), F.col("seq"))).alias("end"),
    )
    inside = (F.col("begin").isNull() | (F.col("seq") >= F.col("begin"))) & (F.col("end").isNull() | (F.col("seq") < F.col("end")))
    return log.join(ends, "application_id").where(inside).select(*MESSAGE)


def start_event_pairing(messages: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the pairing results under ``table`` current; read them with :func:`read_event_pairs`."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        here = f"{table}/messages/batch={batch_id}"
        batch.select(*MESSAGE).where("application_id IS NOT NULL").distinct().write.mode("overwrite").parquet(here)
        log, fresh = spark.read.parquet(f"{table}/messages"), spark.read.parquet(here)
        pairs = pair_events(touched_stretches(log, fresh))
        pairs.write.mode("overwrite").parquet(f"{table}/pairs/batch={batch_id}")

    return (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_event_pairs(spark: SparkSession, table: str) -> DataFrame:
    """The current result for every event: ``application_id, seq, plan_id, plan_seq, status``."""
    newest = spark.read.parquet(f"{table}/pairs").groupBy("application_id", "seq").agg(
        F.max_by(F.struct("plan_id", "plan_seq", "status"), "batch").alias("pair")
    )
    return newest.select("application_id", "seq", "pair.*")
