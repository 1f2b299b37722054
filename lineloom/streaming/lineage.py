"""A column-lineage table kept current as plans arrive on the message stream.

Each micro-batch computes the lineage of the plans it brought and writes it to its own
folder of the table, replacing that folder if the batch is replayed after a restart. A plan
that is sent again replaces all its rows: the reader takes each plan's newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineloom.plans.lineage import column_lineage
from lineloom.sources.messages import plan_messages, unparsable_plans
from lineloom.sources.plan_documents import distinct_plans, typed_plans


def batch_plans(messages: DataFrame) -> DataFrame:
    """Typed plans (one per plan id) of the plan messages in a static batch of messages."""
    return distinct_plans(typed_plans(plan_messages(messages, deduplicate=False)).drop("plan_json"))


def lineage_of_messages(messages: DataFrame) -> DataFrame:
    """Column lineage of the plan messages in a (static) batch of messages."""
    return column_lineage(batch_plans(messages))


def start_lineage_table(messages: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep ``table`` current from the message stream.

    Each batch writes ``lineage``, ``plans`` (the ids it brought, also of plans that write no
    columns) and ``rejected`` (plan messages whose body is no plan), each in its own folder.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        # Parsed once for the lineage and the list of plans.
        plans = batch_plans(kept).persist()
        try:
            column_lineage(plans).write.mode("overwrite").parquet(f"{table}/lineage/batch={batch_id}")
            plans.select("plan_id").write.mode("overwrite").parquet(f"{table}/plans/batch={batch_id}")
            unparsable_plans(kept).write.mode("overwrite").parquet(f"{table}/rejected/batch={batch_id}")
        finally:
            plans.unpersist()
            kept.unpersist()

    return (
        messages.where(F.col("kind") == "plan")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_lineage_table(spark: SparkSession, table: str) -> DataFrame:
    """The current lineage: for each plan, the rows of the newest batch that brought it."""
    newest = spark.read.parquet(f"{table}/plans").groupBy("plan_id").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{table}/lineage").join(newest, ["plan_id", "batch"], "left_semi").drop("batch")
