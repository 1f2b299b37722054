"""Run envelopes written continuously as plan messages arrive.

Redelivered messages are dropped by their (application, sequence number) key, which holds
every key seen in the state store, so late messages are never lost. Each micro-batch writes
its envelopes as JSON grouped by run date, an index row per envelope, and the plan messages whose body is not a plan. Every output of a batch
lands in partitions named after the batch and replaces only those when the batch is replayed
after a restart, so envelopes are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineloom.operators.archive import envelope_lines, run_envelopes
from lineloom.sources.messages import unparsable_plans

INDEX_COLUMNS = [
    "application_id", "seq", "plan_id", "application", "timestamp", "run_date", "path", "fs_uri", "fs_path",
]

#: A run date gets one more file for every so many envelopes in a batch.
FILE_ENVELOPES = 20_000


def start_archive_dispatch(
    messages: DataFrame,
    app_runs: DataFrame,
    root: str,
    checkpoint: str,
    dispatcher: str = "aws",
    **trigger,
) -> StreamingQuery:
    """Write ``root/archive`` (envelopes), ``root/index`` and ``root/rejected``."""
    fresh = messages.dropDuplicates(["application_id", "seq"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        plans = batch.where(F.col("kind") == "plan").persist()
        try:
            envelopes = run_envelopes(plans, app_runs, dispatcher=dispatcher, deduplicate=False).persist()
            slices = 1 + envelopes.count() // FILE_ENVELOPES
            (
                envelope_lines(envelopes)
                .withColumn("batch", F.lit(batch_id))
                # Few files for each run date, not one from every task.
                .repartition("run_date", F.pmod(F.xxhash64("path", "timestamp", "applicationId"), F.lit(slices)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_date", "batch")
                .json(f"{root}/archive")
            )
            envelopes.select(*INDEX_COLUMNS).write.mode("overwrite").parquet(f"{root}/index/batch={batch_id}")
            envelopes.unpersist()
            unparsable_plans(plans).write.mode("overwrite").parquet(f"{root}/rejected/batch={batch_id}")
        finally:
            plans.unpersist()

    return (
        fresh.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_dispatch_index(spark: SparkSession, root: str) -> DataFrame:
    """One row per archived envelope, keyed by (application_id, seq)."""
    return spark.read.parquet(f"{root}/index").drop("batch")
