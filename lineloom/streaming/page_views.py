"""Page-view report and hourly rollup kept up to date while view rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineloom.jobs.page_views import REPORT_SCHEMA, domain_report
from lineloom.sources.csv import TEXT_OPTIONS


def start_domain_report(views: DataFrame, domains: DataFrame, full: str, count: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each micro-batch's report rows to the full and the count-only CSV folders.

    A batch writes into its own sub-folder of each output and replaces it when replayed, so a
    restart neither loses nor repeats rows. The static domain list is joined to every batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = domain_report(batch, domains).persist()
        try:
            rows.write.mode("overwrite").options(**TEXT_OPTIONS).csv(f"{full}/batch={batch_id}")
            rows.select("count").write.mode("overwrite").options(**TEXT_OPTIONS).csv(f"{count}/batch={batch_id}")
        finally:
            rows.unpersist()

    return (
        views.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_domain_report(spark: SparkSession, full: str) -> DataFrame:
    """All report rows written so far."""
    return spark.read.options(**TEXT_OPTIONS).schema(REPORT_SCHEMA + ", batch BIGINT").csv(full).drop("batch")


def hourly_rollup(views: DataFrame) -> DataFrame:
    """Views and row counts per (domain code, hour) over everything seen so far."""
    return views.groupBy("domain_code", "view_hour").agg(
        F.sum("count_views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("row_count")
    )


def start_hourly_rollup(views: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Write the hours each micro-batch changed, with their new totals.

    Late rows update their own hour, however late. The table is a change log: each batch's
    changed hours go to their own folder (replaced when a batch is replayed), and the reader
    takes the latest total of every hour.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return (
        hourly_rollup(views)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_hourly_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Latest totals per (domain_code, view_hour)."""
    changes = spark.read.parquet(table)
    latest = changes.groupBy("domain_code", "view_hour").agg(
        F.max_by(F.struct("views", "row_count"), "batch").alias("v")
    )
    return latest.select("domain_code", "view_hour", "v.views", "v.row_count")
