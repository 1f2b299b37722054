"""Named parquet tables in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; filters and projections push into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the cluster before costly per-row work.

    A table held in a few large files is read by a few tasks; parsing its rows there would
    leave most cores idle. When ``df`` has fewer partitions than the session's default
    parallelism it is redistributed round-robin; an input that is already wide is left as it
    is, with no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
