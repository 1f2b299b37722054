"""Session settings and the shared folders the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and coalesces shuffle partitions at
# runtime, and splits skewed partitions of sort-merge joins (a hot key such as one busy
# application or one large department).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of intermediate tables are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream state (dedup keys, per-application pairing state, hourly totals) lives in
    # RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

OUTPUT_DIR_KEY = "spark.lineloom.outputDir"


def build_session(master: str | None = None, app_name: str = "lineloom", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which needs a folder
    that every executor can reach; on a cluster it must be named by ``spark.checkpoint.dir``.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no shared folder to name, so it gets a fresh one.
        configured = tempfile.mkdtemp(prefix="lineloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that writes files.

    The base is ``spark.lineloom.outputDir``; without it the jobs write next to the
    checkpoint folder. Each run gets its own sub-folder, so runs never overwrite each other.
    """
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-output"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    For an intermediate table that several branches of one job read (such as the parsed
    plans), so the work before it runs once and the lineage of later steps starts here.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
