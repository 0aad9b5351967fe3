"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes. Adaptive execution re-plans joins and
# aggregations at run time (coalescing small shuffles, splitting skewed
# partitions), which matters because a single employer, board or location
# can hold a third of all listings.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # lineage cuts are removed once nothing refers to them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # streaming state (de-duplication of listings) kept off-heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "hirelens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live by default."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stream progress.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set
    on the context). Only when none is set does it pick a folder below the
    warehouse, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def take_texts_in_small_batches(spark: SparkSession) -> None:
    """Let Python functions get 1,000 rows at a time, unless the session names a number of its own.

    Spark's 10,000 rows are many for whole texts: each task holds them several times, as
    rows to send and in Python. What the functions return is the same.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(rows, None) is None:
        spark.conf.set(rows, "1000")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
