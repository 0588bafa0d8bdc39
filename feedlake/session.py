"""Spark session defaults and the shared scratch space."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE coalesce a small cached incremental batch so that it is written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, inputs are small and driver-side file listing is cheaper than a listing job.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Use RocksDB to keep days of deduplication state off the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "feedlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in (
        LOCAL_SETTINGS if is_local_mode(spark) else CLUSTER_SETTINGS
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the executors run in the driver JVM, as in ``local[8]``."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory that all executors share for intermediate data.

    Local mode falls back to a temporary directory. On a cluster it must be configured explicitly,
    because node-local storage is lost when the node fails.
    """
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="feedlake-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/feedlake-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate lineage by materialising ``rows`` to shared storage, which survives executor loss.

    Reading back from Parquet gives accurate size statistics. ``checkpoint()`` would carry the
    plan's size estimate forward, and in iterative joins that estimate grows until planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A scan with at least one partition per core is returned as is, so large inputs never shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 0 < df.rdd.getNumPartitions() < parallelism
        else df
    )
