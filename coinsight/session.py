"""Session settings and the shared storage root.

Jobs that write tables or streaming checkpoints put them under one shared folder:
the session's ``coinsight.warehouse.dir`` if set, otherwise the cluster's
``spark.checkpoint.dir``.  Only a local session without either setting gets a
fresh temporary folder, as in tests; on a cluster that case is an error, because
executors could not share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "coinsight.warehouse.dir"

# Settings the jobs rely on: UTC wall clock, adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Many small date folders are written in parallel even if they hold little data.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs expect and return the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Settings for a single-machine session only.  Listing a few hundred date
# folders on a local disk is faster on the driver than as a distributed job;
# on a cluster reading object storage, Spark's default (list in parallel above
# 32 folders) is the right choice and is left alone.
LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "coinsight") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a temporary one only on a local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coinsight-"))
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Root folder for tables and stream checkpoints written by jobs."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root if root else checkpoint_dir(spark)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the storage root for one job run."""
    return f"{storage_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
