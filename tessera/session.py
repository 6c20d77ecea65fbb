"""Session construction and the shared work folder used for lineage cuts and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock arithmetic and adaptive execution,
# which coalesces small shuffles, splits skewed join partitions and turns a
# sort-merge join into a broadcast join only after measuring the built side.
# Checkpoint files are removed once nothing references their data.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Streaming state that can grow large belongs in RocksDB, off the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict:
    """Settings for a large cluster, sized from the bytes the biggest job reads.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    about one partition per ``partition_bytes`` of input (at least three per
    core) and adaptive execution coalesces them to that advisory size, so no
    task holds more than a few hundred megabytes whether a job reads a
    gigabyte or a hundred terabytes.  A shuffle partition five times the
    median and above ``partition_bytes`` counts as skewed and is split.
    Dimensions up to 64 MiB measured at run time may be broadcast; anything
    larger is joined by shuffle.
    """
    initial = max(total_cores * 3, input_bytes // partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tessera",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write published tables, stream checkpoints and lineage cuts below it.
    A local-mode session without the setting gets a fresh temporary folder;
    on a cluster the setting is required, because a machine-local folder would
    not survive the loss of the executor that wrote it.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(named)
    current = named or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tessera jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def cut_lineage(df):
    """A reliable checkpoint of ``df`` in the shared folder, so lost executors cannot force a recompute
    of everything before it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
