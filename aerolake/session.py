"""Session construction and the shared work folder.

Jobs that write intermediate or published data put it below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, unlike a machine-local temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins with the
# measured size of each side (so only sides proven small are broadcast),
# splits skewed shuffle partitions and coalesces small ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


MB = 1024 * 1024


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Partition settings sized to the data: about ``target_partition_bytes``
    per shuffle partition and file split (so each task's share fits in
    executor memory), at least two tasks per core, and adaptive execution
    starting from that many shuffle partitions and merging small ones."""
    cores = max(1, total_cores)
    shuffle = max(2 * cores, -(-max(0, input_bytes) // target_partition_bytes))
    split = max(4 * MB, min(target_partition_bytes, max(1, input_bytes) // (2 * cores)))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(split),
    }


def build_session(app_name: str = "aerolake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: job data written to a
    machine-local folder would be lost with its executor.  A local-mode
    session (one machine, so any local folder is shared by all its
    executors) without the setting gets a fresh temporary folder.
    """
    try:
        context = spark.sparkContext
    except Exception:  # sessions without JVM access (Spark Connect)
        context = None
    root = context.getCheckpointDir() if context is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and context is not None and context.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="aerolake-")
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        if context is not None:
            context.setCheckpointDir(root)
            root = context.getCheckpointDir() or root
    # setCheckpointDir adds a subfolder per application, so each
    # application's job data sits next to its own checkpoints.
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` below the shared root."""
    return f"{shared_root(spark)}/aerolake/{name}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, name: str) -> str:
    """Create an empty database for one run, stored below the shared root."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = new_work_dir(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db
