"""Session settings and shared working folders.

Jobs write their stores, sinks and checkpoints under one shared folder. On a
cluster that folder is the one named by ``spark.checkpoint.dir`` (or the
``spark.tablewatch.work.dir`` setting); only a local session without either gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.tablewatch.work.dir"

# Runtime settings every job relies on: zone-free timestamps are compared in
# UTC (minute differences must not move across a daylight-saving change), and
# adaptive execution re-plans joins, coalesces small shuffles and splits
# skewed partitions.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Whole texts go to Python workers, so that a batch of the usual 10,000 rows takes much memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

# Shuffles of distinct keys compress well and are held in memory as a whole. They begin with at
# least so many partitions, joined up to this size, so a task's share doesn't grow with the table.
KEY_PARTITIONS = 200
KEY_PARTITION_SIZE = "16m"


def _apply(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on and return the session."""
    return _apply(spark, RUNTIME_CONF)


def spread_keys(spark: SparkSession) -> SparkSession:
    """Apply the settings for shuffles of many distinct keys and return the session; more
    partitions that it asks for stay."""
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    asked = [int(spark.conf.get(key, "1")) for key in (first, "spark.sql.shuffle.partitions")]
    return _apply(spark, {first: str(max(KEY_PARTITIONS, *asked)),
                          "spark.sql.adaptive.advisoryPartitionSizeInBytes": KEY_PARTITION_SIZE})


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def _configured_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for stores, sinks and checkpoints of this session.

    Reads ``spark.tablewatch.work.dir`` or ``spark.checkpoint.dir`` from the session.
    Only a local session with neither set gets a temporary folder, which is then
    also registered as its checkpoint folder.
    """
    root = _configured_dir(spark)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.tablewatch.work.dir) to a shared folder; "
            "a cluster job must not write to a machine-local temporary folder"
        )
    root = tempfile.mkdtemp(prefix="tablewatch-")
    spark.conf.set(WORK_DIR_CONF, root)
    ensure_checkpoint_dir(spark, root + "/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession, path: str | None = None) -> None:
    """Set the checkpoint folder only where the session has none."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(path or (work_root(spark) + "/checkpoints"))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
