"""Session helpers: the shared working folder and sensible session settings."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder that jobs write their tables and checkpoints to.

    The folder is the session's ``spark.checkpoint.dir``, which a cluster points
    at shared storage. Only a local session without the setting gets a fresh
    temporary folder of its own; on a cluster the setting is required, because
    a machine-local folder is not visible to the other executors.
    """
    conf = spark.conf.get(CHECKPOINT_KEY, None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage for this cluster"
        )
    folder = tempfile.mkdtemp(prefix="pricebars-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, and return the work root."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (all are runtime-settable).

    UTC keeps date and timestamp conversions stable; adaptive execution
    coalesces small shuffles and splits skewed join partitions at runtime.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark
