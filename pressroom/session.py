"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that must write (sinks, merges, lineage cuts) write below the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a private temporary folder, because there the driver and the
executors share one file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app_name: str = "pressroom", **conf: str) -> SparkSession:
    """Build (or reuse) a local session with settings suited to small inputs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    A local-mode session without the setting gets a fresh temporary folder,
    which is then also registered as the checkpoint folder.  On a cluster the
    setting is required, since a machine-local folder would not be visible to
    the executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="pressroom-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd-checkpoints"))
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder, unique to this call."""
    return f"{shared_dir(spark)}/pressroom/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, writing below the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")
