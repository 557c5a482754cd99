"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables (fact tables, published documents, quarantines,
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the session; a private
folder is created only for a local session where it is unset, such as in tests.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "carbonlens") -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session is local, a private folder is created
    and registered as the checkpoint folder.  On a cluster without the setting
    this raises, since a machine-local folder would not be seen by executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="carbonlens-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes into the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    return folder


def run_id() -> str:
    """A sortable, unique name for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one dataset of this run, under the shared folder."""
    return "/".join([shared_dir(spark), "carbonlens", *parts, run_id()])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked of the Hadoop file system that serves it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())
