"""Session helpers: building a session and finding where jobs may write.

Jobs that persist tables write under the shared folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the running session; only a
local-mode session without it gets a private folder, so a cluster job never
writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "stratus", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the library relies on.

    ANSI mode makes an inexact cast an error, adaptive execution re-plans joins and
    shuffle partition counts from runtime sizes (including skewed partitions), and
    the UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  When neither is set, a local-mode session gets a new private folder,
    which is also registered as its checkpoint folder; a cluster session raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder to write to")
        root = tempfile.mkdtemp(prefix="stratus-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/stratus/{name}-{uuid.uuid4().hex[:12]}"
