"""Session helpers: a local session for tests and a shared work folder.

Jobs that write intermediate tables (partitioned copies, streaming state and
checkpoints, merge targets) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing on a local
master does the library choose a fresh folder itself.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vectorframe") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, Arrow, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  On a
    local master without that setting, a fresh folder is created and registered
    as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="vectorframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint folder for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """The path where a job keeps what it makes from the tables in folder ``source``, the same on every run.

    It lies directly below the configured ``spark.checkpoint.dir``, not below the
    folder that Spark makes there for each application.  A local session without
    the setting keeps it for the session only.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{(configured or checkpoint_root(spark)).rstrip('/')}/{job}-{digest}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each query as the query ends.

    Otherwise they stay until the driver happens to collect its garbage.  For
    jobs of several steps that each write their result before the next begins.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
