"""Session helpers: a local session for tests and scripts, and shared work folders.

Jobs that must cut lineage or keep state (checkpoints, streaming progress, written tables)
put it under the folder the cluster names in ``spark.checkpoint.dir``. Only when that
setting is missing on a local master does the library make its own folder under the
system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "bandwise", driver_memory: str = "16g"
) -> SparkSession:
    """A local session configured the way the library expects (AQE on, UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made and registered if missing locally."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        # The setting is static once the context runs, so the local folder is registered
        # with the context instead; later calls find it through getCheckpointDir().
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bandwise-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder with the context."""
    checkpoint_root(spark)


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    name = run or uuid.uuid4().hex[:12]
    path = f"{root.rstrip('/')}/bandwise/{job}/{name}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
