"""Session and shared-folder helpers.

Jobs that cut lineage or publish outputs write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local session without it gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import time
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Let Python workers import this library."""
    package = Path(__file__).resolve().parent
    if not any(path.endswith(f"/{package.name}.zip") for path in spark.sparkContext.listFiles):
        base = str(Path(tempfile.mkdtemp(prefix=f"{package.name}-code-")) / package.name)
        spark.sparkContext.addPyFile(shutil.make_archive(base, "zip", package.parent, package.name))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use.

    A cluster must name it in ``spark.checkpoint.dir``; a local session
    without the setting gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-ckpt-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run's outputs under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark).rstrip('/')}/marketlens/{purpose}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def lasting_dir(spark: SparkSession, purpose: str, folder: str) -> str:
    """The folder of what later runs over the tables in ``folder`` find again.

    It lies under ``marketlens.output.dir``, or else directly under the folder
    named in ``spark.checkpoint.dir``, so that other sessions see it too.  A
    local session with neither setting keeps it as long as its scratch folder.
    """
    configured = spark.conf.get("marketlens.output.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = (configured or shared_dir(spark)).rstrip("/")
    return f"{root}/marketlens/{purpose}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:32]}"


def local_path(path: str) -> str | None:
    """The plain file-system path behind a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    if "://" in path:
        return None
    return os.path.abspath(path)
