"""Session settings the ingestion relies on, and the shared folder for written tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job applies before building its plan.
#  - duplicate JSON keys: the last occurrence wins, as common JSON decoders do;
#  - UTC session zone, so timestamps print as UTC (results never depend on it);
#  - map key de-duplication keeps the last key, like the JSON rule.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators need.  Safe to call repeatedly."""
    for k, v in SESSION_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a fresh folder of its own; on a cluster an
    unset directory is an error, since machine-local folders are not shared.
    """
    d = _checkpoint_dir(spark)
    if d:
        return d
    master = spark.sparkContext.master
    if re.fullmatch(r"local(\[[^\]]*\])?", master):
        d = tempfile.mkdtemp(prefix="eventgate-")
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir() or d
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder`` or ``file``, in any store that Spark can read; None if there is nothing."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return "folder" if fs.getFileStatus(p).isDirectory() else "file"


def table_path(sf_dir: str, name: str) -> str:
    """Location of a table in a folder of Parquet tables (``<dir>/<name>.parquet``)."""
    return os.path.join(sf_dir, f"{name}.parquet")
