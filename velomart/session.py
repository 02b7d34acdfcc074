"""Session settings and the shared work folder.

Jobs write snapshots, archives, quarantine lists and stream checkpoints under the
folder the cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor and a restarted driver can reach. A machine-local folder is used only for a
local-mode session that has none set (tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. The session time zone only affects how TIMESTAMP
# values are displayed; the jobs' own time rules do not depend on it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# For long-running streams: state in RocksDB (off the JVM heap, incremental checkpoints),
# so millions of locations do not strain executor memory. Fixed at a query's first start.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure_session(
    spark: SparkSession, overrides: dict[str, str] | None = None, streaming: bool = False
) -> SparkSession:
    """Apply the recommended settings (with ``streaming``, the state store settings too) and any overrides."""
    settings = {**RECOMMENDED_CONF, **(STREAMING_CONF if streaming else {}), **(overrides or {})}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session without it gets a
    fresh temporary folder; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)  # so that DataFrame.checkpoint() writes there too
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a file system shared by the cluster")
    local = tempfile.mkdtemp(prefix="velomart-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of a job."""
    base = work_dir(spark)
    path = f"{base}/velomart/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
