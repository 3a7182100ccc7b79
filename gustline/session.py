"""Session helpers: a UTC Spark session and the shared work folder.

Every job computes on UTC instants, so the session time zone is pinned to UTC.
Written tables (job outputs, lineage cuts, streaming state) live under the
shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "gustline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    share_package(spark)
    return spark


#: Allocator settings of the Python workers: large freed blocks go back to the machine instead of staying reserved, since
#: workers live on from stage to stage and share an executor's memory with its heap.
WORKER_MEMORY = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": "1000000",
    "MALLOC_TRIM_THRESHOLD_": "1000000",
    "MALLOC_ARENA_MAX": "2",
}


def share_package(spark: SparkSession) -> None:
    """Put the folder of this package on the import path of the Python workers, and set how they give back memory.

    Functions that run on executors import the package there; this lets a session find it that was started from
    another folder.  Settings that the session already has stay.
    """
    for name, value in WORKER_MEMORY.items():
        spark.sparkContext.environment.setdefault(name, value)
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, paths)])


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; calendar work is defined on UTC instants."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; when the SparkContext already has a
    checkpoint folder, that one is used.  A missing setting is an error: on a
    cluster, a machine-local folder would lose data with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_uri(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark resolves it on, so that code outside Spark's readers opens the same files."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


def input_tag(path: str) -> str:
    """A short stable tag for an input folder, used to name output folders."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:10]


def new_run_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """A fresh folder under the shared root for one run of ``job``.

    Each run writes into its own folder, so a rerun or a restart after a stop
    never has to delete what an earlier run left behind.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    tag = input_tag(data_dir) if data_dir else "none"
    return f"{checkpoint_root(spark)}/gustline/{job}/{tag}/{stamp}-{uuid.uuid4().hex[:8]}"
