"""Session helpers: a sensible local session and the shared work folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "feedsmith") -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster, pass ``master=None`` and let spark-submit decide; size
    ``spark.sql.shuffle.partitions`` to roughly (input bytes / 128 MB) so shuffle blocks fit in memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` when the cluster names one (or the context's checkpoint folder).
    Only a local session without either gets a fresh temporary folder, which is then registered as
    its checkpoint folder; a cluster session without one is a configuration error, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="feedsmith-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, for one run of one job."""
    base = work_dir(spark)
    if base.startswith("file:"):
        local = base[len("file:"):]
        os.makedirs(local, exist_ok=True)
        path = tempfile.mkdtemp(prefix=f"{name}-", dir=local)
        return "file:" + path
    if "://" not in base:
        os.makedirs(base, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=base)
    import uuid

    return f"{base}/{name}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses for it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a pattern with wildcards."""
    p, fs = _hadoop_path(spark, pattern)
    return bool(fs.globStatus(p))


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folders, on whatever file system the cluster uses for it."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of working rows; only for folders that the caller has written in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (a file or a folder), from file-system metadata only."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
