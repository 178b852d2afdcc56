"""Session-level helpers: the shared work folder and file-system checks.

Jobs that persist layers write under a fresh folder below the cluster's
checkpoint directory (``spark.checkpoint.dir``), which a cluster names as a
shared, fault-tolerant location.  A folder of one's own is created only when
the session runs in local mode and names none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running layered jobs")


def new_run_root(spark: SparkSession, name: str = "run") -> str:
    """A folder no earlier run has used, below the shared work location."""
    base = spark.conf.get("spark.furrow.work.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/furrow-{name}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly below ``path`` (names not starting with ``_`` or ``.``)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def is_complete(spark: SparkSession, path: str) -> bool:
    """A written table is complete when its job committed a ``_SUCCESS`` marker."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def spread(df):
    """Round-robin an input with fewer partitions than the session has cores.

    A large input already has enough splits and passes unchanged; a small one
    (one file, one row group) would otherwise run every later stage in a
    single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small document to a new folder; ``_SUCCESS`` marks it complete."""
    fs, folder = _fs_path(spark, path)
    for name, content in (("text", text), ("_SUCCESS", "")):
        stream = fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name), False)
        stream.write(bytearray(content.encode()))
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The document that :func:`write_text` wrote."""
    fs, file = _fs_path(spark, f"{path.rstrip('/')}/text")
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def latest_version(spark: SparkSession, path: str, before: float = float("inf")) -> int:
    """The highest numbered complete folder below ``path`` (and below ``before``), or 0."""
    fs, folder = _fs_path(spark, path)
    if not fs.exists(folder):
        return 0
    numbers = [int(status.getPath().getName()) for status in fs.listStatus(folder) if status.isDirectory()]
    return next((n for n in sorted(numbers, reverse=True) if n < before and is_complete(spark, f"{path.rstrip('/')}/{n}")), 0)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, folder = _fs_path(spark, path)
    fs.delete(folder, True)
