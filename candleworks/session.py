"""Session settings and the shared work folder every writing job uses."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (ingest stamps are UTC),
# microsecond Parquet timestamps (INT96 carries no min/max statistics, so
# time filters could not be pushed into the scan), adaptive execution.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Hour- and bucket-partitioned tables hold thousands of folders; list them
    # with a bounded number of tasks rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


# Folders are moved and marked one by one, and a store answers each request after a while.
_requests = ThreadPoolExecutor(16, "files")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the pipeline depends on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    On a local session without that setting a fresh temporary folder is
    created and set, so tests can run; a cluster must name a shared folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candleworks-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/candleworks/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file, such as a ``_SUCCESS`` commit marker."""
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, True)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small file."""
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears whole or not at all; fail if it exists."""
    folder, _, name = path.rpartition("/")
    aside = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_marker(spark, aside, text)
    _, src = hadoop_path(spark, aside)
    _, dst = hadoop_path(spark, path)
    context = spark.sparkContext
    jvm, gateway = context._jvm, context._gateway
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), context._jsc.hadoopConfiguration())
    # Without the option to overwrite, only one of two writers succeeds.
    files.rename(src, dst, gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))


def make_dirs(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.mkdirs(hpath))


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``; callers pass only folders this library made."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.delete(hpath, True))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = hadoop_path(spark, src)
    _, hdst = hadoop_path(spark, dst)
    parent = hdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(hsrc, hdst))


def move_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` or raise."""
    if not rename_path(spark, src, dst):
        raise OSError(f"could not move {src} to {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def for_each(action: Callable, items: Iterable) -> None:
    """Call ``action``, a small change of files, for all items, several at a time.

    All calls have ended when this returns, or raises the error of one that failed.
    """
    calls = [_requests.submit(action, item) for item in items]
    wait(calls)
    for call in calls:
        call.result()


def newest_change(spark: SparkSession, path: str) -> int:
    """Newest modification time of the files directly under ``path``, in epoch milliseconds."""
    fs, hpath = hadoop_path(spark, path)
    return max((int(s.getModificationTime()) for s in fs.listStatus(hpath)), default=0)


def publish_once(spark: SparkSession, write, final: str, scratch: str) -> bool:
    """Write a folder exactly once: ``write(tmp)`` into scratch, then rename to ``final``.

    If ``final`` already exists (a replayed micro-batch) nothing is written.
    The rename is the commit point, so readers see the whole folder or none.
    Returns whether this call published it.
    """
    if path_exists(spark, final):
        return False
    tmp = f"{scratch.rstrip('/')}/{uuid.uuid4().hex}"
    write(tmp)
    if not rename_path(spark, tmp, final):
        if not path_exists(spark, final):
            raise OSError(f"could not move {tmp} to {final}")
        delete_path(spark, tmp)
        return False
    return True
