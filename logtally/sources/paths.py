"""File-system helpers shared by the sinks and incremental tables (Hadoop FileSystem API)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority), without a trailing slash."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` and those above it, where they are missing."""
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    fs, old = _fs_path(spark, source)
    if not fs.rename(old, _fs_path(spark, target)[1]):
        raise OSError(f"could not move {source!r} to {target!r}")
