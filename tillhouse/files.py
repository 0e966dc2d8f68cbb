"""File utilities for any file system Spark is configured for: HDFS, an object store or local disk."""

from __future__ import annotations

from contextlib import closing
from functools import lru_cache
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import SparkSession

_claimed: set[str] = set()


@lru_cache(maxsize=1)
def _get_jvm_handles(context: SparkContext) -> SimpleNamespace:
    hadoop = context._jvm.org.apache.hadoop
    return SimpleNamespace(
        path=hadoop.fs.Path,
        file_util=hadoop.fs.FileUtil,
        as_sequence=context._jvm.scala.Predef.genericWrapArray,
        configuration=context._jsc.hadoopConfiguration(),
    )


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    jvm = _get_jvm_handles(spark.sparkContext)
    hadoop_path = jvm.path(path)
    return hadoop_path.getFileSystem(jvm.configuration), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, matching how the catalog reports locations."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    jvm = _get_jvm_handles(spark.sparkContext)
    try:
        statuses = fs.listStatus(hadoop_path)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            raise
        return (
            []
        )  # A concurrent job deleted its own directory after the existence check.
    # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
    listing = jvm.as_sequence(jvm.file_util.stat2Paths(statuses)).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, excluding the hidden and metadata files Spark ignores."""
    return [
        name
        for name in list_directory(spark, folder)
        if not name.startswith(("_", "."))
    ]


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = get_fs_and_path(spark, source)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def claim(spark: SparkSession, path: str) -> str:
    """Register ``path`` as owned by this run before creating it, so that ``remove_own`` can delete it later."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _claimed.add(path)
    return path


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete ``path`` if this run created it. Paths written by other runs or tools are never deleted."""
    if path in _claimed:
        fs, hadoop_path = get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _claimed.difference_update(
            [owned for owned in tuple(_claimed) if f"{owned}/".startswith(f"{path}/")]
        )
