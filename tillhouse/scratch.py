"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there rather than kept on executors, so losing an executor never
loses them. Each folder is made here under a random name, and only such folders are ever removed.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import get_fs_and_path

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scoped_folders", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_dir()


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_shared_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back with ``spark``, which defaults to its own session.

    This truncates the lineage, freezes values that depend on partitioning, and gives the optimizer
    accurate size statistics, so the result is broadcast only if it really is small.
    """
    spark = spark or df.sparkSession
    staging_dir = create_scratch_dir(spark, "stage")
    scoped_dirs = _scoped_dirs.get()
    if scoped_dirs is not None:
        scoped_dirs.append(staging_dir)
    df.write.parquet(f"{staging_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete any data materialized inside the block when the block exits."""
    created_dirs: list[str] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in created_dirs:
            fs, hadoop_path = get_fs_and_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
