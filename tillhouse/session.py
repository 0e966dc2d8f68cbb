"""Spark session creation, scoped configuration and concurrent actions."""

from __future__ import annotations

import contextvars
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to handle skewed keys; see operators.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load builds many query plans, so cache their generated code and skip per-expression stack traces.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# On a local disk, listing partitions on the driver is faster than launching tasks to list them.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}
# Order rows take about six times their shuffle size in memory, which Spark's default thresholds do not account for.
LOAD_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when a dimension's partitions are small, to avoid sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    # Each task keeps one writer open per date partition and falls back to sorting only above this limit.
    "spark.sql.maxConcurrentOutputFileWriters": "100",
    # Intermediate tables are mostly sorted numbers, which compress well with delta encoding.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

# Number of active ``default_settings`` blocks using each (session, setting) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. If ``master`` is omitted, ``spark-submit`` supplies it."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session.

    Blocks may overlap across threads. Each setting is reference-counted and unset when its last block exits.
    """
    with _setting_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def load_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply ``LOAD_SETTINGS`` to keep tasks and intermediate tables small on large or skewed input."""
    return default_settings(spark, LOAD_SETTINGS)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Wait for all actions to finish, then return their results in input order or raise the first failure.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
