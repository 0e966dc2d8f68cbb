from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_tables
from tillhouse.session import create_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test workloads are too short-lived to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to catch jobs that interpret the shop's timestamps in the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing sf0.001, sf0.01 and sf0.1. Skip dependent tests if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.private(spark, str(tmp_path / "ware house"))


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Simulate large inputs by disabling partition coalescing and broadcast joins and lowering the skew thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
