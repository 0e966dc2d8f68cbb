"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.small_shop import D2, write_extracts
from tillhouse.cli import discover_queries
from tillhouse.plans.nightly import daily_load

QUERIES = discover_queries()


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of each write, including intermediate results."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(explain_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "daily_kpi",
        "fact_order_as_of",
        "order_surrogate_keys",
        "product_abc_classes",
        "user_rfm_scores",
        "kpi_trends",
    ],
)
def test_plans_avoid_single_partition_broadcast_cartesian_and_python_udfs(
    spark, awkward_dir, written_plans, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    for plan in [*written_plans, explain_plan(result_df)]:
        assert not re.search("SinglePartition|Broadcast|Cartesian|EvalPython", plan)


def test_latest_state_is_partially_aggregated_before_single_shuffle(spark, awkward_dir):
    plan = explain_plan(QUERIES["orders_latest_state"](spark, awkward_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_max" in plan and "IsNotNull(order_id)" in plan


def test_top_products_applies_window_limit_before_shuffle(
    spark, awkward_dir, written_plans
):
    QUERIES["top_products_daily"](spark, awkward_dir)
    assert any("row_number(), 10, Partial" in plan for plan in written_plans)


def test_nightly_load_prunes_raw_and_fact_partitions_to_load_date(
    warehouse, tmp_path, written_plans
):
    daily_load(warehouse, write_extracts(tmp_path), D2)
    scans = re.findall(
        r"\) Scan \w+ \S+\.(?:ods_\w+|dwd_fact_order)\n.*?\n\n",
        "".join(written_plans),
        flags=re.DOTALL,
    )
    assert scans and all(
        re.search(rf"PartitionFilters: .*{D2}", scan) for scan in scans
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_category_vote_aggregation_reuses_product_partitioning(spark, awkward_dir):
    plan = explain_plan(QUERIES["product_category_model"](spark, awkward_dir))
    assert re.search(
        r"hashpartitioning\(product_id#\w+, \d+\), REPARTITION_BY_NUM", plan
    )
    assert not re.search(r"hashpartitioning\(product_id#\w+, category_id", plan)


@pytest.mark.parametrize("name", ["daily_kpi", "user_daily_summary"])
def test_user_daily_aggregation_reuses_slice_partitioning(
    spark, awkward_dir, written_plans, name
):
    QUERIES[name](spark, awkward_dir)
    plans = "".join(written_plans)
    assert not re.search(r"hashpartitioning\(dt#\w+, user_sk", plans)
    assert re.search(r"Keys \[4\]: \[dt#\w+, user_sk#\w+, user_id#\w+, _slice#", plans)
    assert not re.search(r"\) BroadcastExchange\n.*start_date", plans)
