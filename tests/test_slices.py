"""Tests that fact surrogate keys and row numbers do not depend on how daily partitions are sliced."""

import re

import pytest
from pyspark.sql import functions as F

from tests.small_shop import D1, D2, D3
from tests.support import create_df, collect_sorted_rows
from tests.test_plans import explain_plan
from tillhouse.operators import slices
from tillhouse.plans import facts
from tillhouse.schema import DIM_PRODUCT, DIM_USER, FACT_ORDER, OPEN_END_DATE
from tillhouse.scratch import materialize
from tillhouse.session import default_settings


@pytest.fixture
def orders(spark, warehouse):
    """Publish test dimensions and return synthetic orders.

    In each dimension, ID 1 has two versions, 2 arrives late, 3 is duplicated and 4 is missing.
    """
    periods = [
        (1, D1, D2),
        (1, D2, OPEN_END_DATE),
        (2, D3, OPEN_END_DATE),
        *[(3, D1, OPEN_END_DATE)] * 2,
    ]
    for table in (DIM_USER, DIM_PRODUCT):
        schema = f"{table.surrogate} bigint, {table.key} bigint, start_date string, end_date string"
        versions_df = create_df(
            spark,
            schema,
            [
                (surrogate_key, *period)
                for surrogate_key, period in enumerate(periods, 1)
            ],
        )
        warehouse.publish(
            table,
            versions_df.unionByName(
                create_df(spark, table.schema, []), allowMissingColumns=True
            ),
        )
    orders_df = spark.range(1500, numPartitions=3).selectExpr(
        "nullif(id % 211 - 100, 7) AS order_id",
        "nullif(id % 5, 0) AS user_id",
        "nullif(id % 7 % 5, 0) AS product_id",
        "cast(id % 4 AS decimal(10,2)) AS order_amount",
        "tinyint(id % 11 % 6) AS order_status",
        "array('0001-01-01 00:00:00', '2024-03-10 02:30:00', '9999-12-31 23:59:59', '')[id % 13 % 4] AS create_time",
        "string(timestamp_ntz '1969-12-31 23:50:00' + id * INTERVAL 1 SECOND) AS update_time",
        f"array('{D1}', '{D2}', '{D3}', NULL)[id % 17 % 4] AS dt",
    )
    return materialize(orders_df.union(orders_df.filter("order_id % 9 = 0")))


@pytest.mark.parametrize(
    ("order_id", "crowded"), [("order_id", False), ("greatest(order_id, 50)", True)]
)
def test_sliced_load_matches_keys_and_row_numbers_of_unsliced_joins(
    spark, warehouse, orders, monkeypatch, order_id, crowded
):
    monkeypatch.setattr(slices, "SLICE_ROWS", 60)
    orders = orders.withColumn("order_id", F.expr(order_id))
    order_slices = slices.Slices.of(facts.clean_orders(orders), "order_id")
    assert order_slices.crowded == crowded and order_slices.bounds.count() > 3
    facts.load_facts_as_of(warehouse, orders)
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY dt ORDER BY {', '.join(FACT_ORDER.columns[1:])})"
    )
    expected_df = facts.resolve_keys_as_of(warehouse, orders).withColumn(
        "order_sk", row_number
    )
    assert (
        collect_sorted_rows(warehouse.read(FACT_ORDER))
        == collect_sorted_rows(expected_df, *FACT_ORDER.columns)
        != []
    )


def test_orders_are_shuffled_once_when_dimensions_are_too_large_to_broadcast(
    spark, warehouse, orders
):
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}
    ), slices.slice_settings(spark):
        facts_df = facts.build_facts_as_of(warehouse, orders)
        assert facts_df.toArrow().num_rows
    final_plan, _, details = explain_plan(facts_df).partition("== Initial Plan ==")
    shuffle_inputs = [
        re.search(rf"\({n}\) Exchange\n(.*)", details)[1]
        for n in re.findall(r" Exchange \((\d+)\)", final_plan)
    ]
    assert sum("start_date" in columns for columns in shuffle_inputs) == 2
    assert sum("order_id" in columns for columns in shuffle_inputs) == 1
