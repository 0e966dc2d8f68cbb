"""Tests that a load's per-task memory and shuffle volume stay small as the tables grow."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.small_shop import D1, D2, D3
from tests.support import list_data_files, create_df, collect_sorted_rows
from tests.test_plans import QUERIES, explain_plan
from tillhouse.plans import facts, summaries
from tillhouse.quality import rules
from tillhouse.schema import ODS_ORDER
from tillhouse.scratch import materialize
from tillhouse.session import LOAD_SETTINGS, default_settings
from tillhouse.sources.journal import Replacement


@pytest.fixture
def orders(spark):
    """Orders whose user record arrives on time (user 1), a day late (user 2) or never (user 3)."""
    ids = [
        (1, 1, D1),
        (1, 1, D1),
        (1, 1, D2),
        (2, 2, D1),
        (2, 2, D3),
        (None, 3, D1),
        (None, None, D1),
    ]
    return create_df(
        spark,
        ODS_ORDER.schema,
        [
            (order_id, user_id, 1, None, 1, None, None, day)
            for order_id, user_id, day in ids
        ],
    )


@pytest.fixture
def users(spark):
    return create_df(
        spark,
        "user_id bigint, dt string",
        [(1, D1), (2, D2), (2, D3), (4, D1), (None, D1)],
    )


@pytest.fixture
def products(spark):
    return create_df(spark, "product_id bigint, dt string", [(1, D1)])


@pytest.fixture
def writes(monkeypatch):
    """Capture the query plan of each write and whether the load settings were active."""
    captured_writes = []
    original_init = DataFrameWriter.__init__

    def capture_write(writer, df):
        captured_writes.append(
            (
                explain_plan(df),
                all(df.sparkSession.conf.get(name, None) for name in LOAD_SETTINGS),
            )
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_write)
    return captured_writes


def create_stored_orders(spark, first_day_predicate):
    """Materialize two days of synthetic orders in eight files."""
    df = spark.range(200_000, numPartitions=8).select(
        F.col("id").alias("order_id"),
        F.when(F.expr(first_day_predicate), D1).otherwise(D2).alias("dt"),
    )
    return materialize(
        df.withColumns(
            {field.name: F.lit(None).cast(field.type) for field in ODS_ORDER.fields[1:]}
        )
    )


def test_violations_are_counted_per_day_without_per_order_aggregates(
    orders, users, products
):
    violations_df = rules.count_order_violations(
        rules.with_first_seen_dates(orders, users, products)
    )
    assert collect_sorted_rows(
        violations_df, "dt", "unknown_user", "repeated_order_id"
    ) == [(D1, 3, 1), (D2, 0, 0), (D3, 0, 0)]
    per_order_aggregates = re.findall(
        r"Keys \[2\]: \[dt#\w+, order_id#\w+\]\n(.*)", explain_plan(violations_df)
    )
    assert set(per_order_aggregates) == {"Functions: []"}


def test_setting_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first_context, second_context = (
        default_settings(spark, {config_key: "7"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


@pytest.mark.parametrize(
    ("on_first_day", "is_shuffled"), [("id < 100000", False), ("id % 2 = 0", True)]
)
def test_copy_days_shuffles_only_unclustered_input(
    spark, warehouse, writes, on_first_day, is_shuffled
):
    stored_df = create_stored_orders(spark, on_first_day).repartitionByRange(
        4, "order_id"
    )
    warehouse.copy_days(ODS_ORDER, stored_df)
    assert ("REBALANCE" in writes[-1][0]) == is_shuffled
    assert len(list_data_files(warehouse.location(ODS_ORDER))) <= 5
    assert collect_sorted_rows(warehouse.read(ODS_ORDER).groupBy("dt").count()) == [
        (D1, 100_000),
        (D2, 100_000),
    ]


def test_clustered_partitions_are_replaced_without_shuffle(spark, warehouse, writes):
    warehouse.replace_together(
        Replacement(
            ODS_ORDER, create_stored_orders(spark, "id < 100000").coalesce(2), [D1, D2]
        )
    )
    assert not any("Exchange" in plan for plan, _ in writes)
    assert collect_sorted_rows(warehouse.read(ODS_ORDER).groupBy("dt").count()) == [
        (D1, 100_000),
        (D2, 100_000),
    ]


def test_orders_join_only_to_late_arriving_or_missing_keys(orders, users, products):
    assert collect_sorted_rows(facts.awaited(orders, users, "user_id")) == [
        (2, D2),
        (3, None),
    ]
    early_orders_df = rules.with_first_seen_dates(orders, users, products).filter(
        "NOT user_id_since <=> dt"
    )
    assert collect_sorted_rows(early_orders_df, "user_id", "dt", "user_id_since") == [
        (None, D1, None),
        (2, D1, D2),
        (3, D1, None),
    ]


def assert_joins_are_bounded(writes):
    assert {is_bounded for plan, is_bounded in writes if "Join" in plan} == {True}


@pytest.mark.parametrize(
    "name", ["stream_fact_order", "daily_kpi", "user_daily_summary"]
)
def test_dimension_joins_run_with_load_settings(spark, awkward_dir, writes, name):
    QUERIES[name](spark, awkward_dir)
    assert_joins_are_bounded(writes)


def test_filter_known_keys_excludes_early_orders_without_hash_shuffle(orders, users):
    matched_df = facts.filter_known_keys(orders, users, "user_id")
    assert collect_sorted_rows(matched_df, "user_id", "dt") == [
        (1, D1),
        (1, D1),
        (1, D2),
        (2, D3),
    ]
    assert "hashpartitioning" not in explain_plan(matched_df)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_product_has_exact_buyer_count_without_grouping_by_buyer(spark):
    columns = (
        "string(id % 2) AS dt",
        "sign(id % 11) AS product",
        "nullif(id % 101, 0) AS buyer",
    )
    sales_df = materialize(
        spark.range(20_000).selectExpr(
            *columns, "1.5 AS order_amount", "2 AS order_status"
        )
    )
    daily_df = summaries.aggregate_product_daily(sales_df, "product", buyer="buyer")
    expected_df = sales_df.groupBy("dt", "product").agg(
        F.count("*"), F.count_distinct("buyer")
    )
    assert collect_sorted_rows(
        daily_df, "dt", "product", "order_cnt", "buyer_cnt"
    ) == collect_sorted_rows(expected_df)
    assert not re.search(r"Keys .*buyer#", explain_plan(daily_df))


def test_late_arriving_keys_are_found_without_join_or_sort(orders, users, writes):
    assert collect_sorted_rows(facts.awaited(orders, users, "user_id")) == [
        (2, D2),
        (3, None),
    ]
    assert writes and not any(re.search("Join|Sort", plan) for plan, _ in writes)
