"""User and product summaries are identical with and without skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from tests.small_shop import D1, D2, D3
from tests.support import create_df, collect_sorted_rows
from tests.test_plans import explain_plan
from tillhouse.days import ALL_DAYS
from tillhouse.functions.measures import ADDITIVE_MEASURES, build_measures
from tillhouse.operators import skew
from tillhouse.plans import summaries
from tillhouse.schema import DIM_USER, FACT_ORDER, PRODUCT_SUMMARY, USER_SUMMARY


@pytest.fixture
def sales(spark, warehouse):
    """Synthetic facts with a hot user key and a hot product key. Users 1 and 3 each order under two SCD2 versions."""
    versions_df = create_df(
        spark, "user_sk bigint, user_id bigint", enumerate([1, 1, 2, 3, 3, None])
    )
    warehouse.publish(
        DIM_USER,
        versions_df.unionByName(
            create_df(spark, DIM_USER.schema, []), allowMissingColumns=True
        ),
    )
    facts_df = spark.range(200, numPartitions=2).selectExpr(
        *(
            "id AS order_sk",
            "id AS order_id",
            "id / 4 AS order_amount",
            "id % 5 + 1 AS order_status",
        ),
        "if(id % 2 = 0, 0, id % 7) AS user_sk",
        "if(id % 4 < 2, 0, nullif(id % 11, 5)) AS product_sk",
        f"date_add('{D1}', int(nullif(id * 7 % 31, 3)) - 20) AS create_time",
        "NULL AS update_time",
        f"array('{D1}', '{D2}', '{D3}')[id % 3] AS dt",
    )
    warehouse.replace_days(FACT_ORDER, facts_df)
    return warehouse.read(FACT_ORDER)


@pytest.mark.parametrize("hot_key_rows", [50, 500_000])
def test_summaries_match_reference_aggregates(
    warehouse, sales, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    assert sales.filter(skew.has_hot_key(sales, "user_sk")).isEmpty() == (
        hot_key_rows > 50
    )
    summaries.write_summaries(warehouse, ALL_DAYS)
    user_daily_df = summaries.aggregate_user_daily(
        sales.join(warehouse.read(DIM_USER), "user_sk"), "user_sk", "user_id"
    )
    assert collect_sorted_rows(warehouse.read(USER_SUMMARY)) == collect_sorted_rows(
        summaries.with_lifetime_dates(user_daily_df), *USER_SUMMARY.columns
    )
    product_daily_df = sales.groupBy("dt", "product_sk").agg(
        *build_measures(*ADDITIVE_MEASURES),
        F.count_distinct("user_sk").alias("buyer_cnt"),
    )
    assert collect_sorted_rows(warehouse.read(PRODUCT_SUMMARY)) == collect_sorted_rows(
        product_daily_df, *PRODUCT_SUMMARY.columns
    )


@pytest.mark.usefixtures("sales")
def test_aggregations_reuse_partitioning_without_extra_shuffle(warehouse, monkeypatch):
    captured_writes = {}

    def capture_write(table, df, span, clustered):
        captured_writes[table] = explain_plan(df), clustered

    monkeypatch.setattr(warehouse, "replace_span", capture_write)
    summaries.write_summaries(warehouse, ALL_DAYS)
    plan, clustered = captured_writes[PRODUCT_SUMMARY]
    assert clustered and len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.search(
        r"hashpartitioning\(dt#\w+, user_sk", captured_writes[USER_SUMMARY][0]
    )
