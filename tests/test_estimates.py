"""Check that sketch-based estimates stay within their documented error bounds."""

import pytest

from tests.support import connect_duckdb, collect_sorted_rows
from tillhouse.reports import queries
from tillhouse.reports.estimates import (
    estimate_frequent_products,
    estimate_product_buyers,
)
from tillhouse.statements import inline_dependencies

VALID_ORDER_PREDICATE = "order_id IS NOT NULL AND order_amount > 0 AND order_status BETWEEN 1 AND 5 AND user_id IS NOT NULL"


@pytest.fixture(params=["sample shop", "awkward rows"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample shop" else awkward_dir


def test_approx_active_users_within_error_bound(spark, data_dir):
    sql = f"""-- uses: load_calendar
        SELECT c.dt, count(DISTINCT user_id) FILTER (o.dt = c.dt),
            count(DISTINCT user_id) FILTER (o.dt::DATE > day - 7), count(DISTINCT user_id)
        FROM load_calendar c LEFT JOIN (FROM ods_order WHERE {VALID_ORDER_PREDICATE}) o ON o.dt::DATE BETWEEN day - 29 AND day
        GROUP BY c.dt ORDER BY c.dt"""
    exact_rows = connect_duckdb(data_dir).sql(inline_dependencies(sql)).fetchall()
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_active_users(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[0] == exact_row[0]
        assert approx_row[1:] == pytest.approx(exact_row[1:], rel=0.05)


def test_approx_product_buyers_within_error_bound(spark, data_dir):
    sql = f"""SELECT product_id, load_month, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([dt[:7], 'all']) AS load_month FROM ods_order WHERE {VALID_ORDER_PREDICATE} AND product_id IS NOT NULL)
        GROUP BY ALL ORDER BY ALL"""
    exact_rows = connect_duckdb(data_dir).sql(sql).fetchall()
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_product_buyers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert abs(approx_row[3] - exact_row[3]) <= max(0.05 * exact_row[3], 2)


def test_approx_amount_quantiles_within_rank_error_bound(spark, data_dir):
    sql = """-- uses: counted_orders
        SELECT order_day, list(order_amount ORDER BY order_amount) FROM counted_orders GROUP BY ALL"""
    amounts_by_day = dict(
        connect_duckdb(data_dir).sql(inline_dependencies(sql)).fetchall()
    )
    approx_rows = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert [row[0] for row in approx_rows] == sorted(amounts_by_day)
    for day, count, *estimates in approx_rows:
        assert count == len(amounts_by_day[day])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_day[day], 1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_approx_hot_products_within_error_bound(spark, data_dir):
    sql = """SELECT load_month, product_id, count(*), sum(count(*)) OVER (PARTITION BY load_month)
        FROM (SELECT dt[:7] AS load_month, product_id FROM ods_order WHERE product_id IS NOT NULL)
        GROUP BY load_month, product_id"""
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_hot_products(spark, data_dir))
    }
    for month, product_id, count, total in connect_duckdb(data_dir).sql(sql).fetchall():
        if (month, product_id) in estimates:
            assert count >= 0.008 * total
            assert estimates[month, product_id] == (
                pytest.approx(count, abs=0.002 * total),
                total,
            )
        else:
            assert count < 0.01 * total


def test_detects_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    product_id_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 130 = 1 THEN -2 ELSE id END AS product_id"
    orders_df = spark.range(1_000_000).selectExpr(product_id_expr, "'2024-03-01' AS dt")
    assert collect_sorted_rows(estimate_frequent_products(orders_df)) == [
        ("2024-03", -1, pytest.approx(10_000, abs=2_000), 1_000_000)
    ]


def test_product_buyers_are_not_double_counted_across_months(spark):
    orders_df = spark.range(400_000).selectExpr(
        *(
            "id AS order_id",
            "id div 2 AS user_id",
            "1 AS product_id",
            "1 AS order_amount",
            "2 AS order_status",
        ),
        "if(id % 2 = 0, '2024-02-01', '2024-03-01') AS dt",
    )
    assert [
        row[-1] for row in collect_sorted_rows(estimate_product_buyers(orders_df))
    ] == pytest.approx([200_000] * 3, rel=0.03)
