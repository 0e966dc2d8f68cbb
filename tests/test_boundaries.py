"""Boundary-value tests for reports, using a few synthetic orders and hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.small_shop import D1, D2, D3
from tests.support import create_df, collect_sorted_rows
from tillhouse.cli import discover_queries
from tillhouse.schema import ODS_ORDER, ODS_PRODUCT, ODS_USER


def order(
    order_id,
    user=1,
    product=1,
    amount=10,
    status=2,
    day=D1,
    time="12:00:00",
    loaded=None,
):
    return (
        order_id,
        user,
        product,
        Decimal(amount),
        status,
        f"{day} {time}",
        f"{loaded or day} {time}",
        loaded or day,
    )


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, orders, users=(), products=()):
        for table, rows in {
            ODS_ORDER: orders,
            ODS_USER: users,
            ODS_PRODUCT: products,
        }.items():
            create_df(spark, table.schema, rows).write.parquet(
                f"{tmp_path}/{table.name}.parquet"
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_report


def test_tied_users_get_equal_rfm_scores(report):
    amount_by_user = {1: 10, 2: 10, 3: 10, 4: 20, 5: 30}
    orders = [
        order(user_id, user_id, amount=amount)
        for user_id, amount in amount_by_user.items()
    ] + [order(6, 5, day=D3)]
    assert collect_sorted_rows(
        report("user_rfm_scores", orders), "user_id", "r_score", "f_score", "m_score"
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (4, 1, 1, 4),
        (5, 5, 5, 5),
    ]


def test_abc_class_changes_when_preceding_share_reaches_80_or_95_percent(report):
    orders = [
        order(product_id, product=product_id, amount=amount)
        for product_id, amount in enumerate([40, 40, 15, 5], 1)
    ]
    classes = collect_sorted_rows(
        report("product_abc_classes", orders), "product_id", "sales_rank", "abc_class"
    )
    assert classes == [(1, 1, "A"), (2, 2, "A"), (3, 3, "B"), (4, 4, "C")]


def test_duplicate_window_includes_60_seconds_and_excludes_61(report):
    orders = [
        order(1),
        order(1),
        order(2, time="12:01:00"),
        order(3, time="12:02:01"),
        order(4, amount=11),
    ]
    duplicates_df = report("duplicate_order_submissions", orders)
    assert collect_sorted_rows(
        duplicates_df, "order_id", "previous_order_id", "gap_seconds"
    ) == [(2, 1, 60)]


def test_previous_rank_includes_ranks_outside_top_ten(report):
    first_day_orders = [
        order(product_id, product=product_id, amount=100 - product_id)
        for product_id in range(1, 13)
    ]
    top_products_df = report(
        "top_products_daily",
        [
            *first_day_orders,
            order(20, product=12, day=D2),
            order(21, product=13, day=D2),
        ],
    )
    ranks = collect_sorted_rows(
        top_products_df, "order_day", "sales_rank", "product_id", "previous_rank"
    )
    assert len(ranks) == 12
    assert ranks[-2:] == [
        (date(2024, 3, 2), 1, 12, 12),
        (date(2024, 3, 2), 2, 13, None),
    ]


def test_cube_distinguishes_null_province_from_grand_total(report):
    users = [(1, None, 1, None, None, None, D1), (2, None, 1, None, "North", None, D1)]
    cube_df = report(
        "sales_cube",
        [order(1, 1), order(2, 2, amount=5)],
        users,
        [(1, None, None, None, "Acme", D1)],
    )
    by_province_df = cube_df.filter("rolled_up IN (3, 7)")
    assert collect_sorted_rows(
        by_province_df, "rolled_up", "province", "order_amount"
    ) == [(3, None, 10), (3, "North", 5), (7, None, 15)]


def test_backlog_carries_forward_over_day_without_load(report):
    backlog_df = report(
        "open_order_backlog", [order(1, status=1), order(1, status=2, loaded=D3)]
    )
    create_time = datetime(2024, 3, 1, 12)
    assert backlog_df.count() == 9
    assert collect_sorted_rows(
        backlog_df.filter("order_cnt > 0"),
        "snapshot_day",
        "order_status",
        "oldest_create_time",
    ) == [
        (date(2024, 3, 1), 1, create_time),
        (date(2024, 3, 2), 1, create_time),
        (date(2024, 3, 3), 2, create_time),
    ]
