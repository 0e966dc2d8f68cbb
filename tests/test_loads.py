"""Tests for nightly loads and rebuilds, using a small dataset with hand-calculated results."""

import shutil
from decimal import Decimal

import pytest

from tests.small_shop import D1, D2, D3, EXPECTED_KPIS, write_extracts
from tests.support import (
    snapshot_curated_tables,
    list_data_files,
    create_df,
    collect_sorted_rows,
    stopping,
    stopping_mid_swap,
)
from tillhouse.days import ALL_DAYS, Span, filter_by_day
from tillhouse.plans import facts, summaries
from tillhouse.plans.backfill import backfill, replay_loads
from tillhouse.plans.facts import star_join
from tillhouse.plans.nightly import daily_load, first_load, reload_orders
from tillhouse.plans.quarantine import replay_quarantine
from tillhouse.plans.repair import repair_history
from tillhouse.plans.restatement import (
    ORDER_STATE,
    merge_order_load,
    rebuild_order_states,
)
from tillhouse.plans.stages import StageFailed
from tillhouse.quality.dimensions import find_integrity_violations
from tillhouse.quality.gate import LOAD_GATE, run_load_gate
from tillhouse.quality.layers import reconcile_warehouse
from tillhouse.quality.rules import QUALITY_REPORT
from tillhouse.schema import (
    CURATED_TABLES,
    DAILY_KPI,
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ODS_ORDER,
    ODS_PRODUCT,
    ODS_USER,
    OPEN_END_DATE,
    PRODUCT_SUMMARY,
    QUARANTINE,
    RAW_TABLES,
)
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("extracts"))


@pytest.fixture(scope="module")
def nights(spark, extracts, tmp_path_factory):
    """Return a directory containing a warehouse snapshot taken after each nightly load."""
    snapshot_dir = tmp_path_factory.mktemp("nights")
    warehouse = Warehouse.private(spark, str(snapshot_dir / "running"))
    for day in (D1, D2, D3):
        daily_load(warehouse, extracts, day)
        shutil.copytree(snapshot_dir / "running", snapshot_dir / day)
    return snapshot_dir


@pytest.fixture
def after(spark, nights, tmp_path_factory):
    """Return a function that opens a fresh copy of a day's warehouse snapshot from its directory alone."""

    def open_snapshot(day):
        copy_dir = shutil.copytree(nights / day, tmp_path_factory.mktemp("copy") / day)
        return Warehouse.private(spark, str(copy_dir))

    return open_snapshot


def kpis(warehouse):
    return sorted(
        collect_sorted_rows(warehouse.read(DAILY_KPI)), key=lambda row: row[-1]
    )


def order(order_id, status, create_date, update_date, day):
    return (
        order_id,
        10,
        100,
        Decimal("10.00"),
        status,
        f"{create_date} 12:00:00",
        f"{update_date} 13:00:00",
        day,
    )


def test_three_nightly_loads_match_expected_results(after):
    warehouse = after(D3)
    assert kpis(warehouse) == EXPECTED_KPIS
    assert collect_sorted_rows(
        warehouse.read(DIM_USER), "user_sk", "user_id", "start_date", "end_date"
    ) == [
        (1, 10, D1, D2),
        (2, 20, D1, OPEN_END_DATE),
        (3, 30, D1, OPEN_END_DATE),
        (4, 5, D2, OPEN_END_DATE),
        (5, 10, D2, OPEN_END_DATE),
    ]
    assert collect_sorted_rows(
        warehouse.read(PRODUCT_SUMMARY),
        "dt",
        "product_sk",
        "order_cnt",
        "buyer_cnt",
        "pay_amount",
    ) == [
        (D1, 1, 3, 2, Decimal("50.01")),
        (D1, 2, 1, 1, 0),
        (D2, 2, 2, 2, 20),
        (D2, 3, 1, 1, 12),
    ]


def test_star_join_returns_point_in_time_attributes(after):
    joined_df = star_join(after(D3)).filter("order_id IN (1, 10, 11)")
    assert collect_sorted_rows(
        joined_df, "order_id", "city", "price", "category_name", "parent_name"
    ) == [
        (1, "北京", 10, "Novels", "Books"),
        (10, "杭州", 12, "Novels", "Books"),
        (11, "成都", 20, "未知", "无"),
    ]


def test_nightly_load_stores_failed_rules_and_quarantined_rows(after):
    warehouse = after(D3)
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "order_id", "reason") == [
        (None, "null_order_id"),
        (6, "bad_amount"),
        (7, "bad_status"),
        (8, "unknown_user"),
        (9, "unknown_product"),
    ]
    failed_rules_df = warehouse.read(QUALITY_REPORT).filter(
        f"NOT passed AND dt > '{D1}'"
    )
    assert collect_sorted_rows(failed_rules_df, "dt", "rule_name") == [
        (D2, "bad_create_time"),
        (D2, "unknown_category"),
        (D3, "empty_load"),
    ]


def test_rerunning_older_day_is_idempotent_and_preserves_other_partitions(
    after, extracts
):
    warehouse = after(D3)
    snapshot_before = snapshot_curated_tables(warehouse)
    other_files = {
        path
        for path in list_data_files(warehouse.root)
        if path.parent.name != f"dt={D1}"
    }
    report = daily_load(warehouse, extracts, D1)
    assert report.row_counts == {
        "ODS-订单": 9,
        "DWD-订单事实": 4,
        "DWS-用户汇总": 2,
        "ADS-KPI": 1,
    }
    assert report.failed_rules["unknown_user"] == 1
    assert snapshot_curated_tables(warehouse) == snapshot_before
    assert {
        path
        for path in list_data_files(warehouse.root)
        if path.parent.name != f"dt={D1}"
    } == other_files


def test_empty_reload_clears_partition(spark, after):
    warehouse = after(D2)
    report = reload_orders(warehouse, create_df(spark, ODS_ORDER.schema, []), D1)
    assert sorted(report.row_counts.values()) == [0, 0, 0, 1]
    assert kpis(warehouse) == [(*EXPECTED_KPIS[2][:-1], D1), EXPECTED_KPIS[1]]
    assert (
        collect_sorted_rows(warehouse.read(QUARANTINE))
        == collect_sorted_rows(filter_by_day(warehouse.read(PRODUCT_SUMMARY), D1))
        == []
    )


def test_order_dates_checkpoint_is_used_until_source_summary_changes(spark, after):
    warehouse = after(D2)
    assert collect_sorted_rows(
        summaries.load_order_dates_before(warehouse, D2, fold_every=1)
    ) == [(10, D1, D1), (20, D1, D1)]
    order_dates_df = summaries.load_order_dates_before(warehouse, D3, fold_every=1)
    assert collect_sorted_rows(order_dates_df) == [
        (5, D2, D2),
        (10, D1, D2),
        (20, D1, D1),
        (30, None, None),
    ]
    assert warehouse.as_of(summaries.ORDER_DATES) == D2

    reload_orders(warehouse, create_df(spark, ODS_ORDER.schema, []), D2)
    assert collect_sorted_rows(
        summaries.load_order_dates_before(warehouse, D3, fold_every=1)
    ) == [(10, D1, D1), (20, D1, D1)]


def test_interrupted_load_recovers_from_stored_data(
    spark, after, extracts, monkeypatch
):
    warehouse = after(D1)
    with monkeypatch.context() as patch, pytest.raises(StageFailed) as exc_info:
        patch.setattr(summaries, "write_user_summary", lambda *_: 1 / 0)
        daily_load(warehouse, extracts, D2)
    assert exc_info.value.stage == "summaries"
    mismatches_df = reconcile_warehouse(warehouse, ALL_DAYS).filter("NOT agrees")
    assert collect_sorted_rows(mismatches_df, "dt", "table_name") == [
        (D2, "ads_daily_kpi"),
        (D2, "dws_user_daily_summary"),
    ]

    reopened = Warehouse.private(spark, warehouse.root)
    daily_load(reopened, day=D2)
    assert snapshot_curated_tables(reopened) == snapshot_curated_tables(after(D2))


def test_initial_load_of_clean_extracts_matches_first_nightly_load(
    warehouse, after, extracts
):
    assert first_load(warehouse, extracts, D1).row_counts["DWD-订单事实"] == 4
    assert snapshot_curated_tables(warehouse) == snapshot_curated_tables(after(D1))
    with pytest.raises(ValueError, match="reset it first"):
        first_load(warehouse, extracts, D2)


def test_replaying_raw_layer_after_reset_restores_all_tables(after):
    warehouse = after(D3)
    snapshot_before = snapshot_curated_tables(warehouse)
    warehouse.reset()
    assert snapshot_curated_tables(warehouse) == {
        table.name: [] for table in CURATED_TABLES
    }
    replay_loads(warehouse, end=D3)
    assert snapshot_curated_tables(warehouse) == snapshot_before


def test_replay_recovers_missed_nightly_load(after, extracts):
    warehouse = after(D1)
    daily_load(warehouse, extracts, D3)
    for table in RAW_TABLES:
        extracts.land(warehouse, table, D2)
    replay_loads(warehouse, start=D2, end=D3)
    assert snapshot_curated_tables(warehouse) == snapshot_curated_tables(after(D3))


def test_backfill_counts_updated_order_once_on_its_order_date(spark, after):
    warehouse = after(D3)
    warehouse.replace_days(
        ODS_ORDER, create_df(spark, ODS_ORDER.schema, [order(1, 2, D1, D3, D3)])
    )
    backfill(warehouse)
    assert kpis(warehouse) == [
        (
            *EXPECTED_KPIS[0][:4],
            3,
            Decimal("60.01"),
            Decimal("0.75"),
            *EXPECTED_KPIS[0][7:],
        ),
        EXPECTED_KPIS[1],
    ]

    backfill_snapshot = snapshot_curated_tables(warehouse)
    first_day_files = list_data_files(warehouse.root, f"**/dt={D1}/part-*")
    backfill(warehouse, start=D2, end=D2)
    assert snapshot_curated_tables(warehouse) == backfill_snapshot
    assert list_data_files(warehouse.root, f"**/dt={D1}/part-*") == first_day_files


@pytest.mark.parametrize("day", [D1, D2], ids=["into the range", "out of the range"])
def test_order_date_change_does_not_double_count_order_or_new_user(
    spark, after, monkeypatch, day
):
    def write_raw_orders(*orders):
        rows = [
            (order_id, 30, 100, Decimal(7), 2, create_time, f"{D3} 0{hour}:00:00", D3)
            for order_id, create_time, hour in orders
        ]
        warehouse.replace_days(ODS_ORDER, create_df(spark, ODS_ORDER.schema, rows))

    warehouse = after(D3)
    latest_order = (51, f"{D3} 00:00:00", 1)
    write_raw_orders(latest_order)
    backfill(warehouse)
    assert collect_sorted_rows(
        warehouse.read(DAILY_KPI), "dt", "order_cnt", "new_user_cnt"
    ) == [(D1, 4, 2), (D2, 3, 1), (D3, 1, 1)]

    # Order 12 had no valid create_time, so it was partitioned by load date. An update moves it one day earlier.
    write_raw_orders(latest_order, (12, f"{D1} 08:00:00", 2))
    with stopping_mid_swap(monkeypatch):
        backfill(warehouse, start=day, end=day)
    backfill(warehouse, start=day, end=day)
    assert collect_sorted_rows(
        warehouse.read(DAILY_KPI), "dt", "order_cnt", "new_user_cnt"
    ) == [(D1, 5, 3), (D2, 2, 1), (D3, 1, 0)]
    partial_backfill_snapshot = snapshot_curated_tables(warehouse)
    backfill(warehouse)
    assert snapshot_curated_tables(warehouse) == partial_backfill_snapshot


def test_failed_backfill_preserves_fact_to_user_mapping(
    spark, warehouse, extracts, monkeypatch
):
    for table in RAW_TABLES:
        extracts.land(warehouse, table, D1)
    # Unlike a history rebuild, the initial load assigns surrogate keys to null and duplicate IDs.
    users = [(user_id, *[None] * 5, D1) for user_id in (None, 10, 10, 20)]
    warehouse.replace_days(ODS_USER, create_df(spark, ODS_USER.schema, users))
    first_load(warehouse, day=D1)
    assert collect_sorted_rows(warehouse.read(FACT_ORDER), "order_sk") == [
        (order_sk,) for order_sk in range(1, 7)
    ]
    with stopping(monkeypatch, facts, "write_facts"):
        backfill(warehouse)
    assert collect_sorted_rows(star_join(warehouse), "order_id", "user_id") == [
        *[(1, 10)] * 2,
        *[(2, 10)] * 2,
        (3, 20),
        (4, 20),
    ]


def test_quarantined_order_is_released_exactly_once_across_failures_and_reruns(
    spark, after, extracts, monkeypatch
):
    warehouse = after(D2)
    warehouse.replace_days(
        ODS_USER, create_df(spark, ODS_USER.schema, [(99, *[None] * 5, D3)])
    )
    warehouse.replace_days(
        ODS_ORDER, create_df(spark, ODS_ORDER.schema, [order(50, 2, D3, D3, D3)])
    )
    daily_load(warehouse, day=D3)
    assert replay_quarantine(warehouse, D2) == []
    first_day_files = list_data_files(warehouse.location(FACT_ORDER), f"dt={D1}/part-*")
    with stopping_mid_swap(monkeypatch):
        replay_quarantine(warehouse, D3)
    replay_quarantine(warehouse, D3)
    assert (
        list_data_files(warehouse.location(FACT_ORDER), f"dt={D1}/part-*")
        == first_day_files
    )
    assert collect_sorted_rows(
        filter_by_day(spark.table(warehouse.name(FACT_ORDER)), D3),
        "order_sk",
        "order_id",
    ) == [(1, 50), (2, 8)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "order_id") == [
        (None,),
        (6,),
        (7,),
        (9,),
    ]

    snapshot_after_release = snapshot_curated_tables(warehouse)
    assert (
        daily_load(warehouse, extracts, D1).passed
        and daily_load(warehouse, day=D3).passed
    )
    assert replay_quarantine(warehouse, D3) == []
    assert snapshot_curated_tables(warehouse) == snapshot_after_release


@pytest.mark.parametrize(
    ("dimension", "source"),
    [(DIM_USER, ODS_USER), (DIM_PRODUCT, ODS_PRODUCT)],
    ids=["user", "product"],
)
def test_repair_merges_late_dimension_change_and_rekeys_only_affected_partitions(
    spark, after, extracts, monkeypatch, dimension, source
):
    warehouse = after(D1)
    for table in set(RAW_TABLES) - {source}:
        extracts.land(warehouse, table, D2)
    daily_load(warehouse, day=D2)
    extracts.land(warehouse, source, D2)
    order_business_keys = collect_sorted_rows(
        star_join(warehouse), "order_id", dimension.key
    )
    first_day_glob = f"**/dt={D1}/part-*"
    first_day_files = list_data_files(warehouse.root, first_day_glob)

    with stopping(monkeypatch, Warehouse, "replace_together"):
        repair_history(warehouse, dimension)
    assert (
        collect_sorted_rows(star_join(warehouse), "order_id", dimension.key)
        == order_business_keys
    )
    assert collect_sorted_rows(
        run_load_gate(warehouse, Span(D1, D2)), "dt", "passed"
    ) == [(D1, True), (D2, False)]

    repair_history(warehouse, dimension)
    assert collect_sorted_rows(
        star_join(warehouse).filter("order_id = 10"), "city", "price"
    ) == [("杭州", 12)]
    assert collect_sorted_rows(warehouse.read(dimension)) == collect_sorted_rows(
        after(D2).read(dimension)
    )
    assert first_day_files - list_data_files(warehouse.root, first_day_glob) <= {
        path for path in first_day_files if LOAD_GATE.name in path.parts
    }
    assert collect_sorted_rows(run_load_gate(warehouse, Span(D1, D2)), "passed") == [
        (True,),
        (True,),
    ]


def test_nightly_load_stores_gate_result_and_fails_on_invalid_dimension_history(after):
    warehouse = after(D3)
    assert collect_sorted_rows(
        warehouse.read(LOAD_GATE), "dt", "raw_cnt", "fact_cnt", "passed"
    ) == [
        (D1, 9, 4, True),
        (D2, 3, 3, True),
        (D3, 0, 0, False),
    ]
    users_df = warehouse.read(DIM_USER)
    warehouse.publish(DIM_USER, users_df.union(users_df.filter("user_id = 20")), D3)
    report = daily_load(warehouse, day=D1)
    assert not report.passed and report.broken_histories == {DIM_USER.name: 1}
    assert (report.verdict["unaccounted_cnt"], report.verdict["bad_user_key_cnt"]) == (
        -2,
        4,
    )


def test_late_load_rewrites_only_affected_partitions(spark, warehouse):
    existing_orders = [
        order(1, 1, D1, D1, D1),
        order(2, 4, D2, D3, D3),
        order(3, 1, D3, D3, D3),
    ]
    rebuild_order_states(warehouse, create_df(spark, ODS_ORDER.schema, existing_orders))
    unaffected_files = list_data_files(warehouse.root, f"**/dt={D3}/part-*")
    # Order 1 is paid and moves to another partition; order 2 is redelivered with a stale state.
    updates_df = create_df(
        spark,
        ODS_ORDER.schema,
        [order(1, 2, D2, D3, "2024-03-04"), order(2, 1, D2, D2, "2024-03-04")],
    )

    changes = collect_sorted_rows(merge_order_load(warehouse, updates_df))
    assert [(str(row[0]), *row[1:5]) for row in changes] == [
        (D1, 1, 0, 0, 0),
        (D2, 1, 2, 10, 20),
    ]
    assert collect_sorted_rows(merge_order_load(warehouse, updates_df)) == []
    states = collect_sorted_rows(
        warehouse.read(ORDER_STATE), "order_id", "order_status", "dt"
    )
    assert states == [(1, 2, D2), (2, 4, D2), (3, 1, D3)]
    assert list_data_files(warehouse.root, f"**/dt={D3}/part-*") == unaffected_files


def test_integrity_check_passes_valid_dimension_and_detects_duplicate_version(after):
    warehouse = after(D2)
    products_df = warehouse.read(DIM_PRODUCT)
    assert (
        collect_sorted_rows(
            find_integrity_violations(warehouse.read(DIM_USER), DIM_USER)
        )
        == []
    )
    duplicated_df = products_df.union(products_df.filter("product_sk = 3"))
    assert collect_sorted_rows(
        find_integrity_violations(duplicated_df, DIM_PRODUCT)
    ) == [(100, 3, 2, 2, 1)]
