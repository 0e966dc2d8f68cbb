"""Streaming results are independent of micro-batch boundaries and of batch replays after a crash."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyarrow import orc
from pyspark.sql import functions as F

from tests.small_shop import D1, D2, D3, write_extracts
from tests.support import (
    assert_matches_sql,
    list_data_files,
    create_df,
    collect_sorted_rows,
    stopping,
    stopping_mid_swap,
)
from tillhouse import files
from tillhouse.plans.dimensions import rebuild_dimension_histories
from tillhouse.plans.nightly import daily_load, replace_raw_orders
from tillhouse.schema import DIM_USER, LIVE_FACTS, ODS_ORDER, ODS_USER
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.statements import load_statement
from tillhouse.streaming import activity, loads, order_state, unpaid
from tillhouse.streaming.replay import iter_replay_batches
from tillhouse.streaming.sinks import run_until_caught_up, start


@pytest.fixture
def raw(spark, awkward_dir):
    return RawTables.from_parquet(spark, awkward_dir)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to a job's source and run it. ``crash`` deletes the last commit to force a batch replay."""

    def run(job, df, crash=False):
        input_dir = str(tmp_path / "inbox")
        df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(df.schema).parquet(input_dir)
        run_until_caught_up(spark, job(warehouse, stream_df))
        if crash:
            delete_last_commit(warehouse)
            run_until_caught_up(spark, job(warehouse, stream_df))

    return run


def delete_last_commit(warehouse):
    commit = max(
        list_data_files(warehouse.root, "**/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink()


def split_into_three_batches(spark, orders_df, key):
    """Sort the rows by ``key`` and split them into three batches, ignoring load boundaries."""
    rows = sorted(collect_sorted_rows(orders_df), key=key)
    batch_size = len(rows) // 3 + 1
    return [
        create_df(spark, ODS_ORDER.schema, rows[offset : offset + batch_size])
        for offset in range(0, len(rows), batch_size)
    ]


def order(order_id, status, create_time, update_time, day):
    return order_id, 10, 100, Decimal(5), status, create_time, update_time, day


@pytest.mark.parametrize(
    ("job", "results"),
    [
        (
            partial(order_state.maintain_orders, with_kpis=True),
            {
                "stream_order_upsert": lambda warehouse: warehouse.read(
                    order_state.LIVE_ORDERS
                ).drop("dt"),
                "stream_daily_kpi": order_state.live_kpis,
            },
        ),
        (unpaid.watch_payments, {"stream_unpaid_orders": unpaid.raised_alerts}),
        (
            loads.append_facts,
            {"stream_fact_order": lambda warehouse: warehouse.read(LIVE_FACTS)},
        ),
    ],
    ids=["orders", "alerts", "facts"],
)
def test_results_match_sql_with_out_of_order_rows(
    spark, warehouse, raw, awkward_dir, deliver, job, results
):
    if job is loads.append_facts:
        rebuild_dimension_histories(warehouse, raw)
    rng = random.Random(0)
    for batch_index, batch_df in enumerate(
        split_into_three_batches(spark, raw.orders, key=lambda _: rng.random())
    ):
        deliver(job, batch_df, crash=batch_index == 1)
    for name, read_result in results.items():
        assert_matches_sql(
            read_result(Warehouse.private(spark, warehouse.root)),
            load_statement(name),
            awkward_dir,
        )


def test_sliding_sales_from_loads_split_across_batches(
    spark, warehouse, raw, awkward_dir, deliver
):
    for batch_df in split_into_three_batches(
        spark, raw.orders, key=lambda row: (row[-1], row[3] or 0)
    ):
        deliver(activity.track_sliding_sales, batch_df)
    windows_df = warehouse.read(activity.SLIDING_SALES).drop("dt")
    assert_matches_sql(windows_df, load_statement("stream_sliding_sales"), awkward_dir)


def test_sessions_from_loads_split_across_batches(
    spark, warehouse, raw, awkward_dir, deliver
):
    for batch_index, batch_df in enumerate(
        split_into_three_batches(spark, raw.orders, key=lambda row: row[-1])
    ):
        deliver(activity.track_sessions, batch_df, crash=batch_index == 1)
    assert_matches_sql(
        activity.read_merged_sessions(warehouse),
        load_statement("stream_order_sessions"),
        awkward_dir,
    )


def test_late_order_merges_two_sessions_into_one_multi_day_session(
    spark, warehouse, deliver
):
    event_times = [
        datetime(2024, 3, 1, 20) + timedelta(minutes=30 * step) for step in range(150)
    ]
    orders = [
        order(order_id, 1, str(ts), None, str(ts.date()))
        for order_id, ts in enumerate(event_times)
    ]
    deliver(
        activity.track_sessions,
        create_df(spark, ODS_ORDER.schema, orders[:70] + orders[71:]),
    )
    sessions_before = collect_sorted_rows(activity.read_merged_sessions(warehouse))
    assert sessions_before == [
        (10, event_times[0], event_times[69], 70),
        (10, event_times[71], event_times[-1], 79),
    ]
    deliver(
        activity.track_sessions,
        create_df(spark, ODS_ORDER.schema, [(*orders[70][:-1], "2024-03-05")]),
    )
    assert collect_sorted_rows(activity.read_merged_sessions(warehouse)) == [
        (10, event_times[0], event_times[-1], 150)
    ]


def test_user_dimension_preserves_surrogate_keys_on_batch_replay(
    warehouse, raw, awkward_dir, deliver
):
    for batch_filter in (F.col("dt") < "2024-02-20", F.col("dt") >= "2024-02-20"):
        deliver(
            loads.maintain_user_dimension, raw.users.filter(batch_filter), crash=True
        )
    assert_matches_sql(
        warehouse.read(DIM_USER), load_statement("dim_user_history"), awkward_dir
    )


def test_alert_fires_on_timeout_and_is_retracted_by_late_arriving_payment(
    spark, warehouse, deliver
):
    def process_and_collect_alerts(*rows):
        deliver(unpaid.watch_payments, create_df(spark, ODS_ORDER.schema, rows))
        return collect_sorted_rows(unpaid.raised_alerts(warehouse))

    created_at = f"{D1} 10:00:00"
    deadline = datetime(2024, 3, 2, 10)
    assert (
        process_and_collect_alerts(
            order(1, 1, created_at, created_at, D1),
            order(2, 1, created_at, created_at, D1),
        )
        == []
    )
    assert process_and_collect_alerts(order(None, None, None, None, D2)) == [
        (1, deadline, None, None),
        (2, deadline, None, None),
    ]
    assert process_and_collect_alerts(
        order(1, 2, created_at, f"{D2} 10:00:00", D3),
        order(2, 5, created_at, f"{D2} 10:00:01", D3),
    ) == [(2, deadline, datetime(2024, 3, 2, 10, 0, 1), 5)]


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a callable that ingests new files from the ``drop`` directory into the raw order table."""
    (tmp_path / "drop").mkdir()
    read_stream = partial(
        loads.arriving_extracts, spark, ODS_ORDER, str(tmp_path / "drop")
    )
    return lambda: run_until_caught_up(
        spark, loads.land_orders(warehouse, read_stream())
    )


def test_each_file_is_ingested_exactly_once(spark, warehouse, tmp_path, land):
    land()
    day_by_order_id = {1: D2, 2: D1, 3: D2}
    for order_id, day in day_by_order_id.items():
        partition_dir = tmp_path / "drop" / f"dt={day}"
        partition_dir.mkdir(exist_ok=True)
        (partition_dir / f"{order_id}.csv").write_text(
            f'{",".join(ODS_ORDER.columns[:-1])}\r\n{order_id},10,100,5,x,"a, b"\r\n'
        )
        land()
        delete_last_commit(warehouse)
        land()
    reopened = Warehouse.private(spark, warehouse.root)
    assert collect_sorted_rows(reopened.read(ODS_ORDER)) == [
        order(order_id, None, "a, b", None, day)
        for order_id, day in day_by_order_id.items()
    ]


def test_batch_and_stream_share_raw_table_without_restoring_overwritten_rows(
    spark, warehouse, tmp_path, land
):
    def ingest_order(order_id, day):
        (tmp_path / "drop" / f"dt={day}").mkdir(exist_ok=True)
        (tmp_path / "drop" / f"dt={day}" / f"{order_id}.csv").write_text(
            f"header\n{order_id},10,100,5,1,,\n"
        )
        land()

    warehouse.replace_days(
        ODS_ORDER, create_df(spark, ODS_ORDER.schema, [order(71, 1, None, None, D3)])
    )
    for order_id, day in {72: D3, 73: D2, 74: D1}.items():
        ingest_order(order_id, day)
    assert daily_load(warehouse, write_extracts(tmp_path), D1).passed
    replace_raw_orders(warehouse, create_df(spark, ODS_ORDER.schema, []), D2)
    delete_last_commit(warehouse)
    ingest_order(75, D2)
    land()
    assert collect_sorted_rows(
        warehouse.read(ODS_ORDER).filter("order_id > 70"), "order_id", "dt"
    ) == [(71, D3), (72, D3), (75, D2)]


def test_interrupted_ingestion_moves_remaining_files_exactly_once(
    spark, warehouse, tmp_path, land, monkeypatch
):
    for order_id, day in enumerate((D1, D2, D3)):
        (tmp_path / "drop" / f"dt={day}").mkdir()
        (tmp_path / "drop" / f"dt={day}" / "orders.csv").write_text(
            f"header\n{order_id},10,100,5,1,,\n"
        )
    for operation, successful_calls in (
        (files.touch, 0),
        (files.move, 1),
        (files.move, 1),
    ):
        with stopping(
            monkeypatch, files, operation.__name__, after_calls=successful_calls
        ):
            land()
    land()
    assert collect_sorted_rows(warehouse.read(ODS_ORDER), "order_id", "dt") == [
        (0, D1),
        (1, D2),
        (2, D3),
    ]


def test_running_fact_stream_sees_dimension_updates_and_releases_quarantined_orders(
    spark, warehouse, tmp_path
):
    extracts = write_extracts(tmp_path)
    input_dir = tmp_path / "inbox"
    daily_load(warehouse, extracts, D1)
    input_dir.mkdir()
    query = start(
        spark,
        loads.append_facts(
            warehouse, spark.readStream.schema(ODS_ORDER.schema).parquet(str(input_dir))
        ),
    )

    def process_orders(*orders):
        rows = [
            (order_id, user_id, 100, Decimal(5), 1, None, None, day)
            for order_id, user_id, day in orders
        ]
        create_df(spark, ODS_ORDER.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(input_dir))
        query.processAllAvailable()

    try:
        # The second daily load adds user 5 and changes the city of user 10.
        process_orders((1, 10, D1), (2, 5, D2), (3, 99, D2))
        daily_load(Warehouse.private(spark, warehouse.root), extracts, D2)
        process_orders((4, 10, D2), (5, 5, D2))
        process_orders((6, 20, D2))
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(LIVE_FACTS), "order_id", "user_sk") == [
        (1, 1),
        (2, 4),
        (4, 5),
        (5, 4),
        (6, 2),
    ]
    assert collect_sorted_rows(
        warehouse.read(loads.LIVE_QUARANTINE), "order_id", "reason"
    ) == [(3, "unknown_user")]


@pytest.mark.parametrize(
    ("job", "count_orders"),
    [
        (
            order_state.maintain_orders,
            lambda warehouse: warehouse.read(order_state.LIVE_ORDERS).count(),
        ),
        (
            partial(order_state.maintain_orders, with_kpis=True),
            lambda warehouse: order_state.live_kpis(warehouse).first().order_cnt,
        ),
        (
            unpaid.watch_payments,
            lambda warehouse: unpaid.raised_alerts(warehouse).count(),
        ),
        (
            activity.track_sliding_sales,
            lambda warehouse: warehouse.read(activity.SLIDING_SALES).first().order_cnt,
        ),
        (
            activity.track_sessions,
            lambda warehouse: activity.read_merged_sessions(warehouse)
            .first()
            .order_cnt,
        ),
    ],
    ids=["orders", "kpis", "alerts", "windows", "sessions"],
)
def test_stream_crash_during_partition_swap_loses_no_orders(
    spark, warehouse, deliver, monkeypatch, job, count_orders
):
    def create_orders_df(*order_ids):
        return create_df(
            spark,
            ODS_ORDER.schema,
            [order(order_id, 1, *[f"{D1} 10:00:00"] * 2, D3) for order_id in order_ids],
        )

    warehouse.fold_every = 1
    deliver(job, create_orders_df(1, 2, 3))
    with stopping_mid_swap(monkeypatch):
        deliver(job, create_orders_df(4))
    deliver(job, create_orders_df())
    assert count_orders(Warehouse.private(spark, warehouse.root)) == 4


def test_single_user_batch_writes_only_affected_versions(spark, warehouse, deliver):
    def create_users_df(user_ids, city, day):
        return create_df(
            spark,
            ODS_USER.schema,
            [(user_id, None, None, city, None, None, day) for user_id in user_ids],
        )

    deliver(loads.maintain_user_dimension, create_users_df(range(500), "here", D1))
    warehouse.settle(DIM_USER)
    files_before = list_data_files(warehouse.root)
    deliver(loads.maintain_user_dimension, create_users_df([7], "there", D2))
    assert (
        sum(
            orc.ORCFile(path).nrows
            for path in list_data_files(warehouse.root) - files_before
        )
        == 2
    )
    versions = collect_sorted_rows(
        warehouse.read(DIM_USER).filter("user_id = 7"), "user_sk", "city", "is_current"
    )
    assert (versions, warehouse.as_of(DIM_USER)) == (
        [(8, "here", 0), (501, "there", 1)],
        D2,
    )


def test_backlog_replay_limits_batch_size_without_splitting_loads(spark):
    days = [D1, D1, D2, D3, D3, D3, D3, "2024-03-04", "2024-03-05"]
    backlog_df = create_df(spark, "dt string", [(day,) for day in days])
    assert [
        batch_df.count() for batch_df in iter_replay_batches(backlog_df, max_rows=3)
    ] == [3, 4, 1, 1]


def test_running_stream_discovers_first_partition_in_empty_input_dir(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    partition_dir = tmp_path / f"dt={D1}"
    input_dir.mkdir()
    partition_dir.mkdir()
    (partition_dir / "1.csv").write_text("header\n1,10,100,5,1,,,extra\n")
    query = start(
        spark,
        loads.land_orders(
            warehouse, loads.arriving_extracts(spark, ODS_ORDER, str(input_dir))
        ),
    )
    try:
        query.processAllAvailable()
        partition_dir.rename(input_dir / partition_dir.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(ODS_ORDER)) == [
        order(1, 1, None, None, D1)
    ]
