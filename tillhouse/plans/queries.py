"""Warehouse jobs exposed as standalone queries over a directory of input tables.

Each job that writes data uses its own temporary warehouse and returns the result read back from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, Span, filter_by_day
from tillhouse.operators.latest import deduplicate_daily_loads, get_latest_records
from tillhouse.operators.slices import Slices, slice_settings
from tillhouse.operators.versions import build_initial_versions, build_version_periods
from tillhouse.plans import dimensions, facts, orders, restatement, summaries
from tillhouse.plans.backfill import backfill
from tillhouse.plans.nightly import daily_load, first_load
from tillhouse.plans.quarantine import replay_quarantine
from tillhouse.quality.rules import get_rejected_rows, with_first_seen_dates
from tillhouse.schema import (
    DAILY_KPI,
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ODS_CATEGORY,
    ODS_ORDER,
    ODS_PRODUCT,
    ODS_USER,
    PRODUCT_SUMMARY,
    QUARANTINE,
    RAW_TABLES,
    USER_SUMMARY,
    Table,
    VersionedTable,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.archive import (
    list_archived_days,
    read_archived_lines,
    restore_extracts,
)
from tillhouse.sources.inputs import open_raw
from tillhouse.sources.raw import RawTables, read_parquet
from tillhouse.sources.warehouse import Warehouse


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest archived extracts into an empty warehouse and return that day's KPI row."""
    warehouse = Warehouse.private(spark)
    day = Span.of(read_archived_lines(spark, data_dir, ODS_ORDER)).first
    if day is not None:
        first_load(warehouse, restore_extracts(spark, data_dir, day), day)
    return _read_with_keys_first(warehouse, DAILY_KPI, "dt")


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load for each archived day, rerun the last day, and return the KPI table."""
    warehouse = Warehouse.private(spark)
    extracts = restore_extracts(spark, data_dir)
    days = list_archived_days(spark, data_dir)
    for day in days + days[-1:]:
        daily_load(warehouse, extracts, day)
    return _read_with_keys_first(warehouse, DAILY_KPI, "dt")


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all curated tables, counting each order once on its creation date, and return the KPI table."""
    warehouse = Warehouse.private(spark)
    backfill(warehouse, open_raw(spark, data_dir))
    return _read_with_keys_first(warehouse, DAILY_KPI, "dt")


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest load into the stored orders and return the creation dates whose metrics change."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    raw_orders = raw.orders
    latest_day = raw.span().last
    restatement.rebuild_order_states(
        warehouse, raw_orders.filter(F.col("dt") < F.lit(latest_day))
    )
    return restatement.merge_order_load(
        warehouse, filter_by_day(raw_orders, latest_day)
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, first_replay: str = "2024-02-15"
) -> DataFrame:
    """Return the facts and quarantined rows after replaying as of ``first_replay``, then twice as of the last load."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    rejected = get_rejected_rows(
        with_first_seen_dates(raw.orders, raw.users, raw.products)
    )
    dimensions.rebuild_dimension_histories(warehouse, raw)
    facts.load_facts_as_of(warehouse, raw.orders)
    warehouse.replace_days(QUARANTINE, rejected)
    latest_day = max(raw.span(table).last or first_replay for table in RAW_TABLES)
    for day in (first_replay, latest_day, latest_day):
        replay_quarantine(warehouse, day)
    quarantined = orders.with_parsed_timestamps(warehouse.read(QUARANTINE)).drop(
        "user_id", "product_id"
    )
    return warehouse.read(FACT_ORDER).unionByName(quarantined, allowMissingColumns=True)


def category_tree_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hierarchy in ``category_tree.parquet`` into parent and child category rows."""
    schema = "root_no bigint, root_name string, children array<string>"
    return dimensions.flatten_category_tree(
        read_parquet(spark, data_dir, "category_tree", schema)
    )


def dim_category_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the category dimension with the latest category snapshot."""
    warehouse = Warehouse.private(spark)
    snapshot = open_raw(spark, data_dir).newest(ODS_CATEGORY)
    warehouse.publish(DIM_CATEGORY, dimensions.build_category_dimension(snapshot))
    return warehouse.read(DIM_CATEGORY)


def dim_user_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial user dimension from the latest load, with a surrogate key and current version per row."""
    return _load_initial_users(Warehouse.private(spark), open_raw(spark, data_dir))


def dim_product_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial product dimension from the latest load, using that day's category names."""
    return _load_initial_products(Warehouse.private(spark), open_raw(spark, data_dir))


def dim_user_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the first load, then merge all later changes as one batch."""
    raw = open_raw(spark, data_dir)
    return _load_and_merge_dimension(
        Warehouse.private(spark),
        DIM_USER,
        raw,
        ODS_USER,
        lambda df: get_latest_records(df, "user_id"),
    )


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the first load, then merge all later changes as one batch."""
    raw = open_raw(spark, data_dir)

    def get_latest_products(df: DataFrame) -> DataFrame:
        return dimensions.with_category_name(
            get_latest_records(df, "product_id"), raw.categories
        )

    return _load_and_merge_dimension(
        Warehouse.private(spark), DIM_PRODUCT, raw, ODS_PRODUCT, get_latest_products
    )


def dim_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full SCD Type 2 user history from all loads."""
    warehouse = Warehouse.private(spark)
    dimensions.publish_history(warehouse, DIM_USER, open_raw(spark, data_dir))
    return warehouse.read(DIM_USER)


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full SCD Type 2 history of product name, category, brand and price from all loads."""
    warehouse = Warehouse.private(spark)
    dimensions.publish_history(warehouse, DIM_PRODUCT, open_raw(spark, data_dir))
    return warehouse.read(DIM_PRODUCT)


def fact_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from all loads, with surrogate keys from the latest user and product snapshots."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    users, products = run_in_parallel(
        spark,
        [
            lambda: _load_initial_users(warehouse, raw),
            lambda: _load_initial_products(warehouse, raw),
        ],
    )
    facts.write_facts(
        warehouse,
        facts.with_current_keys(facts.clean_orders(raw.orders), users, products),
    )
    return warehouse.read(FACT_ORDER)


def fact_order_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from all loads, with the user and product surrogate keys valid on each load date."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    dimensions.rebuild_dimension_histories(warehouse, raw)
    facts.load_facts_as_of(warehouse, raw.orders)
    return warehouse.read(FACT_ORDER)


def orders_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's latest state, with ``dt`` set to its creation date."""
    return orders.deduplicate_orders(open_raw(spark, data_dir).orders)


def order_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a gapless surrogate key per order id. Ids first seen in the latest load are numbered after all others."""
    raw = open_raw(spark, data_dir)
    return orders.assign_order_keys(raw.orders, raw.span())


def order_star_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per fact for BI tools, with as-of user and product attributes and current category labels."""
    raw = open_raw(spark, data_dir)
    users = build_version_periods(
        deduplicate_daily_loads(raw.users, "user_id"), "user_id"
    )
    products = build_version_periods(
        deduplicate_daily_loads(raw.products, "product_id"), "product_id"
    )
    return facts.star_join_as_of(raw.orders, users, products, raw.newest(ODS_CATEGORY))


def user_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, payments and cancellations by user and load date, with the first and latest order to date."""
    warehouse, daily_totals = _prepare_user_daily_totals(
        spark, open_raw(spark, data_dir)
    )
    with slice_settings(spark):
        daily_totals = materialize(daily_totals)
    summaries.write_user_daily_totals(warehouse, ALL_DAYS, daily_totals)
    time_columns = ["day_first_time", "day_last_time"]
    details = daily_totals.select(
        "dt",
        "user_sk",
        "user_id",
        *(F.col(name).cast("string") for name in time_columns),
    )
    summary = warehouse.read(USER_SUMMARY).join(details, ["dt", "user_sk"])
    return summary.select("dt", "user_id", *USER_SUMMARY.columns[:-1], *time_columns)


def product_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, payments, buyers and cancellations by product and load date."""
    warehouse, keyed_facts = _prepare_keyed_facts(spark, open_raw(spark, data_dir))
    summaries.write_product_summary(warehouse, ALL_DAYS, facts=keyed_facts)
    summary = warehouse.read(PRODUCT_SUMMARY).join(
        warehouse.read(DIM_PRODUCT), "product_sk"
    )
    return summary.select("dt", "product_id", *PRODUCT_SUMMARY.columns[:-1])


def daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and new users, orders, gross value, payments and their rates for each date in the load range."""
    raw = open_raw(spark, data_dir)
    (warehouse, daily_totals), load_range = run_in_parallel(
        spark, [lambda: _prepare_user_daily_totals(spark, raw), raw.span]
    )
    with slice_settings(spark):
        summaries.write_user_daily_totals(warehouse, ALL_DAYS, daily_totals)
    summaries.write_kpis(warehouse, load_range)
    return _read_with_keys_first(warehouse, DAILY_KPI, "dt")


def _prepare_keyed_facts(
    spark: SparkSession, raw: RawTables
) -> tuple[Warehouse, DataFrame]:
    """Return a temporary warehouse with both dimension histories, and keyed facts. Summaries need no ``order_sk``."""
    warehouse = Warehouse.private(spark)
    dimensions.rebuild_dimension_histories(warehouse, raw)
    return warehouse, facts.resolve_keys_as_of(warehouse, raw.orders)


def _prepare_user_daily_totals(
    spark: SparkSession, raw: RawTables
) -> tuple[Warehouse, DataFrame]:
    """Like ``_prepare_keyed_facts``, but aggregate by user and day. Slicing by user limits the groups per task."""
    warehouse = Warehouse.private(spark)
    orders = facts.clean_orders(raw.orders).dropna(subset="user_id")
    steps = [
        lambda: Slices.of(orders, "user_id"),
        lambda: dimensions.rebuild_dimension_histories(warehouse, raw),
    ]
    slices, _ = run_in_parallel(spark, steps)
    if slices.crowded:
        return warehouse, summaries.aggregate_user_daily(
            facts.resolve_keys_as_of(warehouse, raw.orders), "user_sk", "user_id"
        )
    daily_totals = summaries.aggregate_user_daily(
        facts.resolve_keys_by_slice(warehouse, slices), "user_sk", "user_id", "_slice"
    )
    return warehouse, daily_totals.drop("_slice")


def _read_with_keys_first(warehouse: Warehouse, table: Table, *keys: str) -> DataFrame:
    """Read a table with ``keys`` as the leading columns."""
    return warehouse.read(table).select(
        *keys, *(name for name in table.columns if name not in keys)
    )


def _load_initial_users(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    warehouse.publish(
        DIM_USER, dimensions.build_initial_user_dimension(raw.newest(ODS_USER))
    )
    return warehouse.read(DIM_USER)


def _load_initial_products(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    latest_load = raw.on(raw.span(ODS_PRODUCT).last)
    warehouse.publish(
        DIM_PRODUCT,
        dimensions.build_initial_product_dimension(
            latest_load.products, latest_load.categories
        ),
    )
    return warehouse.read(DIM_PRODUCT)


def _load_and_merge_dimension(
    warehouse: Warehouse,
    dimension: VersionedTable,
    raw: RawTables,
    source: Table,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish the first load, then merge the rest as of the latest date. ``deduplicate`` must return one row per id."""
    loads = raw.read(source)
    load_range = raw.span(source)
    warehouse.publish(
        dimension,
        build_initial_versions(
            deduplicate(filter_by_day(loads, load_range.first)), dimension.surrogate
        ),
        load_range.first,
    )
    batch = deduplicate(loads.filter(F.col("dt") > F.lit(load_range.first))).withColumn(
        "dt", F.lit(load_range.last)
    )
    dimensions.merge_dimension(
        warehouse, dimension, batch, Span(load_range.last, load_range.last)
    )
    return warehouse.read(dimension)
