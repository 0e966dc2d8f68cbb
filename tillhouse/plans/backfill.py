"""Backfill many days at once from the raw layer, using a few large jobs rather than a loop over days."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import (
    ALL_DAYS,
    Span,
    collect_distinct_days,
    filter_by_day,
    resolve_date_range,
)
from tillhouse.operators.versions import backdate_initial_versions
from tillhouse.plans import dimensions, facts, summaries
from tillhouse.plans.orders import (
    with_creation_date_partition,
    get_latest_states,
    filter_valid_orders,
)
from tillhouse.plans.stages import stage
from tillhouse.schema import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ODS_CATEGORY,
    VersionedTable,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel, load_settings
from tillhouse.sources.journal import Replacement
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse


def backfill(
    warehouse: Warehouse,
    raw: RawTables | None = None,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Rebuild all history, or the dates from ``start`` through ``end``, partitioned by order creation date.

    Orders are deduplicated to their latest state. Orders that predate the first load use that load's
    user and product versions. Only dates with facts get a KPI row. ``raw`` defaults to the warehouse's own
    raw layer, and its orders are read once. Existing surrogate keys never change.

    A date range covers every order that is stored in it or now belongs in it. Other partitions change only
    when such an order moves into or out of them, or changes a user's first or latest order date.
    """
    raw = raw or warehouse.raw
    job_stage = partial(stage, "backfill")
    date_range = resolve_date_range(start, end)
    with job_stage("dimensions"):
        user_load_range, product_load_range = _rebuild_dimensions(
            warehouse.create(), raw
        )

    def add_dimension_keys(orders: DataFrame) -> DataFrame:
        users = backdate_initial_versions(
            warehouse.read(DIM_USER), user_load_range.first
        )
        products = backdate_initial_versions(
            warehouse.read(DIM_PRODUCT), product_load_range.first
        )
        return facts.with_keys_as_of(filter_valid_orders(orders), users, products)

    orders = with_creation_date_partition(get_latest_states(raw.orders))
    if date_range != ALL_DAYS:
        with job_stage("range"), scratch_scope(warehouse.spark), load_settings(
            warehouse.spark
        ):
            _rebuild_range(warehouse, orders, add_dimension_keys, date_range)
        return
    with job_stage("facts"):
        facts.write_facts(warehouse, add_dimension_keys(orders), date_range)
    with job_stage("summaries"):
        summaries.write_summaries(warehouse, date_range)
    with job_stage("kpis"):
        summaries.write_kpis(warehouse, date_range, every_day=False)


def replay_loads(
    warehouse: Warehouse,
    raw: RawTables | None = None,
    start: str | None = None,
    end: str | None = None,
) -> None:
    """Write the same output as running the nightly load for every date from ``start`` through ``end``.

    Rows remain partitioned by load date. The date range defaults to that of the raw orders.
    """
    raw = raw or warehouse.raw
    job_stage = partial(stage, "replay")
    date_range = resolve_date_range(
        start, end, ALL_DAYS if start and end else raw.span()
    )
    with job_stage("dimensions"):
        _rebuild_dimensions(warehouse.create(), raw)
    with job_stage("facts"):
        facts.load_facts_as_of(
            warehouse, raw.orders.filter(date_range.covers()), date_range
        )
    with job_stage("summaries"):
        summaries.write_summaries(
            warehouse,
            date_range,
            summaries.load_order_dates_before(warehouse, start) if start else None,
        )
    with job_stage("kpis"):
        summaries.write_kpis(warehouse, date_range)


def _rebuild_range(
    warehouse: Warehouse,
    orders: DataFrame,
    add_dimension_keys: Callable[[DataFrame], DataFrame],
    date_range: Span,
) -> None:
    """Replace facts, summaries and KPIs in one commit, so an order that changes partition is never duplicated or lost."""
    existing = warehouse.read(FACT_ORDER).drop("order_sk")
    in_range_ids = (
        existing.filter(date_range.covers())
        .select("order_id", F.lit(True).alias("was_inside"))
        .distinct()
    )
    affected = materialize(
        orders.join(in_range_ids, "order_id", "left").filter(
            date_range.covers() | F.col("was_inside")
        )
    )
    rebuilt = materialize(add_dimension_keys(affected).select(existing.columns))

    out_of_range = existing.filter(~date_range.covers())
    affected_days = (
        out_of_range.join(affected, "order_id", "left_semi")
        .select("dt")
        .union(rebuilt.select("dt"))
    )
    days = sorted(
        {
            *collect_distinct_days(affected_days),
            *(day for day in warehouse.days(FACT_ORDER) if day in date_range),
        }
    )
    if days:
        unaffected = out_of_range.filter(F.col("dt").isin(days)).join(
            affected, "order_id", "left_anti"
        )
        renumbered = facts.numbered(unaffected.unionByName(rebuilt))
        summary_replacements = summaries.build_summary_replacements(
            warehouse, renumbered, days
        )
        warehouse.replace_together(
            Replacement(FACT_ORDER, renumbered, days), *summary_replacements
        )


def _rebuild_dimensions(warehouse: Warehouse, raw: RawTables) -> list[Span]:
    """Update all three dimensions to the latest load and return the date ranges of the user and product loads.

    A full rebuild may assign surrogate keys that differ from those referenced by existing facts, so the
    loads are merged into any dimension that has been written before.
    """

    def update_dimension(dimension: VersionedTable) -> Span:
        write_history = (
            dimensions.merge_history
            if warehouse.is_used(dimension)
            else dimensions.publish_history
        )
        return write_history(warehouse, dimension, raw)

    def replace_categories() -> None:
        latest_day = raw.span(ODS_CATEGORY).last
        warehouse.publish(
            DIM_CATEGORY,
            dimensions.build_category_dimension(
                filter_by_day(raw.categories, latest_day)
            ),
            latest_day,
        )

    updates = [
        partial(update_dimension, DIM_USER),
        partial(update_dimension, DIM_PRODUCT),
        replace_categories,
    ]
    return run_in_parallel(warehouse.spark, updates)[:2]
