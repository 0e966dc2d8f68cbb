"""Order validation rules: count violations and quarantine the rows that the fact load rejects."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span, filter_by_day
from tillhouse.functions.parsing import parse_time
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.facts import awaited, has_arrived
from tillhouse.plans.orders import (
    has_order_id,
    has_valid_amount,
    has_valid_status,
    filter_valid_orders,
)
from tillhouse.schema import (
    DIM_PRODUCT,
    DIM_USER,
    ODS_ORDER,
    QUARANTINE,
    RELEASED,
    Field,
    Table,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_IDS_PER_TASK = 500_000

QUALITY_REPORT = Table(
    "ads_quality_report",
    "Violations per day and rule; alerts read the rows that did not pass",
    (
        Field("rule_name", "string", "The rule"),
        Field("violation_cnt", "bigint", "Rows that break it"),
        Field("passed", "boolean", "Whether there are none"),
    ),
)


def with_first_seen_dates(
    orders: DataFrame, users: DataFrame, products: DataFrame, date_column: str = "dt"
) -> DataFrame:
    """Add the earliest dates, on or after each order's ``dt``, on which its user and product are known.

    The new columns, ``user_id_since`` and ``product_id_since``, are based on ``date_column`` in the dimension
    tables. They are null if the id is null or never arrived.
    """
    dimensions = {"user_id": users, "product_id": products}
    late_key_dfs = run_in_parallel(
        orders.sparkSession,
        (
            partial(awaited, orders, dimensions[key], key, date_column)
            for key in dimensions
        ),
    )
    for key, late_keys in zip(dimensions, late_key_dfs):
        first_seen = F.col(f"{key}_since")
        is_known = F.col(key).isNotNull() & (
            F.col("_awaited").isNull() | has_arrived(key)
        )
        joined = lookup_join(
            orders, late_keys.withColumn("_awaited", F.lit(True)), key, "left"
        )
        orders = joined.withColumn(
            f"{key}_since", F.when(is_known, F.col("dt")).otherwise(first_seen)
        ).drop("_awaited")
    return orders


def _rejection_rules() -> dict[str, Column]:
    """Return rejection conditions for ``with_first_seen_dates`` rows, in priority order. Null results count as failures."""
    requirements = {
        "null_order_id": has_order_id(),
        "bad_amount": has_valid_amount(),
        "bad_status": has_valid_status(),
        "unknown_user": has_arrived("user_id"),
        "unknown_product": has_arrived("product_id"),
    }
    return {name: ~is_valid.eqNullSafe(True) for name, is_valid in requirements.items()}


def _row_rules() -> dict[str, Column]:
    """Return the rejection rules plus the rules that are reported without rejecting the row."""
    timestamp_rules = {
        f"bad_{name}": parse_time(F.col(name)).isNull()
        for name in ("create_time", "update_time")
    }
    return _rejection_rules() | timestamp_rules


def get_rejected_rows(orders: DataFrame) -> DataFrame:
    """Return the rejected ``with_first_seen_dates`` rows in raw form, with the first failed rule as ``reason``."""
    reason = F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in _rejection_rules().items())
    )
    return orders.select(*ODS_ORDER.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def get_recoverable_rows(orders: DataFrame) -> DataFrame:
    """Return ``with_first_seen_dates`` rows rejected only for a late-arriving user or product, with their release date."""
    user_known = has_arrived("user_id")
    product_known = has_arrived("product_id")
    release_date = F.greatest("user_id_since", "product_id_since")
    recoverable = (
        filter_valid_orders(orders)
        .dropna(subset=["user_id_since", "product_id_since"])
        .filter(release_date > F.col("dt"))
    )
    return recoverable.select(
        *("order_id", "user_id", "product_id", "order_amount", "dt"),
        release_date.alias("release_dt"),
        F.datediff(release_date, "dt").alias("wait_days"),
        F.when(product_known, "user")
        .when(user_known, "product")
        .otherwise("both")
        .alias("waited_for"),
    )


def count_order_violations(orders: DataFrame) -> DataFrame:
    """Count rows and violations of each rule per day in the output of ``with_first_seen_dates``."""
    rules = {"row_cnt": F.lit(True), **_row_rules()}
    count_exprs = (F.count_if(rule).alias(name) for name, rule in rules.items())
    daily_counts = materialize(
        orders.groupBy("dt").agg(*count_exprs, F.count("order_id").alias("id_cnt"))
    )
    num_partitions = (
        sum(row.id_cnt for row in daily_counts.collect()) // _IDS_PER_TASK + 2
    )
    # Duplicate ids are rare, so deduplicating before the shuffle would only hold a task's entire input in memory.
    distinct_ids = (
        orders.filter(has_order_id())
        .select("dt", "order_id")
        .repartition(num_partitions, "dt", "order_id")
        .distinct()
    )
    distinct_counts = distinct_ids.groupBy("dt").agg(F.count("*").alias("distinct_cnt"))
    duplicate_count = F.col("id_cnt") - F.col("distinct_cnt")
    return daily_counts.join(distinct_counts, "dt", "left").select(
        "dt", *rules, duplicate_count.alias("repeated_order_id")
    )


def build_quality_report(
    order_violations: DataFrame, raw: RawTables, span: Span
) -> DataFrame:
    """Build one report row per rule and day in ``span``, given the ``count_order_violations`` output for ``raw``."""
    unknown_category_counts = (
        lookup_join(
            raw.products,
            raw.categories.select("category_id", "dt").distinct(),
            ["category_id", "dt"],
            "left_anti",
        )
        .groupBy("dt")
        .agg(F.count("*").alias("unknown_category"))
    )

    daily_counts = (
        span.calendar(order_violations.sparkSession)
        .join(order_violations, "dt", "left")
        .join(unknown_category_counts, "dt", "left")
    )
    daily_counts = daily_counts.withColumn(
        "empty_load", F.col("row_cnt").isNull().cast("bigint")
    ).drop("row_cnt")
    rule_counts = daily_counts.unpivot("dt", None, "rule_name", "violation_cnt").fillna(
        0
    )
    return rule_counts.withColumn("passed", F.col("violation_cnt") == 0)


def run_daily_quality_checks(warehouse: Warehouse, day: str) -> dict[str, int]:
    """Write a loaded day's quality report and rejected rows, and return the violation count of each failed rule."""
    raw = warehouse.raw.on(day)
    with scratch_scope(warehouse.spark):
        orders = with_first_seen_dates(
            raw.orders,
            warehouse.read(DIM_USER),
            warehouse.read(DIM_PRODUCT),
            "start_date",
        )
        report = build_quality_report(
            count_order_violations(orders), raw, Span(day, day)
        )
        rejected = _get_unreleased_rejects(warehouse, orders, day)
        targets = ((QUALITY_REPORT, report), (QUARANTINE, rejected))
        run_in_parallel(
            warehouse.spark,
            (partial(warehouse.replace_day, *target, day) for target in targets),
        )
    failures = filter_by_day(warehouse.read(QUALITY_REPORT), day).filter(
        ~F.col("passed")
    )
    failed_rules = dict(failures.select("rule_name", "violation_cnt").collect())
    if failed_rules:
        log.info("quality rules failed on %s: %s", day, failed_rules)
    return failed_rules


def _get_unreleased_rejects(
    warehouse: Warehouse, orders: DataFrame, day: str
) -> DataFrame:
    """Return the day's rejected rows, excluding any released from quarantine before the day was reloaded."""
    if not warehouse.is_used(RELEASED):
        return get_rejected_rows(orders)
    released = warehouse.read(RELEASED).filter(
        (F.col("dt") >= day) & (F.col("held_dt") == day)
    )
    original_rows = released.withColumn("dt", F.col("held_dt"))
    users = warehouse.read(DIM_USER)
    products = warehouse.read(DIM_PRODUCT)
    return get_rejected_rows(orders).exceptAll(
        get_rejected_rows(
            with_first_seen_dates(original_rows, users, products, "start_date")
        )
    )
