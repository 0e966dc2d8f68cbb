"""Load one day of data through all four warehouse layers.

Each stage reads only the stored output of earlier stages and overwrites only its own day. A load is
therefore safe to rerun at any time: after success, a partial failure, or redelivery of its extracts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span, filter_by_day, run_date
from tillhouse.operators.versions import is_valid_on
from tillhouse.plans import dimensions, facts, summaries
from tillhouse.plans.stages import stage
from tillhouse.quality.dimensions import find_integrity_violations
from tillhouse.quality.gate import run_load_gate
from tillhouse.quality.layers import count_layer_rows
from tillhouse.quality.rules import run_daily_quality_checks
from tillhouse.schema import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_USER,
    ODS_ORDER,
    RAW_TABLES,
    Table,
    VersionedTable,
)
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.journal import Replacement
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Source(Protocol):
    """A source of daily raw data, such as ``Extracts`` or ``SourceDatabase``."""

    def land(self, warehouse: Warehouse, table: Table, day: str) -> None: ...


@dataclass(frozen=True)
class LoadReport:
    """The result of loading ``day``. ``passed`` indicates whether the data is safe to use.

    ``verdict`` holds the day's load gate metrics, and ``broken_histories`` counts the ids with integrity violations
    per affected dimension. Both determine ``passed``. ``failed_rules`` is informational, as its rows are accounted for.
    """

    day: str
    passed: bool
    row_counts: dict[str, int]
    failed_rules: dict[str, int] = field(default_factory=dict)
    verdict: dict[str, int] = field(default_factory=dict)
    broken_histories: dict[str, int] = field(default_factory=dict)


def first_load(
    warehouse: Warehouse, source: Source | None = None, day: str | date | None = None
) -> LoadReport:
    """Initialize an empty warehouse from a full snapshot, yesterday's by default.

    The snapshot is not deduplicated: every user and product row becomes a current version, so a duplicate
    id produces duplicate facts. ``daily_load`` also works on an empty warehouse and does deduplicate.
    The load passes if no layer is empty.
    """
    day = run_date(day)
    step = partial(stage, f"first load of {day}")
    date_range = Span(day, day)
    if any(
        warehouse.as_of(dimension) not in (None, day)
        for dimension in (DIM_USER, DIM_PRODUCT)
    ):
        raise ValueError(
            "the warehouse holds other days, whose keys a first load would reissue; reset it first"
        )

    with step("tables"):
        warehouse.create()
    with step("landing"):
        _ingest_raw_tables(warehouse, source, day)
    raw = warehouse.raw.on(day)
    with step("dimensions"), scratch_scope(warehouse.spark):
        run_in_parallel(
            warehouse.spark,
            [
                lambda: warehouse.publish(
                    DIM_CATEGORY,
                    dimensions.build_category_dimension(raw.categories),
                    day,
                ),
                lambda: warehouse.publish(
                    DIM_USER, dimensions.build_initial_user_dimension(raw.users), day
                ),
                lambda: warehouse.publish(
                    DIM_PRODUCT,
                    dimensions.build_initial_product_dimension(
                        raw.products, raw.categories
                    ),
                    day,
                ),
            ],
        )
    with step("facts"):
        users = warehouse.read(DIM_USER)
        products = warehouse.read(DIM_PRODUCT)
        facts.write_daily_facts(
            warehouse,
            facts.with_current_keys(facts.clean_orders(raw.orders), users, products),
            day,
        )
    with step("summaries"):
        summaries.write_summaries(warehouse, date_range)
    with step("kpis"):
        summaries.write_kpis(warehouse, date_range)
    with step("checks"):
        row_counts = _count_layer_rows(warehouse, day)
        return LoadReport(day, all(row_counts.values()), row_counts)


def daily_load(
    warehouse: Warehouse, source: Source | None = None, day: str | date | None = None
) -> LoadReport:
    """Load one day, yesterday by default. Without a ``source``, use the day's existing raw partitions.

    Facts get the surrogate keys valid on ``day``, so rerunning an earlier day produces the same keys.
    """
    day = run_date(day)
    step = partial(stage, f"load of {day}")
    with step("tables"):
        warehouse.create()
    with step("landing"):
        _ingest_raw_tables(warehouse, source, day)
    with step("dimensions"):
        _update_dimensions(warehouse, day)
    return _load_orders(warehouse, day)


def reload_orders(
    warehouse: Warehouse, orders: DataFrame, day: str | date
) -> LoadReport:
    """Overwrite a loaded day's raw orders and downstream data, even if ``orders`` is empty. Dimensions are unchanged."""
    day = run_date(day)
    with stage(f"load of {day}", "landing"):
        replace_raw_orders(warehouse, orders, day)
    return _load_orders(warehouse, day)


def replace_raw_orders(
    warehouse: Warehouse, orders: DataFrame, day: str | date
) -> None:
    """Overwrite a day's raw orders, whether batch-loaded or streamed. ``orders`` may derive from the replaced rows."""
    day = run_date(day)
    warehouse.replace_together(
        Replacement(ODS_ORDER, orders.withColumn("dt", F.lit(day)), [day])
    )


def _load_orders(warehouse: Warehouse, day: str) -> LoadReport:
    step = partial(stage, f"load of {day}")
    date_range = Span(day, day)
    with step("facts"):
        users, products = (
            warehouse.read(table).filter(is_valid_on(F.lit(day)))
            for table in (DIM_USER, DIM_PRODUCT)
        )
        orders = facts.clean_orders(filter_by_day(warehouse.raw.orders, day))
        facts.write_daily_facts(
            warehouse, facts.with_keys_as_of(orders, users, products), day
        )
    with step("summaries"):
        summaries.write_summaries(
            warehouse, date_range, summaries.load_order_dates_before(warehouse, day)
        )
    with step("kpis"):
        summaries.write_kpis(warehouse, date_range)
    with step("checks"):
        return _run_quality_checks(warehouse, day)


def _run_quality_checks(warehouse: Warehouse, day: str) -> LoadReport:
    def check_orders() -> tuple[dict[str, int], dict[str, int]]:
        failed_rules = run_daily_quality_checks(
            warehouse, day
        )  # Populates the quarantine, which the load gate reads.
        return (
            failed_rules,
            run_load_gate(warehouse, Span(day, day)).drop("dt").first().asDict(),
        )

    def count_violations(dimension: VersionedTable) -> tuple[str, int]:
        return (
            dimension.name,
            find_integrity_violations(warehouse.read(dimension), dimension).count(),
        )

    integrity_checks = (
        partial(count_violations, dimension) for dimension in (DIM_USER, DIM_PRODUCT)
    )
    checks = [
        check_orders,
        partial(_count_layer_rows, warehouse, day),
        *integrity_checks,
    ]
    (failed_rules, gate_result), row_counts, *violation_counts = run_in_parallel(
        warehouse.spark, checks
    )
    violations = {name: count for name, count in violation_counts if count}
    passed = gate_result.pop("passed") and not violations
    if not passed:
        log.error(
            "%s did not pass: %s, broken histories: %s", day, gate_result, violations
        )
    return LoadReport(day, passed, row_counts, failed_rules, gate_result, violations)


def _ingest_raw_tables(warehouse: Warehouse, source: Source | None, day: str) -> None:
    if source is not None:
        run_in_parallel(
            warehouse.spark,
            (partial(source.land, warehouse, table, day) for table in RAW_TABLES),
        )
    for table in RAW_TABLES:
        warehouse.add_day(table, day)


def _update_dimensions(warehouse: Warehouse, day: str) -> None:
    """Update each dimension with the load for ``day``, skipping any that already reflect a later load."""
    raw = warehouse.raw.on(day)
    date_range = Span(day, day)

    def update_dimension(table: Table) -> None:
        if (warehouse.as_of(table) or day) > day:
            log.warning(
                "%s already reflects a later load; only a backfill would merge %s into it",
                table.name,
                day,
            )
        elif isinstance(table, VersionedTable):
            dimensions.merge_dimension(
                warehouse,
                table,
                dimensions.get_dimension_states(table, raw),
                date_range,
            )
        # Categories always arrive as a full snapshot, so empty input means a missing extract, not zero categories.
        elif not raw.categories.isEmpty():
            warehouse.publish(
                table, dimensions.build_category_dimension(raw.categories), day
            )

    run_in_parallel(
        warehouse.spark,
        (
            partial(update_dimension, table)
            for table in (DIM_CATEGORY, DIM_USER, DIM_PRODUCT)
        ),
    )


def _count_layer_rows(warehouse: Warehouse, day: str) -> dict[str, int]:
    counts = {
        row.layer: row.row_cnt
        for row in count_layer_rows(warehouse, Span(day, day)).collect()
    }
    log.info("rows for %s: %s", day, counts)
    return counts
