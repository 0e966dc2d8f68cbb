"""Replay quarantined order rows once their late-arriving user or product has been loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import collect_distinct_days, run_date
from tillhouse.plans import facts, summaries
from tillhouse.quality.rules import with_first_seen_dates
from tillhouse.schema import (
    DAILY_KPI,
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    PRODUCT_SUMMARY,
    QUARANTINE,
    RELEASED,
    USER_SUMMARY,
    Table,
)
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.journal import Replacement
from tillhouse.sources.warehouse import Warehouse

_RETRYABLE_REASONS = ("unknown_user", "unknown_product")
_CHANGED_TABLES = (
    QUARANTINE,
    RELEASED,
    FACT_ORDER,
    USER_SUMMARY,
    PRODUCT_SUMMARY,
    DAILY_KPI,
)


def replay_quarantine(warehouse: Warehouse, day: str | None = None) -> list[str]:
    """Load quarantined rows whose user and product exist by ``day`` as facts, and return the affected fact dates.

    Each row is appended to the partition for the later of the two arrival dates, continuing its ``order_sk`` sequence.
    Facts, quarantine and any summaries and KPIs are updated in one commit, so each row is released exactly once.
    """
    for table in _CHANGED_TABLES:
        warehouse.settle(table)
    with scratch_scope(warehouse.spark):
        replayable, quarantine_replacement = split_replayable_rows(
            warehouse, QUARANTINE, F.lit(run_date(day))
        )
        days = collect_distinct_days(replayable)
        if days:
            existing_facts = warehouse.read(FACT_ORDER).filter(F.col("dt").isin(days))
            updated_facts = facts.append_facts(
                existing_facts, facts.resolve_keys_as_of(warehouse, replayable)
            )
            summary_replacements = (
                summaries.build_summary_replacements(warehouse, updated_facts, days)
                if warehouse.is_used(USER_SUMMARY)
                else []
            )
            released_replacement = build_append_replacement(
                warehouse, RELEASED, replayable, days
            )
            warehouse.replace_together(
                quarantine_replacement,
                released_replacement,
                Replacement(FACT_ORDER, updated_facts, days),
                *summary_replacements,
            )
    return days


def split_replayable_rows(
    warehouse: Warehouse, quarantine: Table, day: Column
) -> tuple[DataFrame, Replacement]:
    """Return the rows replayable by ``day`` and a ``Replacement`` that removes them from the quarantine.

    The returned rows have their release date in ``dt`` and their original quarantine date in ``held_dt``.
    """
    users = warehouse.read(DIM_USER)
    products = warehouse.read(DIM_PRODUCT)
    quarantined = with_first_seen_dates(
        warehouse.read(quarantine), users, products, "start_date"
    )
    has_known_keys = (F.col("user_id_since") <= day) & (
        F.col("product_id_since") <= day
    )
    is_replayable = (
        F.col("reason").isin(*_RETRYABLE_REASONS)
        & has_known_keys
        & (F.col("dt") <= day)
    ).eqNullSafe(True)
    release_date = F.greatest("user_id_since", "product_id_since", "dt")
    replayable = materialize(
        quarantined.filter(is_replayable).withColumns(
            {"held_dt": F.col("dt"), "dt": release_date}
        )
    )
    affected_days = collect_distinct_days(
        replayable.select(F.col("held_dt").alias("dt"))
    )
    return replayable, Replacement(
        quarantine,
        quarantined.filter(F.col("dt").isin(affected_days) & ~is_replayable),
        affected_days,
    )


def build_append_replacement(
    warehouse: Warehouse, table: Table, new_rows: DataFrame, days: list[str]
) -> Replacement:
    existing_rows = warehouse.read(table).filter(F.col("dt").isin(days))
    return Replacement(
        table, existing_rows.unionByName(new_rows.select(table.columns)), days
    )
