"""Daily user and product summaries, and the KPIs derived from the user summary.

All summaries group by ``dt``, so nightly loads and full backfills share the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import Span, collect_distinct_days
from tillhouse.functions.measures import (
    ADDITIVE_MEASURES,
    build_kpi_columns,
    build_measures,
    coalesce_to_zero,
    sum_measures,
)
from tillhouse.operators.skew import has_hot_key
from tillhouse.schema import (
    DAILY_KPI,
    DIM_USER,
    FACT_ORDER,
    LIFETIME_DATE_FIELDS,
    PRODUCT_SUMMARY,
    USER_ID,
    USER_SUMMARY,
    Table,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.journal import Replacement
from tillhouse.sources.layout import conform_to_schema
from tillhouse.sources.warehouse import Warehouse

ORDER_DATES = Table(
    "dws_user_order_dates",
    "The lifetime dates of all user summaries up to some day, so that a load need not read them all",
    (USER_ID, *LIFETIME_DATE_FIELDS),
    partitioned=False,
)


def aggregate_user_daily(facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate daily totals and first and last order times per user, identified by ``keys``."""
    return facts.groupBy("dt", *keys).agg(
        *build_measures(*ADDITIVE_MEASURES),
        F.min("create_time").alias("day_first_time"),
        F.max("create_time").alias("day_last_time"),
    )


def with_lifetime_dates(
    days: DataFrame, prior_dates: DataFrame | None = None, one_version: bool = False
) -> DataFrame:
    """Add each user's running first and last order dates to the output of ``aggregate_user_daily``.

    Users are tracked by ``user_id``, so a profile change does not make them count as new. ``prior_dates`` holds
    the same two dates for earlier days and may have several rows per user. Set ``one_version`` when every user
    has a single dimension version, to avoid reshuffling input already partitioned by ``user_sk``.
    """
    running_window = Window.partitionBy(
        ["user_sk", "user_id"] if one_version else "user_id"
    ).orderBy("dt")
    first_date = F.min("day_first_time").over(running_window).cast("date")
    last_date = F.max("day_last_time").over(running_window).cast("date")
    columns = days.columns
    if prior_dates is not None:
        prior_bounds = _aggregate_order_date_range(prior_dates, "user_id").toDF(
            "user_id", "first_before", "last_before"
        )
        days = days.join(prior_bounds, "user_id", "left")
        first_date = F.least(first_date, "first_before")
        last_date = F.greatest(last_date, "last_before")
    return days.select(
        *columns,
        first_date.cast("string").alias("first_order_date"),
        last_date.cast("string").alias("last_order_date"),
    )


def aggregate_product_daily(
    facts: DataFrame, *keys: str, buyer: str, spread: bool = True
) -> DataFrame:
    """Aggregate daily totals and the exact distinct count of ``buyer`` per product.

    The facts are shuffled once, by range partitioning. Most products land in a single partition, so little more
    than their totals is reshuffled, while a hot product is still split across many tasks. With ``spread=False``,
    each product-day stays in one partition, and the totals remain ordered by day with no further shuffle.
    """
    grain = ("dt", *keys, buyer)
    partitioned = facts.select(
        *grain, "order_amount", "order_status"
    ).repartitionByRange(*(grain if spread else grain[:-1]))
    is_first = F.row_number().over(Window.partitionBy(*grain).orderBy(buyer)) == 1
    flagged = partitioned.withColumn("_buyer_once", F.when(is_first, F.col(buyer)))
    return flagged.groupBy("dt", *keys).agg(
        *build_measures(*ADDITIVE_MEASURES), F.count("_buyer_once").alias("buyer_cnt")
    )


def compute_daily_kpis(
    user_summary: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute the nine daily KPIs from the user summary, which has one row per day and user.

    If ``calendar`` is given, each of its days gets a row; days without orders have zero users and null measures.
    """
    totals = user_summary.groupBy("dt").agg(
        F.count("*").alias("dau"),
        F.count_if(F.col("first_order_date") == F.col("dt")).alias("new_user_cnt"),
        *sum_measures(*ADDITIVE_MEASURES),
    )
    if calendar is not None:
        totals = calendar.join(totals, "dt", "left")
    return totals.select(
        "dt", *coalesce_to_zero("dau", "new_user_cnt"), *build_kpi_columns()
    )


def load_order_dates_before(
    warehouse: Warehouse, day: str, fold_every: int = 7
) -> DataFrame:
    """Load users' first and last order dates from the stored summaries before ``day``.

    Once ``fold_every`` days of summaries have accumulated, they are merged into the ``ORDER_DATES`` checkpoint,
    so a nightly load scales with the number of users rather than the length of the history.
    """
    checkpoint_day = warehouse.as_of(ORDER_DATES)
    use_checkpoint = checkpoint_day is not None and checkpoint_day < day
    lower_bound = checkpoint_day if use_checkpoint else ""
    pending_days = [
        stored_day
        for stored_day in warehouse.days(USER_SUMMARY)
        if lower_bound < stored_day < day
    ]

    pending_summaries = warehouse.read(USER_SUMMARY).filter(
        F.col("dt").isin(pending_days)
    )
    order_dates = _with_user_id(
        warehouse, _aggregate_order_date_range(pending_summaries, "user_sk")
    ).drop("user_sk")
    if use_checkpoint:
        order_dates = conform_to_schema(order_dates, ORDER_DATES).unionByName(
            warehouse.read(ORDER_DATES)
        )
    if len(pending_days) < fold_every:
        return order_dates
    warehouse.publish(
        ORDER_DATES,
        _aggregate_order_date_range(order_dates, "user_id"),
        as_of=pending_days[-1],
    )
    return warehouse.read(ORDER_DATES)


def write_user_summary(
    warehouse: Warehouse, span: Span, prior_dates: DataFrame | None = None
) -> None:
    """Overwrite the user summary for ``span`` from the stored facts. See ``with_lifetime_dates`` for ``prior_dates``."""
    facts = _cast_times_to_dates(warehouse.read(FACT_ORDER).filter(span.covers()))
    is_hot = has_hot_key(facts, "user_sk")
    # Partial aggregation saves nothing for users with few orders a day, so only hot keys are aggregated before the shuffle.
    regular_daily = aggregate_user_daily(
        facts.filter(~is_hot).repartition("user_sk"), "user_sk"
    )
    hot_daily = _with_user_id(
        warehouse, aggregate_user_daily(facts.filter(is_hot), "user_sk")
    )
    if prior_dates is None:
        single_version_users, multi_version_users = _split_users_by_version_count(
            warehouse
        )
        single_version_summary = with_lifetime_dates(
            regular_daily.join(single_version_users, "user_sk"), one_version=True
        )
        summary = single_version_summary.unionByName(
            with_lifetime_dates(
                regular_daily.join(multi_version_users, "user_sk").unionByName(
                    hot_daily
                )
            )
        )
    else:
        summary = with_lifetime_dates(
            _with_user_id(warehouse, regular_daily).unionByName(hot_daily), prior_dates
        )
    _replace_user_summary(warehouse, span, summary)


def write_user_daily_totals(
    warehouse: Warehouse,
    span: Span,
    days: DataFrame,
    prior_dates: DataFrame | None = None,
) -> None:
    """Overwrite the user summary for ``span`` from ``aggregate_user_daily`` output with ``user_sk`` and ``user_id``."""
    _replace_user_summary(warehouse, span, with_lifetime_dates(days, prior_dates))


def write_product_summary(
    warehouse: Warehouse, span: Span, facts: DataFrame | None = None
) -> None:
    """Overwrite the product summary for ``span`` from ``facts``, which defaults to the stored facts."""
    if facts is None:
        summary = _aggregate_product_daily_clustered(
            warehouse.read(FACT_ORDER).filter(span.covers())
        )
    else:
        summary = aggregate_product_daily(
            facts.filter(span.covers()), "product_sk", buyer="user_sk"
        )
    warehouse.replace_span(
        PRODUCT_SUMMARY, summary, span, clustered=facts is None or span.length == 1
    )


def write_summaries(
    warehouse: Warehouse, span: Span, prior_dates: DataFrame | None = None
) -> None:
    run_in_parallel(
        warehouse.spark,
        [
            lambda: write_user_summary(warehouse, span, prior_dates),
            lambda: write_product_summary(warehouse, span),
        ],
    )


def write_kpis(warehouse: Warehouse, span: Span, every_day: bool = True) -> None:
    """Overwrite the KPIs for ``span`` from the stored user summary, including days without orders by default."""
    calendar = span.calendar(warehouse.spark) if every_day else None
    kpis = compute_daily_kpis(
        warehouse.read(USER_SUMMARY).filter(span.covers()), calendar
    )
    warehouse.replace_span(DAILY_KPI, kpis, span, clustered=span.length == 1)


def build_summary_replacements(
    warehouse: Warehouse, facts: DataFrame, days: list[str]
) -> list[Replacement]:
    """Build the summary and KPI replacements needed when ``facts`` replace the stored facts for ``days``.

    Adding or removing an order can change its user's lifetime dates, and thus new-user counts, on any later day.
    The affected users' histories are recomputed, and later partitions are replaced only if they differ.
    """
    is_restated = F.col("dt").isin(days)
    stored_facts = warehouse.read(FACT_ORDER)
    buyers = (
        stored_facts.filter(is_restated)
        .select("user_sk")
        .union(facts.select("user_sk"))
        .distinct()
    )
    versions = warehouse.read(DIM_USER).select("user_sk", "user_id")
    affected_versions = materialize(
        versions.join(versions.join(buyers, "user_sk"), "user_id", "left_semi")
    )

    user_daily = aggregate_user_daily(
        _cast_times_to_dates(stored_facts.filter(~is_restated).unionByName(facts)),
        "user_sk",
    )
    histories = with_lifetime_dates(
        user_daily.join(affected_versions, "user_sk")
    ).filter(F.col("dt") >= min(days))
    recomputed = materialize(conform_to_schema(histories, USER_SUMMARY))
    existing = warehouse.read(USER_SUMMARY)
    old_dates = existing.filter(F.col("dt") >= min(days)).select(
        "dt", "user_sk", _lifetime_dates_struct().alias("old_dates")
    )
    changed_rows = recomputed.join(old_dates, ["dt", "user_sk"]).filter(
        _lifetime_dates_struct() != F.col("old_dates")
    )
    changed_days = sorted({*days, *collect_distinct_days(changed_rows)})

    unaffected_rows = existing.join(affected_versions, "user_sk", "left_anti")
    user_summary = materialize(
        unaffected_rows.unionByName(recomputed).filter(F.col("dt").isin(changed_days))
    )
    _invalidate_order_dates_checkpoint(warehouse, changed_days[0])
    return [
        Replacement(USER_SUMMARY, user_summary, changed_days),
        Replacement(
            PRODUCT_SUMMARY,
            aggregate_product_daily(facts, "product_sk", buyer="user_sk"),
            days,
        ),
        Replacement(DAILY_KPI, compute_daily_kpis(user_summary), changed_days),
    ]


def _replace_user_summary(warehouse: Warehouse, span: Span, summary: DataFrame) -> None:
    if span.length:
        _invalidate_order_dates_checkpoint(warehouse, span.first)
    warehouse.replace_span(USER_SUMMARY, summary, span, clustered=span.length == 1)


def _split_users_by_version_count(warehouse: Warehouse) -> list[DataFrame]:
    """Return the keys of single-version users and of multi-version users, in that order."""
    is_single_version = F.count("*").over(Window.partitionBy("user_id")) == 1
    versions = warehouse.read(DIM_USER).select(
        "user_sk", "user_id", is_single_version.alias("is_only")
    )
    return [
        versions.filter(F.col("is_only") == flag).drop("is_only")
        for flag in (True, False)
    ]


def _aggregate_product_daily_clustered(stored_facts: DataFrame) -> DataFrame:
    """Run ``aggregate_product_daily``, clustered by day. Hot key detection costs an extra scan of the fact keys."""
    is_hot = has_hot_key(stored_facts, "product_sk")
    hot_daily = aggregate_product_daily(
        stored_facts.filter(is_hot), "product_sk", buyer="user_sk"
    ).repartition("dt")
    return aggregate_product_daily(
        stored_facts.filter(~is_hot), "product_sk", buyer="user_sk", spread=False
    ).unionByName(hot_daily)


def _cast_times_to_dates(facts: DataFrame) -> DataFrame:
    """Cast ``create_time`` to a date to reduce shuffle size, since the summary stores only order dates."""
    return facts.withColumn("create_time", F.col("create_time").cast("date"))


def _lifetime_dates_struct() -> Column:
    return F.struct(*(field.name for field in LIFETIME_DATE_FIELDS))


def _invalidate_order_dates_checkpoint(warehouse: Warehouse, changed_day: str) -> None:
    """Clear the ``ORDER_DATES`` checkpoint if it covers a day that is about to change."""
    if changed_day <= (warehouse.as_of(ORDER_DATES) or ""):
        warehouse.clear(ORDER_DATES)


def _aggregate_order_date_range(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        F.min(F.col("first_order_date").cast("date")).alias("first_order_date"),
        F.max(F.col("last_order_date").cast("date")).alias("last_order_date"),
    )


def _with_user_id(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    return rows.join(warehouse.read(DIM_USER).select("user_sk", "user_id"), "user_sk")
