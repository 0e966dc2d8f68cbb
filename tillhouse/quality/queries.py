"""Data quality checks exposed as standalone queries over a directory of input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, Span, filter_by_day
from tillhouse.plans import facts, summaries
from tillhouse.plans.dimensions import rebuild_dimension_histories
from tillhouse.quality import dimensions, layers, monitoring, profile, rules
from tillhouse.schema import (
    CREATE_TIME,
    ODS_ORDER,
    ODS_PRODUCT,
    ODS_USER,
    QUARANTINE,
    RAW_TABLES,
    UPDATE_TIME,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel, load_settings
from tillhouse.sources.archive import read_archived_lines, extract_records
from tillhouse.sources.extracts import split_fields
from tillhouse.sources.inputs import open_raw
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scratch warehouse and return row counts per layer and day."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    span = raw.span()

    def load_curated_layers() -> None:
        rebuild_dimension_histories(warehouse, raw)
        facts.load_facts_as_of(warehouse, raw.orders)
        summaries.write_user_summary(warehouse, span)
        summaries.write_kpis(warehouse, span)

    run_in_parallel(
        spark, [lambda: warehouse.copy_days(ODS_ORDER, raw.orders), load_curated_layers]
    )
    return layers.count_layer_rows(warehouse, span)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts per quality rule and day, as stored for alerting."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    with load_settings(spark):
        order_violations = materialize(
            rules.count_order_violations(_orders_with_first_seen_dates(raw))
        )
    span = Span.of(order_violations)
    warehouse.replace_span(
        rules.QUALITY_REPORT,
        rules.build_quality_report(order_violations, raw, span),
        span,
    )
    return warehouse.read(rules.QUALITY_REPORT).select(
        "dt", "rule_name", "violation_cnt", "passed"
    )


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows rejected by the fact load, as stored in quarantine with the rejection reason."""
    warehouse = Warehouse.private(spark)
    raw = open_raw(spark, data_dir)
    warehouse.replace_span(
        QUARANTINE,
        rules.get_rejected_rows(_orders_with_first_seen_dates(raw)),
        ALL_DAYS,
    )
    return warehouse.read(QUARANTINE).select(*ODS_ORDER.columns, "reason")


def late_dimension_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected order rows that can be replayed because their user or product has since arrived."""
    return rules.get_recoverable_rows(
        _orders_with_first_seen_dates(open_raw(spark, data_dir))
    )


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, duplicate and conflicting business keys in the user, product and category loads."""
    return dimensions.find_key_conflicts(open_raw(spark, data_dir))


def user_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users added, removed or changed between the earliest and latest snapshots."""
    return _diff_first_and_last_snapshots(open_raw(spark, data_dir), ODS_USER)


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed between the earliest and latest snapshots."""
    return _diff_first_and_last_snapshots(open_raw(spark, data_dir), ODS_PRODUCT)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and value ranges for every column of the four raw tables."""
    raw = open_raw(spark, data_dir)
    profiles = (
        profile.profile_columns(raw.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in RAW_TABLES
    )
    return reduce(DataFrame.unionByName, profiles)


def extract_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and malformed values per day and field in the order extracts."""
    fields = split_fields(F.col("line"), ODS_ORDER).alias("fields")
    records = (
        extract_records(read_archived_lines(spark, data_dir, ODS_ORDER))
        .select("dt", fields)
        .select("dt", "fields.*")
    )
    # Timestamps are strings in the raw table, so audit them against their fact table types.
    target_types = {
        field.name: field.type
        for field in (*ODS_ORDER.fields, CREATE_TIME, UPDATE_TIME)
    }
    return profile.audit_fields(records, target_types)


def order_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each day's order changes and their arrival in the warehouse."""
    return monitoring.compute_delivery_lag(open_raw(spark, data_dir).orders)


def duplicate_order_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders resubmitted under a new id within a minute, which inflate gross value."""
    return monitoring.find_duplicate_submissions(open_raw(spark, data_dir).orders)


def kpi_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose order count, gross value or active users are far from the trailing two-week median."""
    raw = open_raw(spark, data_dir)
    return monitoring.detect_anomalies(facts.build_unkeyed_facts(raw), raw.span())


def _orders_with_first_seen_dates(raw: RawTables) -> DataFrame:
    return rules.with_first_seen_dates(raw.orders, raw.users, raw.products)


def _diff_first_and_last_snapshots(raw: RawTables, table: Table) -> DataFrame:
    snapshots = raw.read(table)
    span = raw.span(table)
    key = table.columns[0]
    return dimensions.diff_snapshots(
        filter_by_day(snapshots, span.first), filter_by_day(snapshots, span.last), key
    )
