"""Daily pass/fail quality gate for schedulers: row completeness, referential integrity and layer reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.measures import build_measures, coalesce_to_zero, sum_measures
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import is_valid_on
from tillhouse.schema import (
    DAILY_KPI,
    DIM_PRODUCT,
    DIM_USER,
    FACT_ORDER,
    ODS_ORDER,
    PRODUCT_SUMMARY,
    QUARANTINE,
    RELEASED,
    USER_SUMMARY,
    Field,
    Table,
    VersionedTable,
)
from tillhouse.sources.warehouse import Warehouse

_VIOLATION_FIELDS = (
    Field(
        "unaccounted_cnt",
        "bigint",
        "Raw rows that are neither facts nor in or released from quarantine",
    ),
    Field(
        "bad_user_key_cnt",
        "bigint",
        "Facts whose key does not name exactly one user version valid on the day",
    ),
    Field("bad_product_key_cnt", "bigint", "The same for product versions"),
    Field(
        "mismatch_cnt",
        "bigint",
        "Summary and KPI tables whose orders or amount differ from the facts",
    ),
)
LOAD_GATE = Table(
    "ads_load_gate",
    "Whether each day may be used; alerts read the rows that did not pass",
    (
        Field("raw_cnt", "bigint", "Raw order rows"),
        Field("fact_cnt", "bigint", "Facts"),
        *_VIOLATION_FIELDS,
        Field("passed", "boolean", "Whether the day has raw rows and no fault"),
    ),
)

_DERIVED_TABLES = (USER_SUMMARY, PRODUCT_SUMMARY, DAILY_KPI)


def run_load_gate(warehouse: Warehouse, span: Span) -> DataFrame:
    """Evaluate the gate for each day in ``span``, overwrite the stored results and return the new ones."""
    warehouse.replace_span(
        LOAD_GATE, evaluate_load_gate(warehouse, span), span, clustered=span.length == 1
    )
    return (
        warehouse.read(LOAD_GATE)
        .filter(span.covers())
        .select("dt", *LOAD_GATE.columns[:-1])
    )


def evaluate_load_gate(warehouse: Warehouse, span: Span) -> DataFrame:
    """Compute one ``LOAD_GATE`` row per day in ``span`` from tables partitioned by load date."""

    def read_span(table: Table) -> DataFrame:
        return warehouse.read(table).filter(span.covers())

    def count_by_day(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("dt").agg(F.count("*").alias(alias))

    def aggregate_by_day(table: Table, aggregates: list[Column]) -> DataFrame:
        return (
            read_span(table)
            .groupBy("dt")
            .agg(*aggregates)
            .toDF("dt", f"{table.name}_cnt", f"{table.name}_amount")
        )

    released_by_quarantine_day = (
        warehouse.read(RELEASED)
        .select(F.col("held_dt").alias("dt"))
        .filter(span.covers())
    )
    metric_dfs = [
        span.calendar(warehouse.spark),
        count_by_day(read_span(ODS_ORDER), "raw_cnt"),
        count_by_day(
            read_span(QUARANTINE).select("dt").union(released_by_quarantine_day),
            "set_aside_cnt",
        ),
        count_by_day(read_span(RELEASED), "taken_in_cnt"),
        _count_invalid_foreign_keys(read_span(FACT_ORDER), warehouse, DIM_USER).toDF(
            "dt", "bad_user_key_cnt"
        ),
        _count_invalid_foreign_keys(read_span(FACT_ORDER), warehouse, DIM_PRODUCT).toDF(
            "dt", "bad_product_key_cnt"
        ),
        aggregate_by_day(FACT_ORDER, build_measures("order_cnt", "order_amount")),
        *(
            aggregate_by_day(table, sum_measures("order_cnt", "order_amount"))
            for table in _DERIVED_TABLES
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    metric_columns = combined.columns[1:]
    daily_metrics = (
        combined.groupBy("dt")
        .agg(*sum_measures(*metric_columns))
        .select("dt", *coalesce_to_zero(*metric_columns))
    )

    def flag_mismatch(table: Table) -> Column:
        mismatches = (
            F.col(f"{table.name}_{suffix}") != F.col(f"{FACT_ORDER.name}_{suffix}")
            for suffix in ("cnt", "amount")
        )
        return F.greatest(*mismatches).cast("bigint")

    fact_cnt = F.col(f"{FACT_ORDER.name}_cnt")
    results = daily_metrics.withColumns(
        {
            "fact_cnt": fact_cnt,
            "unaccounted_cnt": F.col("raw_cnt")
            + F.col("taken_in_cnt")
            - fact_cnt
            - F.col("set_aside_cnt"),
            "mismatch_cnt": sum(map(flag_mismatch, _DERIVED_TABLES)),
        }
    )
    passed = F.least(
        F.col("raw_cnt") > 0, *(F.col(field.name) == 0 for field in _VIOLATION_FIELDS)
    )
    return results.withColumn("passed", passed).select(LOAD_GATE.columns)


def _count_invalid_foreign_keys(
    facts: DataFrame, warehouse: Warehouse, dimension: VersionedTable
) -> DataFrame:
    surrogate_key = dimension.surrogate
    periods = warehouse.read(dimension).select(surrogate_key, "start_date", "end_date")
    fact_counts = facts.groupBy("dt", surrogate_key).count()
    joined = lookup_join(
        fact_counts,
        periods,
        surrogate_key,
        "left",
        is_valid_on(F.col("dt")),
        skewed=False,
    )
    version_counts = joined.groupBy("dt", surrogate_key, "count").agg(
        F.count("start_date").alias("version_cnt")
    )
    return version_counts.filter("version_cnt <> 1").select("dt", "count")
