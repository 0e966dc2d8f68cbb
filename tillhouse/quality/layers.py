"""Completeness and reconciliation checks across warehouse layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.functions.measures import build_measures, coalesce_to_zero, sum_measures
from tillhouse.schema import (
    CURATED_TABLES,
    DAILY_KPI,
    FACT_ORDER,
    ODS_ORDER,
    PRODUCT_SUMMARY,
    TOTAL_TYPE,
    USER_SUMMARY,
    Table,
    VersionedTable,
)
from tillhouse.sources.warehouse import Warehouse

# Operator-facing layer labels: orders, order facts, user summary and KPIs.
LAYER_LABELS = {
    ODS_ORDER: "ODS-订单",
    FACT_ORDER: "DWD-订单事实",
    USER_SUMMARY: "DWS-用户汇总",
    DAILY_KPI: "ADS-KPI",
}


def count_layer_rows(warehouse: Warehouse, span: Span) -> DataFrame:
    """Count the rows in each layer for each day in ``span``, reporting 0 where there are none."""
    labelled_dfs = (
        warehouse.read(table)
        .filter(span.covers())
        .select("dt", F.lit(label).alias("layer"))
        for table, label in LAYER_LABELS.items()
    )
    counts = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("dt", "layer")
        .agg(F.count("*").alias("row_cnt"))
    )
    expected = span.calendar(warehouse.spark).withColumn(
        "layer", F.explode(F.lit(list(LAYER_LABELS.values())))
    )
    return expected.join(counts, ["dt", "layer"], "left").select(
        "dt", "layer", *coalesce_to_zero("row_cnt")
    )


def compute_table_totals(warehouse: Warehouse, day: str) -> DataFrame:
    """Return each curated table's row count, rows written by the load for ``day``, and total order amount."""

    def summarize_table(table: Table) -> DataFrame:
        if table.partitioned:
            is_from_load = F.col("dt") == day
        else:
            is_from_load = (
                F.col("start_date") == day
                if isinstance(table, VersionedTable)
                else F.lit(True)
            )
        amount = (
            F.sum("order_amount") if "order_amount" in table.columns else F.lit(None)
        )
        return warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_cnt"),
            F.count_if(is_from_load).alias("run_row_cnt"),
            amount.cast(TOTAL_TYPE).alias("order_amount"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, CURATED_TABLES))


def reconcile(facts: DataFrame, summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the daily ``order_cnt`` and ``order_amount`` of each named summary against the facts."""
    labelled_dfs = (
        summary.select(
            "dt", F.lit(name).alias("table_name"), "order_cnt", "order_amount"
        )
        for name, summary in summaries.items()
    )
    actual = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("dt", "table_name")
        .agg(*sum_measures("order_cnt", "order_amount"))
        .toDF("dt", "table_name", "table_cnt", "table_amount")
    )
    expected = (
        facts.groupBy("dt")
        .agg(*build_measures("order_cnt", "order_amount"))
        .toDF("dt", "fact_cnt", "fact_amount")
    )
    totals_match = (F.col("fact_cnt") == F.col("table_cnt")) & (
        F.col("fact_amount") == F.col("table_amount")
    )
    return (
        expected.withColumn("table_name", F.explode(F.lit(list(summaries))))
        .join(actual, ["dt", "table_name"], "left")
        .select(
            "dt",
            "table_name",
            "fact_cnt",
            "fact_amount",
            *coalesce_to_zero("table_cnt", "table_amount"),
        )
        .withColumn("agrees", totals_match)
    )


def reconcile_warehouse(warehouse: Warehouse, span: Span) -> DataFrame:
    """Reconcile both summaries and the KPIs against the stored facts. A mismatch indicates a stale partition."""
    derived_tables = (USER_SUMMARY, PRODUCT_SUMMARY, DAILY_KPI)
    summaries = {
        table.name: warehouse.read(table).filter(span.covers())
        for table in derived_tables
    }
    return reconcile(warehouse.read(FACT_ORDER).filter(span.covers()), summaries)
