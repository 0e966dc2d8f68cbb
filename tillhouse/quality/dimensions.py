"""Checks on dimension loads and on the versioned dimensions built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_to_zero, sum_measures
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import get_latest_records
from tillhouse.schema import ODS_CATEGORY, ODS_PRODUCT, ODS_USER, Table, VersionedTable
from tillhouse.sources.raw import RawTables


def find_key_conflicts(raw: RawTables) -> DataFrame:
    """Find null, duplicate or conflicting business keys within each user, product or category load."""

    def count_rows_per_key(table: Table) -> DataFrame:
        variants = (
            raw.read(table).groupBy(*table.columns).agg(F.count("*").alias("copies"))
        )
        by_key = variants.groupBy(
            F.lit(table.name).alias("table_name"),
            "dt",
            variants[0].alias("business_id"),
        )
        return by_key.agg(
            F.sum("copies").alias("row_cnt"), F.count("*").alias("variant_cnt")
        )

    problem = (
        F.when(F.col("business_id").isNull(), "null_key")
        .when(F.col("variant_cnt") > 1, "conflict")
        .when(F.col("row_cnt") > 1, "repeat")
    )
    key_counts = reduce(
        DataFrame.unionByName,
        map(count_rows_per_key, (ODS_USER, ODS_PRODUCT, ODS_CATEGORY)),
    )
    return key_counts.withColumn("problem", problem).filter(
        F.col("problem").isNotNull()
    )


def find_integrity_violations(
    versions: DataFrame, dimension: VersionedTable
) -> DataFrame:
    """Find ids with zero or multiple current versions, a duplicate surrogate key, or overlapping validity periods."""
    key = dimension.key
    surrogate_key = dimension.surrogate
    version_counts = versions.groupBy(key, surrogate_key).agg(
        F.count("*").alias("version_cnt"),
        F.count_if(F.col("is_current") == 1).alias("current_cnt"),
    )
    duplicate_keys = (
        versions.groupBy(surrogate_key)
        .count()
        .filter(F.col("count") > 1)
        .select(surrogate_key)
    )
    duplicate_counts = lookup_join(
        version_counts, duplicate_keys, surrogate_key, "left_semi"
    ).selectExpr(key, "version_cnt AS repeated_key_cnt")

    count_columns = ("version_cnt", "current_cnt", "repeated_key_cnt", "overlap_cnt")
    combined = version_counts.drop(surrogate_key)
    for check_counts in (duplicate_counts, _count_overlapping_periods(versions, key)):
        combined = combined.unionByName(check_counts, allowMissingColumns=True)
    totals = (
        combined.groupBy(key)
        .agg(*sum_measures(*count_columns))
        .select(key, *coalesce_to_zero(*count_columns))
    )
    return totals.filter("current_cnt <> 1 OR repeated_key_cnt > 0 OR overlap_cnt > 0")


def _count_overlapping_periods(versions: DataFrame, key: str) -> DataFrame:
    """Count overlapping pairs without a self-join: a period overlaps those active or starting on its start date."""
    periods = versions.filter(F.col("start_date") < F.col("end_date"))
    boundaries = periods.unpivot(key, ["start_date", "end_date"], "edge", "day")
    daily_counts = boundaries.groupBy(key, "day").agg(
        F.count_if(F.col("edge") == "start_date").alias("opening"),
        F.count_if(F.col("edge") == "end_date").alias("closing"),
    )
    opening = F.col("opening")
    already_open = (
        F.sum(opening - F.col("closing")).over(Window.partitionBy(key).orderBy("day"))
        - opening
    )
    same_start_pairs = F.expr("opening * (opening - 1) div 2")
    return daily_counts.select(
        key, (opening * already_open + same_start_pairs).alias("overlap_cnt")
    )


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ids added, removed or changed between two snapshots. Detecting deletes requires full snapshots."""
    attributes = [name for name in old.columns if name not in (key, "dt")]
    before, after = (
        get_latest_records(snapshot, key).select(
            key, F.struct(*attributes).alias(alias)
        )
        for alias, snapshot in (("old", old), ("new", new))
    )
    changed_columns = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in attributes
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, key, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            key,
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
