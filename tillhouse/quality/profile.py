"""Data profiling for raw columns and their source extract fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import coalesce_to_zero
from tillhouse.functions.parsing import null_if_missing, parse_value


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, min, max and max string length in one scan.

    The table is unpivoted to (column, value) pairs and counted per value, so skewed values are partially aggregated
    before the shuffle. There is one value column per data type, so numbers are compared numerically.
    """
    value_columns = {
        data_type: f"value_{index}"
        for index, data_type in enumerate(dict.fromkeys(dict(df.dtypes).values()))
    }
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                (
                    F.col(name)
                    if data_type == column_type
                    else F.lit(None).cast(data_type)
                ).alias(column)
                for data_type, column in value_columns.items()
            ),
        )
        for name, column_type in df.dtypes
    )
    value_counts = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("column_name", *value_columns.values())
        .count()
    )

    has_value = F.greatest(
        F.lit(False), *(F.col(column).isNotNull() for column in value_columns.values())
    )
    string_value = (
        F.col(value_columns["string"])
        if "string" in value_columns
        else F.lit(None).cast("string")
    )
    profile = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_cnt"),
        F.sum(F.when(~has_value, F.col("count"))).alias("null_cnt"),
        F.count_if(has_value).alias("distinct_cnt"),
        F.coalesce(
            *(F.min(column).cast("string") for column in value_columns.values())
        ).alias("min_value"),
        F.coalesce(
            *(F.max(column).cast("string") for column in value_columns.values())
        ).alias("max_value"),
        F.max(F.length(string_value)).alias("max_length"),
    )
    column_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return column_names.join(profile, "column_name", "left").select(
        "column_name",
        *coalesce_to_zero("row_cnt", "null_cnt", "distinct_cnt"),
        "min_value",
        "max_value",
        "max_length",
    )


def audit_fields(records: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Count missing and unparseable values per ``dt`` for each string field of ``records``."""

    def build_field_counts(name: str) -> Column:
        raw_value = null_if_missing(F.col(name))
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("line_cnt"),
            (F.count("*") - F.count(raw_value)).alias("missing_cnt"),
            (
                F.count(raw_value) - F.count(parse_value(raw_value, field_types[name]))
            ).alias("malformed_cnt"),
        )

    daily_counts = records.groupBy("dt").agg(
        F.array(*map(build_field_counts, field_types)).alias("fields")
    )
    return daily_counts.select("dt", F.inline("fields"))
