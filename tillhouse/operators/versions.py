"""Type 2 slowly changing dimensions (SCD2): one row per period in which a key's attributes are unchanged.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). The input is always
daily *states*: at most one row per key and ``dt``, with every other column a tracked attribute. A key's
window partition therefore has at most one row per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.schema import OPEN_END_DATE
from tillhouse.scratch import materialize


def build_initial_versions(snapshot: DataFrame, surrogate_key: str) -> DataFrame:
    """Create an open version for each row of one load, assigning surrogate keys in column order. Duplicates are kept."""
    versions = snapshot.withColumnRenamed("dt", "start_date")
    return add_row_numbers(versions, versions.columns, surrogate_key).withColumns(
        _validity_columns(F.lit(None))
    )


def build_version_periods(states: DataFrame, key: str) -> DataFrame:
    """Create a version for each state that differs from the key's previous one. A key missing from a load stays open."""
    version_window = Window.partitionBy(key).orderBy("start_date")
    attributes = F.struct(*_get_attribute_columns(states, key))
    changes = (
        states.withColumnRenamed("dt", "start_date")
        .withColumn(
            "_unchanged", attributes.eqNullSafe(F.lag(attributes).over(version_window))
        )
        .filter(~F.col("_unchanged"))
        .drop("_unchanged")
    )
    return _close_periods(changes, version_window)


def build_version_history(states: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Return ``build_version_periods`` with the surrogate keys that daily incremental merges would have assigned."""
    return add_row_numbers(
        build_version_periods(states, key), ["start_date", key], surrogate_key
    )


def merge_versions(
    existing: DataFrame, states: DataFrame, key: str, surrogate_key: str, since: str
) -> DataFrame:
    """Return the ``existing`` dimension merged with ``states``, whose loads must all be dated ``since`` or later.

    Existing surrogate keys are never changed or removed, and new ones continue from the maximum. A state
    dated on a version's start date updates that version in place, so the merge is idempotent.
    If duplicates in the initial load left a key with several open versions, the last stays
    open and the others become zero-length periods.
    """
    may_change = _may_change(key, since)
    updated = _recompute_versions(
        existing.filter(may_change),
        states,
        key,
        surrogate_key,
        _get_max_surrogate_key(existing, surrogate_key),
    )
    return existing.filter(~may_change).unionByName(updated)


def get_changed_versions(
    existing: DataFrame, states: DataFrame, key: str, surrogate_key: str, since: str
) -> DataFrame:
    """Return the ``merge_versions`` rows that may differ from ``existing``, considering only the keys in ``states``."""
    affected = existing.filter(_may_change(key, since)).join(states, key, "left_semi")
    return _recompute_versions(
        affected,
        states,
        key,
        surrogate_key,
        _get_max_surrogate_key(existing, surrogate_key),
    )


def _may_change(key: str, since: str) -> Column:
    return F.col(key).isNotNull() & (F.col("end_date") > since)


def _get_max_surrogate_key(existing: DataFrame, surrogate_key: str) -> int:
    return existing.agg(F.max(surrogate_key)).first()[0] or 0


def _recompute_versions(
    versions: DataFrame, states: DataFrame, key: str, surrogate_key: str, max_sk: int
) -> DataFrame:
    attributes = F.struct(*_get_attribute_columns(states, key)).alias("_values")
    incoming = states.select(key, F.col("dt").alias("start_date"), attributes)
    timeline = versions.select(
        key, "start_date", attributes, surrogate_key
    ).unionByName(incoming, allowMissingColumns=True)

    version_window = Window.partitionBy(key).orderBy(
        "start_date", F.asc_nulls_last(surrogate_key)
    )
    is_existing = F.col(surrogate_key).isNotNull()
    is_corrected = F.lead(F.when(~is_existing, F.col("start_date"))).over(
        version_window
    ) == F.col("start_date")
    corrected_values = F.when(
        is_corrected, F.lead("_values").over(version_window)
    ).otherwise(F.col("_values"))
    deduplicated = (
        timeline.withColumn("_values", corrected_values)
        .withColumn(
            "_unchanged",
            F.col("_values").eqNullSafe(F.lag("_values").over(version_window)),
        )
        .filter(is_existing | ~F.col("_unchanged"))
        .select(surrogate_key, key, "_values.*", "start_date")
    )
    periods = materialize(_close_periods(deduplicated, version_window))
    inserts = add_row_numbers(
        periods.filter(~is_existing).drop(surrogate_key),
        ["start_date", key],
        surrogate_key,
        after=max_sk,
    )
    return periods.filter(is_existing).unionByName(inserts)


def get_current_versions(versions: DataFrame) -> DataFrame:
    return versions.filter(F.col("is_current") == 1)


def is_valid_on(day: Column) -> Column:
    return (F.col("start_date") <= day) & (day < F.col("end_date"))


def backdate_initial_versions(
    versions: DataFrame, first_load_date: str | None
) -> DataFrame:
    """Backdate the first load's versions to cover all earlier dates, for which no history is available."""
    start = F.col("start_date")
    return versions.withColumn(
        "start_date",
        F.when(start == F.lit(first_load_date), ALL_DAYS.first).otherwise(start),
    )


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: str, *columns: str, skewed: bool = True
) -> DataFrame:
    """Add ``columns`` from the version valid on each row's ``dt`` (a point-in-time join). Unmatched rows are dropped.

    The month is part of the join key, so a row is compared with only that month's versions of a frequently changing key.
    """
    min_end_month, max_start_month = versions.agg(
        F.min(_month("end_date")), F.max(_month("start_date"))
    ).first()

    def clamp_month(date_col: str) -> Column:
        """Clamp the month so that all months before the first change share a bucket, as do all after the last."""
        return F.least(
            F.greatest(_month(date_col), F.lit(min_end_month)), F.lit(max_start_month)
        )

    months = F.explode(
        F.sequence(clamp_month("start_date"), clamp_month("end_date"))
    ).alias("_month")
    periods = versions.select(key, months, "start_date", "end_date", *columns)
    month_key = {"_month": clamp_month("dt")}
    matched = lookup_join(
        df.withColumns(month_key),
        periods,
        [key, "_month"],
        where=is_valid_on(F.col("dt")),
        skewed=skewed,
    )
    return matched.drop("_month", "start_date", "end_date")


def _month(date_col: str) -> Column:
    return F.expr(
        f"12 * int(substring({date_col}, 1, 4)) + int(substring({date_col}, 6, 2))"
    )


def _get_attribute_columns(states: DataFrame, key: str) -> list[str]:
    return [name for name in states.columns if name not in (key, "dt")]


def _close_periods(versions: DataFrame, version_window: WindowSpec) -> DataFrame:
    periods = versions.withColumn("end_date", F.lead("start_date").over(version_window))
    return periods.withColumns(_validity_columns(F.col("end_date")))


def _validity_columns(next_start: Column) -> dict[str, Column]:
    return {
        "end_date": F.coalesce(next_start, F.lit(OPEN_END_DATE)),
        "is_current": next_start.isNull().cast("tinyint"),
    }
