"""Build and load the order fact table.

A *fact* is a valid order row whose user and product existed in the warehouse as of its load date.
Rows are not deduplicated here. ``quality.rules`` accounts for rejected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import NO_DAYS, Span
from tillhouse.functions.clock import first_day, from_seconds, to_seconds
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers, add_row_number_by_group
from tillhouse.operators.slices import Slices, slice_settings
from tillhouse.operators.versions import get_current_versions, lookup_as_of
from tillhouse.plans.dimensions import with_category_labels
from tillhouse.plans.orders import filter_valid_orders, with_parsed_timestamps
from tillhouse.schema import DIM_CATEGORY, DIM_PRODUCT, DIM_USER, FACT_ORDER, RELEASED
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import load_settings
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse

USER_ATTRIBUTES = ("gender", "city", "province")
PRODUCT_ATTRIBUTES = ("brand", "price", "category_id")

# Facts are sorted by all value columns so that surrogate key assignment is deterministic.
_FACT_VALUE_COLUMNS = [
    field.name for field in FACT_ORDER.fields if field.name != "order_sk"
]
_TIMESTAMP_COLUMNS = ("create_time", "update_time")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Filter out invalid raw orders and parse the timestamp columns."""
    return with_parsed_timestamps(filter_valid_orders(orders))


def with_current_keys(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the current user and product surrogate keys. An id with multiple current versions duplicates its orders."""
    keyed_orders = lookup_join(
        orders, get_current_versions(users).select("user_id", "user_sk"), "user_id"
    )
    return lookup_join(
        keyed_orders,
        get_current_versions(products).select("product_id", "product_sk"),
        "product_id",
    )


def with_keys_as_of(
    orders: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the surrogate keys valid on each row's ``dt``. Later loads do not affect the result."""
    return lookup_as_of(
        lookup_as_of(orders, users, "user_id", "user_sk"),
        products,
        "product_id",
        "product_sk",
    )


def resolve_keys_as_of(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Clean raw orders and look up their surrogate keys in the stored dimensions as of each load date."""
    return with_keys_as_of(
        clean_orders(orders), warehouse.read(DIM_USER), warehouse.read(DIM_PRODUCT)
    )


def resolve_keys_by_slice(warehouse: Warehouse, slices: Slices) -> DataFrame:
    """Resolve as-of keys for cleaned orders partitioned into ``slices``. Write the result under ``slice_settings``."""
    dimensions = {
        (table.key, table.surrogate): warehouse.read(table)
        for table in (DIM_USER, DIM_PRODUCT)
    }
    return slices.with_keys_as_of(dimensions)


def numbered(keyed_orders: DataFrame) -> DataFrame:
    """Select the fact columns and assign a sequential ``order_sk``, starting at 1 for each day."""
    with load_settings(keyed_orders.sparkSession):
        return add_row_number_by_group(
            keyed_orders.select(*_FACT_VALUE_COLUMNS, "dt"),
            ["dt"],
            _FACT_VALUE_COLUMNS,
            "order_sk",
        )


def build_facts_as_of(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Build facts with as-of keys, shuffling the raw orders once. Write the result under ``slice_settings``."""
    slices = Slices.of(
        clean_orders(orders).withColumns(
            {name: to_seconds(F.col(name)) for name in _TIMESTAMP_COLUMNS}
        ),
        "order_id",
    )
    if slices.crowded:
        # A skewed order's rows can only be split across tasks by their surrogate keys, so resolve those first.
        return numbered(resolve_keys_as_of(warehouse, orders))
    keyed_orders = resolve_keys_by_slice(warehouse, slices).select(
        *_FACT_VALUE_COLUMNS, "dt", "_slice"
    )
    facts = slices.numbered(keyed_orders, _FACT_VALUE_COLUMNS, "order_sk")
    return facts.withColumns(
        {name: from_seconds(F.col(name)) for name in _TIMESTAMP_COLUMNS}
    )


def append_facts(facts: DataFrame, keyed_orders: DataFrame) -> DataFrame:
    """Append ``keyed_orders`` to ``facts``, continuing each day's ``order_sk`` sequence. Existing rows are unchanged."""
    max_keys = facts.groupBy("dt").agg(F.max("order_sk").alias("last_number"))
    new_facts = lookup_join(numbered(keyed_orders), max_keys, "dt", "left")
    offset_facts = new_facts.withColumn(
        "order_sk", F.col("order_sk") + F.zeroifnull("last_number")
    )
    return facts.unionByName(offset_facts.drop("last_number"))


def write_facts(
    warehouse: Warehouse, keyed_orders: DataFrame, date_range: Span = NO_DAYS
) -> None:
    """Assign ``order_sk`` per day and overwrite those partitions. Days in ``date_range`` without facts are cleared."""
    with scratch_scope(warehouse.spark):
        warehouse.replace_span(
            FACT_ORDER, numbered(keyed_orders), date_range, clustered=True
        )


def load_facts_as_of(
    warehouse: Warehouse, orders: DataFrame, date_range: Span = NO_DAYS
) -> None:
    """Write raw orders as facts keyed as of their load date, keeping rows released from quarantine in ``date_range``."""
    with scratch_scope(warehouse.spark), slice_settings(warehouse.spark):
        facts = _append_released_rows(
            warehouse, build_facts_as_of(warehouse, orders), date_range
        )
        warehouse.replace_span(FACT_ORDER, facts, date_range, clustered=True)


def write_daily_facts(warehouse: Warehouse, keyed_orders: DataFrame, day: str) -> None:
    """Overwrite one day's facts, keeping rows released from quarantine. A single day needs no per-day offsets."""
    with scratch_scope(warehouse.spark), load_settings(warehouse.spark):
        facts = add_row_numbers(
            keyed_orders.select(*_FACT_VALUE_COLUMNS), _FACT_VALUE_COLUMNS, "order_sk"
        ).withColumn("dt", F.lit(day))
        warehouse.replace_day(
            FACT_ORDER,
            _append_released_rows(warehouse, facts, Span(day, day)),
            day,
            clustered=True,
        )


def _append_released_rows(
    warehouse: Warehouse, facts: DataFrame, date_range: Span
) -> DataFrame:
    if not warehouse.is_used(RELEASED):
        return facts
    return append_facts(
        facts,
        resolve_keys_as_of(
            warehouse, warehouse.read(RELEASED).filter(date_range.covers())
        ),
    )


def get_first_seen_dates(rows: DataFrame, key: str, day: str = "dt") -> DataFrame:
    """Return the date each id was first seen, in a column named ``<key>_since``."""
    return rows.groupBy(key).agg(first_day(day).alias(f"{key}_since"))


def has_arrived(key: str) -> Column:
    """Check whether the id was known on the row's ``dt``. Requires a prior join to ``get_first_seen_dates``."""
    return F.col(f"{key}_since") <= F.col("dt")


def awaited(rows: DataFrame, loads: DataFrame, key: str, day: str = "dt") -> DataFrame:
    """Return first-seen dates for ids that ``rows`` reference before they are loaded, or null if never loaded.

    An aggregation finds these late-arriving ids from two dates per id, without a join or sort. The result is
    usually small enough for Spark to broadcast, so joining it to ``rows`` avoids a shuffle.
    """
    references = rows.filter(F.col(key).isNotNull()).select(
        key, "dt", F.lit(True).alias("is_used")
    )
    dates = references.unionByName(
        get_first_seen_dates(loads, key, day), allowMissingColumns=True
    )
    min_date_exprs = (first_day(name).alias(name) for name in ("dt", f"{key}_since"))
    earliest_dates = (
        dates.groupBy(key)
        .agg(*min_date_exprs, F.max("is_used").alias("is_used"))
        .filter("is_used")
    )
    with load_settings(rows.sparkSession):
        return materialize(
            earliest_dates.filter(~has_arrived(key).eqNullSafe(True)).drop(
                "dt", "is_used"
            )
        )


def filter_known_keys(
    rows: DataFrame, loads: DataFrame, key: str, skewed: bool = True
) -> DataFrame:
    """Keep the ``rows`` whose ``key`` appears in ``loads`` on or before the row's ``dt``."""
    is_unknown_key = ~has_arrived(key).eqNullSafe(True)
    return lookup_join(
        rows.filter(F.col(key).isNotNull()),
        awaited(rows, loads, key),
        key,
        "left_anti",
        is_unknown_key,
        skewed,
    )


def build_unkeyed_facts(raw: RawTables) -> DataFrame:
    """Return the rows that qualify as facts with their business keys, for jobs that need no surrogate keys."""
    return filter_known_keys(
        filter_known_keys(clean_orders(raw.orders), raw.users, "user_id"),
        raw.products,
        "product_id",
    )


def star_join(warehouse: Warehouse) -> DataFrame:
    """Join the stored facts to their dimensions on surrogate keys, returning one wide row per fact."""
    facts, users, products, categories = map(
        warehouse.read, (FACT_ORDER, DIM_USER, DIM_PRODUCT, DIM_CATEGORY)
    )
    joined = lookup_join(
        facts, users.select("user_sk", "user_id", *USER_ATTRIBUTES), "user_sk"
    )
    joined = lookup_join(
        joined,
        products.select("product_sk", "product_id", *PRODUCT_ATTRIBUTES),
        "product_sk",
    )
    return _select_wide_columns(joined, categories)


def star_join_as_of(
    orders: DataFrame, users: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the ``star_join`` output from raw orders and version periods, without assigning surrogate keys."""
    joined = lookup_as_of(
        filter_valid_orders(orders), users, "user_id", *USER_ATTRIBUTES
    )
    return _select_wide_columns(
        lookup_as_of(joined, products, "product_id", *PRODUCT_ATTRIBUTES), categories
    )


def _select_wide_columns(joined: DataFrame, categories: DataFrame) -> DataFrame:
    order_columns = ("dt", "order_id", "order_amount", "order_status")
    projected = joined.select(
        *order_columns, "user_id", *USER_ATTRIBUTES, "product_id", *PRODUCT_ATTRIBUTES
    )
    return with_category_labels(projected, categories)
