"""Build and load the category, user and product dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Span
from tillhouse.operators.hierarchy import ROOT_PARENT
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.latest import (
    deduplicate_daily_loads,
    repartition_loads_by_key,
    deduplicate_by_precedence,
)
from tillhouse.operators.numbering import running_total
from tillhouse.operators.versions import (
    merge_versions,
    build_initial_versions,
    build_version_history,
)
from tillhouse.schema import (
    DIM_CATEGORY,
    DIM_PRODUCT,
    DIM_USER,
    NO_PARENT,
    ODS_PRODUCT,
    ODS_USER,
    UNKNOWN_CATEGORY,
    Table,
    VersionedTable,
)
from tillhouse.scratch import scratch_scope
from tillhouse.session import run_in_parallel, load_settings
from tillhouse.sources.layout import conform_to_schema
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse

_PRODUCT_STATE_COLUMNS = (
    "product_id",
    "product_name",
    "category_id",
    "category_name",
    "brand",
    "price",
    "dt",
)


def flatten_category_tree(tree: DataFrame) -> DataFrame:
    """Flatten ``(root_no, root_name, children)`` rows into category rows, assigning ids in depth-first order."""
    with_counts = tree.withColumn(
        "row_cnt", 1 + F.coalesce(F.array_size("children"), F.lit(0))
    )
    root_id = F.col("running_total") - F.col("row_cnt") + 1
    node_names = F.concat(F.array("root_name"), F.coalesce("children", F.array()))
    nodes = running_total(with_counts, ["root_no"], "row_cnt").select(
        root_id.alias("root_id"),
        F.posexplode(node_names).alias("place", "category_name"),
    )
    return nodes.select(
        (F.col("root_id") + F.col("place")).alias("category_id"),
        "category_name",
        F.when(F.col("place") == 0, ROOT_PARENT)
        .otherwise(F.col("root_id"))
        .alias("parent_id"),
    )


def build_category_dimension(snapshot: DataFrame) -> DataFrame:
    """Add parent names and levels to a category snapshot, without deduplicating or dropping rows."""
    parents = snapshot.select(
        F.col("category_id").alias("parent_id"),
        F.col("category_name").alias("parent_name"),
    )
    categories = lookup_join(snapshot, parents, "parent_id", "left").withColumns(
        {
            "category_sk": F.col("category_id"),
            "parent_name": _parent_label(),
            "level": F.when(F.col("parent_id") == ROOT_PARENT, 1).otherwise(2),
        }
    )
    return conform_to_schema(categories, DIM_CATEGORY)


def with_category_labels(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name`` and ``parent_name`` from a category snapshot, without duplicating or dropping rows."""
    snapshot = categories.select("category_id", "category_name", "parent_id")
    labels = build_category_dimension(
        deduplicate_by_precedence(snapshot, ["category_id"])
    )
    labelled = lookup_join(
        df,
        labels.select("category_id", "category_name", "parent_name"),
        "category_id",
        "left",
    )
    return labelled.withColumns(
        {"category_name": _category_label(), "parent_name": _parent_label()}
    )


def build_initial_user_dimension(snapshot: DataFrame) -> DataFrame:
    """Build the initial user dimension with one current version per snapshot row, without deduplicating."""
    return conform_to_schema(
        build_initial_versions(snapshot, DIM_USER.surrogate), DIM_USER
    )


def build_initial_product_dimension(
    snapshot: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the initial product dimension with one current version per snapshot row and matching category row."""
    joined = lookup_join(
        snapshot,
        categories.select("category_id", "category_name"),
        "category_id",
        "left",
    )
    states = joined.withColumn("category_name", _category_label()).select(
        *_PRODUCT_STATE_COLUMNS
    )
    return conform_to_schema(
        build_initial_versions(states, DIM_PRODUCT.surrogate), DIM_PRODUCT
    )


def with_category_name(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each product's category name from the same load date."""
    category_names = categories.groupBy("category_id", "dt").agg(
        F.max("category_name").alias("category_name")
    )
    joined = lookup_join(products, category_names, ["category_id", "dt"], "left")
    return joined.withColumn("category_name", _category_label()).select(
        *_PRODUCT_STATE_COLUMNS
    )


def get_dimension_states(dimension: VersionedTable, raw: RawTables) -> DataFrame:
    """Return the state of each user or product per load, using the dimension's columns."""
    states = deduplicate_daily_loads(
        raw.read(_get_source_table(dimension)), dimension.key
    )
    return (
        with_category_name(states, raw.categories)
        if dimension == DIM_PRODUCT
        else states
    )


def build_dimension_history(dimension: VersionedTable, raw: RawTables) -> DataFrame:
    """Build the dimension's full SCD Type 2 history from all loads."""
    source = _get_source_table(dimension)
    loads = repartition_loads_by_key(raw.read(source), dimension.key)
    states = get_dimension_states(
        dimension,
        RawTables(lambda table: loads if table == source else raw.read(table)),
    )
    return conform_to_schema(
        build_version_history(states, dimension.key, dimension.surrogate), dimension
    )


def publish_history(
    warehouse: Warehouse, dimension: VersionedTable, raw: RawTables
) -> Span:
    """Rebuild a stored dimension from all loads in ``raw`` and return their date range."""
    with scratch_scope(warehouse.spark), load_settings(warehouse.spark):
        load_range = raw.span(_get_source_table(dimension))
        warehouse.publish(
            dimension, build_dimension_history(dimension, raw), as_of=load_range.last
        )
    return load_range


def rebuild_dimension_histories(warehouse: Warehouse, raw: RawTables) -> None:
    """Rebuild the user and product dimensions in parallel."""
    run_in_parallel(
        warehouse.spark,
        (
            partial(publish_history, warehouse, table, raw)
            for table in (DIM_USER, DIM_PRODUCT)
        ),
    )


def merge_history(
    warehouse: Warehouse, dimension: VersionedTable, raw: RawTables
) -> Span:
    """Merge all loads in ``raw`` into a stored dimension and return their date range."""
    load_range = raw.span(_get_source_table(dimension))
    merge_dimension(
        warehouse, dimension, get_dimension_states(dimension, raw), load_range
    )
    return load_range


def merge_dimension(
    warehouse: Warehouse, dimension: VersionedTable, states: DataFrame, load_range: Span
) -> None:
    """Merge ``states`` into a stored dimension. Readers see the previous data until the merge succeeds."""
    if not load_range.length:
        return
    with scratch_scope(warehouse.spark), load_settings(warehouse.spark):
        merged = merge_versions(
            warehouse.read(dimension),
            states,
            dimension.key,
            dimension.surrogate,
            load_range.first,
        )
        warehouse.publish(
            dimension,
            merged,
            as_of=max(load_range.last, warehouse.as_of(dimension) or load_range.last),
        )


def _get_source_table(dimension: VersionedTable) -> Table:
    return ODS_PRODUCT if dimension == DIM_PRODUCT else ODS_USER


def _category_label() -> Column:
    return F.coalesce("category_name", F.lit(UNKNOWN_CATEGORY))


def _parent_label() -> Column:
    return F.coalesce("parent_name", F.lit(NO_PARENT))
