"""Bloom filter joins that avoid shuffling wide rows when few of them match the lookup table.

The table's join keys are aggregated into a fixed-size blocked Bloom filter, and only the filter is
broadcast. Rows that it rejects stay in their input partitions, and the rest go through a regular exact
join. Beyond about ten million keys the filter saturates and false positives increase; results do not change.

The table is scanned more than once, so it should be materialized. Its first column is the join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import make_temp_column_name

# Maximum number of rows in the Bloom filter. Each row holds two longs: a word index and a bitmask.
_FILTER_WORDS = 1 << 20


def semi_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``table``."""
    _, candidates_df = split_by_bloom_filter(rows, key, table)
    return _join(candidates_df, key, table.select(table.columns[0]), "left_semi")


def anti_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or not in ``table``."""
    unmatched_df, candidates_df = split_by_bloom_filter(rows, key, table)
    return unmatched_df.union(
        _join(candidates_df, key, table.select(table.columns[0]), "left_anti")
    )


def left_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``table`` onto ``rows``, replacing columns of the same names."""
    value_fields = table.schema.fields[1:]
    unmatched_df, candidates_df = split_by_bloom_filter(
        rows.drop(*(field.name for field in value_fields)), key, table
    )
    null_cols = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in value_fields
    )
    return unmatched_df.select("*", *null_cols).union(
        _join(candidates_df, key, table, "left")
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by ``key`` into definite non-matches and possible matches in ``table``, shuffling neither."""
    index_col = make_temp_column_name(rows, "word")
    bitmask_col = make_temp_column_name(rows, "bits")
    word_index, bitmask = _get_bloom_position(table[0])
    bloom_filter = F.broadcast(
        table.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(bitmask).alias(bitmask_col)
        )
    )
    word_index, bitmask = _get_bloom_position(key.cast(table.schema[0].dataType))
    might_contain = (F.col(index_col) == word_index) & (
        F.col(bitmask_col).bitwiseAND(bitmask) == bitmask
    )
    return rows.join(bloom_filter, might_contain, "left_anti"), rows.join(
        bloom_filter, might_contain, "left_semi"
    )


def _get_bloom_position(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for ``key`` and a bitmask of three hashed positions in that word."""
    key_hash = F.xxhash64(key)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return key_hash.bitwiseAND(_FILTER_WORDS - 1), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def _join(rows: DataFrame, key: Column, table: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to ``table``. Each side gets its own shuffle, so adaptive execution can split a skewed key."""
    key_col = make_temp_column_name(rows, "key")
    return rows.join(
        table.withColumnRenamed(table.columns[0], key_col), key == F.col(key_col), how
    ).drop(key_col)
