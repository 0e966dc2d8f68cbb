"""Parse raw strings into typed values. Malformed input becomes null instead of failing the load.

Spark's built-in casts are lenient: they accept ``2024`` as a timestamp and ``1e3`` as a decimal. Each
parser therefore validates the format with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import NULL_TEXT

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a ``TIMESTAMP_NTZ`` in strict ``yyyy-MM-dd HH:mm:ss`` format. Invalid values are null."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``. Decimals are rounded half up; malformed or out-of-range values are null."""
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return parse_time(text)
    pattern = _DECIMAL_PATTERN if data_type.startswith("decimal") else _INTEGER_PATTERN
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def null_if_missing(field: Column) -> Column:
    """Convert a CSV field to null if it is empty or equals the null marker."""
    return F.when(~field.isin("", NULL_TEXT), field)
