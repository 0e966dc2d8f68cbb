"""Utilities for running Python on executors over Arrow batches with bounded memory."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.files import get_fs_and_path
from tillhouse.llm.columns import make_temp_column_name
from tillhouse.scratch import create_scratch_dir

# Processing a text takes many times its size in memory, so Arrow batches are split to about this many bytes.
_BATCH_SIZE = 2 << 20
_CONVERSION_BATCH_ROWS = 256


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The library was submitted as an archive, which Spark already distributes.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{create_scratch_dir(spark, 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[Iterator[list]], Iterator[Iterable[tuple]]],
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns with the same names.

    ``compute`` is called once per task. It receives batches of ``source`` values, which must be non-null
    bytes or arrays, and yields one result batch per input batch, with one tuple per value.
    """
    ship_library(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in compute(
            chain.from_iterable(batch_by_size(_values(batch)) for batch in batches)
        ):
            yield pa.array(list(results), arrow_type)
            pa.default_memory_pool().release_unused()

    # The inline generator blocks predicate pushdown, so filtering on a result does not evaluate the UDF twice.
    temp_col = make_temp_column_name(df, "source")
    input_df = df.withColumn(temp_col, source).drop(*result_type.names)
    return input_df.select("*", F.inline(F.array(compute_udf(temp_col)))).drop(temp_col)


def _values(batch: pa.Array) -> Iterator:
    for start in range(0, len(batch), _CONVERSION_BATCH_ROWS):
        yield from batch.slice(start, _CONVERSION_BATCH_ROWS).to_numpy(
            zero_copy_only=False
        )


def batch_by_size(
    values: Iterable, size: int = _BATCH_SIZE, size_fn: Callable[[Sized], int] = len
) -> Iterator[list]:
    """Yield consecutive batches of ``values``, flushing each once its total size reaches or exceeds ``size``."""
    batch, total_size = [], 0
    for value in values:
        batch.append(value)
        total_size += size_fn(value) + 1
        if total_size >= size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def split_words(texts: Sequence[str]) -> pa.ListArray:
    """Split each text on ASCII whitespace. The first and last tokens may be empty."""
    return pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))


class WordCache:
    """Caches a bytes result per distinct word, since most words in a text have been seen before.

    ``compute`` receives cache misses in sorted order. Above ``max_bytes``, the least frequently used words are evicted.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def join(self, texts: pa.ListArray) -> list[bytes]:
        """Return the concatenated per-word results for each tokenized text."""
        while (
            len(self._words)
            and self._words.nbytes + self._results.nbytes > self._max_bytes
        ):
            self._keep_most_used()
        words = texts.flatten().dictionary_encode()
        # The extra last element is a dummy slot for cached words that are absent from this batch.
        cache_idx = np.full(len(words.dictionary) + 1, -1)
        cache_idx[
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_idx[:-1] < 0)
        if len(misses):
            misses = misses[pc.sort_indices(words.dictionary.take(misses)).to_numpy()]
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._learn(words.dictionary.take(misses))
        self._uses[cache_idx[:-1]] += 1
        results = self._results.take(cache_idx[:-1]).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, results),
            pa.scalar(b"", results.type),
        ).tolist()

    def _learn(self, words: pa.Array) -> None:
        results = pa.array(
            self._compute(words.to_numpy(zero_copy_only=False).tolist()),
            self._results.type,
        )
        self._words, self._results = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._results, results])
        self._uses = np.append(self._uses, np.zeros(len(words), np.int32))

    def _keep_most_used(self) -> None:
        top_idx = np.sort(
            np.argsort(-self._uses, kind="stable")[: len(self._uses) * 2 // 3]
        )
        self._words, self._results, self._uses = (
            self._words.take(top_idx),
            self._results.take(top_idx),
            self._uses[top_idx],
        )
