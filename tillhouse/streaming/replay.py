"""Replay stored loads through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.days import Span
from tillhouse.scratch import create_scratch_dir
from tillhouse.session import default_settings
from tillhouse.streaming.sinks import run_until_caught_up

_ROWS_PER_TASK = 10_000_000
_MAX_ROWS_PER_BATCH = 500_000_000


def iter_replay_batches(
    df: DataFrame, max_rows: int = _MAX_ROWS_PER_BATCH
) -> Iterator[DataFrame]:
    """Yield ``df`` in batches as a new job would receive it: first the backlog, then the latest load.

    The backlog is yielded in date order, with as many loads per batch as fit in ``max_rows``. A load is never split.
    """
    row_counts = dict(df.groupBy("dt").count().collect())
    batch_days: list[str] = []
    for day in sorted(row_counts):
        if batch_days and (
            day == max(row_counts)
            or sum(map(row_counts.get, [*batch_days, day])) > max_rows
        ):
            yield df.filter(Span.around(batch_days).covers())
            batch_days = []
        batch_days.append(day)
    yield df.filter(Span.around(batch_days).covers())


def replay(df: DataFrame, job: Callable[[DataFrame], DataStreamWriter]) -> None:
    """Stream ``df`` through ``job``, stopping after each replay batch and resuming from the checkpoint."""
    spark = df.sparkSession
    inbox = create_scratch_dir(spark, "inbox")
    row_cnt = df.count()
    # The state partition count is fixed on the first run, so size it for the input instead of using the default 200.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_cnt // _ROWS_PER_TASK
    )
    rows_per_file = row_cnt // num_partitions + 1
    for batch_df in iter_replay_batches(df):
        batch_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            inbox, mode="append"
        )
        with default_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            run_until_caught_up(
                spark, job(spark.readStream.schema(df.schema).parquet(inbox))
            )
