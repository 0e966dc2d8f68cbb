"""Streaming sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse import files
from tillhouse.schema import Table
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import default_settings, load_settings
from tillhouse.sources.generations import Generations
from tillhouse.sources.layout import encode_for_storage, file_format, file_options
from tillhouse.sources.warehouse import Warehouse

STREAM_SETTINGS = {
    # State is kept on disk, since it can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output depends on the watermark advancing, so state eviction can wait for the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    with default_settings(spark, STREAM_SETTINGS):
        return writer.start()


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run the streaming query until it has processed all available data, then stop it."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


def append_to(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    route_batch: Callable[[DataFrame], Mapping[Table, DataFrame]] | None = None,
) -> DataStreamWriter:
    """Append each row exactly once, to ``table`` or to the target tables returned by ``route_batch``.

    Each micro-batch's files are staged, committed with a single marker, then moved into their partitions. A retry
    finds the marker and moves only the remaining files. Partitions stay plain directories that batch jobs can replace.
    """
    spark = warehouse.spark
    checkpoint = warehouse.checkpoint(table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging = Generations(spark, f"{checkpoint}/batch-{batch_id}")
        if not files.exists(spark, staging.folder):
            files.claim(spark, staging.folder)
        with scratch_scope(spark), load_settings(spark):
            outputs = (
                route_batch(materialize(batch_df, spark))
                if route_batch
                else {table: batch_df}
            )
            if not staging.published():
                staging.publish(partial(_write_staged_tables, outputs))
        for target in outputs:
            _promote_staged_files(
                warehouse, target, f"{staging.current()}/{target.name}"
            )
        files.remove_own(spark, f"{checkpoint}/batch-{batch_id - 1}")

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def for_each_batch(
    warehouse: Warehouse,
    table: Table,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Call ``batch_handler`` with each micro-batch's new or updated rows, materialized so they can be reused."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(materialize(batch_df, warehouse.spark))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.checkpoint(table)
    )
    return writer.foreachBatch(process_batch)


def _write_staged_tables(parts: Mapping[Table, DataFrame], folder: str) -> None:
    for table, df in parts.items():
        writer = (
            encode_for_storage(df, table)
            .write.format(file_format(table))
            .options(**file_options(table))
        )
        writer.partitionBy("dt").save(f"{folder}/{table.name}")


def _promote_staged_files(warehouse: Warehouse, table: Table, staging_dir: str) -> None:
    spark = warehouse.spark
    location = warehouse.location(table)
    warehouse.settle(table)
    for partition_dir in files.list_data_files(spark, staging_dir):
        files.make_folder(spark, f"{location}/{partition_dir}")
        for name in files.list_data_files(spark, f"{staging_dir}/{partition_dir}"):
            files.move(
                spark,
                f"{staging_dir}/{partition_dir}/{name}",
                f"{location}/{partition_dir}/{name}",
            )
    warehouse.discover_days(table)
