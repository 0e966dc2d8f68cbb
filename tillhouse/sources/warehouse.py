"""Warehouse storage: Spark catalog tables under a single root directory.

::

    ROOT/ods/ods_order/dt=2024-01-01/              raw text, which external tools may also write
    ROOT/dwd/dwd_fact_order/gen-0/dt=2024-01-01/   ORC with Snappy
    ROOT/dwd/dwd_dim_user/gen-7/
    ROOT/dwd/dwd_dim_user/gen-7/_changes/          upserts pending compaction
    ROOT/journal/                                  partition replacements committed but not yet applied

Daily partitions are overwritten in place, while a full overwrite creates a new generation. All state is stored
under the root, so a later session can reopen the warehouse from it alone, with or without a persistent metastore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.days import Span, collect_distinct_days, run_date
from tillhouse.schema import CURATED_TABLES, RAW_TABLES, TABLES, Table
from tillhouse.scratch import create_scratch_dir
from tillhouse.session import run_in_parallel, load_settings
from tillhouse.sources import layout
from tillhouse.sources.changes import ChangeSets
from tillhouse.sources.generations import Generations
from tillhouse.sources.journal import Journal, Replacement
from tillhouse.sources.layout import (
    conform_to_schema,
    build_create_table_sql,
    file_format,
    file_options,
    quote_sql_literal,
)
from tillhouse.sources.raw import RawTables

_RESET = "reset"


class Warehouse:
    """Reads and writes the tables under ``root``. Each table supports only one writer at a time.

    The layers are the databases ``ods``, ``dwd``, ``dws`` and ``ads``. A database name ``prefix`` lets
    several warehouses share one catalog. A table is compacted once ``fold_every`` upserts are pending.
    Of the generations published by this run, only the latest ``keep_generations`` are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        fold_every: int = 16,
        keep_generations: int = 4,
    ):
        if not re.fullmatch(r"\w*", prefix):
            raise ValueError(
                f"a database prefix takes only letters, digits and underscores, got {prefix!r}"
            )
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.prefix = prefix
        self.fold_every = fold_every
        self.keep_generations = keep_generations
        self._registered: dict[Table, str] = {}
        self._journal = Journal(
            spark,
            f"{self.root}/journal",
            lambda table: self.location(table).rpartition("/")[2],
        )

    @classmethod
    def private(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Return a warehouse with a unique database prefix, at ``root`` or in a new scratch directory."""
        return cls(
            spark,
            root or create_scratch_dir(spark, "warehouse"),
            f"w{uuid.uuid4().hex[:12]}_",
        )

    def create(self) -> Warehouse:
        """Create any missing databases and tables, and register their existing partitions."""
        for table in TABLES:
            self.name(table)
        return self

    def reset(self) -> None:
        """Truncate every curated table by starting a new generation. The raw layer is unaffected."""
        for layer in {table.layer for table in CURATED_TABLES}:
            for name in files.list_directory(self.spark, f"{self.root}/{layer}"):
                self._start_afresh(
                    Generations(self.spark, f"{self.root}/{layer}/{name}")
                )
        for table in {*self._registered, *TABLES}:
            self.name(table)

    def clear(self, table: Table) -> None:
        """Truncate one curated table."""
        self._start_afresh(self._generations(table))
        self._register(table)

    def name(self, table: Table) -> str:
        """Return the table's SQL name, registering it on first use or after another session publishes a generation."""
        if self._registered.get(table) != self.location(table):
            self._register(table)
        return self._sql_name(table)

    def location(self, table: Table) -> str:
        """Return the directory containing the table's current data files."""
        return (
            self._folder(table) if table.is_raw else self._generations(table).current()
        )

    def checkpoint(self, table: Table) -> str:
        """Return the checkpoint location of the stream writing to ``table``. Truncating the table starts a new one."""
        return f"{self._folder(table)}/_checkpoint-{self._generations(table).last_marked(_RESET)}"

    def read(self, table: Table) -> DataFrame:
        """Read the table. Unlike plain SQL on its ``name``, this includes changes not yet applied by ``settle``."""
        return self._changes(table).applied_to(self._before_upserts(table))

    def is_used(self, table: Table) -> bool:
        """Return whether the table has been written to since it was created or truncated."""
        return bool(
            files.list_directory(self.spark, self.location(table))
            or self._journal.pending(table)
        )

    @property
    def raw(self) -> RawTables:
        return RawTables(self.read, self.loaded_days)

    def store_raw(self, raw: RawTables) -> None:
        """Copy externally stored loads into the raw layer, overwriting the matching partitions."""
        run_in_parallel(
            self.spark,
            (partial(self.copy_days, table, raw.read(table)) for table in RAW_TABLES),
        )

    def copy_days(self, table: Table, source_df: DataFrame) -> None:
        """Run ``replace_days`` on externally stored data, shuffling only if it is not already clustered by day."""
        self.replace_days(
            table, source_df, clustered=layout.is_clustered_by_day(source_df)
        )

    def days(self, table: Table) -> list[str]:
        """Return the table's registered and pending partition dates, oldest first."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        pending = self._journal.pending(table)
        return sorted(
            {row.partition.removeprefix("dt=") for row in partitions}.union(
                pending.days if pending else ()
            )
        )

    def loaded_days(self, table: Table) -> list[str]:
        """Return the dates of a raw table's non-empty partitions."""
        if self._journal.pending(table):
            return collect_distinct_days(self.read(table))
        partition_dirs = {
            day: f"{self.location(table)}/dt={day}" for day in self.days(table)
        }
        days_with_files = (
            day
            for day, path in partition_dirs.items()
            if files.list_data_files(self.spark, path)
        )
        return [
            day
            for day in days_with_files
            if files.get_directory_size(self.spark, partition_dirs[day])
        ]

    def add_day(self, table: Table, day: str) -> None:
        """Register a daily partition written by an external tool."""
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION (dt = '{run_date(day)}')"
        )
        self.refresh(table)

    def discover_days(self, table: Table) -> None:
        """Register all partition directories that are missing from the catalog."""
        self.spark.catalog.recoverPartitions(self.name(table))

    def refresh(self, table: Table) -> None:
        """Invalidate cached file listings after an external write to the table."""
        self.spark.catalog.refreshTable(self.name(table))

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        days: Iterable[str] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``days``.

        Spark commits the new files only after all of them are written, so a failed job leaves the old data intact.
        A crash during the commit can leave a partition empty until it is rewritten, so use ``replace_together``
        when ``df`` reads from the target table. Set ``clustered`` to skip the shuffle when ``df`` is already
        clustered by day into well-sized partitions.
        """
        self.settle(table)
        self._overwrite(table, df, days, clustered)

    def replace_span(
        self, table: Table, df: DataFrame, date_range: Span, clustered: bool = False
    ) -> None:
        """Overwrite all partitions in ``date_range`` with ``df``."""
        self.replace_days(
            table, df, [day for day in self.days(table) if day in date_range], clustered
        )

    def replace_day(
        self, table: Table, df: DataFrame, day: str, clustered: bool = False
    ) -> None:
        """Overwrite one daily partition with ``df``, even if ``df`` is empty."""
        self.replace_days(table, df.withColumn("dt", F.lit(day)), [day], clustered)

    def replace_together(self, *replacements: Replacement) -> None:
        """Atomically replace partitions of one or more tables. After a crash, either all or none are replaced."""
        for replacement in replacements:
            self.settle(replacement.table)
        self._commit([replacement for replacement in replacements if replacement.days])

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keep: Column | None = None,
        as_of: str | None = None,
    ) -> None:
        """Atomically replace the stored rows whose keys appear in ``df`` with the rows of ``df`` that satisfy ``keep``.

        Only ``df`` is written. The operation is idempotent.
        """
        changes = self._changes(table)
        changes.add(
            df, F.lit(True) if keep is None else keep, as_of or self.as_of(table)
        )
        if len(changes.pending()) >= self.fold_every:
            self.settle(table)

    def settle(self, table: Table) -> None:
        """Finish any interrupted partition replacement, then compact pending upserts into the table's data files."""
        self._finish_replacement(table)
        changes = self._changes(table)
        if not (pending := changes.pending()):
            return
        if table.partitioned:
            days = collect_distinct_days(
                changes.touched_in(self._before_upserts(table))
            )
            self._commit(
                [
                    Replacement(
                        table, self.read(table).filter(F.col("dt").isin(days)), days
                    )
                ]
            )
            changes.mark_folded(pending)
        else:
            self.publish(table, self.read(table), self.as_of(table))

    def publish(self, table: Table, df: DataFrame, as_of: str | None = None) -> None:
        """Atomically overwrite an unpartitioned table. ``as_of`` is the latest load date reflected in ``df``.

        Readers see either the old or the new data, never a mix, and ``df`` may read from the target table.
        """
        writer = (
            conform_to_schema(df, table)
            .write.format(file_format(table))
            .options(**file_options(table))
        )
        self._generations(table).publish(writer.save, as_of)
        self._register(table)
        self._generations(table).expire(self.keep_generations)

    def as_of(self, table: Table) -> str | None:
        """Return the latest load date reflected in the published table."""
        return self._changes(table).as_of() or self._generations(table).as_of()

    def superseded(self, table: Table) -> list[str]:
        """List the table's obsolete generations and change sets. Those from earlier runs require manual cleanup."""
        generations = self._generations(table)
        return (
            generations.before(max(generations.published(), default=0))
            + self._changes(table).superseded()
        )

    def inventory(self) -> DataFrame:
        """Return one row per catalog table with its file format, partitioning, and column and row counts."""

        def describe_table(table: Table) -> DataFrame:
            df = self.read(table)
            details = self._details(table)
            return df.select(
                F.lit(table.layer).alias("layer"),
                F.lit(table.name).alias("table_name"),
                F.lit(details["Provider"].replace("csv", "text")).alias("file_format"),
                F.lit("# Partition Information" in details).alias("is_partitioned"),
                F.lit(len(df.columns)).alias("column_cnt"),
                F.count("*").alias("row_cnt"),
            )

        return reduce(DataFrame.unionByName, map(describe_table, TABLES))

    def _sql_name(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}.{table.name}"

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _generations(self, table: Table) -> Generations:
        return Generations(self.spark, self._folder(table))

    def _details(self, table: Table) -> dict[str, str]:
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._sql_name(table)}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}

    def _changes(self, table: Table) -> ChangeSets:
        return ChangeSets(self.spark, table, self.location(table))

    def _start_afresh(self, generations: Generations) -> None:
        generations.mark(
            _RESET, generations.publish(partial(files.make_folder, self.spark))
        )

    def _before_upserts(self, table: Table) -> DataFrame:
        base_df = layout.decode_from_storage(self.spark.table(self.name(table)), table)
        if pending := self._journal.pending(table):
            return base_df.filter(~F.col("dt").isin(pending.days)).unionByName(
                pending.rows
            )
        return base_df

    def _commit(self, replacements: list[Replacement]) -> None:
        if replacements:
            with load_settings(self.spark), self._journal.committed(replacements):
                run_in_parallel(
                    self.spark,
                    (partial(self._finish_replacement, r.table) for r in replacements),
                )

    def _finish_replacement(self, table: Table) -> None:
        if pending := self._journal.pending(table):
            file_counts = pending.file_counts
            df = (
                layout.repartition_by_file_counts(pending.rows, file_counts)
                if file_counts
                else pending.rows
            )
            self._overwrite(
                table,
                df,
                pending.days,
                clustered=bool(file_counts) or layout.is_clustered_by_day(df),
            )
            self._journal.mark_applied(table)

    def _overwrite(
        self, table: Table, df: DataFrame, days: Iterable[str], clustered: bool
    ) -> None:
        name = self.name(table)
        location = self.location(table)
        old_files = {
            day: files.list_data_files(self.spark, f"{location}/dt={day}")
            for day in days
        }

        df = layout.encode_for_storage(df, table)
        with load_settings(self.spark), (
            nullcontext(df) if clustered else layout.gathered_by_day(df)
        ) as clustered_df:
            clustered_df.write.insertInto(name, overwrite=True)

        # A partition that still has its old files received no rows, so truncate it explicitly.
        empty_query = (
            "SELECT "
            + ", ".join(f"CAST(NULL AS {field.type})" for field in table.fields)
            + " WHERE false"
        )
        for day, file_names in old_files.items():
            if file_names and files.exists(
                self.spark, f"{location}/dt={day}/{file_names[0]}"
            ):
                self.spark.sql(
                    f"INSERT OVERWRITE {name} PARTITION (dt = {quote_sql_literal(day)}) {empty_query}"
                )
        self.refresh(table)

    def _register(self, table: Table) -> None:
        """Create or update the catalog entry so it points to the table's current location."""
        name = self._sql_name(table)
        location = self.location(table)
        catalog_location = (
            self._details(table)["Location"]
            if self.spark.catalog.tableExists(name)
            else None
        )
        if catalog_location not in (None, location) and not catalog_location.startswith(
            f"{self._folder(table)}/gen-"
        ):
            raise ValueError(
                f"{name} belongs to another warehouse, at {catalog_location}; choose another prefix"
            )

        files.make_folder(self.spark, location)
        if catalog_location is None:
            self._declare(table, location)
        elif catalog_location != location and table.partitioned:
            # Partitions keep their own locations, so recreate the table. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {name}")
            self._declare(table, location)
        elif catalog_location != location:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {quote_sql_literal(location)}"
            )
        if table.partitioned and files.exists(self.spark, f"{location}/dt=*"):
            self.spark.catalog.recoverPartitions(name)
        self._registered[table] = location

    def _declare(self, table: Table, location: str) -> None:
        name = self._sql_name(table)
        layer_dir = f"{self.root}/{table.layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{table.layer} LOCATION {quote_sql_literal(layer_dir)}"
        )
        self.spark.sql(build_create_table_sql(table, name, location))
