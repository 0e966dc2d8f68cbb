"""The command line: ``python -m tillhouse COMMAND``, or ``spark-submit`` with ``tillhouse/__main__.py``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.days import ALL_DAYS, Span, filter_by_day, resolve_date_range, run_date
from tillhouse.plans.backfill import backfill, replay_loads
from tillhouse.plans.facts import star_join
from tillhouse.plans.nightly import Source, daily_load, first_load
from tillhouse.plans.quarantine import replay_quarantine
from tillhouse.plans.repair import repair_history
from tillhouse.plans.restatement import ORDER_STATE
from tillhouse.quality.dimensions import find_integrity_violations
from tillhouse.quality.gate import LOAD_GATE, run_load_gate
from tillhouse.quality.layers import reconcile_warehouse
from tillhouse.quality.rules import QUALITY_REPORT
from tillhouse.schema import (
    DIM_PRODUCT,
    DIM_USER,
    LIVE_FACTS,
    ODS_ORDER,
    ODS_USER,
    QUARANTINE,
    RELEASED,
    TABLES,
)
from tillhouse.session import create_session
from tillhouse.sources.compaction import TARGET_FILE_BYTES, compact
from tillhouse.sources.database import SourceDatabase
from tillhouse.sources.export import export_csv
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.raw import RawTables
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import activity, loads, order_state, sinks, unpaid

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("sources", "plans", "quality", "reports", "streaming", "models")

# Each continuous job, with the table whose extracts it reads.
_STREAMS = {
    "landing": (ODS_ORDER, loads.land_orders),
    "users": (ODS_USER, loads.maintain_user_dimension),
    "facts": (ODS_ORDER, loads.append_facts),
    "kpis": (ODS_ORDER, partial(order_state.maintain_orders, with_kpis=True)),
    "unpaid": (ODS_ORDER, unpaid.watch_payments),
    "sliding-sales": (ODS_ORDER, activity.track_sliding_sales),
    "sessions": (ODS_ORDER, activity.track_sessions),
}
_TABLES = {
    table.name: table
    for table in (
        *TABLES,
        *(QUARANTINE, RELEASED, QUALITY_REPORT, LOAD_GATE, ORDER_STATE),
        *(
            LIVE_FACTS,
            loads.LIVE_QUARANTINE,
            order_state.LIVE_ORDERS,
            order_state.LIVE_KPI,
            unpaid.PAYMENT_ALERTS,
        ),
        *(activity.SLIDING_SALES, activity.SESSIONS),
    )
}
_DIMENSIONS = {"user": DIM_USER, "product": DIM_PRODUCT}


def discover_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module, by name."""
    modules = (
        importlib.import_module(f"tillhouse.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.command(create_session(), options) or 0


def _create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the layers and tables that are absent."""
    warehouse = _get_warehouse(spark, options).create()
    if options.reset:
        warehouse.reset()


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Take one day through all four layers, print the results of its checks, and exit with 1 if it did not pass."""
    load = first_load if options.first else daily_load
    report = load(_get_warehouse(spark, options), _source(options), options.date)
    print(json.dumps(asdict(report), ensure_ascii=False))
    return 0 if report.passed else 1


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all history, or a range of days, from the raw layer."""
    rebuild = replay_loads if options.by_load_date else backfill
    raw = RawTables.from_parquet(spark, options.data) if options.data else None
    rebuild(_get_warehouse(spark, options), raw, options.start, options.end)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn quarantined rows whose user and product have come into facts, and print the days that gain any."""
    print(json.dumps(replay_quarantine(_get_warehouse(spark, options), options.date)))


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Splice late loads from the raw layer into a dimension's history, and re-key what refers to it."""
    repair_history(_get_warehouse(spark, options), _DIMENSIONS[options.dimension])


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold a table's upserts in, merge the small files of its days, and print the days that were rewritten."""
    span = resolve_date_range(options.start, options.end)
    print(
        json.dumps(
            compact(
                _get_warehouse(spark, options),
                _TABLES[options.name],
                span,
                options.file_bytes,
            )
        )
    )


def _gate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Judge loaded days again, by default yesterday, and exit with 1 if any does not pass."""
    last = run_date(options.end)
    verdicts = run_load_gate(
        _get_warehouse(spark, options),
        resolve_date_range(options.start, last, Span(last, last)),
    )
    verdicts.orderBy("passed", "dt").show(truncate=False)
    return 0 if verdicts.filter("NOT passed").isEmpty() else 1


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a continuous job on the CSV extracts that arrive in an inbox."""
    warehouse = _get_warehouse(spark, options)
    table, build = _STREAMS[options.job]
    job = build(warehouse, loads.arriving_extracts(spark, table, options.inbox))
    if options.every:
        sinks.start(spark, job.trigger(processingTime=options.every)).awaitTermination()
    else:
        sinks.run_until_caught_up(spark, job)


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show stale partitions and broken dimension histories, and exit with 1 if there are any."""
    warehouse = _get_warehouse(spark, options)
    checks = [
        find_integrity_violations(warehouse.read(dimension), dimension)
        for dimension in (DIM_USER, DIM_PRODUCT)
    ]
    checks.append(reconcile_warehouse(warehouse, ALL_DAYS).filter("NOT agrees"))
    findings = [faults for faults in checks if not faults.isEmpty()]
    for faults in findings:
        faults.show(truncate=False)
    return 1 if findings else 0


def _table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or export a stored table, or one day of it."""
    table = _TABLES[options.name]
    rows = _get_warehouse(spark, options).read(table)
    _show_or_export(
        (
            filter_by_day(rows, options.date)
            if options.date and table.partitioned
            else rows
        ),
        options,
    )


def _star(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or export the stored facts, or one day of them, joined to their dimensions."""
    wide = star_join(_get_warehouse(spark, options))
    _show_or_export(
        filter_by_day(wide, options.date) if options.date else wide, options
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or export the result of a query."""
    _show_or_export(discover_queries()[options.name](spark, options.data), options)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _source(options: argparse.Namespace) -> Source | None:
    if options.jdbc_url:
        properties = (
            json.loads(options.jdbc_properties.read_text())
            if options.jdbc_properties
            else {}
        )
        change_times = dict.fromkeys(options.incremental, options.change_time)
        return SourceDatabase(options.jdbc_url, properties, change_times=change_times)
    return Extracts(options.extracts) if options.extracts else None


def _show_or_export(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        export_csv(rows, options.csv, options.date)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A layered data warehouse for an online shop."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    stored, dated, ranged, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="root folder of the warehouse",
    )
    stored.add_argument("--prefix", default="", help="prefix of its database names")
    dated.add_argument(
        "--date", type=run_date, help="yyyy-MM-dd; loads take yesterday by default"
    )
    ranged.add_argument("--start", type=run_date, help="first day, yyyy-MM-dd")
    ranged.add_argument("--end", type=run_date, help="last day")
    output.add_argument(
        "--csv",
        metavar="FOLDER",
        help="export all rows there instead of showing the first",
    )

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(_create, stored).add_argument(
        "--reset", action="store_true", help="empty all but the raw tables"
    )

    load = add(_load, stored, dated)
    load.add_argument(
        "--first",
        action="store_true",
        help="fill an empty warehouse without deduplicating dimensions",
    )
    source = load.add_mutually_exclusive_group()
    source.add_argument(
        "--extracts",
        metavar="PATTERN",
        help="CSV files, such as /drop/{day}/biz_{table}*.csv",
    )
    source.add_argument("--jdbc-url", metavar="URL", help="source database")
    load.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="JSON object of connection properties",
    )
    load.add_argument(
        "--incremental",
        nargs="+",
        default=[],
        choices=_DIMENSIONS,
        help="import only their changes",
    )
    load.add_argument(
        "--change-time",
        default="update_time",
        metavar="COLUMN",
        help="where those record a change",
    )

    rebuild = add(_backfill, stored, ranged)
    rebuild.add_argument(
        "--data", metavar="FOLDER", help="read the raw tables from Parquet files there"
    )
    rebuild.add_argument(
        "--by-load-date",
        action="store_true",
        help="count rows as the nightly load does",
    )

    stream = add(_stream, stored)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="holds one dt=yyyy-MM-dd folder per day",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '1 minute'; else stop when done",
    )

    compaction = add(_compact, stored, ranged)
    compaction.add_argument("name", choices=_TABLES, metavar="TABLE")
    compaction.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="target size of a file",
    )

    add(_release, stored, dated)
    add(_repair, stored).add_argument("dimension", choices=_DIMENSIONS)
    add(_gate, stored, ranged)
    add(_audit, stored)
    add(_star, stored, dated, output)
    add(_table, stored, dated, output).add_argument(
        "name", choices=_TABLES, metavar="TABLE"
    )

    query = add(_query, dated, output)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="a warehouse, or Parquet copies of its inputs",
    )
    commands.add_parser("list", help="List the queries.").set_defaults(command=None)
    return parser
