"""Command-line interface. A location can be any path that Spark can write to."""

from __future__ import annotations

import argparse
import importlib
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    compaction,
    end_to_end,
    generation,
    loading,
    models,
    quarantine,
    refresh,
    reports,
    seeding,
)
from footfall.runtime import build_session, tidy_job
from footfall.sources.database import Database
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store
from footfall.sources.warehouse import Warehouse

# A command returns True if it completed but found data quality problems.
Command = Callable[[SparkSession, Namespace], bool | None]


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"footfall.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(
            f"there is no query {name} in footfall.queries"
        ) from exc


_ARGUMENTS = {
    "warehouse": {"help": "location of the warehouse"},
    "data": {"help": "folder of input tables, such as incoming_events.parquet"},
    "output": {"help": "location to write to"},
    "question": {
        "help": "a SELECT over the models and the tables users, events and orders"
    },
    "model": {"choices": list(models.MODELS)},
    "name": {
        "type": _resolve_query,
        "help": "module and function in footfall.queries, such as activity.daily_kpis",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the time to take for now (default: the real one)",
    },
    "--users": {
        "type": int,
        "default": 2000,
        "help": "how many users to make (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": 42,
        "help": "seed of all random draws (default: %(default)s)",
    },
    "--guarded": {
        "action": "store_true",
        "help": "create tables that refuse unknown users and negative amounts",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set faulty rows aside instead of rejecting their batch",
    },
}


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


def _show_all(results: Mapping[str, DataFrame], args: Namespace) -> None:
    for name, df in results.items():
        print(name)
        _show(df, args)


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse or exit. A mistyped location would otherwise read as empty tables that pass every check."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.version == 0:
        raise SystemExit(f"There is no warehouse at {warehouse.location}.")
    return warehouse


def _any_failed(check_results: DataFrame, args: Namespace) -> bool:
    _show(check_results, args)
    return not check_results.where("NOT passed").isEmpty()


def _create(spark: SparkSession, args: Namespace) -> None:
    """Create the three tables unless they exist."""
    Warehouse(spark, args.warehouse).create()


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Load a demo shop of five users."""
    seeding.load_relative(
        Warehouse(spark, args.warehouse), seeding.build_demo_tables(spark), args.clock
    )


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Add a batch of generated users, events and orders."""
    generation.add_synthetic_batch(
        Warehouse(spark, args.warehouse), args.users, args.clock, args.seed
    )


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Load the incoming batches from a folder. Exits with 1 if a batch is rejected."""
    warehouse = Warehouse(spark, args.warehouse)
    incoming = Dataset(spark, args.data).offered
    if args.quarantine:
        _show(
            quarantine.load_with_quarantine(warehouse, incoming)
            .groupBy("table_name", "outcome")
            .count(),
            args,
        )
        return False
    return not all(
        outcome.committed for outcome in loading.load_batches(warehouse, incoming)
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored daily KPIs, sessions and retention."""
    warehouse = _open_existing_warehouse(spark, args)
    for refresh_table in (
        refresh.refresh_daily_kpis,
        refresh.refresh_sessions,
        refresh.refresh_retention,
    ):
        refresh_table(warehouse)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write and show the standard reports and those built on the models."""
    warehouse = _open_existing_warehouse(spark, args)
    output = Store(spark, args.output)
    models.publish_models(warehouse)
    _show_all(
        reports.write_standard_reports(warehouse.tables(), output)
        | models.write_model_reports(output),
        args,
    )


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """Show row counts and date ranges of tables and models, the mature cohorts and any invalid cohorts."""
    models.publish_models(_open_existing_warehouse(spark, args))
    _show_all(models.build_model_checks(spark, args.clock and args.clock.date()), args)


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the quality checks and write the offending rows. Exits with 1 if there are any."""
    tables = _open_existing_warehouse(spark, args).tables()
    return _any_failed(
        reports.run_quality_checks(tables, Store(spark, args.output), args.clock), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the published models."""
    _show(
        models.query_models(_open_existing_warehouse(spark, args), args.question), args
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a model to files in key order."""
    models.publish_models(_open_existing_warehouse(spark, args), [args.model])
    models.export_model(Store(spark, args.output), args.model)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the folders written by many small loads, and list those no longer referenced by any table."""
    warehouse = _open_existing_warehouse(spark, args)
    compaction.compact(warehouse)
    print(*compaction.find_unreferenced_folders(warehouse), sep="\n")


def _push(spark: SparkSession, args: Namespace) -> None:
    """Copy new rows to the PostgreSQL database named by the PG* variables."""
    replace(Database.from_environment(spark), guarded=args.guarded).write(
        _open_existing_warehouse(spark, args).tables()
    )


def _pull(spark: SparkSession, args: Namespace) -> None:
    """Copy new rows from the PostgreSQL database named by the PG* variables."""
    Warehouse(spark, args.warehouse).fill(Database.from_environment(spark).tables())


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run create, load, report and check end to end. Exits with 1 if a batch is rejected or a check fails."""
    results = end_to_end.run_warehouse(
        Dataset(spark, args.data), args.output, args.clock
    )
    _show(results.channel_conversion, args)
    return _any_failed(results.verdicts, args) or not all(
        outcome.committed for outcome in results.batches
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    _show(args.name(spark, args.data), args)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "create": (_create, ["warehouse"]),
    "seed": (_seed, ["warehouse", "--clock"]),
    "generate": (_generate, ["warehouse", "--users", "--clock", "--seed"]),
    "load": (_load, ["warehouse", "data", "--quarantine"]),
    "refresh": (_refresh, ["warehouse"]),
    "report": (_report, ["warehouse", "output"]),
    "inspect": (_inspect, ["warehouse", "--clock"]),
    "check": (_check, ["warehouse", "output", "--clock"]),
    "sql": (_sql, ["warehouse", "question"]),
    "export": (_export, ["warehouse", "model", "output"]),
    "compact": (_compact, ["warehouse"]),
    "push": (_push, ["warehouse", "--guarded"]),
    "pull": (_pull, ["warehouse"]),
    "run": (_run, ["data", "output", "--clock"]),
    "query": (_query, ["name", "data"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Product analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master (default: as Spark is configured)"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=100,
        help="how many rows to show (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = build_session(args.master)
    with tidy_job(spark):
        return 1 if args.command(spark, args) else 0
