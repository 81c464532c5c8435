"""The command line: ``python -m ordermart <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ordermart import catalog
from ordermart.analytics import reports
from ordermart.analytics.headline import metrics_from_warehouse
from ordermart.analytics.questions import QUERIES, run_query
from ordermart.plans.append_load import append_delivery
from ordermart.plans.full_load import replace_tables
from ordermart.plans.month_load import reload_month
from ordermart.plans.resumable_load import load_resumably
from ordermart.plans.staging import reset_staging, stage_export
from ordermart.schemas import STAR
from ordermart.session import build_session
from ordermart.sources import csv_files
from ordermart.sources.database import Database
from ordermart.sources.landing import stream_landing_folder
from ordermart.streaming.runtime import await_streams
from ordermart.streaming.warehouse import StreamingWarehouse
from ordermart.warehouse.audit import (
    ConstraintError,
    validate_feed_columns,
    validate_constraints,
)
from ordermart.warehouse.star import reset_warehouse
from ordermart.warehouse.totals import table_totals


def create(args: argparse.Namespace) -> None:
    """Create the eleven tables empty, in place of any that exist."""
    reset_warehouse(_open_warehouse(args), args.namespace)


def load(args: argparse.Namespace) -> None:
    """Rebuild the warehouse from a folder with the eight CSV feeds."""
    warehouse = _open_warehouse(args)
    staged = stage_export(args.csv_dir, warehouse)
    if args.strict:
        validate_feed_columns(staged)
    if args.resume:
        load_resumably(staged, warehouse, args.resume)
    else:
        replace_tables(staged, warehouse)
    if args.empty_staging:
        reset_staging(warehouse)
    _show_warehouse_summary(warehouse, args.namespace)


def append(args: argparse.Namespace) -> None:
    """Add what is new in a folder with some of the CSV feeds."""
    warehouse = _open_warehouse(args)
    feeds = csv_files.list_feeds(warehouse.spark, args.csv_dir)
    if not feeds:
        raise SystemExit(
            f"{args.csv_dir} holds none of {', '.join(csv_files.FILE_NAMES.values())}"
        )
    append_delivery(stage_export(args.csv_dir, warehouse, feeds), warehouse)
    _show_warehouse_summary(warehouse, args.namespace)


def reload(args: argparse.Namespace) -> None:
    """Replace one month of orders, items and reviews from a folder with the eight CSV feeds."""
    warehouse = _open_warehouse(args)
    reload_month(
        stage_export(args.csv_dir, warehouse),
        warehouse,
        args.month.year,
        args.month.month,
    )
    _show_warehouse_summary(warehouse, args.namespace)


def sql(args: argparse.Namespace) -> None:
    """Answer a question in Spark SQL, or a ready-made one, from the saved tables."""
    _write_or_show(
        run_query(
            _open_warehouse(args),
            args.namespace,
            QUERIES.get(args.question, args.question),
        ),
        args,
    )


def watch(args: argparse.Namespace) -> None:
    """Append the CSV files that arrive in a landing folder, which has one subfolder per feed."""
    warehouse = _open_warehouse(args)
    live = StreamingWarehouse(warehouse)
    await_streams(
        live.start(stream_landing_folder(warehouse.spark, args.landing_dir), args.every)
    )
    live.totals().orderBy("table_name").show(truncate=False)


def audit(args: argparse.Namespace) -> None:
    """Check the stored tables' keys, required values and widths, and fail if any is violated."""
    warehouse = _open_warehouse(args)
    validate_constraints(warehouse.spark, warehouse.read_all(STAR), STAR, widths=True)


def report(args: argparse.Namespace) -> None:
    """Write the revenue, category and retention reports from the warehouse."""
    warehouse = _open_warehouse(args)
    reports.write_reports(
        warehouse.spark,
        metrics_from_warehouse(warehouse.read_all(STAR)),
        args.report_dir,
    )


def jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for package in catalog.PACKAGES:
        print(package)
        for name, job in catalog.get_package_jobs(package).items():
            print(f"  {name:30}{inspect.getdoc(job).splitlines()[0]}")


def run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet input tables."""
    job = catalog.get_all_jobs()[args.job]
    options = {"target_dir": args.target_dir} if args.target_dir else {}
    if options and "target_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} stores no tables; use --output to keep its result"
        )
    _write_or_show(job(build_session(), args.source_dir, **options), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ordermart", description="Load and analyse an online shop's order data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    creating = command(create, "warehouse_dir")
    loading = command(load, "csv_dir", "warehouse_dir")
    loading.add_argument(
        "--strict",
        action="store_true",
        help="fail on a missing value, overlong text or invalid time",
    )
    loading.add_argument(
        "--empty-staging",
        action="store_true",
        help="empty the staging tables afterwards",
    )
    loading.add_argument(
        "--resume",
        metavar="LOAD_ID",
        help="save table by table; reuse the id only to resume",
    )
    appending = command(append, "csv_dir", "warehouse_dir")
    reloading = command(reload, "csv_dir", "warehouse_dir")
    reloading.add_argument(
        "month",
        type=lambda text: date.fromisoformat(f"{text}-01"),
        help="such as 2024-11",
    )
    for storing in (creating, loading, appending, reloading):
        storing.add_argument(
            "--namespace", help="also register the tables in this SQL database"
        )
    asking = command(sql, "warehouse_dir")
    asking.add_argument("question", help=f"SQL text, or one of {', '.join(QUERIES)}")
    asking.add_argument(
        "--namespace",
        default="ordermart",
        help="the SQL database to register the tables in",
    )
    watching = command(watch, "landing_dir", "warehouse_dir")
    watching.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at this interval, such as '1 minute'",
    )
    command(audit, "warehouse_dir")
    command(report, "warehouse_dir", "report_dir")
    command(jobs)
    running = command(run)
    running.add_argument("job", choices=catalog.get_all_jobs(), metavar="job")
    running.add_argument("source_dir")
    running.add_argument(
        "--target-dir", help="where a job that stores tables keeps them"
    )
    for answering in (asking, running):
        answering.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        answering.add_argument(
            "--rows", type=int, default=30, help="how many rows to show"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        args.action(args)
    except ConstraintError as error:
        raise SystemExit(f"Constraints are violated:\n{error}") from error
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _open_warehouse(args: argparse.Namespace) -> Database:
    return Database(build_session(), args.warehouse_dir)


def _show_warehouse_summary(warehouse: Database, namespace: str | None) -> None:
    if namespace:
        warehouse.register(namespace, STAR)
    table_totals(warehouse).orderBy("table_name").show(truncate=False)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
