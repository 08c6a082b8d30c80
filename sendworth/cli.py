"""Customer value analytics for a money-transfer business. Exits with 1 on invalid input or a failed data test."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from sendworth.enrichment.lookups import Lookups
from sendworth.jobs import JOBS
from sendworth.models.marts import MARTS
from sendworth.models.staging import stage
from sendworth.plans.build import (
    PREVIEW_ROWS,
    VIEWS,
    BuildResult,
    build,
    build_summary,
    offer_views,
    preview,
)
from sendworth.plans.dashboard import refresh_dashboard
from sendworth.plans.enrich import enrich_and_export, enrich_files
from sendworth.plans.landing import LandedTables
from sendworth.plans.refresh import refresh
from sendworth.quality.checks import FailedTestsError
from sendworth.session import build_session
from sendworth.sources.invoice_files import read_invoice_folder
from sendworth.sources.scratch import scratch_scope
from sendworth.sources.sheets import read_sheets
from sendworth.sources.tables import MissingColumnsError, read_table
from sendworth.sources.warehouse import MissingTableError, Warehouse, publish_views
from sendworth.streaming.invoices import start_ingest
from sendworth.streaming.runner import read_invoice_stream

log = logging.getLogger("sendworth")

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.command(spark, args)
    except (
        AnalysisException,
        FailedTestsError,
        MissingColumnsError,
        MissingTableError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform raw invoice exports into priced transfers and write them as delimited files."""
    lookups = (
        Lookups.read(spark, args.lookups)
        if args.lookups
        else Lookups.illustrative(spark)
    )
    warehouse = Warehouse(spark, args.warehouse)
    if args.sheets:
        enrich_and_export(
            read_sheets(spark, args.sheets), lookups, args.output, warehouse
        )
    else:
        enrich_files(
            read_invoice_folder(spark, args.files), lookups, args.output, warehouse
        )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a batch of delimited files into the warehouse."""
    LandedTables.from_delivery(spark, args.input).load(Warehouse(spark, args.warehouse))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test the landed tables, then build and test the marts and reconcile their volume."""
    warehouse = Warehouse(spark, args.warehouse)
    _report_build_result(
        warehouse,
        build(
            warehouse,
            _read_landed_tables(warehouse, args),
            args.select,
            resume=args.resume,
        ),
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the feed into the warehouse, rebuild the marts and re-export the delimited files."""
    warehouse = Warehouse(spark, args.warehouse)
    _report_build_result(
        warehouse,
        refresh(warehouse, read_table(spark, args.data, "transfer_feed"), args.output),
    )


def _report_build_result(warehouse: Warehouse, result: BuildResult) -> None:
    build_summary(warehouse).show(truncate=False)
    if not result.passed:
        raise FailedTestsError("the marts are stored, but not all tests passed")


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the tables behind the value dashboard."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_dashboard(
        warehouse, stage(_read_landed_tables(warehouse, args).transfers)
    ).show(vertical=True)


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first rows of a warehouse table, the staging view or the customer metrics view."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.model in VIEWS:
        offer_views(stage(_read_landed_tables(warehouse, args).transfers))
    preview(warehouse, args.model, args.rows).show(args.rows, truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register warehouse tables as Spark catalog views for SQL and dashboard tools."""
    warehouse = Warehouse(spark, args.warehouse)
    publish_views(warehouse, args.database, args.tables or warehouse.tables())


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and clean invoice files as they arrive in a directory."""
    invoice_stream = read_invoice_stream(spark, args.input)
    start_ingest(
        invoice_stream, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data directory and show the first rows of its result."""
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {
        name: getattr(args, name)
        for name in ("cutoff", "days", "year", "model", "rows")
        if getattr(args, name)
    }
    if unsupported := sorted(set(kwargs) - set(params)):
        raise SystemExit(f"{args.job} does not take: {', '.join(unsupported)}")
    defaults = {"warehouse_dir": args.warehouse, "must_pass": True}
    result = job(
        spark,
        args.data,
        **kwargs,
        **{name: value for name, value in defaults.items() if name in params},
    )
    if args.save_as:
        result = Warehouse(spark, args.warehouse).replace(args.save_as, result)
    result.show(truncate=False)


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List directories containing only superseded or partially written data. Nothing is deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _read_landed_tables(warehouse: Warehouse, args: argparse.Namespace) -> LandedTables:
    return (
        LandedTables.from_folder(warehouse.spark, args.data)
        if args.data
        else LandedTables.from_warehouse(warehouse)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sendworth", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="the folder of the stored tables",
        )
        if command in (_build, _dashboard, _preview):
            subparser.add_argument(
                "--data",
                help="take the landed tables from this data folder, not the warehouse",
            )
        return subparser

    subparser = add_command("enrich", _enrich, needs_warehouse=False)
    source = subparser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--sheets",
        nargs="+",
        metavar="PATH",
        help="large exports, appended in this order",
    )
    source.add_argument(
        "--files",
        metavar="PATH",
        help="a folder or glob of small files, each with its own header",
    )
    subparser.add_argument(
        "--output", required=True, help="the folder for the delimited files"
    )
    subparser.add_argument(
        "--lookups",
        help="a data folder with weights, currencies and rates (default: built in)",
    )

    add_command("load", _load).add_argument(
        "--input", required=True, help="the folder of the three delimited tables"
    )

    subparser = add_command("build", _build)
    subparser.add_argument(
        "--select",
        nargs="+",
        choices=MARTS,
        metavar="MART",
        help=f"some of: {', '.join(MARTS)}",
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="leave the marts that the last build finished",
    )

    subparser = add_command("refresh", _refresh)
    subparser.add_argument(
        "--data", required=True, help="the data folder that holds the feed"
    )
    subparser.add_argument(
        "--output", required=True, help="the folder for the delimited files"
    )

    add_command("dashboard", _dashboard)

    subparser = add_command("preview", _preview)
    subparser.add_argument("model")
    subparser.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    subparser = add_command("publish", _publish)
    subparser.add_argument("tables", nargs="*", help="default: all")
    subparser.add_argument("--database", required=True)

    subparser = add_command("watch", _watch)
    subparser.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    subparser.add_argument(
        "--every",
        help='look for files at an interval such as "1 minute" (default: once)',
    )

    subparser = add_command("run", _run)
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    subparser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of those below"
    )
    subparser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    subparser.add_argument(
        "--save-as",
        metavar="TABLE",
        help="also store the whole result in the warehouse",
    )
    subparser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for predictions: the first day to predict",
    )
    subparser.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="for snapshots and the segment history",
    )
    subparser.add_argument("--year", type=int, help="for the segment migration")
    subparser.add_argument(
        "--model",
        choices=[*VIEWS, *MARTS],
        metavar="MODEL",
        help="the view or mart to preview",
    )
    subparser.add_argument("--rows", type=int, help="for the preview of a model")

    add_command("unused", _list_unused_folders)
    return parser
