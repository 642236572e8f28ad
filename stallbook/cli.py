"""Run a pipeline job. Every job is idempotent, so a scheduler can safely retry these commands."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.errors import StallbookError
from stallbook.functions.dates import validate_date_range
from stallbook.jobs import (
    bronze,
    chains,
    daily_sums,
    dashboard,
    gold_customers,
    gold_daily,
    member_history,
    setup,
    silver,
)
from stallbook.operators.dashboard import Selection
from stallbook.plans.catalogue import DATASETS
from stallbook.session import cluster_session, local_session
from stallbook.sources import schemas
from stallbook.sources.inputs import InputFolder
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming import alerts, metrics, orders
from stallbook.streaming.sinks import await_all

log = logging.getLogger(__name__)

CommandHandler = Callable[[Namespace], None]

_STREAMS = (
    "document-orders",
    "daily-revenue",
    "revenue-alerts",
    "customer-metrics",
    "invoice-months",
)
_LISTINGS = {table.name: table for table in dashboard.LISTINGS}
_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the stored tables"},
    "--input": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new folder to write the rows to as Parquet; without it, the first rows are printed"
    },
    "--documents": {
        "help": "folder of dt=<date>/*.json documents to load instead of the landed records"
    },
    "--date": {**_DATE, "required": True},
    "--start": {**_DATE, "required": True},
    "--end": {**_DATE, "required": True},
    "--run-date": {
        **_DATE,
        "default": date.today(),
        "help": "the day of the run (default: today)",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a batch with a future date or a null status",
    },
    "--name": {"default": "default", "help": "name to store the selection under"},
    "--from": {**_DATE, "dest": "start"},
    "--to": {**_DATE, "dest": "end"},
    "--category": {},
    "--seller": {},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a micro-batch e.g. every '5 minutes'",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most N files in a micro-batch (default: all)",
    },
    "--since": {
        **_DATE,
        "help": "keep what is stored before this date, and read only documents from it on",
    },
    "--latest": {
        "action": "store_true",
        "help": "list only the latest run of a model table",
    },
    "--as-of": {
        **_DATE,
        "help": "reject orders dated after this day (default: the day of each micro-batch)",
    },
    "query": {"help": "a query over views such as silver_orders and gold_kpi_monthly"},
    "listing": {"choices": list(_LISTINGS)},
    "stream": {"choices": _STREAMS},
    "dataset": {
        "choices": sorted(DATASETS),
        "metavar": "DATASET",
        "help": "one of: %(choices)s",
    },
}
_COMMANDS: dict[CommandHandler, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in `argv`. Return exit code 1 if the job fails with a data error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        validate_date_range(vars(args).get("start"), vars(args).get("end"))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)

    args.spark = spark or (
        local_session(args.local) if args.local else cluster_session()
    )
    if "warehouse" in args:
        args.warehouse = Warehouse(args.spark, args.warehouse)
    if "input" in args:
        args.input = InputFolder(args.spark, args.input)
    try:
        args.command(args)
    except StallbookError as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(*options: str) -> Callable[[CommandHandler], CommandHandler]:
    def register(command: CommandHandler) -> CommandHandler:
        _COMMANDS[command] = options
        return command

    return register


@_register_command("--warehouse")
def _setup(args: Namespace) -> None:
    """Create any missing Silver and Gold tables, then list all tables in both layers."""
    setup.create_tables(args.warehouse)
    setup.describe_tables(args.warehouse).drop("columns").show(truncate=False)


@_register_command("--warehouse", "--input")
def _import_silver(args: Namespace) -> None:
    """Bootstrap Silver from existing orders, sellers, products and customers."""
    setup.import_silver(
        args.warehouse, {"orders": args.input.orders, **args.input.dimensions}
    )


@_register_command("--warehouse", "--input", "--date")
def _land(args: Namespace) -> None:
    """Land one date's orders and the dimension snapshots in Bronze."""
    bronze.land_day(args.input.feed, args.warehouse.bronze_root, args.date)


@_register_command("--warehouse", "--date", "--documents", "--run-date", "--strict")
def _load(args: Namespace) -> None:
    """Load one date from Bronze into Silver."""
    warehouse = args.warehouse
    day = args.date
    options = (args.run_date, args.strict)
    if args.documents:
        silver.require_loaded(
            silver.load_files(warehouse, args.documents, day, day, *options)
        )
    else:
        silver.require_loaded(
            silver.load_landed(warehouse, warehouse.bronze_root, day, day, *options)
        )


@_register_command(
    "--warehouse", "--start", "--end", "--documents", "--run-date", "--strict"
)
def _load_range(args: Namespace) -> None:
    """Load a date range from Bronze into Silver, skipping missing and rejected batches."""
    options = (args.start, args.end, args.run_date, args.strict)
    if args.documents:
        silver.build_load_audit(
            args.spark, silver.load_files(args.warehouse, args.documents, *options)
        ).show()
    else:
        silver.load_landed(args.warehouse, args.warehouse.bronze_root, *options)


@_register_command("--warehouse", "--input", "--run-date")
def _upsert(args: Namespace) -> None:
    """Upsert new, late-arriving and corrected orders into Silver by ID."""
    silver.upsert_orders(
        args.warehouse, silver.get_accepted_orders(args.input.feed, args.run_date)
    )


@_register_command("--warehouse", "--input", "--run-date")
def _correct(args: Namespace) -> None:
    """Upsert orders and recompute the affected revenue drops."""
    chains.apply_corrections(args.warehouse, args.input.feed, args.run_date)


@_register_command("--warehouse", "--input")
def _refresh_dimensions(args: Namespace) -> None:
    """Overwrite the three dimension tables with cleaned source snapshots and count the changes."""
    changes = silver.refresh_dimensions(args.warehouse, args.input.master_lists)
    changes.groupBy("entity", "change").count().orderBy("entity", "change").show()


@_register_command("--warehouse", "--input", "--run-date")
def _quarantine(args: Namespace) -> None:
    """Quarantine invalid order records with their rejection reason."""
    silver.quarantine_orders(args.warehouse, args.input.feed, args.run_date)


@_register_command("--warehouse", "--date")
def _gold_day(args: Namespace) -> None:
    """Overwrite one date in the five daily Gold tables."""
    tables = map(
        args.warehouse.read, (schemas.ORDERS, schemas.SELLERS, schemas.PRODUCTS)
    )
    gold_daily.run_day(
        args.warehouse, *tables, args.date, daily_sums.refresh(args.warehouse)
    )


@_register_command("--warehouse", "--start", "--end")
def _gold_range(args: Namespace) -> None:
    """Overwrite a date range in the five daily Gold tables."""
    tables = map(
        args.warehouse.read, (schemas.ORDERS, schemas.SELLERS, schemas.PRODUCTS)
    )
    gold_daily.run_range(
        args.warehouse,
        *tables,
        args.start,
        args.end,
        daily_sums.refresh(args.warehouse),
    )


@_register_command("--warehouse", "--run-date")
def _gold_customers(args: Namespace) -> None:
    """Rebuild the KPIs, customer anomalies, models and chart data."""
    tables = map(
        args.warehouse.read, (schemas.ORDERS, schemas.CUSTOMERS, schemas.SELLERS)
    )
    gold_customers.run(
        args.warehouse, *tables, args.run_date, args.warehouse.charts_root
    )


@_register_command("--warehouse", "--input")
def _invoice_customers(args: Namespace) -> None:
    """Rebuild the wide customer table from invoice lines."""
    gold_customers.store_invoice_customers(
        args.warehouse, args.input.read("invoice_lines")
    )


@_register_command("--warehouse", "--name", "--from", "--to", "--category", "--seller")
def _dashboard(args: Namespace) -> None:
    """Materialize the dashboard datasets for one filter selection."""
    tables = map(
        args.warehouse.read,
        (schemas.ORDERS, schemas.PRODUCTS, schemas.CUSTOMER_ANOMALIES),
    )
    selection = Selection(args.start, args.end, args.category, args.seller)
    dashboard.refresh(args.warehouse, *tables, args.name, selection)


@_register_command("--warehouse", "--input", "--date", "--run-date", "--strict")
def _daily(args: Namespace) -> None:
    """Land one date, load it and rebuild the customer Gold tables."""
    chains.run_daily(
        args.warehouse, args.input.feed, args.date, args.run_date, args.strict
    )


@_register_command("--warehouse", "--input", "--start", "--end", "--run-date")
def _history(args: Namespace) -> None:
    """Backfill Bronze and Silver for a date range and rebuild the monthly KPIs."""
    chains.backfill_history(
        args.warehouse, args.input.feed, args.start, args.end, args.run_date
    )


@_register_command("--warehouse", "--input", "--start", "--end", "--run-date")
def _analyse(args: Namespace) -> None:
    """Load Bronze documents one date at a time and write each date's daily Gold tables."""
    chains.analyse_documents(
        args.warehouse,
        args.input.read("bronze_documents"),
        args.start,
        args.end,
        args.run_date,
    )


@_register_command("--warehouse", "--input", "--since")
def _dimension_history(args: Namespace) -> None:
    """Write the version history of each seller, product and customer in the Bronze documents."""
    member_history.update(
        args.warehouse, args.input.read("bronze_documents"), args.since
    )


@_register_command(
    "stream", "--warehouse", "--input", "--as-of", "--every", "--files-per-batch"
)
def _stream(args: Namespace) -> None:
    """Update a streaming table from newly arrived files."""
    warehouse = args.warehouse
    trigger_interval = args.every
    read_stream = partial(args.input.stream, files_per_batch=args.files_per_batch)
    if args.stream == "document-orders":
        documents = read_stream("bronze_documents")
        dimensions = args.input.dimensions
        queries = orders.start_document_orders(
            warehouse, documents, dimensions, args.as_of, trigger_interval
        )
    elif args.stream == "daily-revenue":
        queries = orders.start_daily_revenue(
            warehouse, read_stream("raw_orders"), args.as_of, trigger_interval
        )
    elif args.stream == "revenue-alerts":
        queries = alerts.start_revenue_alerts(
            warehouse, read_stream("silver_orders"), trigger_interval
        )
    elif args.stream == "customer-metrics":
        queries = metrics.start_customer_metrics(
            warehouse, read_stream("silver_orders"), trigger_interval
        )
    else:
        queries = metrics.start_invoice_months(
            warehouse, read_stream("invoice_lines"), trigger_interval
        )
    await_all(queries)


@_register_command("listing", "--warehouse", "--latest", "--output")
def _listing(args: Namespace) -> None:
    """Read a Gold table in dashboard display order."""
    df = dashboard.read_listing(args.warehouse, _LISTINGS[args.listing], args.latest)
    _write_or_show(df.orderBy("position"), args.output)


@_register_command("--warehouse")
def _unused(args: Namespace) -> None:
    """List orphaned directories left by superseded or failed writes, without deleting them."""
    for table in args.warehouse.tables():
        for folder in args.warehouse.unused_folders(table):
            print(folder)


@_register_command("query", "--warehouse", "--output")
def _sql(args: Namespace) -> None:
    """Run a Spark SQL query over the warehouse tables."""
    setup.register_views(args.warehouse)
    _write_or_show(args.spark.sql(args.query), args.output)


@_register_command("dataset", "--input", "--output")
def _dataset(args: Namespace) -> None:
    """Compute a named dataset from a directory of input tables."""
    _write_or_show(DATASETS[args.dataset](args.spark, args.input.root), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
