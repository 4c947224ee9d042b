"""Run a job: ``python -m tallyhouse <job> --help`` shows what it takes."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import EPOCH_UNITS, as_utc
from tallyhouse.operators.parallel import repartition_if_needed
from tallyhouse.plans.credit import queries as credit_queries
from tallyhouse.plans.credit.documents import write_documents
from tallyhouse.plans.invoice import queries as invoice_queries
from tallyhouse.plans.invoice.model import MODEL, rebuild_model, refresh_model
from tallyhouse.plans.load import queries as load_queries
from tallyhouse.plans.load.backlog import merge_backlog, backfill_missing_rows
from tallyhouse.plans.load.config import read_layout, read_sources
from tallyhouse.plans.load.feed import load_feed
from tallyhouse.plans.load.history import merge_history
from tallyhouse.plans.load.incremental import run_incremental
from tallyhouse.plans.load.tickets import (
    HISTORY_LAYOUT,
    TICKET_LAYOUT,
    TICKET_VERSION,
    TRACKED_COLUMNS,
)
from tallyhouse.plans.load.warehouse import WarehouseTable
from tallyhouse.plans.rental import queries as rental_queries
from tallyhouse.plans.rental.batch import process_actions
from tallyhouse.plans.rental.replay import replay_actions
from tallyhouse.plans.rental.tables import RENTALS, RentalTables
from tallyhouse.plans.revenue import queries as revenue_queries
from tallyhouse.plans.revenue.alert import HOUSE_CHANNEL, send_alert
from tallyhouse.plans.revenue.daily import HOUSE_RULES, RevenueRules
from tallyhouse.session import build_session
from tallyhouse.sources.json_archive import read_archive_lines
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import read_table, stream_table
from tallyhouse.sources.xml_files import read_xml_files
from tallyhouse.streaming import credit, landed, rental, revenue
from tallyhouse.streaming.credit_folder import ingest_folder

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        credit_queries,
        load_queries,
        invoice_queries,
        revenue_queries,
        rental_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def credit_documents(spark: SparkSession, args: Arguments) -> None:
    """Turn credit report files into one JSON document each."""
    uploads = (
        read_xml_files(spark, args.input)
        if args.xml_files
        else spark.read.parquet(args.input)
    )
    write_documents(
        uploads,
        Store(spark, args.output),
        args.as_of or as_utc().date(),
        args.file_per_name,
    )


def credit_stream(spark: SparkSession, args: Arguments) -> None:
    """Turn newly landed tables of credit report uploads into documents."""
    uploads = _read_input_stream(spark, args, credit.UPLOAD_SCHEMA)
    credit.stream_documents(
        uploads, Store(spark, args.output), args.as_of, args.every, args.file_per_name
    )


def credit_folder(spark: SparkSession, args: Arguments) -> None:
    """Turn the new and overwritten XML files of a folder into documents."""
    ingest_folder(
        args.input, Store(spark, args.output), args.as_of, args.publish, args.every
    )


def incremental_load(spark: SparkSession, args: Arguments) -> None:
    """Copy the new rows of the listed tables through the archive into the warehouse."""
    run_incremental(
        spark,
        read_sources(spark, args.input),
        args.output,
        args.run_date,
        args.in_order,
    )


def feed_load(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of another exporter's JSON lines into a warehouse table, all or nothing."""
    load_feed(
        args.input,
        args.layout,
        WarehouseTable(spark, args.output, args.table, args.layout.key),
    )


def landed_load(spark: SparkSession, args: Arguments) -> None:
    """Load days of landed JSON lines into a warehouse table, above its high-water mark."""
    lines = (
        read_archive_lines(spark, args.input, args.table)
        if args.archive
        else spark.read.parquet(args.input)
    )
    target = WarehouseTable(spark, args.output, args.table, args.layout.key)
    merge_backlog(repartition_if_needed(lines, "raw_line"), args.layout, target)


def landed_repair(spark: SparkSession, args: Arguments) -> None:
    """Add the landed rows that the high-water mark and rolled-back days kept out of a warehouse table."""
    target = WarehouseTable(spark, args.output, args.table, args.layout.key)
    backfill_missing_rows(
        repartition_if_needed(spark.read.parquet(args.input), "raw_line"),
        args.layout,
        args.version,
        target,
    )


def landed_history(spark: SparkSession, args: Arguments) -> None:
    """Merge days of landed JSON lines into a history of every row's versions."""
    lines = repartition_if_needed(spark.read.parquet(args.input), "raw_line")
    merge_history(
        lines, args.layout, args.version, args.tracked, Store(spark, args.output)
    )


def landed_stream(spark: SparkSession, args: Arguments) -> None:
    """Merge newly landed JSON lines into a table of each key's newest version."""
    lines = _read_input_stream(spark, args, landed.LINE_SCHEMA)
    landed.stream_latest_versions(
        lines, args.layout, args.version, Store(spark, args.output), args.every
    )


def invoice_model(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the invoice model as a named table."""
    sources = spark.read.parquet(args.input), spark.read.parquet(args.discounts)
    rebuild_model(*sources, Store(spark, args.output), args.table, args.epoch_unit)


def invoice_refresh(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored invoice model from newly synced rows."""
    sources = spark.read.parquet(args.input), spark.read.parquet(args.discounts)
    refresh_model(
        *sources, Store(spark, args.output), args.since, epoch_unit=args.epoch_unit
    )


def revenue_alert(spark: SparkSession, args: Arguments) -> None:
    """Queue a channel's alert on yesterday's recurring revenue unless it has one, and print it."""
    rules = RevenueRules(
        args.zone,
        tuple(args.charge_types),
        goal=args.goal,
        goal_with_retry=args.goal_with_retry,
    )
    charges = spark.read.parquet(args.input)
    alert = send_alert(
        charges, Store(spark, args.output), args.run_time, rules, args.channel
    ).first()
    if alert:
        print(alert.message)


def revenue_daily_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep each day's recurring revenue current."""
    charges = _read_input_stream(spark, args, revenue.CHARGE_SCHEMA)
    revenue.stream_daily_revenue(charges, Store(spark, args.output), every=args.every)


def revenue_hourly_stream(spark: SparkSession, args: Arguments) -> None:
    """Keep hourly totals current, counting redelivered charges once."""
    revenue.stream_hourly_revenue(
        _read_input_stream(spark, args, revenue.CHARGE_SCHEMA),
        Store(spark, args.output),
        args.every,
    )


def rental_actions(spark: SparkSession, args: Arguments) -> None:
    """Post a batch of returns and losses, and refill the members who acted."""
    job = replay_actions if args.strict_order else process_actions
    opening = RentalTables.read(spark, args.tables)
    job(
        spark.read.parquet(args.input),
        opening,
        Store(spark, args.output),
        as_utc(args.run_time),
    )


def rental_posting_stream(spark: SparkSession, args: Arguments) -> None:
    """Post returns and losses as they arrive, in whatever order."""
    actions = _read_input_stream(spark, args, rental.ACTION_SCHEMA)
    rentals = read_table(spark, args.tables, RENTALS)
    rental.stream_postings(actions, rentals, Store(spark, args.output), args.every)


def rental_refill_stream(spark: SparkSession, args: Arguments) -> None:
    """Post and refill for each arriving batch of actions."""
    actions = _read_input_stream(spark, args, rental.ACTION_SCHEMA)
    opening = RentalTables.read(spark, args.tables)
    rental.stream_refills(actions, opening, Store(spark, args.output), every=args.every)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of tables, and write its result as Parquet to a new folder."""
    QUERIES[args.name](spark, args.input).write.parquet(args.output)


OPTIONS = {
    "--xml-files": {
        "action": "store_true",
        "help": "the input is a folder of XML files",
    },
    "--file-per-name": {
        "action": "store_true",
        "help": "write a file for each document, not shared JSON lines",
    },
    "--publish": {
        "action": "store_true",
        "help": "keep each name's document in published/<name>.json",
    },
    "--in-order": {
        "action": "store_true",
        "help": "copy one table after another, and none after a failure",
    },
    "--archive": {
        "action": "store_true",
        "help": "the input is the root of a JSON archive",
    },
    "--strict-order": {
        "action": "store_true",
        "help": "refill after each action, not after the batch",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date that ages are counted to (default: today)",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the date to archive under (default: today)",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "in UTC unless it has an offset (default: now)",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "the time of the last refresh (default: build in full)",
    },
    "--every": {
        "help": 'keep running, with a batch every e.g. "1 minute" (default: stop when caught up)'
    },
    "--layout": {
        "type": read_layout,
        "default": TICKET_LAYOUT,
        "help": "JSON field mapping (default: tickets)",
    },
    "--version": {
        "nargs": "+",
        "default": TICKET_VERSION,
        "help": "the columns that tell which line is newest",
    },
    "--tracked": {
        "nargs": "+",
        "default": TRACKED_COLUMNS,
        "help": "the columns whose change opens a new version",
    },
    "--channel": {
        "default": HOUSE_CHANNEL,
        "help": "who the alert is for (default: %(default)s)",
    },
    "--zone": {
        "default": HOUSE_RULES.zone,
        "help": "where days begin (default: %(default)s)",
    },
    "--charge-types": {
        "nargs": "+",
        "default": HOUSE_RULES.charge_types,
        "help": "the types that count",
    },
    "--goal": {
        "type": int,
        "default": HOUSE_RULES.goal,
        "help": "dollars on a day without a big retry",
    },
    "--goal-with-retry": {
        "type": int,
        "default": HOUSE_RULES.goal_with_retry,
        "help": "dollars on a day with one",
    },
    "--table": {"help": "the name of the table to write (default: %(default)s)"},
    "--tables": {
        "required": True,
        "help": "the folder of the service's Parquet tables",
    },
    "--discounts": {"required": True, "help": "Parquet table of invoice discounts"},
    "--epoch-unit": {
        "choices": list(EPOCH_UNITS),
        "default": "s",
        "help": "the unit of the sources' times",
    },
    "--name": {
        "required": True,
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Return the parser of the command line: a job, its input, its output folder, and its options."""
    parser = argparse.ArgumentParser("tallyhouse", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable[[SparkSession, Arguments], None],
        reads: str,
        *options: str,
        **defaults,
    ) -> None:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.add_argument("input", help=reads)
        command.add_argument("output", help="the folder that the job writes to")
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        command.set_defaults(job=job, **defaults)

    add(
        credit_documents,
        "Parquet table of uploads",
        "--xml-files",
        "--as-of",
        "--file-per-name",
    )
    add(
        credit_stream,
        "landing folder of uploads",
        "--as-of",
        "--every",
        "--file-per-name",
    )
    add(credit_folder, "folder of XML files", "--as-of", "--every", "--publish")
    add(incremental_load, "JSON list of source tables", "--run-date", "--in-order")
    add(
        feed_load,
        "folder of JSON-lines files",
        "--table",
        "--layout",
        table="support_tickets",
    )
    add(
        landed_load,
        "Parquet table of landed lines",
        "--archive",
        "--table",
        "--layout",
        table="support_tickets",
    )
    add(
        landed_repair,
        "Parquet table of landed lines",
        "--table",
        "--layout",
        "--version",
        table="support_tickets",
    )
    add(
        landed_history,
        "Parquet table of landed lines",
        "--layout",
        "--version",
        "--tracked",
        layout=HISTORY_LAYOUT,
    )
    add(landed_stream, "landing folder of lines", "--layout", "--version", "--every")
    add(
        invoice_model,
        "Parquet table of invoices",
        "--discounts",
        "--table",
        "--epoch-unit",
        table=MODEL,
    )
    add(
        invoice_refresh,
        "Parquet table of invoices",
        "--discounts",
        "--since",
        "--epoch-unit",
    )
    channel = ("--channel", "--zone", "--charge-types", "--goal", "--goal-with-retry")
    add(revenue_alert, "Parquet table of charges", "--run-time", *channel)
    add(revenue_daily_stream, "landing folder of charges", "--every")
    add(revenue_hourly_stream, "landing folder of charges", "--every")
    add(
        rental_actions,
        "Parquet table of actions",
        "--tables",
        "--run-time",
        "--strict-order",
    )
    add(rental_posting_stream, "landing folder of actions", "--tables", "--every")
    add(rental_refill_stream, "landing folder of actions", "--tables", "--every")
    add(query, "folder of Parquet tables", "--name")
    summaries = (
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    jobs.choices["query"].epilog = "\n".join(summaries)
    jobs.choices["query"].formatter_class = argparse.RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that ``argv`` names, in the active session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)


def _read_input_stream(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    return stream_table(spark, args.input, schema)
