"""Clean, join, summarise and load the exports of a food-ordering service."""

import argparse
import csv
import datetime
import inspect
import logging
import os
import sys
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mealmart.incremental import erasure
from mealmart.incremental.jobs import UPDATE_JOBS
from mealmart.incremental.refresh import Refresh
from mealmart.plans import full_run, intake, load, reports, tables, transform
from mealmart.plans.output import OutputFolder
from mealmart.registry import named_queries
from mealmart.runtime import files, scratch
from mealmart.schemas import (
    FEEDS,
    FOOD,
    ORDERS,
    RESTAURANT,
    USER_UPDATES,
    USERS,
    as_ddl,
)
from mealmart.session import build_session, temporary_settings
from mealmart.sinks.catalog import CatalogTarget
from mealmart.sinks.jdbc import JdbcTarget
from mealmart.sinks.keyed import KeyedTable
from mealmart.sinks.target import Target
from mealmart.sources.csv_export import CsvExport
from mealmart.sources.drop_folders import read_lines
from mealmart.sources.snapshot import CLOSING_DATE, RUN_DATE_CONF, Snapshot
from mealmart.streaming.customer_summary import CustomerSummaryJob
from mealmart.streaming.daily_revenue import DailyRevenueJob
from mealmart.streaming.job import FeedJob
from mealmart.streaming.menu_master import MenuMasterJob
from mealmart.streaming.order_master import OrderMasterJob
from mealmart.streaming.spells import OrderingSpellsJob

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "MEALMART_DB_PASSWORD"
STREAM_JOB_NAMES = (
    "order-master",
    "daily-revenue",
    "customer-summary",
    "menu-master",
    "ordering-spells",
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    _set_up_logging(args)
    started = time.monotonic()
    spark = build_session(f"mealmart {args.command}")
    try:
        with scratch.scope(spark):
            if args.check_headers:
                CsvExport(spark, args.export).require_sound_headers()
            status = args.run(spark, args) or 0
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        status = 1
    elapsed = datetime.timedelta(seconds=int(time.monotonic() - started))
    log.info("%s ended with status %d after %s", args.command, status, elapsed)
    return status


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Build the cleaned, master and summary tables from a CSV export."""
    derived = (
        tables.MASTERS + tables.SUMMARIES + (tables.ANALYSES if args.analyses else ())
    )
    output = transform.run_transform(
        spark,
        args.export,
        args.output,
        args.run_date,
        derived=derived,
        **_get_transform_options(args),
    )
    _write_or_print_report(reports.folder_report(output))


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Run stage one alone and account for every row."""
    export = CsvExport(spark, args.export, args.multi_line)
    output = OutputFolder(spark, args.output)
    transform.clean_export(export, output, args.run_date, args.withhold)
    _write_or_print_report(reports.cleaning_report(export, output))


def _masters(spark: SparkSession, args: Arguments) -> None:
    """Run stage two alone and report what found no match."""
    output = OutputFolder(spark, args.output)
    transform.build_tables(output, tables.MASTERS)
    _write_or_print_report(reports.master_report(output))


def _summaries(spark: SparkSession, args: Arguments) -> None:
    """Run stage three alone and report control totals."""
    output = OutputFolder(spark, args.output)
    transform.build_tables(output, tables.SUMMARIES)
    _write_or_print_report(reports.summary_report(output))


def _load(spark: SparkSession, args: Arguments) -> int:
    """Load the output of a transform into a warehouse."""
    loads = load.run_load(
        spark,
        args.output,
        _build_target(spark, args),
        rejects_dir=args.rejects,
        load_id=args.load_id,
    )
    return _report_loads(spark, loads)


def _run(spark: SparkSession, args: Arguments) -> int:
    """Transform a CSV export and fill all ten warehouse tables."""
    target = _build_target(spark, args)
    loads = full_run.transform_and_load(
        spark,
        args.export,
        args.output,
        args.run_date,
        target,
        **_get_transform_options(args),
    )
    return _report_loads(spark, loads)


def _intake(spark: SparkSession, args: Arguments) -> None:
    """Separate the sound records of loose CSV files from the malformed ones."""
    lines = read_lines(spark, args.drops)
    if args.order_master:
        orders = intake.build_order_master(lines, args.output, args.run_date)
        log.info("the master holds %d orders", orders.count())
    else:
        _write_or_print_report(
            intake.run_intake(lines, args.output).refused.groupBy("reason").count()
        )
    if args.recover:
        _write_or_print_report(
            intake.recover_header_mismatches(lines, args.output)
            .groupBy("absent_columns")
            .count()
        )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply the order, listing, menu and account feeds to the output of a transform."""
    for role in ("feeds", "snapshot", "output"):
        files.require_path(spark, getattr(args, role), f"{role} folder")
    deliveries = Snapshot(spark, args.feeds)
    exported = Snapshot(spark, args.snapshot).raw(ORDERS)
    refresh = Refresh(OutputFolder(spark, args.output), exported, args.run_date)
    refresh.apply({feed: deliveries.raw(feed) for feed in FEEDS})


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Carry out the deletion requests of an account delivery in the output of a transform."""
    files.require_path(spark, args.delivery, "delivery")
    delivery = spark.read.schema(as_ddl(USER_UPDATES.columns)).parquet(args.delivery)
    erasure.carry_out_requests(OutputFolder(spark, args.output), delivery)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Apply one delivery of a feed to a stored table, which the first call creates."""
    files.require_path(spark, args.snapshot, "snapshot folder")
    files.require_path(spark, args.delivery, "delivery")
    job = UPDATE_JOBS[args.job]
    delivery = spark.read.schema(as_ddl(job.feed.columns)).parquet(args.delivery)
    export = Snapshot(spark, args.snapshot, args.run_date)
    _write_or_print_report(job.run(export, delivery, args.output), args.report)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from the deliveries that land in a folder."""
    _build_stream_job(spark, args).start(args.interval).awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the present rows of a table that is updated by key as a plain Parquet folder."""
    KeyedTable(spark, args.table).read().write.parquet(args.output)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Store a CSV export as the Parquet snapshot that named queries read."""
    Snapshot.from_export(CsvExport(spark, args.export, args.multi_line), args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a Parquet snapshot."""
    files.require_path(spark, args.snapshot, "snapshot folder")
    query = named_queries()[args.name]
    options = {"day": args.day} if args.day else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no reference day")
    with temporary_settings(
        spark, {RUN_DATE_CONF: str(args.run_date)} if args.run_date else {}
    ):
        result = query(spark, args.snapshot, **options)
    _write_or_print_report(result, args.output)


def _get_transform_options(args: Arguments) -> dict[str, object]:
    return {
        "resume": args.resume,
        "multi_line": args.multi_line,
        "withhold": args.withhold,
    }


def _build_target(spark: SparkSession, args: Arguments) -> Target:
    if args.database:
        return CatalogTarget(spark, args.database, args.location)
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    options = {name: value for name, value in login.items() if value}
    return JdbcTarget(spark, args.jdbc_url, options, args.connections)


def _build_stream_job(spark: SparkSession, args: Arguments) -> FeedJob:
    stored = OutputFolder(spark, args.tables)
    food, restaurants, users = (
        stored.read(tables.cleaned_path(entity)) for entity in (FOOD, RESTAURANT, USERS)
    )
    places = (spark, args.inbox, args.output)
    match args.job:
        case "order-master":
            return OrderMasterJob(*places, users, restaurants, args.run_date)
        case "daily-revenue":
            return DailyRevenueJob(*places, restaurants)
        case "customer-summary":
            return CustomerSummaryJob(*places, users, args.run_date)
        case "menu-master":
            return MenuMasterJob(
                *places, stored.read(tables.MENU_MASTER.path), food, restaurants
            )
        case _:
            return OrderingSpellsJob(*places)


def _report_loads(spark: SparkSession, loads: Sequence[load.TableLoad]) -> int:
    _write_or_print_report(load.load_report(spark, loads))
    return int(any(table.is_fault for table in loads))


def _write_or_print_report(report: DataFrame, folder: str | None = None) -> None:
    """Write a report to a new folder, or else print all of it, one partition at a time."""
    if folder:
        report.write.parquet(folder)
        return
    table = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    table.writerow(report.columns)
    table.writerows(report.toLocalIterator(prefetchPartitions=True))


def _set_up_logging(args: Arguments) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("mealmart").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mealmart", description=__doc__)
    parser.add_argument("--log-file", help="write the log to this file as well")
    parser.add_argument("--verbose", action="store_true", help="also log sample rows")
    parser.set_defaults(check_headers=False)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *shared: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        for add_arguments in shared:
            add_arguments(added)
        return added

    cleaning = (_add_export, _add_output, _add_run_date, _add_withhold)
    command(_transform, *cleaning, _add_resume).add_argument(
        "--analyses",
        action="store_true",
        help="also build the two optional analysis tables",
    )
    command(_clean, *cleaning)
    command(_masters, _add_output)
    command(_summaries, _add_output)
    command(_load, _add_output, _add_target, _add_load_options)
    command(_run, *cleaning, _add_resume, _add_target)
    command(_intake, _add_drops, _add_output, _add_run_date)
    command(_refresh, _add_feeds, _add_output, _add_run_date)
    command(_erase, _add_requests, _add_output)
    command(_update, _add_update_source, _add_output, _add_run_date)
    command(_stream, _add_stream_source, _add_output, _add_run_date)
    command(_publish, _add_publication)
    command(_snapshot, _add_export, _add_output)
    command(_query, _add_query)
    return parser


def _add_export(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("export", help="folder with the five CSV files")
    parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in fields"
    )
    parser.add_argument(
        "--check-headers",
        action="store_true",
        help="refuse files with shifted or swapped columns",
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output", help="folder that holds the resulting tables")


def _add_run_date(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="date for orders that have none (default: today)",
    )


def _add_withhold(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--withhold",
        action="append",
        default=[],
        help="column not to store, such as password",
    )


def _add_resume(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the same run has finished",
    )


def _add_target(parser: argparse.ArgumentParser) -> None:
    kind = parser.add_mutually_exclusive_group(required=True)
    kind.add_argument("--database", help="load into this database of Spark's catalog")
    kind.add_argument(
        "--jdbc-url", help="load into the relational database at this address"
    )
    parser.add_argument(
        "--location", help="where a new catalog database keeps its files"
    )
    parser.add_argument(
        "--user", help=f"JDBC user; the password is read from {PASSWORD_ENV_VAR}"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="JDBC connections (default: 8)"
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rejects", help="folder for refused rows (default: OUTPUT/rejected)"
    )
    parser.add_argument(
        "--load-id", help="name of the delivery; each name is appended once"
    )


def _add_drops(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("drops", help="folder with CSV files at any depth")
    parser.add_argument(
        "--order-master",
        action="store_true",
        help="go on to build the complete order master",
    )
    parser.add_argument(
        "--recover",
        action="store_true",
        help="also read files with a faulty header, by name",
    )


def _add_feeds(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "feeds", help="folder with a delivery of each feed, as <feed>.parquet"
    )
    parser.add_argument(
        "--snapshot", required=True, help="the full export as a Parquet snapshot"
    )


def _add_requests(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "delivery", help="Parquet file or folder with rows of user_updates"
    )


def _add_update_source(parser: argparse.ArgumentParser) -> None:
    parser.epilog = _format_help_section(
        "jobs", {name: job.run for name, job in UPDATE_JOBS.items()}
    )
    parser.add_argument(
        "job", choices=UPDATE_JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "delivery", help="Parquet file or folder with rows of the job's feed"
    )
    parser.add_argument(
        "--snapshot", required=True, help="the full export as a Parquet snapshot"
    )
    parser.add_argument(
        "--report", help="new folder for the job's result (default: print it)"
    )


def _add_stream_source(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=STREAM_JOB_NAMES)
    parser.add_argument("inbox", help="folder in which Parquet deliveries land")
    parser.add_argument(
        "--tables", required=True, help="output folder of a transform run"
    )
    parser.add_argument(
        "--interval", help="keep running, such as '1 minute' (default: catch up)"
    )


def _add_publication(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "table", help="a keyed table of an update or stream, such as OUTPUT/table"
    )
    parser.add_argument("output", help="new folder for its rows")


def _add_query(parser: argparse.ArgumentParser) -> None:
    queries = named_queries()
    parser.epilog = _format_help_section("queries", queries)
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("snapshot", help="folder with the raw tables as Parquet")
    parser.add_argument(
        "--output", help="new folder for the result (default: print it)"
    )
    parser.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        help=f"date for orders that have none (default: {CLOSING_DATE})",
    )
    parser.add_argument(
        "--day",
        type=datetime.date.fromisoformat,
        help="reference day of a score or forecast",
    )


def _format_help_section(title: str, functions: Mapping[str, Callable]) -> str:
    """Each name with the first line of its function's docstring."""
    lines = (
        f"  {name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in functions.items()
    )
    return "\n".join([f"{title}:", *lines])
