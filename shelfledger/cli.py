"""Stock, payment and customer reporting for a retail chain.

Credentials are read from environment variables to keep them out of process listings: AWS_ACCESS_KEY_ID and
AWS_SECRET_ACCESS_KEY for an object store, and SHELFLEDGER_DB_PASSWORD for a database.
"""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shelfledger.operators.sql_chain import SqlChain, Step
from shelfledger.plans.catalogue.master_records import publish_products
from shelfledger.plans.direct_sql import DatabaseTable, Export
from shelfledger.plans.intake.archive import LandingArchive
from shelfledger.plans.intake.line_count import report_line_count
from shelfledger.plans.nightly import run_nightly
from shelfledger.plans.offers.extracts import extract_table, preview_table
from shelfledger.plans.offers.sync import OfferCopy
from shelfledger.plans.payers.erasure import MonthlyPaymentsTable, store_payments
from shelfledger.plans.payments.daily_totals import report_tender_totals
from shelfledger.plans.payments.restatement import restate_totals
from shelfledger.plans.payments.versions import upsert_tenders
from shelfledger.plans.stock.deliveries import export_weekly_balance
from shelfledger.plans.stock.incremental_balance import load_movements
from shelfledger.plans.stock.resumable_export import resume_export
from shelfledger.plans.students.cohorts import report_birth_cohorts
from shelfledger.reports import REPORTS, requires_report_day, run_report
from shelfledger.session import build_session
from shelfledger.sources.csv_files import (
    DELIVERY_FORMAT,
    SOURCE_FORMAT,
    CsvFormat,
    read_export,
)
from shelfledger.sources.database import Database
from shelfledger.sources.layouts import (
    CSV_EXPORTS,
    GOODS_COLUMNS,
    STOCK_MOVE_COLUMNS,
    TENDER_COLUMNS,
)
from shelfledger.sources.object_store import ObjectStoreConfig
from shelfledger.sources.tables import read_table, read_tables, table_path, write_table
from shelfledger.sources.text_files import read_landing_folder
from shelfledger.streaming.arrivals import read_csv_stream, read_landing_stream
from shelfledger.streaming.refunds import RefundMatchingJob
from shelfledger.streaming.stock import StockUploadsJob, WeeklyBalancesJob
from shelfledger.streaming.takings import CorrectedTakingsJob, TenderTotalsJob
from shelfledger.streaming.traffic import StoreTrafficJob
from shelfledger.streaming.visits import PayerVisitsJob

_LOADS = {
    "latest-tenders": (TENDER_COLUMNS, upsert_tenders),
    "daily-totals": (TENDER_COLUMNS, restate_totals),
    "payment-months": (TENDER_COLUMNS, store_payments),
    "stock-balances": (STOCK_MOVE_COLUMNS, load_movements),
}
_PAYMENT_STREAMS = {
    "tender-totals": TenderTotalsJob,
    "corrected-takings": CorrectedTakingsJob,
    "store-traffic": StoreTrafficJob,
    "payer-visits": PayerVisitsJob,
    "refund-pairs": RefundMatchingJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "reports":
        for name, report in sorted(REPORTS.items()):
            print(f"{name:30}{report.__doc__}")
        return
    if (
        options.command == "watch"
        and options.job == "weekly-balances"
        and not options.goods
    ):
        parser.error("weekly-balances needs --goods")
    if (
        options.command == "report"
        and options.report_day
        and not requires_report_day(options.report)
    ):
        parser.error(f"{options.report} isn't drawn up for a particular day")
    if options.command == "sql" and options.db_table and not options.url:
        parser.error("--db-table needs --url")
    options.run(
        build_session(f"shelfledger {options.command}", _get_store_settings(options)),
        options,
    )


def _run_weekly_balance(spark: SparkSession, options: Namespace) -> None:
    """Export weekly stock changes and balances as CSV for each region."""
    paths = options.goods, options.moves, options.output
    export_weekly_balance(
        spark,
        *paths,
        csv_format=_build_csv_format(options),
        one_file=not options.several_files,
    )


def _run_tender_totals(spark: SparkSession, options: Namespace) -> None:
    """Aggregate a payment export by sale date and store."""
    report_tender_totals(spark, options.path, csv_format=_build_csv_format(options))


def _run_birth_cohorts(spark: SparkSession, options: Namespace) -> None:
    """Count the students in a roster export by birth decade."""
    report_birth_cohorts(spark, options.path, csv_format=_build_csv_format(options))


def _run_line_count(spark: SparkSession, options: Namespace) -> None:
    """Count the lines in a text file or directory."""
    report_line_count(spark, options.path)


def _run_nightly(spark: SparkSession, options: Namespace) -> None:
    """Run the four jobs above on a directory of exports and print a control report."""
    run_nightly(
        spark, options.exports, options.output, csv_format=_build_csv_format(options)
    ).show()


def _preview_table(spark: SparkSession, options: Namespace) -> None:
    """Show the first rows of a database table."""
    preview_table(
        spark, _build_database(options), options.table, options.limit, options.order_by
    )


def _extract_table(spark: SparkSession, options: Namespace) -> None:
    """Extract a database table to a Parquet directory."""
    extract_table(
        spark,
        _build_database(options),
        options.table,
        options.output,
        options.key,
        options.connections,
    )


def _sync_offers(spark: SparkSession, options: Namespace) -> None:
    """Refresh a stored copy of the offer table with the rows changed since the last run."""
    database = _build_database(options)
    OfferCopy(
        spark, options.folder, database.read(spark, options.table).schema
    ).refresh(database, options.table)


def _import_table(spark: SparkSession, options: Namespace) -> None:
    """Import a CSV export or landing directory as a source table for reports."""
    if options.table in CSV_EXPORTS:
        df = read_export(
            spark, options.path, CSV_EXPORTS[options.table], _build_csv_format(options)
        )
    else:
        df = read_landing_folder(spark, options.path)
    write_table(df, table_path(options.data_dir, options.table))


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in report on a directory of tables."""
    run_report(
        spark, options.report, options.data_dir, options.output, options.report_day
    ).show()


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL files in order against tables, exports and a database. Each can query earlier results by file name."""
    steps = [
        Step(file.stem, file.read_text(encoding="utf-8"), file.stem in options.keep)
        for file in options.files
    ]
    sources = {
        name: Export(path, CSV_EXPORTS[name], _build_csv_format(options))
        for name, path in options.csv
    }
    sources |= {
        name: DatabaseTable(_build_database(options), table)
        for name, table in options.db_table
    }
    tables = read_tables(spark, options.tables) if options.tables else {}
    with SqlChain(
        spark, tables | {name: source.read(spark) for name, source in sources.items()}
    ) as chain:
        result_df = chain.run(steps)
        (write_table(result_df, options.output) if options.output else result_df).show()


def _export_changes(spark: SparkSession, options: Namespace) -> None:
    """Export weekly stock changes for each region. Rerun to resume an interrupted export."""
    goods_df, moves_df = (
        read_table(spark, options.data_dir, name) for name in ("goods", "stock_moves")
    )
    resume_export(goods_df, moves_df, options.output).show()


def _publish_products(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a database table with one merged record per product in an export."""
    goods_df = read_export(
        spark, options.goods, GOODS_COLUMNS, _build_csv_format(options)
    )
    publish_products(
        goods_df, _build_database(options), options.table, options.quarantine
    )


def _archive_landing_files(spark: SparkSession, options: Namespace) -> None:
    """Compact unarchived landing files into a few large archive files per month."""
    archive = LandingArchive(spark, options.folder)
    archive.add(
        read_table(spark, options.data_dir, "landing_files"), options.pack_mb * 2**20
    )
    if options.verify:
        archive.verify().show()


def _load_export(spark: SparkSession, options: Namespace) -> None:
    """Load a CSV export into a stored table. Idempotent per load name."""
    columns, load_fn = _LOADS[options.job]
    load_fn(
        read_export(spark, options.path, columns, _build_csv_format(options)),
        options.folder,
        options.name,
    )


def _erase_payers(spark: SparkSession, options: Namespace) -> None:
    """Erase payers inactive since the cutoff date from the monthly payments table, and list directories to delete."""
    table = MonthlyPaymentsTable(spark, options.folder)
    table.erase_dormant(options.cutoff)
    for month, erased_count in table.erased_rows().orderBy("month_start").collect():
        print(f"{month or 'undated'}: {erased_count} erased")
    if stale_dirs := table.replaced_folders():
        print(
            "These folders may still hold the accounts. Delete them to complete the erasure:",
            *stale_dirs,
            sep="\n",
        )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a stored result as files arrive in a directory."""
    csv_format = _build_csv_format(options)
    if options.job == "uploaded-stock":
        job = StockUploadsJob(spark, options.folder)
        stream_df = read_landing_stream(spark, options.source)
    elif options.job == "weekly-balances":
        job = WeeklyBalancesJob(
            spark,
            options.folder,
            read_export(spark, options.goods, GOODS_COLUMNS, csv_format),
        )
        stream_df = read_csv_stream(
            spark, options.source, STOCK_MOVE_COLUMNS, csv_format=csv_format
        )
    else:
        job = _PAYMENT_STREAMS[options.job](spark, options.folder)
        stream_df = read_csv_stream(
            spark, options.source, TENDER_COLUMNS, csv_format=csv_format
        )
    job.start(stream_df, options.every).awaitTermination()
    job.result().show()


def _get_store_settings(options: Namespace) -> dict[str, str]:
    """Return object store settings as Spark startup config, so the shared directory can also be in the store."""
    if not options.endpoint:
        return {}
    credentials = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get(
        "AWS_SECRET_ACCESS_KEY"
    )
    store_config = ObjectStoreConfig(
        options.endpoint, *credentials, region=options.region
    )
    return {
        f"spark.hadoop.{name}": value for name, value in store_config.settings().items()
    }


def _build_database(options: Namespace) -> Database:
    return Database(
        options.url,
        options.driver_class,
        options.user,
        os.environ.get("SHELFLEDGER_DB_PASSWORD"),
    )


def _build_csv_format(options: Namespace) -> CsvFormat:
    return replace(
        DELIVERY_FORMAT if options.standard_quotes else SOURCE_FORMAT,
        delimiter=options.delimiter,
    )


def _parse_name_value(argument: str) -> tuple[str, str]:
    name, _, value = argument.partition("=")
    if not name or not value:
        raise ArgumentTypeError(f"{argument!r} isn't of the form NAME=VALUE")
    return name, value


def _parse_named_export(argument: str) -> tuple[str, str]:
    if _parse_name_value(argument)[0] not in CSV_EXPORTS:
        raise ArgumentTypeError(f"the name must be one of {', '.join(CSV_EXPORTS)}")
    return _parse_name_value(argument)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfledger", description=__doc__)
    parser.add_argument(
        "--endpoint", help="address of the S3-compatible store behind s3a:// paths"
    )
    parser.add_argument("--region", help="the store's region, if it needs one")
    parser.add_argument("--delimiter", default=",", help="field separator of CSV input")
    parser.add_argument(
        "--standard-quotes",
        action="store_true",
        help="CSV input doubles quotes and may span lines",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arguments: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            allowed_values = choices.get(argument)
            help_text = allowed_values and ", ".join(allowed_values)
            subparser.add_argument(
                argument,
                choices=allowed_values,
                metavar=argument.lstrip("-"),
                help=help_text,
            )
        if {"url", "--url"} & set(arguments):
            subparser.add_argument(
                "--driver-class", help="JDBC class, if the URL doesn't imply it"
            )
            subparser.add_argument("--user", help="database login")
        return subparser

    balance = add_command(
        "weekly-balance", _run_weekly_balance, "goods", "moves", "output"
    )
    balance.add_argument(
        "--several-files",
        action="store_true",
        help="let many tasks share a large region",
    )
    add_command("tender-totals", _run_tender_totals, "path")
    add_command("birth-cohorts", _run_birth_cohorts, "path")
    add_command("line-count", _run_line_count, "path")
    add_command("nightly", _run_nightly, "exports", "output")

    preview = add_command("preview", _preview_table, "url", "table")
    preview.add_argument("--limit", type=int, default=10)
    preview.add_argument("--order-by", help="column to sort by")
    extract = add_command("extract", _extract_table, "url", "table", "output")
    extract.add_argument(
        "--key", help="integer column by which the connections share the table"
    )
    extract.add_argument("--connections", type=int, default=8)
    add_command("sync-offers", _sync_offers, "url", "table", "folder")
    add_command(
        "publish-products", _publish_products, "goods", "url", "table", "quarantine"
    )

    add_command(
        "import",
        _import_table,
        "table",
        "path",
        "data_dir",
        table=[*CSV_EXPORTS, "landing_files"],
    )
    subparsers.add_parser("reports", help="List the ready-made reports.")
    report = add_command(
        "report", _run_report, "report", "data_dir", report=sorted(REPORTS)
    )
    report.add_argument("--output", help="new folder for the report's tables or files")
    report.add_argument(
        "--report-day",
        type=date.fromisoformat,
        help="the day that a dated report is drawn up for",
    )
    sql = add_command("sql", _run_sql, "--url")
    sql.add_argument("files", nargs="+", type=Path)
    sql.add_argument(
        "--tables", metavar="FOLDER", help="Parquet tables, each under its own name"
    )
    sql.add_argument(
        "--csv",
        action="append",
        default=[],
        type=_parse_named_export,
        metavar="NAME=PATH",
        help="an export",
    )
    sql.add_argument(
        "--db-table",
        action="append",
        default=[],
        type=_parse_name_value,
        metavar="NAME=TABLE",
        help="one at --url",
    )
    sql.add_argument(
        "--keep",
        action="append",
        default=[],
        metavar="NAME",
        help="compute this result only once",
    )
    sql.add_argument("--output", help="new folder for the last result, as Parquet")
    add_command("export-changes", _export_changes, "data_dir", "output")
    archive = add_command("archive", _archive_landing_files, "data_dir", "folder")
    archive.add_argument(
        "--pack-mb",
        type=int,
        default=1024,
        help="target size of a pack before compression",
    )
    archive.add_argument(
        "--verify",
        action="store_true",
        help="also check the earlier packs against the manifest",
    )

    add_command("load", _load_export, "job", "path", "folder", "name", job=list(_LOADS))
    erase = add_command("erase-payers", _erase_payers, "folder")
    erase.add_argument(
        "cutoff",
        type=date.fromisoformat,
        help="payers with a line on or after this day stay",
    )
    stream_jobs = [*_PAYMENT_STREAMS, "weekly-balances", "uploaded-stock"]
    watch = add_command(
        "watch", _run_stream, "job", "source", "folder", job=stream_jobs
    )
    watch.add_argument("--goods", help="the product export, for weekly-balances")
    watch.add_argument(
        "--every", help="keep running, with a batch this often, such as '10 minutes'"
    )
    return parser
