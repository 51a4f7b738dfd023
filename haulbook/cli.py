"""Run a job, a stream or a query from the command line."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.catalog import QUERIES
from haulbook.functions import dates, markers
from haulbook.jobs import (
    backfill,
    bundles,
    conversions,
    corrections,
    exports,
    folders,
    histories,
    imports,
    resaves,
    settlements,
    uploads,
    versions,
)
from haulbook.plans.deliveries.details import load_delivery_history
from haulbook.plans.fleet.history import load_trip_history
from haulbook.plans.statements.rules import STANDARD_RULES, WIDE_RULES, ParseRules
from haulbook.session import build_session
from haulbook.sinks.bundles import BundleStore
from haulbook.sinks.runs import RunLog
from haulbook.sources.tables import (
    LINES,
    PAGES,
    REPORT_FILES,
    UPLOADS,
    WIDE_LINES,
    extract_first_column_lines,
)
from haulbook.streaming import ingest, live_tables
from haulbook.streaming.batches import StreamSetup

LIVE_TABLES = {
    "daily-totals": live_tables.DAILY_TOTALS,
    "shipment-register": live_tables.SHIPMENT_REGISTER,
    "vehicle-totals": live_tables.LATEST_VEHICLE_TOTALS,
    "upload-outcomes": live_tables.UPLOAD_OUTCOMES,
}
STREAMS = {
    "uploads": ingest.ingest_uploads,
    "files": ingest.ingest_files,
    "upload-workbooks": ingest.deliver_upload_workbooks,
    "file-workbooks": ingest.deliver_file_workbooks,
    **{name: table.start for name, table in LIVE_TABLES.items()},
}
STORES = {
    "bundles": BundleStore,
    "backfill": backfill.backfill_store,
    "uploads": uploads.upload_store,
    "folder": folders.folder_store,
    "files": ingest.landed_file_store,
    "upload-workbooks": versions.FileVersions,
    "file-workbooks": versions.FileVersions,
    "apply-saves": resaves.file_summary,
    **{name: table.stored for name, table in LIVE_TABLES.items()},
}

# What `read --table` can show, and the method of a store that gives it. The first it has is usual.
TABLES = {
    "rows": "rows",
    "sheets": "cells",
    "ledger": "ledger",
    "rejects": "rejects",
    "trips": "trips",
    "workbooks": "workbooks",
}

# The corrections that --fix switches on, as changes to the standard rules.
RULE_OVERRIDES = {
    "strict-markers": {"read_vehicle": markers.strict_vehicle_from_header},
    "reset-date": {"reset_date": True},
    "vehicle-day": {"repeats_per_vehicle_day": True},
    "day-first": {"parse_date": dates.day_first_date},
    "skip-bad-trips": {"reject_reports": False},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    spark = build_session()
    result = args.run(spark, args)
    if "save" in args:
        _show_or_save(result, args)
    elif "output" in args and (runs := RunLog(spark, args.output).live()):
        print(f"The newest output is in {runs[0].folder('<table>')}")


def _bundles(spark: SparkSession, args: Namespace) -> None:
    """Write the five sheet tables of one-column statements."""
    bundles.write_bundles(
        LINES.read(spark, args.lines), args.output, _build_parse_rules(args)
    )


def _wide_bundles(spark: SparkSession, args: Namespace) -> None:
    """Write the five sheet tables of 15-column statements, with stops on a fixed calendar."""
    calendar = (args.first_day, args.last_day)
    bundles.write_wide_bundles(
        WIDE_LINES.read(spark, args.lines), args.output, calendar
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the sheet tables of the reports that are not finished yet."""
    backfill.backfill(
        LINES.read(spark, args.lines), args.output, args.slices, args.stop_after
    )


def _uploads(spark: SparkSession, args: Namespace) -> None:
    """Give every uploaded file its sheet tables or the reason it failed."""
    table = UPLOADS.read(spark, args.uploads)
    uploads.write_upload_bundles(
        table, args.output, _build_parse_rules(args), header=args.header
    )


def _place_uploads(spark: SparkSession, args: Namespace) -> None:
    """File each carrier's latest monthly uploads in a new input folder."""
    folders.place_monthly_uploads(UPLOADS.read(spark, args.uploads), args.folder)


def _folder(spark: SparkSession, args: Namespace) -> None:
    """Write sheet tables and summary CSVs for the monthly files in carriers' folders."""
    folders.process_folder(
        spark, args.folder, args.output, _build_parse_rules(args), args.header
    )


def _corrected(spark: SparkSession, args: Namespace) -> None:
    """Write the corrected trips and the quarantined totals lines."""
    corrections.write_corrected_trips(LINES.read(spark, args.lines), args.output)


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of CSV statements into a table of lines."""
    imports.import_csv_files(
        spark, args.folder, args.output, wide=args.wide, header=args.header
    )


def _import_uploads(spark: SparkSession, args: Namespace) -> None:
    """Turn the uploads table into a table of lines."""
    imports.import_uploads(
        UPLOADS.read(spark, args.uploads), args.output, header=args.header
    )


def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """Export the delivery lines of PDF pages as CSV."""
    exports.export_deliveries(PAGES.read(spark, args.pages), args.output)


def _sheets(spark: SparkSession, args: Namespace) -> None:
    """Export each report's five sheets as wide CSV files."""
    exports.export_sheets(
        LINES.read(spark, args.lines), args.output, _build_parse_rules(args)
    )


def _workbooks(spark: SparkSession, args: Namespace) -> None:
    """Export one coloured Excel workbook per report."""
    exports.export_workbooks(
        LINES.read(spark, args.lines), args.output, _build_parse_rules(args)
    )


def _wide_sheets(spark: SparkSession, args: Namespace) -> None:
    """Export the sheets of 15-column statements as CSV files, with stops on a fixed calendar."""
    lines = extract_first_column_lines(WIDE_LINES.read(spark, args.lines))
    exports.export_sheets(
        lines, args.output, WIDE_RULES, (args.first_day, args.last_day)
    )


def _wide_workbooks(spark: SparkSession, args: Namespace) -> None:
    """Export the workbooks of 15-column statements, with stops on a fixed calendar."""
    lines = extract_first_column_lines(WIDE_LINES.read(spark, args.lines))
    exports.export_workbooks(
        lines, args.output, WIDE_RULES, (args.first_day, args.last_day)
    )


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Turn each CSV statement in a folder into a workbook of the same name."""
    layout = conversions.Layout(_build_parse_rules(args), args.header)
    conversions.convert_folder(spark, args.folder, args.output, layout)


def _convert_wide(spark: SparkSession, args: Namespace) -> None:
    """Turn each 15-column CSV file in a folder into a workbook of the same name."""
    layout = conversions.Layout.wide((args.first_day, args.last_day))
    conversions.convert_folder(spark, args.folder, args.output, layout)


def _convert_wide_uploads(spark: SparkSession, args: Namespace) -> None:
    """Turn each uploaded 15-column file into a workbook under its own name."""
    calendar = (args.first_day, args.last_day)
    conversions.convert_wide_uploads(
        UPLOADS.read(spark, args.uploads), args.output, calendar
    )


def _convert_uploads(spark: SparkSession, args: Namespace) -> None:
    """Turn each uploaded file into the workbook that its sender gets back."""
    table = UPLOADS.read(spark, args.uploads)
    conversions.convert_uploads(
        table, args.output, conversions.Layout(_build_parse_rules(args), args.header)
    )


def _trip_history(spark: SparkSession, args: Namespace) -> None:
    """Write the fleet's trip history by month."""
    histories.write_history(load_trip_history(spark, args.archive), args.output)


def _delivery_history(spark: SparkSession, args: Namespace) -> None:
    """Write the delivery history by month."""
    histories.write_history(load_delivery_history(spark, args.archive), args.output)


def _settle(spark: SparkSession, args: Namespace) -> None:
    """Write each carrier's monthly settlement and the deliveries to dispute."""
    stored = args.trip_history, args.delivery_history
    settlements.write_monthly_settlements(spark, args.archive, args.output, *stored)


def _disputes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or save one carrier's disputed deliveries from a settlement."""
    return settlements.read_carrier_disputes(spark, args.output, args.carrier)


def _apply_saves(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of saved files into the stored vehicle summary."""
    resaves.apply_saves(
        REPORT_FILES.read(spark, args.saves), LINES.read(spark, args.lines), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process what lands in a folder, carrying on from the saved progress."""
    setup = StreamSetup(
        args.landing,
        args.output,
        args.progress,
        args.files_per_batch,
        args.interval,
        args.max_runs,
    )
    STREAMS[args.name](spark, setup).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the runs of a job's or stream's output into one."""
    STORES[args.name](spark, args.output).compact()


def _read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or save the current rows of a job's or stream's output."""
    store = STORES[args.name](spark, args.output)
    offered = [table for table, method in TABLES.items() if hasattr(store, method)]
    if args.table not in (None, *offered):
        raise SystemExit(f"{args.name} has the tables {', '.join(offered)}.")
    return getattr(store, TABLES[args.table or offered[0]])()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show or save a query's result for an archive folder."""
    query = QUERIES[args.name]
    if not args.history:
        return query(spark, args.archive)
    if "history" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} reads no history.")
    return query(spark, args.archive, history=args.history)


def _build_parse_rules(args: Namespace) -> ParseRules:
    changes = {
        rule: value for fix in args.fix for rule, value in RULE_OVERRIDES[fix].items()
    }
    return replace(STANDARD_RULES, **changes)


def _show_or_save(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="haulbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *locations: str, names: Sequence[str] = ()
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help="%(choices)s"
            )
        for location in locations:
            command.add_argument(location)
        return command

    of_lines = [add(run, "lines", "output") for run in (_bundles, _sheets, _workbooks)]
    of_files = [add(run, "uploads", "output") for run in (_uploads, _convert_uploads)]
    of_files += [add(run, "folder", "output") for run in (_folder, _convert)]
    for command in of_lines + of_files:
        command.add_argument(
            "--fix", action="append", default=[], choices=RULE_OVERRIDES
        )

    import_csv = add(_import_csv, "folder", "output")
    import_csv.add_argument(
        "--wide", action="store_true", help="the files have 15 columns"
    )
    for command in (*of_files, import_csv, add(_import_uploads, "uploads", "output")):
        command.add_argument("--keep-first-record", dest="header", action="store_false")

    of_wide = [add(job, "lines", "output") for job in (_wide_bundles, _wide_sheets)]
    of_wide += [
        add(_wide_workbooks, "lines", "output"),
        add(_convert_wide, "folder", "output"),
    ]
    of_wide.append(add(_convert_wide_uploads, "uploads", "output"))
    for wide in of_wide:
        for option in ("--first-day", "--last-day"):
            wide.add_argument(
                option, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
            )

    rebuild = add(_backfill, "lines", "output")
    rebuild.add_argument("--slices", type=int, default=backfill.DEFAULT_SLICES)
    rebuild.add_argument("--stop-after", type=int, metavar="SLICES")

    add(_place_uploads, "uploads", "folder")
    add(_corrected, "lines", "output")
    add(_deliveries, "pages", "output")
    add(_trip_history, "archive", "output")
    add(_delivery_history, "archive", "output")
    add(_apply_saves, "saves", "lines", "output")

    settle = add(_settle, "archive", "output")
    for option in ("--trip-history", "--delivery-history"):
        settle.add_argument(option, metavar="FOLDER", help="use this stored history")

    stream = add(_stream, "landing", "output", "progress", names=list(STREAMS))
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--max-runs", type=int, default=StreamSetup.max_runs)
    stream.add_argument(
        "--interval", help='keep running, and look for files every "1 minute"'
    )

    stored = list(STORES)
    add(_compact, "output", names=stored)
    read = add(_read, "output", names=stored)
    read.add_argument("--table", choices=TABLES)
    query = add(_query, "archive", names=list(QUERIES))
    query.add_argument(
        "--history", metavar="FOLDER", help="a stored trip or delivery history"
    )
    for command in (read, query, add(_disputes, "output", "carrier")):
        command.add_argument(
            "--save", metavar="FOLDER", help="write all rows to a new folder"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )

    commands.add_parser("list", help="List the queries.").set_defaults(run=None)
    return parser
