"""Run warehouse jobs from a scheduler or a shell. Exits with 0 on success and 1 on failure."""

import argparse
import getpass
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.truetype import Font, read_font
from tallyhouse.jobs import (
    closing,
    corrections,
    downloads,
    importing,
    loading,
    mailing,
    registries,
    reporting,
    retention,
    rollups,
    runs,
)
from tallyhouse.jobs.quality import get_load_states, get_fact_lineage, verify_warehouse
from tallyhouse.model import HISTORY_TABLES, TABLE_SPECS, REGISTRY_TABLES, column_types
from tallyhouse.operators.lineage import summarize_etl_health
from tallyhouse.runtime import build_session
from tallyhouse.sources.files import exists
from tallyhouse.sources.inbox import FolderInbox
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import start_feed_stream

log = logging.getLogger("tallyhouse")

Arguments = argparse.Namespace

# A handler returns its failure count; 0 or None means success.
CommandHandler = Callable[[Warehouse, Arguments], int | None]

LOADERS = {
    "employee": loading.load_employee_feed,
    "department": loading.load_department_feed,
}

# Expected errors, which are logged as a message instead of a traceback.
HANDLED_ERRORS = (
    loading.LoadError,
    importing.ImportRefused,
    FileNotFoundError,
    FileExistsError,
)


def import_(warehouse: Warehouse, given: Arguments) -> None:
    """Initialize a warehouse by importing an export's tables as is."""
    snapshot = Snapshot(warehouse.spark, given.export)
    table_names = [
        name for name in REGISTRY_TABLES | HISTORY_TABLES if name in snapshot
    ]
    if not table_names:
        raise FileNotFoundError(f"{given.export} holds no tables")
    warehouse.import_tables(snapshot, table_names)
    print(json.dumps({"imported": table_names}))


def admit(warehouse: Warehouse, given: Arguments) -> None:
    """Import an export's valid rows and quarantine the invalid ones."""
    snapshot = Snapshot(warehouse.spark, given.export)
    tables = {
        name: snapshot[name] for name in importing.GATED_TABLES if name in snapshot
    }
    if not tables:
        raise FileNotFoundError(f"{given.export} holds no tables that have rules")
    report = importing.import_rows(
        warehouse, tables, given.strict, given.upsert, given.buckets
    )
    print(json.dumps({name: counts._asdict() for name, counts in report.items()}))


def readmit(warehouse: Warehouse, given: Arguments) -> None:
    """Import quarantined rows that now pass validation; the rest stay in quarantine."""
    report = importing.readmit(warehouse, upsert=given.upsert)
    print(json.dumps({name: counts._asdict() for name, counts in report.items()}))


def calendar(warehouse: Warehouse, given: Arguments) -> None:
    """Add a date range to the calendar. Loads only accept months that the calendar covers."""
    registries.extend_calendar(warehouse, given.first_day, given.last_day)


def load(warehouse: Warehouse, given: Arguments) -> None:
    """Load new files from the inbox. An empty inbox is an error; having no new files is not."""
    options = loading.LoadOptions(
        month=given.month,
        strict=given.strict,
        require_files=given.since is None,
        reload=given.reload,
        by_key=given.by_key,
        triggered_by=getpass.getuser(),
    )
    inbox = FolderInbox(warehouse.spark, given.inbox).modified(since=given.since)
    result = LOADERS[given.feed](warehouse, inbox, options)
    print(json.dumps({"run_id": result.run_id, **result.counts}))


def load_month(warehouse: Warehouse, given: Arguments) -> None:
    """Load one month's employee files and roll up only that month."""
    result = closing.load_month(
        warehouse, FolderInbox(warehouse.spark, given.inbox), given.month
    )
    print(json.dumps({"run_id": result.run_id, **result.counts}))


def watch(warehouse: Warehouse, given: Arguments) -> None:
    """Stream employee files from the inbox as they arrive, upserting by key."""
    inbox = FolderInbox(warehouse.spark, given.inbox)
    start_feed_stream(warehouse, inbox, given.every).awaitTermination()


def correct(warehouse: Warehouse, given: Arguments) -> None:
    """Apply an export's staged records as one correction batch and update department rollups."""
    batch_df = Snapshot(warehouse.spark, given.export)["employee_feed"]
    print(
        json.dumps(corrections.apply_corrections(warehouse, batch_df, given.batch_no))
    )


def compact(warehouse: Warehouse, _given: Arguments) -> None:
    """Compact keyed changes into their base tables. Table contents are unchanged."""
    print(json.dumps(corrections.compact(warehouse)))


def reprocess(warehouse: Warehouse, given: Arguments) -> None:
    """Refresh the alias table and reprocess a staged department run."""
    registries.build_aliases(warehouse)
    print(json.dumps(loading.reprocess_department_run(warehouse, given.run_id)))


def onboard(warehouse: Warehouse, given: Arguments) -> None:
    """Register the KPIs defined in a CSV file and backfill their history from staging."""
    definitions_df = warehouse.spark.read.csv(given.definitions, header=True)
    dtypes = column_types(TABLE_SPECS["kpi_definitions"].columns)
    typed_cols = [
        definitions_df[name].cast(dtype)
        for name, dtype in dtypes.items()
        if name in definitions_df.columns
    ]
    registries.onboard_kpis(
        warehouse, definitions_df.select(*typed_cols).drop("kpi_id")
    )


def rollup(warehouse: Warehouse, given: Arguments) -> None:
    """Roll up the employee facts for one month or for all months."""
    months = None if given.month is None else [given.month]
    rollups.rebuild_rollup(warehouse, months, given.company, given.drop_vanished)


def refresh(warehouse: Warehouse, given: Arguments) -> None:
    """Recompute previous values and traffic lights from a given month onward, or for all months."""
    rollups.refresh_derived(warehouse, given.month)


def purge(warehouse: Warehouse, given: Arguments) -> None:
    """Delete one month from both fact tables."""
    retention.purge_month(warehouse, given.month)


def send(warehouse: Warehouse, given: Arguments) -> int:
    """Queue the monthly report for every recipient who is due to receive it."""
    result = mailing.send_scheduled_reports(
        warehouse,
        _resolve_now(given),
        given.month,
        given.dry_run,
        given.force,
        given.ignore_schedule,
        mailing.Dispatch(given.attach, font=given.font),
    )
    print(json.dumps(result.counts))
    return result.counts["failed"]


def send_now(warehouse: Warehouse, given: Arguments) -> int:
    """Queue the report for all recipients immediately, bypassing the schedule."""
    options = mailing.Dispatch(given.attach, font=given.font)
    result = mailing.send_reports_now(
        warehouse, _resolve_now(given), getpass.getuser(), given.month, options
    )
    print(json.dumps(result.counts))
    return result.counts["failed"]


def close(warehouse: Warehouse, given: Arguments) -> int:
    """Run the month-end close: load, roll up, then send reports."""
    inbox = FolderInbox(warehouse.spark, given.inbox)
    load_result, send_result = closing.close_month(
        warehouse, inbox, _resolve_now(given)
    )
    print(json.dumps(load_result.counts | send_result.counts))
    return send_result.counts["failed"]


def render(warehouse: Warehouse, given: Arguments) -> None:
    """Render and store each recipient's report as a table, a PDF and a spreadsheet."""
    attachments_df = reporting.render_documents(
        warehouse, _resolve_now(given), given.month, given.font
    )
    print(json.dumps({"attachments": attachments_df.count()}))


def publish(warehouse: Warehouse, given: Arguments) -> None:
    """Write each recipient's report files to a directory in the requested formats."""
    formats = [reporting.file_format(name, given.font) for name in given.formats]
    files_df = reporting.publish_reports(
        warehouse, given.folder, _resolve_now(given), formats, given.month
    )
    print(json.dumps({"files": files_df.count()}))


def download(warehouse: Warehouse, given: Arguments) -> int:
    """Export one user's dashboard to a directory and print the file path."""
    export_args = (
        given.user_id,
        given.attach,
        given.folder,
        _resolve_now(given),
        given.month,
        given.department,
    )
    path = downloads.export_dashboard(warehouse, *export_args, given.font)
    print(json.dumps({"file": path}))
    return path is None


def verify(warehouse: Warehouse, _given: Arguments) -> int:
    """Run data quality checks on the employee facts, their rollup and the load logs."""
    checks = verify_warehouse(warehouse).collect()
    for check in checks:
        print(f"{check.result}  {check.check_name}: {check.measured}")
    return sum(check.result == "FAIL" for check in checks)


def trace(warehouse: Warehouse, given: Arguments) -> None:
    """Show lineage: the job that loaded each month's facts, and any facts with no matching load."""
    get_fact_lineage(warehouse).orderBy(
        "month_key", "table_name", ascending=False
    ).show(given.rows)


def loads(warehouse: Warehouse, given: Arguments) -> None:
    """Show the latest employee loads with their facts and pending rollups."""
    get_load_states(warehouse).orderBy("run_id", ascending=False).show(
        given.rows, truncate=False
    )


def health(warehouse: Warehouse, given: Arguments) -> None:
    """Show the latest runs with their duration, steps and rejects."""
    log_dfs = (
        runs.get_latest_attempts(warehouse),
        warehouse["step_log"],
        warehouse["reject_log"],
    )
    summarize_etl_health(*log_dfs, limit=given.rows).orderBy("position").show(
        given.rows, truncate=False
    )


def query(warehouse: Warehouse, given: Arguments) -> None:
    """Preview a plan's result or write it in full to a new directory. Does not modify any table."""
    result_df = given.plan(warehouse.spark, warehouse.root)
    if given.output:
        result_df.write.format(given.format).option("header", "true").save(given.output)
    else:
        result_df.show(given.rows, truncate=False)


def _resolve_now(given: Arguments) -> datetime:
    return given.now or datetime.now(given.zone).replace(microsecond=0, tzinfo=None)


def zone(name: str) -> ZoneInfo:
    """Parse a time zone name such as ``Asia/Bangkok``."""
    try:
        return ZoneInfo(name)
    except KeyError as error:
        raise ValueError(name) from error


def month(text: str) -> int:
    """Parse a yyyyMM string into an integer month key."""
    if len(text) != 6:
        raise ValueError(text)
    datetime.strptime(text, "%Y%m")
    return int(text)


def font(path: str) -> Font:
    """Load a TrueType font from the local filesystem."""
    try:
        return read_font(Path(path).read_bytes())
    except OSError as error:
        raise ValueError(path) from error


def plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve a plan from its ``module.function`` name, such as ``monitoring.valid_months``."""
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tallyhouse.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as error:
        raise ValueError(name) from error


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


ARGUMENTS = {
    "export": {"help": "folder with a NAME.parquet per table"},
    "first_day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "last_day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "inbox": {"help": "folder with employee/ and department/ subfolders of JSON files"},
    "month": {"type": month, "help": "yyyyMM"},
    "plan": {"type": plan, "help": "such as monitoring.department_monitoring"},
    "run_id": {"type": int, "help": "the load that staged the records"},
    "definitions": {
        "help": "CSV file with kpi_code and other columns of kpi_definitions"
    },
    "batch_no": {"type": int, "help": "higher than that of the batch before"},
    "folder": {"help": "folder for the files, which the executors must share"},
    "user_id": {"help": "the account that asks"},
    "--department": {"help": "the code of the department to show"},
    "--font": {
        "type": font,
        "help": ".ttf file for names beyond Western European text",
    },
    "--formats": {
        "nargs": "+",
        "choices": reporting.ALL_FORMATS,
        "default": reporting.ALL_FORMATS,
    },
    "--upsert": _flag_option("replace stored rows instead of refusing their keys"),
    "--buckets": {
        "type": int,
        "help": "lay new employee facts out in so many sorted buckets",
    },
    "--month": {"type": month, "help": "yyyyMM"},
    "--feed": {"choices": list(LOADERS), "default": "employee"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "leave older files (UTC) alone",
    },
    "--strict": _flag_option(
        "write no data if any file is unreadable or any imported row is refused"
    ),
    "--reload": _flag_option("load files that the ledger already knows"),
    "--by-key": _flag_option(
        "merge employee records by key instead of replacing their months"
    ),
    "--every": {"help": "such as '5 minutes'; without it, stop once caught up"},
    "--company": _flag_option("add rows for the whole company"),
    "--drop-vanished": _flag_option(
        "remove old roll-ups that no employee facts stand behind"
    ),
    "--now": {"type": datetime.fromisoformat, "help": "act as if it were this time"},
    "--zone": {
        "type": zone,
        "default": UTC,
        "help": "that of schedules and lockouts, if not UTC",
    },
    "--attach": {"choices": reporting.ATTACHMENT_FORMATS, "default": mailing.PDF},
    "--dry-run": _flag_option("write nothing"),
    "--force": _flag_option("send what was sent before, too"),
    "--ignore-schedule": _flag_option("send to those whose time has not come, too"),
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--output": {"help": "folder to create"},
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
}

_RENDER_ARGUMENTS = ["--month", "--now", "--zone", "--font"]

COMMANDS: dict[CommandHandler, list[str]] = {
    import_: ["export"],
    admit: ["export", "--strict", "--upsert", "--buckets"],
    readmit: ["--upsert"],
    calendar: ["first_day", "last_day"],
    load: ["inbox", "--feed", "--month", "--since", "--strict", "--reload", "--by-key"],
    load_month: ["inbox", "month"],
    watch: ["inbox", "--every"],
    correct: ["export", "batch_no"],
    compact: [],
    reprocess: ["run_id"],
    onboard: ["definitions"],
    rollup: ["--month", "--company", "--drop-vanished"],
    refresh: ["--month"],
    purge: ["month"],
    send: [*_RENDER_ARGUMENTS, "--attach", "--dry-run", "--force", "--ignore-schedule"],
    send_now: [*_RENDER_ARGUMENTS, "--attach"],
    close: ["inbox", "--now", "--zone"],
    render: _RENDER_ARGUMENTS,
    publish: ["folder", *_RENDER_ARGUMENTS, "--formats"],
    download: ["user_id", "folder", *_RENDER_ARGUMENTS, "--attach", "--department"],
    verify: [],
    trace: ["--rows"],
    loads: ["--rows"],
    health: ["--rows"],
    query: ["plan", "--rows", "--output", "--format"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser: a warehouse path followed by a subcommand from ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("warehouse", help="root folder of the warehouse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        command_name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            command_name, help=handler.__doc__, description=handler.__doc__
        )
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
        subparser.set_defaults(command=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    given = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if given.command not in (import_, admit) and not exists(spark, given.warehouse):
            raise FileNotFoundError(f"there is no warehouse at {given.warehouse}")
        return 1 if given.command(Warehouse(spark, given.warehouse), given) else 0
    except HANDLED_ERRORS as error:
        log.error("%s", error)
        return 1
