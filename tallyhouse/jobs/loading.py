"""Feed ingestion jobs: stage inbox files, write facts and rejects, then update the file ledger.

Each poll lists the inbox and reads only files whose path, size or timestamp does not match the
``file_index``. Index and ledger entries count only for successful runs, so a later run reloads the
files of an interrupted one. The interrupted run's staged rows are retained until then.
"""

import operator
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import wall_clock
from tallyhouse.jobs.backfill import classify_records
from tallyhouse.jobs.rollups import merge_figures, rebuild_rollup
from tallyhouse.jobs.runs import Run, logged_run, utc_now
from tallyhouse.model import EMPLOYEE_FACT_KEY
from tallyhouse.operators import documents, records
from tallyhouse.operators.calendar import get_calendar_range
from tallyhouse.operators.documents import (
    ARRIVAL_ORDER,
    FILE_NAME_ORDER,
    DEPARTMENT_FEED,
    EMPLOYEE_FEED,
    LOADED,
    UNCHANGED,
    UNREADABLE,
    FeedSpec,
)
from tallyhouse.operators.keyed import filter_changed_rows
from tallyhouse.operators.ordering import get_next_id
from tallyhouse.operators.resolving import get_departments_with_aliases
from tallyhouse.operators.targets import compute_target_changes, with_effective_targets
from tallyhouse.runtime import materialize, materialize_with_metrics, run_concurrently
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse


class LoadError(RuntimeError):
    """Raised when the inbox is empty or a strict load finds an unreadable file."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a feed load.

    Attributes:
        month: Read only files with this yyyyMM in their name.
        strict: Fail on an unreadable file before any data is written, rather than report it.
        require_files: Fail on an empty inbox, which usually indicates a failed upstream delivery.
        reload: Load files even if they were already processed, e.g. after a purge.
        by_key: Upsert employee records by key, with the latest file taking precedence. By default,
            a run overwrites every month that has an accepted record, and the last file by name
            takes precedence.
        roll_up: The months whose department rollups an employee load rebuilds: ``"loaded"``,
            ``"all"`` or specific months. The last two apply even if there are no new files.
        triggered_by: The requester to record in the run log.
        on_step: Called with the name of each completed step.
        before_roll_up: Called before department facts are updated; raise to abort the update.
    """

    month: int | None = None
    strict: bool = False
    require_files: bool = True
    reload: bool = False
    by_key: bool = False
    roll_up: Literal["loaded", "all"] | Collection[int] = "loaded"
    triggered_by: str | None = None
    on_step: Callable[[str], None] | None = None
    before_roll_up: Callable[[], None] | None = None


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """The logged counts of a completed load, and each file's ``state`` and ``outcome``."""

    run_id: int
    counts: dict[str, int]
    files: DataFrame


def load_employee_feed(
    warehouse: Warehouse, inbox: Inbox, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadResult:
    """Run the daily load of new employee files into facts, rejects and department rollups."""
    return load_employee_files(
        warehouse, inbox.files(EMPLOYEE_FEED.name, options.month), options
    )


def load_employee_files(
    warehouse: Warehouse, source_files: DataFrame, options: LoadOptions
) -> LoadResult:
    """Like :func:`load_employee_feed`, for a DataFrame of files such as a streaming micro-batch."""
    with _start_logged_run(warehouse, EMPLOYEE_FEED.job_name, options) as run:
        files, months = _inspect_files(run, source_files, options), []
        if _has_loaded_files(run):
            _stage_records(run, source_files, files, EMPLOYEE_FEED, options)
            months = _apply_employee_records(run, options)
        rollup_months = months if options.roll_up == "loaded" else options.roll_up
        if rollup_months:
            if options.before_roll_up:
                options.before_roll_up()
            with run.step("rollup") as step:
                step |= rebuild_rollup(
                    warehouse, None if rollup_months == "all" else rollup_months
                )
        if _has_loaded_files(run):
            _clean_up_failed_runs(run, files, EMPLOYEE_FEED)
            _write_file_ledger(run, files)
    return LoadResult(run.run_id, run.counts, files)


def load_department_feed(
    warehouse: Warehouse, inbox: Inbox, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadResult:
    """Load new department files into department facts and targets, replacing whole months."""
    source_files = inbox.files(DEPARTMENT_FEED.name, options.month)
    with _start_logged_run(warehouse, DEPARTMENT_FEED.job_name, options) as run:
        files = _inspect_files(run, source_files, options)
        if _has_loaded_files(run):
            _stage_records(run, source_files, files, DEPARTMENT_FEED, options)
            _apply_department_records(run, run.run_id, run.counts["rows_read"])
            _clean_up_failed_runs(run, files, DEPARTMENT_FEED)
            _write_file_ledger(run, files)
    return LoadResult(run.run_id, run.counts, files)


def reprocess_department_run(
    warehouse: Warehouse, staged_run_id: int
) -> dict[str, int]:
    """Reprocess a staged department run, e.g. after adding aliases, and return its row counts.

    No source files are read. All of the run's records are deduplicated again and overwrite their
    months, including data from later runs. The facts keep the original run ID; records that are
    still rejected are logged under a new run.
    """
    staged = warehouse.table(DEPARTMENT_FEED.staging_table).read_partitions(
        [staged_run_id]
    )
    with logged_run(warehouse, "reprocess_department_run") as run:
        _apply_department_records(run, staged_run_id, staged.count())
    return run.counts


def stage_feed(
    warehouse: Warehouse,
    inbox: Inbox,
    feed: FeedSpec,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Stage records from new files for inspection only. Later loads still treat them as new."""
    source_files = inbox.files(feed.name, options.month)
    with _start_logged_run(warehouse, f"stage_{feed.name}_feed", options) as run:
        files = _inspect_files(run, source_files, options)
        _stage_records(run, source_files, files, feed, options)
    return LoadResult(run.run_id, run.counts, files)


def register_files(
    warehouse: Warehouse, inbox: Inbox, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadResult:
    """Add all new inbox files to the ledger without loading them, e.g. after a data import."""
    with _start_logged_run(warehouse, "register_files", options) as run:
        files = _inspect_files(run, inbox.files("", options.month), options)
        _write_file_ledger(run, files)
    return LoadResult(run.run_id, run.counts, files)


def build_file_report(warehouse: Warehouse, load_result: LoadResult) -> DataFrame:
    """Return the state, outcome and staged row count of every file listed by an employee load.

    The outcome is null for files that were neither read nor loaded.
    """
    staged = warehouse.table(EMPLOYEE_FEED.staging_table).read_partitions(
        [load_result.run_id]
    )
    counts = staged.groupBy(F.col("source_name").alias("file_path")).count()
    return load_result.files.join(counts, "file_path", "left").select(
        *("file_path", "state", "size_bytes", "file_hash"),
        F.when(_is_changed_or_loaded(), F.col("outcome")).alias("outcome"),
        F.zeroifnull("count").alias("staged_rows"),
    )


def _is_changed_or_loaded() -> Column:
    return (F.col("state") != UNCHANGED) | (F.col("outcome") == LOADED)


def _start_logged_run(
    warehouse: Warehouse, job_name: str, options: LoadOptions
) -> AbstractContextManager[Run]:
    return logged_run(
        warehouse, job_name, options.month, options.triggered_by, options.on_step
    )


def _has_loaded_files(run: Run) -> bool:
    return run.counts["files_loaded"] > 0


def _get_file_order(options: LoadOptions) -> tuple[str, ...]:
    return ARRIVAL_ORDER if options.by_key else FILE_NAME_ORDER


def _inspect_files(
    run: Run, source_files: DataFrame, options: LoadOptions
) -> DataFrame:
    """Scan new and changed files, and return all files with their state and outcome."""
    with run.step("inspect") as step:
        index, ledger = map(run.of_successful_runs, ["file_index", "file_ledger"])
        if options.reload:
            index, ledger = index.limit(0), ledger.limit(0)
        scanned = materialize(documents.scan_changed_files(source_files, index))
        needs_indexing = _is_changed_or_loaded()
        is_unreadable = F.col("outcome") == UNREADABLE
        files, counts = materialize_with_metrics(
            documents.classify_files(scanned, ledger, _get_file_order(options)),
            **documents.outcome_counts(),
            seen=F.count("*"),
            news=F.count_if(needs_indexing),
            bad_news=F.count_if(needs_indexing & is_unreadable),
        )
        num_files, num_to_index, num_new_unreadable = map(
            counts.pop, ["seen", "news", "bad_news"]
        )
        run.counts |= counts | {"rows_rejected": 0, "rows_written": 0}
        step |= {"rows_read": num_files, "rows_written": 0}

        if options.require_files and not num_files:
            raise LoadError("the inbox holds no feed files")
        if options.strict and counts["files_unreadable"]:
            example_path = (
                files.filter(is_unreadable).agg(F.min("file_path")).first()[0]
            )
            raise LoadError(
                f"{counts['files_unreadable']} unreadable, such as {example_path}"
            )
        if num_to_index:
            writes = [partial(run.store, "file_index", files.filter(needs_indexing))]
            if num_new_unreadable:
                unreadable = files.filter(is_unreadable).withColumn(
                    "run_id", F.lit(run.run_id)
                )
                insert_unreadable = run.warehouse.table(
                    "unreadable_files"
                ).insert_missing
                writes.append(partial(insert_unreadable, unreadable))
            step["rows_written"] = run_concurrently(run.warehouse.spark, *writes)[0]
    return files


def _filter_loaded_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("outcome") == LOADED)


def _stage_records(
    run: Run,
    source_files: DataFrame,
    files: DataFrame,
    feed: FeedSpec,
    options: LoadOptions,
) -> None:
    """Write records from the source files directly to the staging table."""
    with run.step("stage") as step:
        if feed is EMPLOYEE_FEED:
            first_id = get_next_id(run.warehouse[feed.staging_table], "stg_id")
            rows = documents.read_numbered_records(
                source_files,
                _filter_loaded_files(files),
                feed,
                _get_file_order(options),
                first_id,
            ).withColumns(
                {"source_name": F.col("file_path"), "loaded_at": wall_clock(utc_now())}
            )
        else:
            rows = documents.read_file_records(
                source_files, _filter_loaded_files(files), feed
            )
        step["rows_read"] = run.counts["rows_read"]
        step["rows_written"] = run.store(feed.staging_table, rows)


def _clean_up_failed_runs(run: Run, files: DataFrame, feed: FeedSpec) -> None:
    """Delete rows left by unsuccessful runs for files this run has loaded, matched by file hash."""
    if not run.unsuccessful:
        return
    failed_index = run.warehouse.table("file_index").read_partitions(run.unsuccessful)
    reloaded, metrics = materialize_with_metrics(
        failed_index.join(_filter_loaded_files(files), "file_hash", "left_semi").select(
            "run_id", "file_path"
        ),
        files=F.count("*"),
        runs=F.collect_set("run_id"),
    )
    if metrics["files"]:
        staging_keys = (
            reloaded.toDF("run_id", "source_name")
            if feed is EMPLOYEE_FEED
            else reloaded
        )
        keys_by_table = {
            feed.staging_table: staging_keys,
            "reject_log": reloaded,
            "file_ledger": reloaded,
        }
        deletions = [
            partial(run.warehouse.table(name).delete, keys, metrics["runs"])
            for name, keys in keys_by_table.items()
        ]
        with run.step("take over") as step:
            step["rows_read"] = metrics["files"]
            step["rows_written"] = sum(
                run_concurrently(run.warehouse.spark, *deletions)
            )


def _write_file_ledger(run: Run, files: DataFrame) -> None:
    with run.step("ledger") as step:
        step["rows_read"] = run.counts["files_loaded"]
        step["rows_written"] = run.store("file_ledger", _filter_loaded_files(files))


def _store_rejects(run: Run, rejects: DataFrame, num_staged: int) -> int:
    """Write ``rejects`` to the reject log and return the number of accepted records."""
    with run.step("validate") as step:
        num_rejected = run.counts["rows_rejected"] = run.store("reject_log", rejects)
        step |= {
            "rows_read": num_staged,
            "rows_rejected": num_rejected,
            "rows_written": num_rejected,
        }
    return num_staged - num_rejected


def _materialize_with_stats(df: DataFrame) -> tuple[DataFrame, int, list[int]]:
    materialized, metrics = materialize_with_metrics(
        df, count=F.count("*"), months=F.collect_set("month_key")
    )
    return materialized, metrics["count"], sorted(metrics["months"])


def _apply_employee_records(run: Run, options: LoadOptions) -> list[int]:
    """Write rejects and facts from this run's staged records, and return the months loaded."""
    warehouse = run.warehouse
    facts = run.warehouse.table("employee_facts")
    staged = warehouse.table(EMPLOYEE_FEED.staging_table).read_partitions([run.run_id])
    classified = classify_records(
        warehouse, staged.withColumnRenamed("source_name", "file_path")
    )
    num_accepted = _store_rejects(
        run, records.rejected(classified), run.counts["rows_read"]
    )
    with run.step("facts") as step:
        deduped = records.deduplicate_employee_records(
            classified, carried=[*ARRIVAL_ORDER, "run_id"]
        )
        if options.by_key:
            deduped, count, months = _materialize_with_stats(deduped)
            # Facts record their source file, so the result does not depend on load order.
            existing = facts.read_partitions(months)
            updates = filter_changed_rows(
                deduped, existing, EMPLOYEE_FACT_KEY, ARRIVAL_ORDER, operator.gt
            )
            written = facts.write_changes(updates)
        else:
            count, months = written = facts.replace_partitions(deduped)
        run.counts["rows_written"] = count
        step |= {"rows_read": num_accepted, "rows_written": written.rows}
        warehouse.table("applied_runs").append_entries(
            [{"run_id": run.run_id, "months": months}]
        )
    return months


def _apply_department_records(run: Run, staged_run_id: int, num_staged: int) -> None:
    warehouse = run.warehouse
    classified = records.classify_department_records(
        warehouse.table(DEPARTMENT_FEED.staging_table).read_partitions([staged_run_id]),
        get_departments_with_aliases(warehouse),
        warehouse["kpi_definitions"],
        get_calendar_range(warehouse),
    )
    num_accepted = _store_rejects(
        run, records.rejected(classified, records.DEPARTMENT_PAYLOAD), num_staged
    )
    with run.step("targets") as step:
        deduped, count, months = _materialize_with_stats(
            records.deduplicate_department_records(classified)
        )
        targets = warehouse.table("kpi_targets")
        written = targets.merge(compute_target_changes(targets.read(), deduped))
        step |= {"rows_read": num_accepted, "rows_written": written.rows}
    with run.step("facts") as step:
        facts = with_effective_targets(deduped, warehouse["kpi_targets"])
        facts = facts.withColumn("run_id", F.lit(staged_run_id))
        step |= merge_figures(warehouse, facts, months, dropped=F.lit(True))
        run.counts["rows_written"] = count
