"""Validate and import external rows, so that invalid rows never reach the target tables.

Invalid rows go to an append-only quarantine table. A readmission revalidates all pending rows and
quarantines those that still fail under its own run ID. Rows from earlier runs stay pending until it
logs success in the run log, so an interruption never loses or duplicates pending rows.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.runs import (
    IMPORT_JOB,
    READMIT_JOB,
    Run,
    get_latest_attempts,
    logged_run,
)
from tallyhouse.model import TABLE_SPECS, SUCCESS, column_types
from tallyhouse.operators.admission import LOAD_ORDER, FOREIGN_KEY_TABLES, validate_rows
from tallyhouse.operators.keyed import anti_join, semi_join, replace_keys, union_all
from tallyhouse.runtime import materialize_as_table, measured, run_concurrently
from tallyhouse.sources.warehouse import Table, Warehouse

GATED_TABLES = [name for level in LOAD_ORDER for name in level]

_WHOLE_VALUES = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


class ImportCounts(NamedTuple):
    """Stored and quarantined row counts for one imported table."""

    stored: int
    quarantined: int


class ImportRefused(RuntimeError):
    """A strict import found invalid rows. They were quarantined, and nothing else was written."""


def import_rows(
    warehouse: Warehouse,
    given: Mapping[str, DataFrame],
    strict: bool = False,
    upsert: bool = False,
    buckets: int | None = None,
) -> dict[str, ImportCounts]:
    """Write the valid rows in ``given`` to their ``GATED_TABLES`` and quarantine the rest.

    See :func:`tallyhouse.operators.admission.validate_rows` for the rules. Rows are checked against
    existing data and rows accepted in the same import, so rejecting a parent cascades to its
    children. Existing keys are also rejected unless ``upsert`` is set; use it to retry an
    interrupted import.

    All tables are validated before any is written, and parent tables are written first. With
    ``strict``, one invalid row fails the whole import. ``buckets`` sets the bucketing by key for a
    new employee facts table. Inputs are scanned several times, so they must be deterministic.
    """
    if not given or given.keys() - set(GATED_TABLES):
        raise ValueError(
            f"an import takes some of the tables {', '.join(GATED_TABLES)}"
        )
    with logged_run(warehouse, IMPORT_JOB) as run:
        return _run_import(run, given, strict, upsert, buckets)


def readmit(
    warehouse: Warehouse,
    repairs: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
    upsert: bool = False,
) -> dict[str, ImportCounts]:
    """Import pending quarantined rows that now pass validation, e.g. after their parents arrive.

    Rows come from :func:`get_pending_quarantine_rows`. ``repairs`` optionally maps a table name to
    a function that takes its rows, with the schema of :func:`quarantined`, and returns corrected
    rows; any it omits are discarded. Exact duplicates count once, and rows identical to an existing
    row are no longer pending. Conflicting rows with the same key stay pending, as does a row whose
    key already exists, unless ``upsert`` is set.
    """
    repairs = repairs or {}
    if repairs.keys() - set(GATED_TABLES):
        raise ValueError(
            f"repairs are for some of the tables {', '.join(GATED_TABLES)}"
        )
    pending_df = get_pending_quarantine_rows(warehouse)
    table_names = sorted(
        row.table_name for row in pending_df.select("table_name").distinct().collect()
    )
    if not table_names:
        return {}

    def prepare_candidates(name: str) -> DataFrame:
        unpacked_df = _unpack_quarantined_rows(pending_df, name)
        repaired_df = repairs[name](unpacked_df) if name in repairs else unpacked_df
        return _exclude_existing_rows(warehouse.table(name), repaired_df)

    with logged_run(warehouse, READMIT_JOB) as run:
        candidate_dfs = run_concurrently(
            warehouse.spark,
            *(partial(prepare_candidates, name) for name in table_names),
        )
        return _run_import(
            run, dict(zip(table_names, candidate_dfs, strict=True)), upsert=upsert
        )


def get_pending_quarantine_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows quarantined by the last successful readmission and by subsequent imports.

    Failed imports, including rejected strict imports, are excluded because they should be rerun.
    """
    quarantine_table = warehouse.table("quarantine")
    successful_runs_df = get_latest_attempts(warehouse).filter(
        F.col("status") == SUCCESS
    )
    run_id_col = F.col("run_id")
    last_readmit_id, run_ids = successful_runs_df.agg(
        F.max(F.when(F.col("job_name") == READMIT_JOB, run_id_col)),
        F.collect_set(
            F.when(run_id_col.isin(quarantine_table.partitions()), run_id_col)
        ),
    ).first()
    return quarantine_table.read_partitions(
        [run_id for run_id in run_ids if run_id >= (last_readmit_id or 0)]
    )


def quarantined(warehouse: Warehouse, name: str) -> DataFrame:
    """Return all rows ever quarantined for a table, parsed with that table's schema.

    Each row also has ``rule_name`` and ``import_id``, the ID of the run that rejected it.
    """
    return _unpack_quarantined_rows(warehouse["quarantine"], name)


def _unpack_quarantined_rows(quarantine_df: DataFrame, name: str) -> DataFrame:
    parsed_row = F.from_json("offending_row", TABLE_SPECS[name].columns, _WHOLE_VALUES)
    parsed_df = quarantine_df.filter(F.col("table_name") == name).withColumn(
        "row", parsed_row
    )
    return parsed_df.selectExpr("row.*", "rule_name", "run_id AS import_id")


def _exclude_existing_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Return distinct ``rows`` not already in ``table``. Small inputs avoid shuffling the table."""
    columns = list(column_types(table.layout.columns))
    rows = materialize_as_table(table.conform(rows).select(*columns).distinct())
    if not table.is_present():
        return rows
    matched_df = semi_join(
        table.read_partitions(table.partitions_of(rows)), rows, columns
    )
    return materialize_as_table(anti_join(rows, matched_df, columns))


def _run_import(
    run: Run,
    given: Mapping[str, DataFrame],
    strict: bool = False,
    upsert: bool = False,
    buckets: int | None = None,
) -> dict[str, ImportCounts]:
    warehouse = run.warehouse
    dependency_levels = [
        [name for name in table_names if name in given] for table_names in LOAD_ORDER
    ]
    with run.step("quarantine") as step:
        validated_dfs = _validate_tables(warehouse, given, dependency_levels, upsert)
        rejected_counts = _quarantine_invalid_rows(run, validated_dfs)
        run.counts |= {
            "rows_rejected": sum(rejected_counts.values()),
            "rows_written": 0,
        }
        step |= dict.fromkeys(
            ["rows_rejected", "rows_written"], sum(rejected_counts.values())
        )
    if strict and any(rejected_counts.values()):
        raise ImportRefused(f"run {run.run_id} has quarantined {rejected_counts}")

    import_counts = {}
    for table_names in dependency_levels:
        tables = map(warehouse.table, table_names)
        write_tasks = [
            partial(_store, table, validated_dfs[table.name], upsert, buckets)
            for table in tables
        ]
        for name, rows_written in zip(
            table_names, run_concurrently(warehouse.spark, *write_tasks), strict=True
        ):
            import_counts[name] = ImportCounts(rows_written, rejected_counts[name])
            with run.step(name) as step:
                step |= {
                    "rows_written": rows_written,
                    "rows_rejected": rejected_counts[name],
                }
                step["rows_read"] = sum(import_counts[name])
            run.counts["rows_written"] += rows_written
    run.counts["rows_read"] = sum(map(sum, import_counts.values()))
    return import_counts


def _read_or_empty(table: Table) -> DataFrame:
    return table.read() if table.is_present() else table.no_rows()


def _validate_tables(
    warehouse: Warehouse,
    given: Mapping[str, DataFrame],
    dependency_levels: list[list[str]],
    upsert: bool,
) -> dict[str, DataFrame]:
    parent_dfs = {
        name: _read_or_empty(warehouse.table(name))
        for name in FOREIGN_KEY_TABLES.values()
    }
    validated_dfs = {}

    def validate_table(table: Table) -> None:
        incoming_df = table.conform(given[table.name])
        spec = table.layout
        existing_df = reserved_keys_df = _read_or_empty(table)
        if spec.partition in (None, *spec.key):
            if upsert:
                reserved_keys_df = table.no_rows()
            elif spec.partition and table.is_present():
                reserved_keys_df = table.read_partitions(
                    table.partitions_of(incoming_df)
                )
        elif upsert:
            # An upsert cannot move a row to another partition.
            reserved_keys_df = anti_join(
                existing_df, incoming_df, [*spec.key, spec.partition]
            )
        validated_dfs[table.name] = validate_rows(
            table.name, incoming_df, existing_df, reserved_keys_df, parent_dfs
        )
        if table.name in parent_dfs:
            valid_df = validated_dfs[table.name].filter(F.isnull("rule_name"))
            parent_dfs[table.name] = materialize_as_table(
                replace_keys(existing_df, valid_df, spec.key)
            )

    for table_names in dependency_levels:
        run_concurrently(
            warehouse.spark,
            *(partial(validate_table, warehouse.table(name)) for name in table_names),
        )
    return validated_dfs


def _quarantine_invalid_rows(
    run: Run, judged: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Quarantine invalid rows with all their columns as JSON, and return the count per table."""

    def serialize_invalid_rows(name: str) -> DataFrame:
        row_json = F.to_json(
            F.struct(*column_types(TABLE_SPECS[name].columns)), _WHOLE_VALUES
        )
        columns = (
            F.lit(name).alias("table_name"),
            "rule_name",
            row_json.alias("offending_row"),
        )
        return judged[name].filter(F.isnotnull("rule_name")).select(*columns)

    count_exprs = {name: F.count_if(F.col("table_name") == name) for name in judged}
    invalid_df = union_all(list(map(serialize_invalid_rows, judged))).hint("rebalance")
    return measured(invalid_df, partial(run.store, "quarantine"), **count_exprs)[1]


def _store(table: Table, judged: DataFrame, upsert: bool, buckets: int | None) -> int:
    valid_df = judged.filter(F.isnull("rule_name"))
    if not table.is_present():
        return table.create(
            valid_df, buckets if table.name == "employee_facts" else None
        ).rows
    return (table.merge(valid_df) if upsert else table.append(valid_df)).rows
