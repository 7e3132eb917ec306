"""Propagate correction batches to the department facts and compact the resulting change sets."""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs import rollups
from tallyhouse.jobs.backfill import classify_records
from tallyhouse.model import EMPLOYEE_FACT_KEY, EMPLOYEE_FACT_VALUES, TABLE_SPECS
from tallyhouse.operators import records
from tallyhouse.operators.keyed import anti_join, is_same, filter_changed_rows
from tallyhouse.operators.quality import find_value_mismatches
from tallyhouse.operators.rollup import find_published_changes, roll_up
from tallyhouse.runtime import (
    materialize_as_table,
    measured,
    materialize_with_metrics,
    run_concurrently,
)
from tallyhouse.sources.warehouse import Warehouse

# Batches with up to this many accepted records are materialized after deduplication, so that
# Spark knows they are small enough to broadcast.
SMALL_BATCH = 100_000


def apply_corrections(
    warehouse: Warehouse, batch_df: DataFrame, batch_no: int
) -> dict[str, int]:
    """Merge a batch of staged records into both fact tables and return rows written per table.

    Affected months are rolled up again, and only changed rows are written. Department fact changes
    are also published to ``figure_changes`` under ``batch_no``. They are published first, because
    a batch retried after an interruption may find some of them already written.

    Rerunning the latest batch is idempotent. An earlier batch is rejected because it would revert
    later corrections. ``batch_df`` must be deterministic: it is scanned twice, for rejects and for
    facts, which is cheaper than materializing it.
    """
    change_log = warehouse.table("figure_changes")
    published_batches = change_log.partitions()
    if batch_no < max(published_batches, default=batch_no):
        raise ValueError(
            f"batch {batch_no} cannot follow batch {max(published_batches)}"
        )
    classified_df = records.prune_employee_columns(
        classify_records(warehouse, batch_df)
    )
    rejects_df, metrics = _validate_batch(classified_df)
    months = sorted(metrics["months"])

    def merge_employee_facts() -> int:
        in_bulk = metrics["accepted"] > SMALL_BATCH
        latest_df = (
            _deduplicate_records(classified_df)
            if in_bulk
            else latest_records(classified_df)[0]
        )
        changed_df = changed_facts(warehouse, latest_df, months, in_bulk)
        return warehouse.table("employee_facts").write_changes(changed_df).rows

    rejects_written, facts_written = run_concurrently(
        warehouse.spark,
        partial(_log_rejects, warehouse, rejects_df, metrics["first_reject"]),
        merge_employee_facts,
    )
    employee_facts_df = warehouse["employee_facts"].filter(
        F.col("month_key").isin(months)
    )
    department_facts_df = roll_up(employee_facts_df, warehouse["kpi_definitions"])
    restatement = rollups.plan_restatement(warehouse, department_facts_df, months)
    if batch_no not in published_batches:
        change_log.replace_partition(
            batch_no, find_published_changes(restatement.changes)
        )
        change_log.open_partition(batch_no)
    return {
        "reject_log": rejects_written,
        "employee_facts": facts_written,
        "department_facts": rollups.apply_restatement(warehouse, restatement)[
            "rows_written"
        ],
    }


def _validate_batch(classified_df: DataFrame) -> tuple[DataFrame, dict[str, Any]]:
    """Return materialized rejects and metrics: accepted count and months, and minimum reject ID."""
    is_accepted = F.isnull("reject_reason")
    reject_columns = ["stg_id", "run_id", "line_no", "reject_reason", "raw_payload"]
    return measured(
        classified_df.select(*reject_columns, "month_key"),
        lambda df: materialize_as_table(
            df.filter(~is_accepted).select(*reject_columns)
        ),
        accepted=F.count_if(is_accepted),
        months=F.collect_set(F.when(is_accepted, F.col("month_key"))),
        first_reject=F.min(F.when(~is_accepted, F.col("stg_id"))),
    )


def _deduplicate_records(classified_df: DataFrame) -> DataFrame:
    return records.deduplicate_employee_records(classified_df, carried=["run_id"])


def latest_records(classified_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the latest record per key, materialized for reuse, and the months covered."""
    latest_df, metrics = materialize_with_metrics(
        _deduplicate_records(classified_df), months=F.collect_set("month_key")
    )
    return latest_df, sorted(metrics["months"])


def changed_facts(
    warehouse: Warehouse, winners: DataFrame, months: list[int], in_bulk: bool = False
) -> DataFrame:
    """Return the rows in ``winners`` that are new or differ from the existing employee facts."""
    existing_df = warehouse.table("employee_facts").read_partitions(months)
    return filter_changed_rows(
        winners, existing_df, EMPLOYEE_FACT_KEY, EMPLOYEE_FACT_VALUES, is_same, in_bulk
    )


def unfaithful_facts(
    warehouse: Warehouse, winners: DataFrame, months: list[int]
) -> DataFrame:
    """Return the rows in ``winners`` whose key is stored with a different actual value."""
    existing_df = warehouse.table("employee_facts").read_partitions(months)
    return find_value_mismatches(winners, existing_df, EMPLOYEE_FACT_KEY)


def _log_rejects(warehouse: Warehouse, rejects: DataFrame, first_id: int | None) -> int:
    """Append new rejects. IDs increase with arrival, so file statistics can prune older files."""
    if first_id is None:
        return 0
    table = warehouse.table("reject_log")
    logged_df = table.read().filter(F.col("stg_id") >= first_id)
    return table.append(anti_join(rejects, logged_df, table.layout.key)).rows


def compact(warehouse: Warehouse) -> dict[str, list[int]]:
    """Compact all change sets into their partitions and return the rewritten partitions per table.

    Run this off-peak, and before external tools read the table directories. Row values are
    unchanged, and partitions without change sets are not rewritten.
    """
    was_current = rollups.is_derived_current(warehouse)
    table_names = [
        name for name, spec in TABLE_SPECS.items() if spec.by_key and name in warehouse
    ]
    results = run_concurrently(
        warehouse.spark, *(warehouse.table(name).compact for name in table_names)
    )
    if was_current:
        rollups.mark_derived_current(warehouse)
    return {
        name: result.partitions
        for name, result in zip(table_names, results)
        if result.partitions
    }
