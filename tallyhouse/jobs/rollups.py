"""Jobs that write department facts.

Facts and their derived values are always written together, so readers never see a new value with a
stale status flag.

Writes to specific months are incremental: they store only changed rows and skip earlier months,
because ``series_ends`` holds the last value of each series. This relies on the stored derived
values, so each write finishes by marking the table versions as current. If those tables or the KPI
definitions have since been modified elsewhere, or a write was interrupted, derived values are
recomputed over the full history.
"""

import hashlib
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import COMPANY_ID
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.rollup import (
    SERIES_END,
    merge_fact_layers,
    restate_facts,
    roll_up,
    roll_up_company,
    series_ends,
    with_derived_values,
)
from tallyhouse.runtime import (
    materialize,
    materialize_as_table,
    measured,
    run_concurrently,
)
from tallyhouse.sources.files import exists, make_folder
from tallyhouse.sources.warehouse import Warehouse

# Month keys as yyyyMM, or None for all months.
Months = Collection[int] | None

# Input and output row counts of a write, keyed by their step log column names.
RowCounts = dict[str, int]


class Restatement(NamedTuple):
    """Pending changes: the rows from :func:`restate_facts` that differ from the stored rows."""

    changes: DataFrame
    figures_given: int
    is_empty: bool


def store_department_facts(warehouse: Warehouse, history: DataFrame) -> RowCounts:
    """Write the full ``history`` with recomputed derived values, enabling incremental writes."""
    facts = warehouse.table("department_facts")
    written = facts.replace_partitions(
        with_derived_values(history, warehouse["kpi_definitions"])
    )
    # The overwrite skips partitions that have no remaining rows, so clear them explicitly.
    if obsolete_months := set(facts.partitions()).difference(written.partitions):
        facts.write_changes(facts.read_partitions(obsolete_months), removed=True)
    warehouse.table("series_ends").replace_partition(0, series_ends(facts.read()))
    mark_derived_current(warehouse)
    return {"rows_read": written.rows, "rows_written": written.rows}


def refresh_derived(warehouse: Warehouse, first_month: int | None = None) -> None:
    """Recompute previous values and status flags. Months before ``first_month`` are unchanged."""
    facts = warehouse.table("department_facts")
    if first_month is None:
        store_department_facts(warehouse, facts.read())
    else:
        derived = with_derived_values(facts.read(), warehouse["kpi_definitions"])
        facts.replace_partitions(derived.filter(F.col("month_key") >= first_month))


def rebuild_rollup(
    warehouse: Warehouse,
    months: Months = None,
    include_company: bool = False,
    drop_vanished: bool = False,
) -> RowCounts:
    """Roll up employee facts and upsert the result into the department facts.

    The upsert preserves rows from the department feed, but also orphaned rollups of departments
    whose employee facts have since been reassigned. Set ``drop_vanished`` to delete those rollups.
    """
    facts = warehouse["employee_facts"].filter(_month_filter(months))
    kpis = warehouse["kpi_definitions"]
    company_rollups = [roll_up_company(facts, kpis)] if include_company else []
    is_department_rollup = F.isnull("run_id") & (F.col("department_id") != COMPANY_ID)
    rollups = union_all([roll_up(facts, kpis), *company_rollups])
    return merge_figures(
        warehouse, rollups, months, is_department_rollup & F.lit(drop_vanished)
    )


def rebuild_company_rollup(warehouse: Warehouse, months: Months = None) -> DataFrame:
    """Store and return only the company-level rollup of the employee KPIs."""
    facts = warehouse["employee_facts"].filter(_month_filter(months))
    company_rollup = materialize(roll_up_company(facts, warehouse["kpi_definitions"]))
    merge_figures(warehouse, company_rollup, months)
    return company_rollup


def merge_figures(
    warehouse: Warehouse,
    updates: DataFrame,
    months: Months,
    dropped: Column | bool = False,
) -> RowCounts:
    """Upsert ``updates`` into ``months``, deleting their other rows where ``dropped`` is true."""
    if months is None:
        retained = warehouse["department_facts"].filter(~F.lit(dropped))
        return store_department_facts(warehouse, merge_fact_layers(retained, updates))
    return apply_restatement(
        warehouse, plan_restatement(warehouse, updates, months, dropped)
    )


def plan_restatement(
    warehouse: Warehouse,
    updates: DataFrame,
    months: Collection[int],
    dropped: Column | bool = False,
) -> Restatement:
    """Compute what :func:`merge_figures` would change in ``months`` and dependent later months."""
    if not is_derived_current(warehouse):
        refresh_derived(warehouse)
    facts = warehouse.table("department_facts")
    first_month = min(months, default=SERIES_END)
    restated = restate_facts(
        facts.read_partitions(
            [month for month in facts.partitions() if month >= first_month]
        ),
        warehouse["series_ends"],
        facts.conform(updates),
        warehouse["kpi_definitions"],
        F.lit(dropped) & _month_filter(months),
    )
    changes, counts = measured(
        restated,
        lambda df: materialize_as_table(df.filter("differs")),
        given=F.count_if("is_given"),
        changed=F.count_if("differs"),
    )
    return Restatement(changes, counts["given"], not counts["changed"])


def apply_restatement(warehouse: Warehouse, restatement: Restatement) -> RowCounts:
    """Merge the changes computed by :func:`plan_restatement` by key."""
    counts = {"rows_read": restatement.figures_given, "rows_written": 0}
    if restatement.is_empty:
        return counts
    is_series_end = F.col("month_key") == SERIES_END
    fact_changes = restatement.changes.filter(~is_series_end)
    series_end_changes = restatement.changes.filter(is_series_end).withColumn(
        "last_actual", F.col("previous_value")
    )
    written, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("department_facts").write_changes(
            fact_changes, F.col("removed")
        ),
        lambda: warehouse.table("series_ends").write_changes(series_end_changes),
    )
    mark_derived_current(warehouse)
    return counts | {"rows_written": written.rows}


def is_derived_current(warehouse: Warehouse) -> bool:
    """Return whether stored derived values are known to match a full refresh. Reads no rows."""
    return exists(warehouse.spark, _get_marker_path(warehouse))


def mark_derived_current(warehouse: Warehouse) -> None:
    """Mark the stored derived values as up to date for the current table versions."""
    make_folder(warehouse.spark, _get_marker_path(warehouse))


def _get_marker_path(warehouse: Warehouse) -> str:
    table_names = ["department_facts", "series_ends", "kpi_definitions"]
    versions = repr([warehouse.table(name).versions() for name in table_names])
    return f"{warehouse.root}/marks/derived-{hashlib.sha256(versions.encode()).hexdigest()}"


def _month_filter(months: Months) -> Column:
    return F.lit(True) if months is None else F.col("month_key").isin(list(months))
