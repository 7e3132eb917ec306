"""Streaming job that incrementally updates each department's monthly KPI completion."""

import operator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.backfill import classify_records
from tallyhouse.model import EMPLOYEE_FACT_KEY
from tallyhouse.operators import records
from tallyhouse.operators.keyed import join_aggregate, replace_keys, filter_changed_rows
from tallyhouse.operators.monitoring import (
    compute_department_progress,
    compute_employee_progress,
)
from tallyhouse.runtime import materialize_as_table, materialize_with_metrics
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import start_stream


def start_completion_stream(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``live_completion`` from a stream of staged employee records.

    The latest status per key is stored in the ``live_statuses`` table rather than in executor
    state, because there is one status per fact and any of them may be corrected at any time.
    """
    return start_stream(
        staged, warehouse, "completion", partial(apply_records, warehouse), every
    )


def apply_records(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert a micro-batch by highest ``stg_id`` and recompute the affected departments.

    Only changed statuses and affected departments are written. Statuses are written last to keep
    retries idempotent: a batch that fails between the two writes detects the same changes again,
    and replaying a completed batch detects none.
    """
    status_table = warehouse.table("live_statuses")
    group_keys = ["month_key", "department_id"]
    latest_df = status_table.conform(
        records.get_latest_statuses(classify_records(warehouse, batch))
    )
    updates_df, metrics = materialize_with_metrics(
        latest_df, months=F.collect_set("month_key")
    )
    existing_df = status_table.read_partitions(metrics["months"])
    if status_table.is_stored():
        updates_df = materialize_as_table(
            filter_changed_rows(
                updates_df,
                existing_df,
                EMPLOYEE_FACT_KEY,
                records.STAGING_ORDER,
                operator.ge,
            )
        )
    replaced_df = existing_df.join(updates_df, EMPLOYEE_FACT_KEY, "left_semi")
    affected_groups_df = (
        updates_df.unionByName(replaced_df).select(*group_keys).distinct()
    )
    merged_df = replace_keys(
        join_aggregate(existing_df, affected_groups_df, group_keys, "left_semi"),
        updates_df,
        EMPLOYEE_FACT_KEY,
    )
    totals_df = affected_groups_df.join(
        compute_department_progress(compute_employee_progress(merged_df)),
        group_keys,
        "left",
    )
    warehouse.table("live_completion").write_changes(
        totals_df.withColumn("completion_pct", F.col("kpi_completion_pct")),
        removed=F.isnull("total_kpis"),
    )
    status_table.write_changes(updates_df)
