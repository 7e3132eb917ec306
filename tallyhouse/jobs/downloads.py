"""Serve dashboard export requests as files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.periods import wall_clock
from tallyhouse.functions.truetype import Font
from tallyhouse.jobs.months import get_latest_valid_month
from tallyhouse.jobs.reporting import file_format, warn_on_missing_glyphs
from tallyhouse.model import TABLE_SPECS
from tallyhouse.operators import downloads
from tallyhouse.operators.dashboards import compute_kpi_measures
from tallyhouse.operators.downloads import EXPORT_ACTIONS, REPORT
from tallyhouse.runtime import (
    create_literal_df,
    materialize_as_table,
    run_concurrently,
    get_shuffle_partitions,
)
from tallyhouse.sources.outfolder import save_files
from tallyhouse.sources.warehouse import Warehouse

# Each rendered row takes up to 1 KB.
_RENDER_ROWS_PER_TASK = 40_000


def export_dashboards(
    warehouse: Warehouse,
    audit_log_df: DataFrame,
    output_dir: str,
    now: datetime,
    font: Font | None = None,
) -> DataFrame:
    """Write a file to ``output_dir`` for each export request and return the served requests.

    The ``downloads`` table maps requests to files. ``export_log`` records each export and each
    denied department once, even if a request is served repeatedly.
    """
    # Safe to broadcast: KPI definitions are maintained manually and do not grow with the data.
    departments_df = warehouse["departments"]
    kpis_df = F.broadcast(warehouse["kpi_definitions"])
    requests_df = materialize_as_table(
        downloads.parse_export_requests(
            audit_log_df,
            warehouse["accounts"],
            departments_df,
            get_latest_valid_month(warehouse),
        )
    )
    # A department has at most one fact per month and KPI, so the key is not skewed. Shuffle the
    # narrow fact rows once so that downstream windows, joins and aggregations reuse the partitioning.
    facts_df = warehouse["department_facts"]
    num_partitions = max(
        get_shuffle_partitions(warehouse.spark),
        facts_df.count() // _RENDER_ROWS_PER_TASK + 1,
    )
    measures_df = compute_kpi_measures(
        facts_df.repartition(num_partitions, "department_id"), kpis_df, departments_df
    )
    formats = [file_format(name, font) for name in EXPORT_ACTIONS]
    files_df, counts_df = downloads.build_export_files(
        requests_df, measures_df, departments_df, formats, now
    )
    saved_df = save_files(files_df, output_dir)
    served_df = requests_df.join(
        saved_df.join(counts_df, REPORT), [*REPORT, "file_format"]
    )
    served_df = warehouse.table("downloads").upsert(
        served_df.withColumn("served_at", wall_clock(now))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("export_log").insert_missing(
            downloads.build_export_events(served_df)
        ),
        lambda: warn_on_missing_glyphs(saved_df),
    )
    return served_df


def export_dashboard(
    warehouse: Warehouse,
    user_id: str,
    format_name: str,
    output_dir: str,
    now: datetime,
    month: int | None = None,
    department_code: str | None = None,
    font: Font | None = None,
) -> str | None:
    """Serve one request and return its file path, or None for an unknown user or no valid month.

    Ad hoc requests are not in the audit log, so they are recorded with negative audit IDs.
    """
    min_audit_id = warehouse["downloads"].agg(F.min("audit_id")).first()[0]
    request = {
        "audit_id": min(min_audit_id or 0, 0) - 1,
        "user_id": user_id,
        "action_type": EXPORT_ACTIONS[format_name],
        "entity_key": month and str(month),
        "detail": department_code,
    }
    requests_df = create_literal_df(
        warehouse.spark, [request], TABLE_SPECS["audit_log"].ddl
    )
    served_row = export_dashboards(
        warehouse, requests_df, output_dir, now, font
    ).first()
    return served_row and f"{output_dir}/{served_row.file_path}"
