"""Dashboard exports: resolve each request's access scope and build one file per distinct report."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.model import COMPANY_ID
from tallyhouse.operators.access import with_effective_department
from tallyhouse.operators.assembly import FileFormat
from tallyhouse.operators.keyed import is_same, join_aggregate, union_all
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.printouts import PDF
from tallyhouse.operators.reports import (
    BY_DEPARTMENT,
    STATUS_FLAG_COUNT_COLUMNS,
    PRINT_ORDER,
    PRINT_COLUMNS,
    SUMMARY,
    build_report_covers,
)
from tallyhouse.operators.workbooks import XLSX
from tallyhouse.runtime import materialize_as_table

EXPORT_ACTIONS = {PDF: "EXPORT_PDF", XLSX: "EXPORT_EXCEL"}
ACCESS_DENIED = "ACCESS_DENIED"

REPORT = ["month_key", "report_key"]


def parse_export_requests(
    audit_log: DataFrame,
    accounts: DataFrame,
    departments: DataFrame,
    default_month: int | None,
) -> DataFrame:
    """Return the export requests of known users, with their format, month and permitted scope.

    A requested month is valid if it has six digits. The result is empty if ``default_month`` is
    None. Requests with the same month and ``report_key`` get the same content.
    """
    format_cases = [
        F.when(F.col("action_type") == action, name)
        for name, action in EXPORT_ACTIONS.items()
    ]
    requested_month = F.regexp_extract("entity_key", r"\A[0-9]{6}\z", 0).try_cast("int")
    requests = audit_log.filter(
        F.col("action_type").isin(*EXPORT_ACTIONS.values())
    ).select(
        *("audit_id", "user_id", "action_type", "detail"),
        F.coalesce(*format_cases).alias("file_format"),
        F.coalesce(requested_month, F.lit(default_month)).alias("month_key"),
    )
    servable = requests.filter(F.lit(default_month is not None))
    scope_labels = departments.selectExpr(
        "department_id", "department_name AS scope_label"
    )
    scoped = with_effective_department(servable, accounts, departments).join(
        scope_labels, "department_id", "left"
    )
    admin_suffix = F.when(F.col("is_admin"), "and all")
    return scoped.withColumn(
        "report_key", F.concat_ws(" ", F.lit("dept"), "department_id", admin_suffix)
    )


def build_export_files(
    requests: DataFrame,
    measures: DataFrame,
    departments: DataFrame,
    formats: Sequence[FileFormat],
    now: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Return the export files for the materialized ``requests`` and the row counts per report.

    The summary covers the request's effective department. Admin exports also include a breakdown
    of every active department. Each department is rendered once per month and format, then copied
    into each file. If ``measures`` is partitioned by department, that copy is the only shuffle of
    the report data.
    """
    export_cols = [*REPORT, "department_id", "scope_label", "is_admin", "file_format"]
    exports = materialize_as_table(requests.select(*export_cols).distinct())
    reports = exports.drop("file_format").distinct()
    positioned_measures = _with_department_position(measures, departments)
    summaries = _join_by_department(measures, reports, "month_key")
    covers = materialize_as_table(
        build_report_covers(
            reports, summaries.withColumn("section", F.lit(SUMMARY)), now
        )
    )
    files, breakdown_counts = [], []
    for file_format in formats:
        format_exports = exports.filter(F.col("file_format") == file_format.name)
        rendered = materialize_as_table(
            _build_department_chunks(positioned_measures, format_exports, file_format)
        )
        summary = rendered.filter("in_summary").join(
            format_exports, ["month_key", "department_id"]
        )
        breakdown = rendered.filter("in_breakdown").withColumn(
            "section", F.lit(BY_DEPARTMENT)
        )
        # Materialize so that Spark knows up front whether this is small enough to broadcast.
        admin_reports = materialize_as_table(
            format_exports.filter("is_admin").select(*REPORT)
        )
        admin_breakdowns = breakdown.join(admin_reports, "month_key")
        chunks = summary.unionByName(admin_breakdowns, allowMissingColumns=True)
        format_covers = covers.join(format_exports, REPORT, "left_semi")
        files.append(
            file_format.files(chunks, format_covers, ["place", "number"], balanced=True)
        )
        breakdown_counts.append(
            breakdown.groupBy("month_key").agg(F.sum("rows").alias("count"))
        )

    counts = join_aggregate(
        covers, union_all(breakdown_counts).distinct(), "month_key"
    ).selectExpr(
        *REPORT,
        "total AS summary_rows",
        "if(is_admin, coalesce(count, 0), 0) AS department_rows",
        *STATUS_FLAG_COUNT_COLUMNS[1:],
    )
    return union_all(files), counts


def _join_by_department(
    rows: DataFrame, other: DataFrame, extra_key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``department_id`` and ``extra_key``, but partition by ``department_id`` only."""
    aliases = {"department_id": "_other_id", extra_key: "_other_value"}
    # Wrapping the values in arrays makes the comparison null-safe.
    extra_key_matches = is_same(F.array(extra_key), F.array("_other_value"))
    condition = (F.col("department_id") == F.col("_other_id")) & extra_key_matches
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _with_department_position(measures: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``place``, the position of each row's department in print order."""
    sort_cols = ["department_name", "department_id"]
    positions = with_row_number(
        departments.select(*sort_cols).distinct(), sort_cols, "place"
    )
    return _join_by_department(measures, positions, "department_name")


def _build_department_chunks(
    measures: DataFrame, exports: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Render chunks per month and department, flagged ``in_summary`` and/or ``in_breakdown``.

    Month keys have six digits, which bounds the broadcast regardless of the number of ``exports``.
    """
    months = exports.groupBy("month_key").agg(
        F.bool_or("is_admin").alias("has_breakdown")
    )
    summary_keys = exports.selectExpr(
        "department_id", "month_key", "true AS shown"
    ).distinct()
    requested_measures = measures.join(F.broadcast(months), "month_key")
    is_listed = F.col("department_is_active") & (F.col("department_id") != COMPANY_ID)
    section_flags = {
        "in_summary": F.isnotnull("shown"),
        "in_breakdown": F.col("has_breakdown") & is_listed,
    }
    department_window = Window.partitionBy("department_id", "month_key").orderBy(
        *PRINT_ORDER
    )
    rows = (
        _join_by_department(requested_measures, summary_keys, "month_key", "left")
        .withColumns(section_flags)
        .filter("in_summary OR in_breakdown")
        .select(*PRINT_COLUMNS, "place", *section_flags)
        .withColumn("position", F.row_number().over(department_window).cast("bigint"))
        .withColumn("first_of_department", F.col("position") == 1)
        .withColumns({"report_key": F.col("department_id"), "section": F.lit(SUMMARY)})
    )
    return file_format.pieces(rows, "place", *section_flags).withColumnRenamed(
        "report_key", "department_id"
    )


def build_export_events(served_requests: DataFrame) -> DataFrame:
    """Return one event per request, plus an ``ACCESS_DENIED`` one if its department was denied."""
    actions = F.array_compact(
        F.array("action_type", F.when(F.col("denied"), ACCESS_DENIED))
    )
    return served_requests.withColumn("action_type", F.explode(actions))
