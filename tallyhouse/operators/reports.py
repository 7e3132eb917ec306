"""Build monthly report content once per distinct scope rather than once per recipient."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.formatting import STATUS_LABELS, month_label
from tallyhouse.functions.text import escape_markup
from tallyhouse.model import COMPANY_ID, GREEN, RED, YELLOW
from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.operators.months import filter_month
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.rollup import with_status_flag
from tallyhouse.operators.subscriptions import COMPANY_REPORT_KEY
from tallyhouse.runtime import materialize

SUMMARY = "SUMMARY"
BY_DEPARTMENT = "BY_DEPARTMENT"
STATUS_FLAG_COUNT_COLUMNS = ["total", "green", "yellow", "red"]

_KPI_ORDER = ["sort_order", "kpi_code", "kpi_id"]
PRINT_ORDER = ["department_name", "department_id", *_KPI_ORDER]
PRINT_COLUMNS = [
    *PRINT_ORDER,
    "month_key",
    "kpi_name",
    "unit",
    "decimal_places",
    "actual",
    "target",
    "previous_value",
    "status_flag",
]


def report_rows(recipients: DataFrame, measures: DataFrame) -> DataFrame:
    """Return the rows of every report for ``recipients``, numbered in print order per section.

    The company report has company-level measures as its summary and all active departments as
    its breakdown. A single-department report has only a summary, while a multi-department report
    lists its departments in both sections. Reports without summary rows are omitted.
    """
    department_window = Window.partitionBy("department_id").orderBy(*_KPI_ORDER)
    is_first = (F.row_number().over(department_window) == 1).alias(
        "first_of_department"
    )
    report_measures = materialize(
        measures.select(*PRINT_COLUMNS, is_first, "department_is_active")
    )
    sections = _build_department_sections(recipients, report_measures)
    return sections.unionByName(
        _build_company_breakdown(recipients, report_measures)
    ).drop("department_is_active")


def _summary_scope() -> Column:
    """Return the ids of the departments in a recipient's summary."""
    department_ids = F.col("departments.department_id")
    return F.when(F.col("company_wide"), F.lit([COMPANY_ID])).otherwise(department_ids)


def _build_department_sections(recipients: DataFrame, measures: DataFrame) -> DataFrame:
    """Build the summary sections and the breakdowns of multi-department reports.

    Each is bounded by one subscription's department list, so a plain window can number its rows.
    """
    scopes = recipients.select("report_key", _summary_scope().alias("scope")).distinct()
    sections = F.array(F.lit(SUMMARY), F.when(F.array_size("scope") > 1, BY_DEPARTMENT))
    report_departments = scopes.select(
        "report_key",
        F.array_compact(sections).alias("section"),
        F.explode("scope").alias("department_id"),
    )
    report_window = Window.partitionBy("report_key").orderBy(*PRINT_ORDER)
    return (
        report_departments.join(measures, "department_id")
        .withColumn("position", F.row_number().over(report_window).cast("bigint"))
        .withColumn("section", F.explode("section"))
    )


def _build_company_breakdown(recipients: DataFrame, measures: DataFrame) -> DataFrame:
    """Build the company report's breakdown by department.

    This section covers every active department, so it uses distributed row numbering.
    """
    is_company = F.col("department_id") == COMPANY_ID
    has_company_report = (
        recipients.filter("company_wide").exists()
        & measures.filter(is_company).exists()
    )
    breakdown = measures.filter(has_company_report).filter(
        ~is_company & F.col("department_is_active")
    )
    labels = {"report_key": F.lit(COMPANY_REPORT_KEY), "section": F.lit(BY_DEPARTMENT)}
    return with_row_number(breakdown, PRINT_ORDER).withColumns(labels)


def count_department_status_flags(
    department_facts: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Count active KPIs by status flag per month and department; ``total`` includes null flags."""
    flagged = with_status_flag(department_facts, kpis.filter("is_active"))
    return flagged.groupBy("month_key", "department_id").agg(*_status_flag_counts())


def _status_flag_counts() -> list[Column]:
    flag_counts = [
        F.count_if(F.col("status_flag") == flag).alias(flag.lower())
        for flag in (GREEN, YELLOW, RED)
    ]
    return [F.count("*").alias("total"), *flag_counts]


def build_report_covers(
    reports: DataFrame, rows: DataFrame, now: datetime
) -> DataFrame:
    """Add the generation time and the summary section's status flag counts to each report.

    ``reports`` must have one row per report, including its ``scope_label``.
    """
    join_keys = ["month_key", "report_key"]
    flag_counts = (
        rows.filter(F.col("section") == SUMMARY)
        .groupBy(*join_keys)
        .agg(*_status_flag_counts())
    )
    covers = reports.join(flag_counts, join_keys, "left").fillna(
        0, STATUS_FLAG_COUNT_COLUMNS
    )
    generated_at = F.lit(now.isoformat(" ", "minutes"))
    return covers.fillna({"scope_label": "No department"}).withColumn(
        "made_at", generated_at
    )


def build_recipient_covers(
    recipients: DataFrame, rows: DataFrame, month: int, now: datetime
) -> DataFrame:
    """Build covers for the recipients' reports, skipping those without summary rows."""
    labels = recipients.groupBy("report_key").agg(
        F.min("scope_label").alias("scope_label")
    )
    return build_report_covers(
        labels.withColumn("month_key", F.lit(month)), rows, now
    ).filter("total > 0")


def with_status_flag_counts(
    recipients: DataFrame, flag_counts: DataFrame, month: int | None
) -> DataFrame:
    """Add ``month_key`` and the status flag counts of each recipient's summary.

    ``flag_counts`` comes from :func:`count_department_status_flags` and is summed per scope, so
    no report has to be built. The result is empty if ``month`` is None.
    """
    recipient_departments = recipients.withColumn(
        "department_id", F.explode(_summary_scope())
    )
    totals = (
        join_aggregate(
            recipient_departments,
            filter_month(flag_counts, month),
            "department_id",
            "inner",
        )
        .groupBy("subscription_id")
        .agg(*[F.sum(column).alias(column) for column in STATUS_FLAG_COUNT_COLUMNS])
    )
    joined = recipients.join(totals, "subscription_id", "left").fillna(
        0, STATUS_FLAG_COUNT_COLUMNS
    )
    return joined.withColumn("month_key", F.lit(month).cast("int")).filter(
        "month_key IS NOT NULL"
    )


def with_email_content(recipients: DataFrame) -> DataFrame:
    """Add ``has_alert``, ``subject`` and ``body_html`` to :func:`with_status_flag_counts` rows."""
    period = month_label(F.col("month_key"))
    scope = F.col("scope_label")
    has_alert = F.col("red") > 0
    counts_format = ", ".join(
        f"{STATUS_LABELS[flag]}: %d" for flag in (GREEN, YELLOW, RED)
    )
    body = F.concat_ws(
        "\n",
        _paragraph(F.lit("Hello "), escape_markup(F.col("display_name")), F.lit(",")),
        _paragraph(
            F.lit("Your report for "), period, F.lit(" covers "), escape_markup(scope)
        ),
        _paragraph(
            F.format_string(f"KPIs: %d ({counts_format})", *STATUS_FLAG_COUNT_COLUMNS)
        ),
        F.when(
            has_alert,
            "<p><strong>Warning: some KPIs are well short of target.</strong></p>",
        ),
    )
    subject = F.concat(F.lit("KPI report "), period, F.lit(": "), scope)
    return recipients.withColumns(
        {"has_alert": has_alert, "subject": subject, "body_html": body}
    )


def _paragraph(*parts: Column) -> Column:
    """Wrap ``parts`` in ``<p>`` tags. Any null part yields null, which the email body omits."""
    return F.concat(F.lit("<p>"), *parts, F.lit("</p>"))
