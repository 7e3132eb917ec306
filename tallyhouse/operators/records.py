"""Parse, validate and deduplicate staged records."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import inferred_status, stated_status
from tallyhouse.functions.parsing import (
    parse_date,
    parse_failed,
    parse_month,
    parse_number,
)
from tallyhouse.functions.periods import in_calendar
from tallyhouse.functions.text import is_blank
from tallyhouse.model import (
    COMPLETION_STATUSES,
    DEFAULT_CALENDAR,
    DEPARTMENT_FACT_KEY,
    EMPLOYEE_FACT_KEY,
    EMPLOYEE_FACT_VALUES,
)
from tallyhouse.operators.documents import FILE_NAME_ORDER
from tallyhouse.operators.keyed import latest_per_key, add_optimizer_barrier
from tallyhouse.operators.resolving import (
    build_employee_index,
    build_kpi_index,
    match,
    resolve_department_or_company,
)

# Sort keys that determine which record is the latest.
STAGING_ORDER = ("stg_id",)
FILE_LINE_ORDER = (*FILE_NAME_ORDER, "line_no")

EMPLOYEE_NUMERIC_COLUMNS = ("target", "actual")
DEPARTMENT_NUMERIC_COLUMNS = ("actual", "target", "numerator", "denominator")

# Non-key columns needed to build a fact from an accepted employee record.
_FACT_SOURCE_COLUMNS = (
    *("department_id", "direction", "is_checklist"),
    *("target_text", "actual_text", "status_text", "completed_date_text"),
)

# JSON fields of a rejected record's payload, in output order, mapped to their staging columns.
EMPLOYEE_PAYLOAD = {
    "Month": "month_text",
    "Employee": "employee_code_text",
    "Dept": "department_text",
    "Kpi": "kpi_code_text",
    "Actual": "actual_text",
}
DEPARTMENT_PAYLOAD = {
    "Month": "month_text",
    "Kpi": "kpi_code_text",
    "Dept": "department_text",
    "Actual": "actual_text",
}


def parse_months(
    staged: DataFrame, calendar: tuple[int, int] = DEFAULT_CALENDAR
) -> DataFrame:
    """Parse ``month_text`` into ``month_key`` and add the ``in_calendar`` flag."""
    parsed = staged.withColumn("month_key", parse_month("month_text"))
    return parsed.withColumn("in_calendar", in_calendar(F.col("month_key"), calendar))


def get_staged_months(staged: DataFrame) -> DataFrame:
    """Return the distinct parseable months in ``staged``, parsing each raw value only once."""
    raw_months = add_optimizer_barrier(staged.select("month_text").distinct())
    return (
        raw_months.select(parse_month("month_text").alias("month_key"))
        .dropna()
        .distinct()
    )


def parse_columns(staged: DataFrame, **parsers: Callable[[str], Column]) -> DataFrame:
    """Parse each named column from ``<name>_text`` and add a ``<name>_failed`` flag."""
    parsed = staged.withColumns(
        {name: parse(f"{name}_text") for name, parse in parsers.items()}
    )
    return parsed.withColumns(
        {f"{name}_failed": parse_failed(f"{name}_text", name) for name in parsers}
    )


def with_measures_and_status(resolved: DataFrame) -> DataFrame:
    """Add ``target``, ``actual`` and ``completion_status`` to records with a resolved KPI.

    An explicit status takes precedence over the one inferred from the measures. An unrecognized
    status stays null and does not fall back to inference.
    """
    parsed = resolved.withColumns(
        {name: parse_number(f"{name}_text") for name in EMPLOYEE_NUMERIC_COLUMNS}
    )
    status_inputs = map(F.col, ["actual", "target", "direction", "is_checklist"])
    is_inferred = is_blank("status_text")
    status = F.when(is_inferred, inferred_status(*status_inputs)).otherwise(
        stated_status("status_text")
    )
    return parsed.withColumns({"inferred": is_inferred, "completion_status": status})


def classify_employee_records(
    staged: DataFrame,
    employees: DataFrame,
    kpis: DataFrame,
    calendar: tuple[int, int] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Resolve the keys of employee records and set ``reject_reason`` on invalid ones.

    An unparseable measure or date does not reject a record, since the record still shows that the
    KPI is due. Those columns are therefore parsed later, and only for accepted records.
    """
    df = match(
        parse_months(staged, calendar),
        "kpi_code_text",
        build_kpi_index(kpis, "EMPLOYEE"),
    )
    df = match(df, "employee_code_text", build_employee_index(employees))
    reason = _first_reject_reason(
        UNKNOWN_EMPLOYEE=F.isnull("employee_id"),
        UNKNOWN_KPI=F.isnull("kpi_id"),
        UNKNOWN_STATUS=~is_blank("status_text") & stated_status("status_text").isNull(),
    )
    return df.withColumn("reject_reason", reason)


def classify_department_records(
    staged: DataFrame,
    departments: DataFrame,
    kpis: DataFrame,
    calendar: tuple[int, int] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Parse department records, resolve their keys and set ``reject_reason`` on invalid ones."""
    numeric_columns = {
        name: parse_number(f"{name}_text") for name in DEPARTMENT_NUMERIC_COLUMNS
    }
    df = parse_months(staged, calendar).withColumns(numeric_columns)
    df = resolve_department_or_company(
        match(df, "kpi_code_text", build_kpi_index(kpis)), departments
    )
    reason = _first_reject_reason(
        UNKNOWN_KPI=F.isnull("kpi_id"),
        UNKNOWN_DEPARTMENT=F.isnull("department_id"),
        MISSING_ACTUAL_VALUE=F.isnull("actual"),
    )
    return df.withColumn("reject_reason", reason)


def _first_reject_reason(**rules: Column) -> Column:
    """Return the name of the first violated rule, checking the shared month rules first."""
    month_rules = {
        "INVALID_MONTH": F.isnull("month_key"),
        "MONTH_OUT_OF_CALENDAR": ~F.col("in_calendar"),
    }
    return F.coalesce(
        *[
            F.when(condition, reason)
            for reason, condition in (month_rules | rules).items()
        ]
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Return the records that passed every validation rule."""
    return classified.filter("reject_reason IS NULL")


def rejected(
    classified: DataFrame, payload_fields: Mapping[str, str] = EMPLOYEE_PAYLOAD
) -> DataFrame:
    """Return the records that failed validation, with raw values as JSON in ``raw_payload``."""
    return classified.filter("reject_reason IS NOT NULL").withColumn(
        "raw_payload", _payload_to_json(payload_fields)
    )


def _payload_to_json(payload_fields: Mapping[str, str]) -> Column:
    fields = [
        F.coalesce(column, F.lit("")).alias(field)
        for field, column in payload_fields.items()
    ]
    return F.to_json(F.struct(*fields))


def prune_employee_columns(classified: DataFrame) -> DataFrame:
    """Select the columns needed to build employee facts, plus ``raw_payload`` for rejects."""
    payload = F.when(
        F.isnotnull("reject_reason"), _payload_to_json(EMPLOYEE_PAYLOAD)
    ).alias("raw_payload")
    lineage_columns = ["stg_id", "run_id", "line_no"]
    return classified.select(
        *lineage_columns,
        *EMPLOYEE_FACT_KEY,
        *_FACT_SOURCE_COLUMNS,
        "reject_reason",
        payload,
    )


def deduplicate_employee_records(
    classified: DataFrame,
    order_by: Sequence[str] = STAGING_ORDER,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the latest accepted record per month, employee and KPI, with the ``carried`` columns.

    Rejects are filtered out first, so a later invalid record never replaces a valid one. Values
    are parsed and the status is encoded as an integer before deduplication, to avoid sorting or
    shuffling raw text.
    """
    columns = [
        *EMPLOYEE_FACT_KEY,
        *EMPLOYEE_FACT_VALUES,
        *dict.fromkeys([*order_by, *carried]),
    ]
    statuses = F.lit(list(COMPLETION_STATUSES))
    status = F.col("completion_status")
    interim_columns = {
        "completion_status": F.array_position(statuses, status).cast("int"),
        "completed_date": F.col("completed_date_text"),
    }
    # The barrier splits parsing across two generated methods; one would be too large to compile.
    measures = add_optimizer_barrier(
        with_measures_and_status(accepted(classified))
        .withColumns(interim_columns)
        .select(*columns)
    )
    candidates = measures.withColumn("completed_date", parse_date("completed_date"))
    latest_records = latest_per_key(candidates, EMPLOYEE_FACT_KEY, order_by)
    return latest_records.withColumn(
        "completion_status", F.element_at(statuses, status)
    )


def get_latest_statuses(classified: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_employee_records`, with only key, department, status and ``stg_id``.

    The status is encoded as an integer so that Spark can use hash instead of sort aggregation.
    """
    statuses = F.lit(list(COMPLETION_STATUSES))
    status_code = F.array_position(statuses, F.col("completion_status")).cast("int")
    encoded = add_optimizer_barrier(
        with_measures_and_status(accepted(classified)).select(
            *EMPLOYEE_FACT_KEY, "department_id", "stg_id", status_code.alias("number")
        )
    )
    return encoded.groupBy(*EMPLOYEE_FACT_KEY, "department_id").agg(
        F.element_at(statuses, F.max_by("number", "stg_id")).alias("completion_status"),
        F.max("stg_id").alias("stg_id"),
    )


def deduplicate_department_records(classified: DataFrame) -> DataFrame:
    """Return the latest accepted record per month, KPI and department, by file name and line."""
    candidates = accepted(classified).select(
        *DEPARTMENT_FACT_KEY, *DEPARTMENT_NUMERIC_COLUMNS, *FILE_LINE_ORDER
    )
    latest_records = latest_per_key(candidates, DEPARTMENT_FACT_KEY, FILE_LINE_ORDER)
    return latest_records.select(*DEPARTMENT_FACT_KEY, *DEPARTMENT_NUMERIC_COLUMNS)


def compute_run_coverage(classified: DataFrame) -> DataFrame:
    """Count rows read and rejected per run, and collect the ``months`` with accepted rows."""
    return classified.groupBy("run_id").agg(
        F.count("*").alias("rows_read"),
        F.count("reject_reason").alias("rows_rejected"),
        F.collect_set(F.when(F.isnull("reject_reason"), F.col("month_key"))).alias(
            "months"
        ),
    )


def get_latest_run_records(classified: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the deduplicated records from the latest run that covers each month.

    Equivalent to applying the runs in order, each overwriting the months it covers, but done in
    a single pass. Accepted months are within the calendar, which bounds the broadcast size.
    """
    run_months = coverage.select("run_id", F.explode("months").alias("month_key"))
    latest_runs = F.broadcast(
        run_months.groupBy("month_key").agg(F.max("run_id").alias("run_id"))
    )
    latest_run_records = classified.join(
        latest_runs, ["month_key", "run_id"], "left_semi"
    )
    return deduplicate_employee_records(latest_run_records, carried=["run_id"])


def count_run_outcomes(classified: DataFrame) -> DataFrame:
    """Count the rows read, rejected, written and dropped as duplicates for each staged run."""
    is_accepted = F.isnull("reject_reason")
    accepted_key = F.when(is_accepted, F.struct(*EMPLOYEE_FACT_KEY))
    run_counts = (
        classified.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.count_distinct("source_name").alias("source_count"),
            F.count("*").alias("rows_read"),
            F.count("reject_reason").alias("rows_rejected"),
            F.count_distinct(accepted_key).alias("rows_written"),
            F.count_distinct(F.when(is_accepted, F.col("month_key"))).alias(
                "months_replaced"
            ),
        )
    )
    return run_counts.withColumn(
        "duplicates", F.expr("rows_read - rows_rejected - rows_written")
    )


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    """Count rejects per reason, overall and in the latest run with rejects; rank by the latter."""
    per_run = rejects.groupBy("reject_reason", "run_id").agg(
        F.count("*").alias("rejects"), F.min("raw_payload").alias("example")
    )
    per_reason = per_run.groupBy("reject_reason").agg(
        F.sum("rejects").alias("reject_count"),
        F.count("run_id").alias("run_count"),
        F.max("run_id").alias("last_run_id"),
        F.max_by("rejects", "run_id").alias("last_count"),
        F.min("example").alias("example_payload"),
    )
    # Unpartitioned windows are safe here: there is only one row per reject reason.
    latest_run = F.max("last_run_id").over(Window.partitionBy())
    latest_count = F.when(
        F.col("last_run_id") == latest_run, F.col("last_count")
    ).otherwise(0)
    rank_window = Window.orderBy(F.desc("latest_count"), "reject_reason")
    summary = per_reason.withColumns(
        {"latest_run_id": latest_run, "latest_count": latest_count}
    )
    return summary.select(
        "reject_reason",
        "reject_count",
        "run_count",
        "latest_run_id",
        "latest_count",
        "example_payload",
        F.row_number().over(rank_window).cast("bigint").alias("position"),
    )
