"""Data quality checks on stored facts. Each returns its failing rows for :func:`verdicts` to count."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import percent, exceeds_percent_tolerance
from tallyhouse.model import (
    COMPANY_ID,
    COMPLETION_KPI,
    DEPARTMENT_FACT_KEY,
    DONE,
    EMPLOYEE_FACT_KEY,
    SUCCESS,
    TableProvider,
)
from tallyhouse.operators.keyed import union_all
from tallyhouse.operators.months import compute_month_validity_by_kpi
from tallyhouse.operators.records import deduplicate_department_records
from tallyhouse.operators.rollup import compute_company_totals, with_derived_values

# Maximum allowed difference between a stored percentage or value and the recomputed one.
PERCENT_TOLERANCE = Decimal("0.05")
VALUE_TOLERANCE = Decimal("0.0001")

# Minimum numbers of active KPIs, departments and employees expected in a populated warehouse.
MIN_EMPLOYEE_KPIS = 6
MIN_DEPARTMENTS = 10
MIN_EMPLOYEES = 100


class QualityCheck(NamedTuple):
    """A check on the number of ``rows`` that match ``where``.

    Passes if the count is ``at_least`` or more. If ``at_least`` is None, the count must be zero.
    """

    name: str
    rows: DataFrame
    at_least: int | None = None
    where: str = "true"


def verdicts(checks: Sequence[QualityCheck]) -> DataFrame:
    """Return one PASS or FAIL row per check. A failing check does not stop the others.

    Consecutive checks on the same DataFrame are evaluated in a single pass.
    """

    def build_result(check: QualityCheck) -> Column:
        match_count = F.count_if(F.expr(check.where))
        passes = (
            match_count == 0
            if check.at_least is None
            else match_count >= check.at_least
        )
        return F.struct(
            F.lit(check.name).alias("check_name"),
            match_count.alias("measured"),
            F.when(passes, "PASS").otherwise("FAIL").alias("result"),
        )

    results = [
        df.agg(F.array(*map(build_result, check_group)).alias("lines"))
        for df, check_group in groupby(checks, key=lambda check: check.rows)
    ]
    return union_all(results).select(F.inline("lines"))


def compare_row_counts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two :func:`count_table_rows` results and return PASS or FAIL per table.

    A table missing from ``expected`` must be empty.
    """
    joined = actual.toDF("check_name", "measured").join(
        expected.toDF("check_name", "expected"), "check_name", "left"
    )
    result = F.when(F.expr("measured = expected"), "PASS").otherwise("FAIL")
    return joined.fillna(0, ["expected"]).withColumn("result", result)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_all(
        [
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in tables.items()
        ]
    )


def _filter_active_employee_kpis(kpis: DataFrame) -> DataFrame:
    return kpis.filter("is_active AND kpi_scope = 'EMPLOYEE'")


def find_incomplete_coverage(employee_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Find employee-months with fewer reported KPIs than there are active employee KPIs."""
    return (
        employee_facts.groupBy("month_key", "employee_id")
        .agg(F.count_distinct("kpi_id").alias("kpi_count"))
        .withColumn(
            "expected_kpis",
            _filter_active_employee_kpis(kpis).agg(F.count("*")).scalar(),
        )
        .filter("kpi_count < expected_kpis")
    )


def find_department_mismatches(
    employee_facts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Find facts whose department differs from the employee's current one, including transfers."""
    recorded = employee_facts.selectExpr(
        *EMPLOYEE_FACT_KEY, "department_id AS fact_department_id"
    )
    current = employees.selectExpr(
        "employee_id", "department_id AS registry_department_id"
    )
    return recorded.join(current, "employee_id").filter(
        "fact_department_id != registry_department_id"
    )


def find_rollup_discrepancies(
    employee_facts: DataFrame, department_facts: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Find department-months with no rollup (MISSING) or an out-of-tolerance completion (DRIFT)."""
    join_keys = ["month_key", "department_id"]
    recomputed = employee_facts.groupBy(*join_keys).agg(
        F.count_if(F.col("completion_status") == DONE).alias("done"),
        F.count("*").alias("facts"),
    )
    completion = F.when(F.col("kpi_code") == COMPLETION_KPI, F.col("actual"))
    stored = (
        department_facts.join(kpis.select("kpi_id", "kpi_code"), "kpi_id", "left")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("stored_rows"), F.max(completion).alias("stored_pct"))
    )
    done_count = F.col("done")
    fact_count = F.col("facts")
    has_drift = exceeds_percent_tolerance(
        F.col("stored_pct"), done_count, fact_count, PERCENT_TOLERANCE
    )
    problem = (
        F.when(F.isnull("stored_rows"), "MISSING")
        .when(has_drift, "DRIFT")
        .alias("problem")
    )
    return (
        recomputed.join(stored, join_keys, "left")
        .select(
            *join_keys,
            problem,
            "stored_pct",
            percent(done_count, fact_count).alias("live_pct")
        )
        .filter("problem IS NOT NULL")
    )


def values_differ(left: Column, right: Column) -> Column:
    """Check whether two values differ by more than the tolerance, or exactly one is null."""
    return F.coalesce(
        F.abs(left - right) > VALUE_TOLERANCE, left.isNull() != right.isNull()
    )


def find_value_mismatches(
    latest_records: DataFrame, facts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Find keys whose stored actual differs from the latest source value. Two nulls are equal."""
    stored = facts.select(*join_keys, F.col("actual").alias("stored_actual"))
    joined = latest_records.withColumnRenamed("actual", "staged_actual").join(
        stored, join_keys
    )
    return joined.filter(values_differ(F.col("staged_actual"), F.col("stored_actual")))


def find_stale_derived_values(stored_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Find department facts whose stored previous value or status flag differs when recomputed."""
    renames = {"previous_value": "stored_previous", "status_flag": "stored_flag"}
    return (
        with_derived_values(stored_facts.withColumnsRenamed(renames), kpis)
        .filter(
            "NOT (stored_previous <=> previous_value AND stored_flag <=> status_flag)"
        )
        .selectExpr(
            "month_key",
            "kpi_id",
            "department_id",
            "stored_previous",
            "previous_value AS fresh_previous",
            "stored_flag",
            "status_flag AS fresh_flag",
        )
    )


def find_inconsistent_company_rates(
    department_facts: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Find company rates that do not match the departments' numerators and denominators."""
    reported = department_facts.filter(F.col("department_id") == COMPANY_ID).selectExpr(
        "month_key", "kpi_id", "actual AS stated_actual"
    )
    rate_cols = map(F.col, ["stated_actual", "numerator", "denominator"])
    return (
        compute_company_totals(department_facts, kpis)
        .filter("is_rate")
        .join(reported, ["month_key", "kpi_id"])
        .filter(exceeds_percent_tolerance(*rate_cols, PERCENT_TOLERANCE))
        .selectExpr(*reported.columns, "actual AS computed_actual")
    )


def verify_employee_model(tables: TableProvider) -> DataFrame:
    """Run the post-load acceptance checks that employee facts are complete and rolled up."""
    facts = tables["employee_facts"]
    kpis = tables["kpi_definitions"]
    employees = tables["employees"]
    departments = tables["departments"].filter("is_active AND department_id > 0")
    discrepancies = find_rollup_discrepancies(facts, tables["department_facts"], kpis)
    return verdicts(
        [
            QualityCheck(
                "EMPLOYEE_KPIS", _filter_active_employee_kpis(kpis), MIN_EMPLOYEE_KPIS
            ),
            QualityCheck("DEPARTMENTS", departments, MIN_DEPARTMENTS),
            QualityCheck(
                "EMPLOYEES",
                employees.filter("is_active AND employee_id > 0"),
                MIN_EMPLOYEES,
            ),
            QualityCheck("FACT_ROWS", facts, 1),
            QualityCheck("KPI_COVERAGE", find_incomplete_coverage(facts, kpis)),
            QualityCheck(
                "DEPARTMENT_MATCH", find_department_mismatches(facts, employees)
            ),
            QualityCheck("ROLLUP_MISSING", discrepancies, where="problem = 'MISSING'"),
            QualityCheck("ROLLUP_DRIFT", discrepancies, where="problem = 'DRIFT'"),
        ]
    )


def verify_department_model(
    classified: DataFrame, department_facts: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Reconcile the stored department facts with the ``classified`` department feed."""
    latest_records = deduplicate_department_records(classified)
    return verdicts(
        [
            QualityCheck(
                "VALID_MONTHS",
                compute_month_validity_by_kpi(department_facts, kpis).filter(
                    "is_valid"
                ),
                1,
            ),
            QualityCheck(
                "UNKNOWN_DEPARTMENT",
                classified.filter("reject_reason = 'UNKNOWN_DEPARTMENT'"),
            ),
            QualityCheck(
                "NOT_LOADED",
                latest_records.join(department_facts, DEPARTMENT_FACT_KEY, "left_anti"),
            ),
            QualityCheck(
                "VALUE_CHANGED",
                find_value_mismatches(
                    latest_records, department_facts, DEPARTMENT_FACT_KEY
                ),
            ),
            QualityCheck(
                "COMPANY_TOTAL", find_inconsistent_company_rates(department_facts, kpis)
            ),
            QualityCheck("WITHOUT_RUN", department_facts.filter("run_id IS NULL")),
        ]
    )


def verify_loads(
    runs: DataFrame, ledger: DataFrame, staged: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Check that every run eventually succeeded and its logged counts match the stored rows."""
    succeeded = F.col("status") == SUCCESS

    def find_count_mismatches(stored: DataFrame, logged_count_col: str) -> DataFrame:
        run_counts = runs.filter(succeeded).join(
            stored.groupBy("run_id").count(), "run_id", "left"
        )
        return run_counts.filter(F.zeroifnull("count") != F.col(logged_count_col))

    return verdicts(
        [
            QualityCheck("RUNS_UNFINISHED", runs.filter(~succeeded)),
            QualityCheck("LEDGER_COUNT", find_count_mismatches(ledger, "files_loaded")),
            QualityCheck("STAGED_COUNT", find_count_mismatches(staged, "rows_read")),
            QualityCheck(
                "REJECT_COUNT", find_count_mismatches(rejects, "rows_rejected")
            ),
        ]
    )
