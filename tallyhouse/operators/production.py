"""Plant metrics computed from production, downtime and cost records.

All three record types have ``day`` and ``department_id``. Production adds ``produced``,
``defects`` and ``run_hours``; downtime adds ``minutes``; costs add ``cost_type`` and ``amount``.
Records with a null department are assigned to the unknown member rather than dropped.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.measures import percent
from tallyhouse.functions.parsing import parse_shift
from tallyhouse.functions.periods import to_month_key
from tallyhouse.model import UNKNOWN_ID
from tallyhouse.operators.constraints import (
    Rule,
    find_orphan_rows,
    find_failing_rows,
    find_duplicate_keys,
)

_GRAIN = ["month_key", "department_id"]


def _group_by_month_and_department(
    records: DataFrame, *extra_keys: Column
) -> GroupedData:
    department = F.coalesce("department_id", F.lit(UNKNOWN_ID)).cast("bigint")
    month = to_month_key("day")
    return records.groupBy(
        month.alias("month_key"), department.alias("department_id"), *extra_keys
    )


def summarize_production(production: DataFrame) -> DataFrame:
    """Aggregate output, defects, run hours and working days per month and department.

    The defect rate is a ratio of sums.
    """
    return _group_by_month_and_department(production).agg(
        F.sum("produced").alias("produced"),
        F.sum("defects").alias("defects"),
        F.sum(F.col("produced") - F.col("defects")).alias("good"),
        F.sum("run_hours").alias("run_hours"),
        percent(F.sum("defects"), F.sum("produced")).alias("defect_pct"),
        # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
        F.expr("bigint(bit_count(bit_or(shiftleft(1L, day(day)))))").alias(
            "working_days"
        ),
    )


def summarize_costs(costs: DataFrame) -> DataFrame:
    """Sum cost amounts per month, department and cost type."""
    cost_type = F.coalesce("cost_type", F.lit("UNKNOWN")).alias("cost_type")
    return _group_by_month_and_department(costs, cost_type).agg(
        F.sum("amount").alias("total_amount"), F.count("*").alias("record_count")
    )


def compute_production_kpis(
    production: DataFrame,
    downtime: DataFrame,
    costs: DataFrame,
    baseline_unit_cost: float,
) -> DataFrame:
    """Compute the five plant KPIs for every month and department that has production or costs.

    Each input is aggregated before joining to avoid double counting from join fan-out.
    """
    downtime_totals = _group_by_month_and_department(downtime).agg(
        F.sum("minutes").alias("minutes")
    )
    cost_totals = _group_by_month_and_department(costs).agg(
        F.sum("amount").alias("amount")
    )
    production_totals = summarize_production(production)
    totals = production_totals.join(cost_totals, _GRAIN, "full").join(
        downtime_totals, _GRAIN, "left"
    )
    unit_cost = F.try_divide("amount", "good")
    baseline = F.lit(baseline_unit_cost)
    kpi_exprs = {
        "PROD_OUTPUT": F.zeroifnull("produced"),
        "DEFECT_RATE": F.col("defect_pct"),
        "DOWNTIME_HRS": F.zeroifnull("minutes") / 60,
        "COST_PER_UNIT": unit_cost,
        "COST_DOWN_PCT": percent(baseline - unit_cost, baseline),
    }
    kpi_cols = [expr.cast("double").alias(code) for code, expr in kpi_exprs.items()]
    return totals.select(*_GRAIN, *kpi_cols).unpivot(_GRAIN, None, "kpi_code", "actual")


def build_production_rules(
    production: DataFrame,
    downtime: DataFrame,
    departments: DataFrame,
    products: DataFrame,
    years: tuple[int, int],
) -> list[Rule]:
    """Build uniqueness, referential integrity and range rules for plant records.

    Production records must also have ``product_id`` and ``shift``. All records that share a day,
    department, product and shift violate the key rule, with nulls treated as equal. A null or
    non-finite value violates every other rule that checks it.
    """
    key = F.struct("day", "department_id", "product_id", "shift")
    is_finite = F.col("produced") < math.inf
    is_valid_quantity = F.col("defects").between(0, F.col("produced")) & is_finite
    is_valid_duration = (F.col("minutes") >= 0) & (F.col("minutes") < math.inf)
    return [
        Rule("KEY", "production", find_duplicate_keys(production, key)),
        Rule(
            "CALENDAR",
            "production",
            find_failing_rows(production, F.year("day").between(*years)),
        ),
        Rule(
            "DEPARTMENT",
            "production",
            find_orphan_rows(production, department_id=departments),
        ),
        Rule(
            "PRODUCT", "production", find_orphan_rows(production, product_id=products)
        ),
        Rule(
            "QUANTITY", "production", find_failing_rows(production, is_valid_quantity)
        ),
        Rule("DURATION", "downtime", find_failing_rows(downtime, is_valid_duration)),
    ]


def count_shift_variants(production: DataFrame) -> DataFrame:
    """Count records per distinct ``shift_text``, with its parsed shift and a parse failure flag."""
    shift_no = parse_shift("shift_text")
    return production.groupBy("shift_text").agg(
        shift_no.alias("shift_no"),
        (F.isnotnull("shift_text") & shift_no.isNull()).alias("failed"),
        F.count("*").alias("record_count"),
    )
