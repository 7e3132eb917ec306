"""Targets and baselines per KPI, month and department. Rows with a null department are defaults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import COMPANY_ID, DEPARTMENT_FACT_KEY
from tallyhouse.operators.rollup import SERIES_KEY


def compute_target_changes(targets: DataFrame, reported_facts: DataFrame) -> DataFrame:
    """Return the target rows to upsert for ``reported_facts``, with their ``change`` type.

    Existing baselines are preserved. The company target becomes the default for all departments.
    """
    incoming = reported_facts.filter("target IS NOT NULL").select(
        "kpi_id",
        "month_key",
        F.nullif("department_id", F.lit(COMPANY_ID)).alias("department_id"),
        "target",
    )
    join_condition = [
        F.equal_null(f"new.{name}", f"old.{name}") for name in DEPARTMENT_FACT_KEY
    ]
    joined = incoming.alias("new").join(targets.alias("old"), join_condition, "left")
    change_type = F.when(F.isnull("old.kpi_id"), "INSERTED").otherwise("UPDATED")
    changed = joined.filter(~F.equal_null("new.target", "old.target"))
    return changed.select("new.*", "old.baseline", change_type.alias("change"))


def with_effective_targets(
    department_facts: DataFrame, targets: DataFrame
) -> DataFrame:
    """Fill in each fact's target and baseline from its department's row or the month's default.

    The fact's own target takes precedence; the baseline always comes from the target row. The
    fallback applies to whole rows, so a department row with a null baseline does not inherit the
    default baseline. ``target_row`` records which row was used.
    """
    target_values = F.struct("target", "baseline")
    department_targets = targets.select(
        *DEPARTMENT_FACT_KEY, target_values.alias("own")
    )
    default_targets = targets.filter("department_id IS NULL").select(
        "month_key", "kpi_id", target_values.alias("fallback")
    )
    joined = department_facts.join(
        department_targets, DEPARTMENT_FACT_KEY, "left"
    ).join(default_targets, ["month_key", "kpi_id"], "left")
    resolved_values = F.coalesce("own", "fallback")
    target_source = F.when(F.isnotnull("own"), "DEPARTMENT").when(
        F.isnotnull("fallback"), "DEFAULT"
    )
    effective_columns = {
        "target": F.coalesce("target", resolved_values["target"]),
        "baseline": resolved_values["baseline"],
        "target_row": target_source.otherwise("NONE"),
    }
    return joined.withColumns(effective_columns).drop("own", "fallback")


def generate_missing_targets(targets: DataFrame, year: int) -> DataFrame:
    """Generate target rows for the months of ``year`` that are missing from each series.

    New rows copy the target and baseline of the series' latest row as of the end of that year.
    """
    january = year * 100 + 1
    december = year * 100 + 12
    month = F.col("month_key")
    series = (
        targets.filter(month <= december)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max_by("target", month).alias("target"),
            F.max_by("baseline", month).alias("baseline"),
            F.collect_set(F.when(month >= january, month)).alias("present"),
        )
    )
    missing_months = F.array_except(
        F.sequence(F.lit(january), F.lit(december)), "present"
    )
    return series.withColumn("month_key", F.explode(missing_months)).drop("present")
