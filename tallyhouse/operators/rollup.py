"""Aggregate employee facts to department and company level, and compute derived values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.measures import count_percent, percent, traffic_light
from tallyhouse.model import (
    COMPANY_ID,
    COMPLETION_KPI,
    DEPARTMENT_FACT_KEY,
    DEPARTMENT_FACT_VALUES,
    DERIVED_VALUES,
    DONE,
    EMPLOYEE_FACT_KEY,
    MEASURE_TYPE,
)
from tallyhouse.operators.keyed import replace_keys, union_all

# A series has at most one row per month, so its window partitions and collected lists stay small.
SERIES_KEY = ["department_id", "kpi_id"]

RATE_UNIT = "%"

# Sentinel month that sorts after all real ones. Its previous value is the series' last actual.
SERIES_END = 2**31 - 1


def roll_up(employee_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Aggregate employee facts into department facts per month and defined KPI.

    Checklist KPIs report the percentage done against a target of 100; other KPIs report the mean
    actual and mean target. The completion KPI is a checklist over all of a department's facts.
    ``numerator`` is the number of completed facts and ``denominator`` is the total.
    """
    # Group each fact under both its KPI and null (the completion KPI) to aggregate in one pass.
    aggregates = (
        employee_facts.withColumn(
            "counted_for", F.explode(F.array("kpi_id", F.lit(None)))
        )
        .groupBy("department_id", "month_key", "counted_for")
        .agg(
            F.count_if(F.col("completion_status") == DONE).alias("done"),
            F.count("*").alias("facts"),
            _mean("actual").alias("mean_actual"),
            _mean("target").alias("mean_target"),
        )
    )
    is_completion = F.col("kpi_code") == COMPLETION_KPI
    definitions = kpis.select(
        "kpi_id",
        F.when(~is_completion, F.col("kpi_id")).alias("counted_from"),
        (is_completion | F.col("is_checklist")).alias("is_share"),
    )
    is_share = F.col("is_share")
    percent_done = count_percent(F.col("done"), F.col("facts")).cast(MEASURE_TYPE)
    return aggregates.join(
        definitions, F.equal_null("counted_for", "counted_from")
    ).select(
        *DEPARTMENT_FACT_KEY,
        F.when(is_share, percent_done).otherwise(F.col("mean_actual")).alias("actual"),
        F.when(is_share, F.lit(100).cast(MEASURE_TYPE))
        .otherwise(F.col("mean_target"))
        .alias("target"),
        F.lit(None).cast(MEASURE_TYPE).alias("baseline"),
        F.col("done").cast(MEASURE_TYPE).alias("numerator"),
        F.col("facts").cast(MEASURE_TYPE).alias("denominator"),
        F.lit(None).cast("bigint").alias("run_id"),
    )


def _mean(measure: str) -> Column:
    """Compute the mean as sum / count to avoid double rounding.

    ``avg`` rounds to eight decimal places, and the cast would then round again to four.
    """
    kpi_value = F.when(F.isnotnull("counted_for"), F.col(measure))
    return F.try_divide(F.sum(kpi_value), F.count(kpi_value)).cast(MEASURE_TYPE)


def roll_up_company(employee_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Aggregate to company level directly from employee facts, not from department means."""
    company_id = F.lit(COMPANY_ID).cast("bigint")
    return roll_up(employee_facts.withColumn("department_id", company_id), kpis)


def compute_company_totals(department_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compute company totals for the KPIs that departments report.

    A rate is the ratio of the summed numerators and denominators, since averaging the rates
    would weight small and large departments equally. Other KPIs are summed.
    """
    kpi_types = kpis.filter("kpi_scope = 'DEPARTMENT'").select(
        "kpi_id", (F.col("unit") == RATE_UNIT).alias("is_rate")
    )
    is_rate, numerator, denominator = map(
        F.col, ["is_rate", "numerator", "denominator"]
    )
    totals = (
        department_facts.filter(F.col("department_id") != COMPANY_ID)
        .join(kpi_types, "kpi_id")
        .filter(F.when(is_rate, denominator).otherwise(numerator).isNotNull())
        .groupBy("month_key", "kpi_id", "is_rate")
        .agg(
            F.count("*").alias("department_count"),
            F.sum(numerator).alias("numerator"),
            F.sum(F.when(is_rate, denominator)).alias("denominator"),
        )
    )
    actual = F.when(is_rate, percent(numerator, denominator)).otherwise(
        numerator.cast("double")
    )
    return totals.withColumn("actual", actual)


def merge_fact_layers(*layers: DataFrame) -> DataFrame:
    """Upsert layers of department facts by key, with later layers taking precedence.

    No join is needed, and the shuffle by series is shared with :func:`with_derived_values`.
    """
    columns = [*DEPARTMENT_FACT_KEY, *DEPARTMENT_FACT_VALUES, "run_id"]
    combined = union_all(
        [df.selectExpr(*columns, f"{n} AS layer") for n, df in enumerate(layers)]
    )
    next_row_month = F.lead("month_key").over(
        Window.partitionBy(*SERIES_KEY).orderBy("month_key", "layer")
    )
    is_superseded = next_row_month.eqNullSafe(F.col("month_key"))
    return (
        combined.withColumn("covered", is_superseded)
        .filter("NOT covered")
        .select(*columns)
    )


def status_flag() -> Column:
    """Return the traffic-light status from ``actual``, ``target`` and the KPI's ``direction``."""
    return traffic_light(F.col("actual"), F.col("target"), F.col("direction"))


def previous_value() -> Column:
    """Return the ``actual`` of the previous row in the series, skipping missing months."""
    return F.lag("actual").over(Window.partitionBy(*SERIES_KEY).orderBy("month_key"))


def with_status_flag(department_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Add ``status_flag``, keeping only the facts whose KPI is in ``kpis``."""
    joined = department_facts.join(kpis.select("kpi_id", "direction"), "kpi_id")
    return joined.withColumn("status_flag", status_flag()).drop("direction")


def with_derived_values(department_facts: DataFrame, kpis: DataFrame) -> DataFrame:
    """Set ``previous_value`` and ``status_flag``; both are null for an undefined KPI.

    Pass the whole history and filter afterwards, or the first month loses its previous values.
    """
    joined = department_facts.join(kpis.select("kpi_id", "direction"), "kpi_id", "left")
    derived_columns = {
        "previous_value": F.when(F.isnotnull("direction"), previous_value()),
        "status_flag": status_flag(),
    }
    return joined.withColumns(derived_columns).drop("direction")


def series_ends(department_facts: DataFrame) -> DataFrame:
    """Return the most recent actual of each series as ``last_actual``."""
    last_actual = F.max_by("actual", "month_key").alias("last_actual")
    return department_facts.groupBy(*SERIES_KEY).agg(last_actual)


def restate_facts(
    recent_facts: DataFrame,
    last_actuals: DataFrame,
    updates: DataFrame,
    kpis: DataFrame,
    delete_condition: Column,
) -> DataFrame:
    """Delete the ``recent_facts`` that match ``delete_condition`` and upsert ``updates``.

    ``recent_facts`` must hold all stored months from the earliest in ``updates`` onward, with
    up-to-date derived values, and ``last_actuals`` comes from :func:`series_ends`. Older months
    are not needed: each series is seeded with the previous value of its first recent row or, if
    it has none, with its last actual.

    Each output row has recomputed derived values, its prior state in ``old``, and the flags
    ``is_given``, ``differs`` and ``removed``. Each series also gets a sentinel row at
    ``SERIES_END``. All of this takes a single shuffle.
    """
    base_columns = [*DEPARTMENT_FACT_VALUES, "run_id"]
    state = F.struct(*base_columns, *DERIVED_VALUES)
    is_sentinel = F.col("month_key") == SERIES_END
    sentinels = last_actuals.withColumns(
        {"month_key": F.lit(SERIES_END), "previous_value": last_actuals.last_actual}
    )
    existing = recent_facts.withColumn(
        "kept", F.when(~delete_condition, F.struct(*base_columns))
    )
    existing = existing.unionByName(sentinels, allowMissingColumns=True)
    incoming = updates.withColumn(
        "month_key", F.explode(F.array("month_key", F.lit(SERIES_END)))
    )
    versions = existing.select(
        *DEPARTMENT_FACT_KEY, state.alias("old"), "kept"
    ).unionByName(
        incoming.select(
            *DEPARTMENT_FACT_KEY,
            F.when(~is_sentinel, F.struct(*base_columns)).alias("new"),
        ),
        allowMissingColumns=True,
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_key")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    window_columns = {
        "entering": F.first("old", ignorenulls=True).over(full_window)[
            "previous_value"
        ],
        "preceding": F.last("now", ignorenulls=True).over(preceding_window),
    }
    previous_actual = F.when(F.isnull("preceding"), F.col("entering")).otherwise(
        F.col("preceding.actual")
    )
    # Grouping by the series key first leaves the rows in the sort order that the windows need.
    return (
        versions.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "month_key")
        .agg(
            F.max("old").alias("old"),
            F.coalesce(F.max("new"), F.max("kept")).alias("now"),
            (F.count("new") > 0).alias("is_given"),
        )
        .withColumns(window_columns)
        .join(kpis.select("kpi_id", "direction"), "kpi_id", "left")
        .select(
            "*",
            "now.*",
            F.when(F.isnotnull("direction"), previous_actual).alias("previous_value"),
        )
        .withColumn("status_flag", status_flag())
        .select(
            *(*DEPARTMENT_FACT_KEY, *base_columns, *DERIVED_VALUES, "old", "is_given"),
            (F.isnull("now") & ~is_sentinel).alias("removed"),
            ((F.isnull("now") & ~is_sentinel) | ~state.eqNullSafe(F.col("old"))).alias(
                "differs"
            ),
        )
    )


def find_published_changes(restated: DataFrame) -> DataFrame:
    """Return the :func:`restate_facts` rows with user-visible changes and their ``change`` type."""

    def has_changed(*columns: str) -> Column:
        return F.struct(*columns) != F.struct(*(f"old.{name}" for name in columns))

    change_type = (
        F.when(F.col("removed"), "REMOVED")
        .when(F.isnull("old"), "INSERTED")
        .when(has_changed(*DEPARTMENT_FACT_VALUES, "status_flag"), "UPDATED")
        .when(has_changed("previous_value"), "DERIVED")
    )
    old_values = {
        "old_actual": F.col("old.actual"),
        "old_flag": F.col("old.status_flag"),
    }
    changes = restated.withColumns({"change": change_type, **old_values})
    return changes.filter(f"change IS NOT NULL AND month_key != {SERIES_END}")


def stale_rollups(
    employee_facts: DataFrame, department_facts: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Return recomputed :func:`roll_up` rows that are missing from or differ from stored facts."""
    measures = F.struct("actual", "target", "numerator", "denominator")
    recomputed, stored = (
        df.select(*DEPARTMENT_FACT_KEY, measures.alias("figures"))
        for df in (roll_up(employee_facts, kpis), department_facts)
    )
    return recomputed.join(stored, recomputed.columns, "left_anti").select(
        *DEPARTMENT_FACT_KEY, "figures.*"
    )


def compute_restatement_impact(
    employee_facts: DataFrame, corrections: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Return the department status flags that upserting ``corrections`` would change.

    Only the months that have a correction are read and rolled up.
    """

    def compute_flags(facts: DataFrame, prefix: str) -> DataFrame:
        return with_status_flag(roll_up(facts, kpis), kpis).select(
            *DEPARTMENT_FACT_KEY,
            F.col("actual").alias(f"{prefix}_actual"),
            F.col("status_flag").alias(f"{prefix}_flag"),
        )

    months = [
        row.month_key for row in corrections.select("month_key").distinct().collect()
    ]
    stored = employee_facts.filter(F.col("month_key").isin(months))
    restated = replace_keys(stored, corrections, EMPLOYEE_FACT_KEY)
    joined = compute_flags(stored, "old").join(
        compute_flags(restated, "new"), DEPARTMENT_FACT_KEY, "full"
    )
    return joined.filter(~F.equal_null("old_flag", "new_flag"))
