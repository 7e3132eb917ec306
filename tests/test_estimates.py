"""Tests for approximate aggregates against exact results, and the risk model on a holdout month."""

import math
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import months, outlook
from tallyhouse.plans import dashboards, dashboards_sql, staging, staging_sql
from tests.support import (
    SAMPLE_COMPANY_TABLES,
    department_fact,
    employee_fact,
    create_df,
    run_sql,
    values,
)


def test_month_estimates_are_close_to_exact_counts(spark, tables_folder):
    exact = sorted(run_sql(tables_folder, staging_sql.EXACT_STAGED_MONTHS_SQL)[1])
    approx = values(staging.approx_valid_months(spark, str(tables_folder)))
    total = sum(row[2] for row in approx)
    for (*actual, estimate, looks_valid), (*expected, employees) in zip(
        approx, exact, strict=True
    ):
        assert actual == expected
        assert estimate == pytest.approx(employees, rel=0.05, abs=2)
        assert looks_valid == (2 * estimate * len(approx) >= total)


def test_month_estimates_are_accurate_at_high_cardinality(spark):
    staged_df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, '2026-01', '202601') AS month_text",
        "'E-' || id % 150001 AS employee_code_text",
    )
    estimates = values(months.estimate_staged_months(staged_df), "approx_employees")
    assert estimates == [pytest.approx(150_001, rel=0.05)]


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, tables_folder):
    _, groups = run_sql(tables_folder, dashboards_sql.SORTED_ACTUALS_SQL)
    exact = {group[:3]: group[3] for group in groups}
    approx = values(dashboards.approx_actual_quantiles(spark, str(tables_folder)))
    assert [row[:3] for row in approx] == sorted(exact)
    for row in approx:
        actuals, size = exact[row[:3]], row[3]
        assert size == len(actuals)
        for quantile, estimate in zip(outlook.QUANTILES.values(), row[4:], strict=True):
            lower = math.floor((quantile - 0.01) * size)
            upper = math.ceil((quantile + 0.01) * size)
            assert estimate in actuals[max(lower - 1, 0) : upper]


def test_approx_quantiles_are_accurate_for_large_department(spark):
    facts_df = spark.range(0, 500_000, numPartitions=16).selectExpr(
        "202601 AS month_key",
        "1L AS kpi_id",
        "1L AS department_id",
        "id::decimal(18,4) AS actual",
    )
    kpis_df = create_df(
        spark, "kpi_definitions", SAMPLE_COMPANY_TABLES["kpi_definitions"]
    )
    [estimates] = values(
        outlook.compute_actual_quantiles(facts_df, kpis_df), *outlook.QUANTILES
    )
    assert list(map(float, estimates)) == pytest.approx(
        [50_000, 250_000, 450_000], abs=5_000
    )


def test_forecast_handles_missing_months_and_large_values(spark):
    step = Decimal("10000000000000.0001")
    points = [
        (202507, 6 * step),
        (202510, None),
        (202511, 2 * step),
        (202512, step),
        (202513, 5),
    ]
    trend_df = create_df(
        spark, "department_facts", [department_fact(m, 1, 1, y) for m, y in points]
    )
    forecast_df = outlook.forecast_next_month(
        trend_df.withColumn("kpi_code", F.lit("HOURS"))
    )
    assert values(forecast_df, "point_count", "forecast_month", "forecast") == [
        (3, 202601, 0.0)
    ]


def test_risk_model_ranks_well_without_target_leakage(spark):
    rng = Random(5)
    miss_rates = [rng.random() ** 2 for _ in range(400)]
    facts_df = create_df(
        spark,
        "employee_facts",
        [
            employee_fact(
                month,
                emp_id,
                kpi,
                "DONE" if rng.random() > miss_rate else "NOT_STARTED",
            )
            for emp_id, miss_rate in enumerate(miss_rates)
            for month in range(202601, 202610)
            for kpi in range(3)
        ],
    )
    risks_df = outlook.predict_completion_risk(facts_df, 202608)
    metrics = outlook.evaluate_risk_model(risks_df)
    assert metrics["risk_auc"] > max(0.8, metrics["earlier_share_auc"] - 0.03)
    assert metrics["mean_risk"] == pytest.approx(metrics["incomplete_share"], abs=0.1)

    masked_status = F.when(F.col("month_key") >= 202608, "DONE").otherwise(
        F.col("completion_status")
    )
    masked_df = outlook.predict_completion_risk(
        facts_df.withColumn("completion_status", masked_status), 202608
    )
    assert dict(values(masked_df, "employee_id", "risk")) == pytest.approx(
        dict(values(risks_df, "employee_id", "risk")), abs=1e-9
    )


def test_risk_is_valid_probability_without_training_data(spark):
    rows = [
        employee_fact(202607, 1, 1),
        employee_fact(202608, 1, 1),
        employee_fact(202608, 2, 1),
    ]
    risks_df = outlook.predict_completion_risk(
        create_df(spark, "employee_facts", rows), 202608
    )
    assert values(risks_df) == [(1, False, 0.0, pytest.approx(0.25))]
    assert outlook.evaluate_risk_model(risks_df)["risk_auc"] is None


def test_risk_model_metrics_on_sample_data(spark, data_root):
    metrics = outlook.evaluate_risk_model(
        dashboards.completion_risk(spark, str(data_root / "sf0.01"))
    )
    assert metrics["risk_auc"] >= metrics["earlier_share_auc"] - 0.03
    assert metrics["mean_risk"] == pytest.approx(metrics["incomplete_share"], abs=0.1)
