"""Tests for read-side query arguments and boundary cases, with hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.operators import (
    access,
    constraints,
    deliveries,
    monitoring,
    months,
    production,
)
from tallyhouse.operators.lineage import summarize_etl_health
from tallyhouse.operators.scopes import filter_departments
from tallyhouse.operators.subscriptions import (
    get_active_subscriptions,
    resolve_subscription_addresses,
)
from tallyhouse.runtime import create_literal_df
from tests import support
from tests.support import (
    NOW,
    account,
    delivery,
    employee_fact,
    create_df,
    subscription,
    values,
)


@pytest.fixture
def company(spark):
    """Return the sample employee, department and KPI definition DataFrames."""
    table_names = ("employees", "departments", "kpi_definitions")
    return [
        create_df(spark, name, support.SAMPLE_COMPANY_TABLES[name])
        for name in table_names
    ]


def create_headcount_facts_df(spark, headcounts: dict[int, int]):
    rows = [
        employee_fact(month, n, 1)
        for month, headcount in headcounts.items()
        for n in range(headcount)
    ]
    return create_df(spark, "employee_facts", rows)


@pytest.mark.parametrize(("last_count", "latest"), [(40, 202603), (39, 202602)])
def test_month_with_exactly_half_mean_headcount_is_valid(spark, last_count, latest):
    facts_df = create_headcount_facts_df(
        spark, {202601: 100, 202602: 100, 202603: last_count}
    )
    assert months.resolve_reporting_month(facts_df) == latest


def test_month_outside_last_24_falls_back_to_latest(spark):
    month_keys = [
        year * 100 + month for year in (2024, 2025, 2026) for month in range(1, 13)
    ]
    facts_df = create_headcount_facts_df(spark, dict.fromkeys(month_keys, 1))
    assert months.resolve_reporting_month(facts_df, 202501) == 202501
    assert months.resolve_reporting_month(facts_df, 202412) == 202612


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        (None, [-99, 1, 2]),
        (" ", [-99, 1, 2]),
        ("2, x,-99", [-99, 2]),
        ("x", []),
        ([], []),
        ([1], [1]),
    ],
)
def test_department_filter_does_not_widen_scope_on_invalid_ids_or_empty_list(
    company, wanted, found
):
    assert values(filter_departments(company[1], wanted), "department_id") == found


def test_completion_rounds_half_up_per_department_and_half_even_overall(spark, company):
    employees_df, departments_df, _ = company
    rows = [
        employee_fact(202601, 1, n, "NOT_STARTED" if n else "DONE") for n in range(16)
    ]
    facts_df = create_df(
        spark, "employee_facts", [*rows, employee_fact(202601, 3, 1, department_id=2)]
    )
    completion_df = monitoring.department_monitoring(
        facts_df, employees_df, departments_df, department_ids="1"
    )
    assert values(completion_df, "kpi_completion_pct", "band") == [
        (Decimal("6.3"), "RED")
    ]

    accounts_df = create_df(
        spark, "accounts", [account("twice", "LINE-A", "LINE-A"), account("none")]
    )
    overall_df = access.compute_overall_completion(
        accounts_df, departments_df, completion_df
    )
    assert values(overall_df, "total_kpis", "completion_pct") == [
        (0, 0),
        (16, Decimal("6.2")),
    ]


def test_matrix_infers_kpi_columns_and_lookup_shows_checklist_check_marks(
    spark, company
):
    rows = [
        employee_fact(202601, 1, 2),
        employee_fact(202601, 2, 1, "IN_PROGRESS", actual=1234),
    ]
    facts_df = create_df(spark, "employee_facts", rows)
    matrix_df = monitoring.build_employee_matrix(
        facts_df, *company, only_unfinished=False
    )
    assert matrix_df.columns[3:] == ["hours", "drill"]
    assert values(matrix_df, "hours", "drill") == [
        ("IN_PROGRESS", None),
        (None, "DONE"),
    ]

    statuses_df = monitoring.build_employee_kpi_status(facts_df, *company)
    lookup_df = monitoring.look_up_employee_kpis(statuses_df, 202601)
    assert values(lookup_df, "position", "value_text") == [(1, "✓"), (2, "1,234.0")]
    assert monitoring.look_up_employee_kpis(statuses_df, 202601, "1", 1, True).isEmpty()


def test_out_of_range_roster_page_is_clamped(spark, company):
    accounts_df = create_df(
        spark, "accounts", [account(f"u{number:02}") for number in range(45)]
    )
    roster_df = access.build_account_roster(accounts_df, company[1], NOW)
    assert values(access.get_roster_page(roster_df, -3), "position") == list(
        range(1, 21)
    )
    assert values(access.get_roster_page(roster_df, 9), "position") == list(
        range(41, 46)
    )
    assert values(access.summarize_roster(roster_df)) == [(45, 45, 0, 45)]


def test_next_send_time_rolls_over_from_december_to_january(spark, company):
    subscriptions_df = create_df(spark, "subscriptions", [subscription(1, send_day=31)])
    now = datetime(2026, 12, 31, 8)
    active_df = get_active_subscriptions(
        subscriptions_df, create_df(spark, "accounts", []), company[1], now
    )
    assert values(active_df, "is_due", "next_send_at") == [
        (True, datetime(2027, 1, 31, 8))
    ]


def test_delivery_search_applies_filters_and_limits(spark):
    rows = [
        delivery(number, "FAILED" if number < 5 else "SENT") for number in range(1200)
    ]
    log_df = create_df(spark, "delivery_log", rows)

    def count_matches(**filters) -> int:
        return deliveries.search_deliveries(log_df, **filters).count()

    assert [count_matches(limit=1), count_matches(limit=5000)] == [20, 1000]
    assert [
        count_matches(status="FAILED"),
        count_matches(status="?", trigger_type="?"),
    ] == [5, 200]
    assert [count_matches(month=202501), count_matches(trigger_type="MANUAL")] == [0, 0]
    assert count_matches(permitted=log_df.limit(0)) == 0
    assert values(deliveries.get_logged_months(log_df)) == [202608]


def test_history_keeps_latest_attempts_for_shared_mailbox(spark, spread_out):
    shared_subscriptions = [
        subscription(number, email="desk@works.example") for number in (1, 2)
    ]
    addresses_df = resolve_subscription_addresses(
        create_df(spark, "subscriptions", shared_subscriptions),
        create_df(spark, "accounts", []),
    )
    rows = [
        delivery(n, "FAILED" if n else "SENT", email="DESK@works.example")
        for n in range(200)
    ]
    log_df = create_df(
        spark, "delivery_log", [*rows, delivery(999, "PENDING", subscription_id=2)]
    )
    history_df = deliveries.summarize_delivery_history(log_df, addresses_df)
    assert values(
        history_df, "subscription_id", "total", "pending", "last_sent_id", "truncated"
    ) == [
        (1, 200, 0, 0, True),
        (2, 200, 1, None, True),
    ]


def test_production_kpis_count_each_record_once(spark):
    base_row = {"day": date(2026, 1, 31), "department_id": 1}
    key_schema = "day date, department_id int"
    shift_rows = [
        base_row | {"produced": 60, "defects": 20, "shift_text": "S1"},
        base_row | {"produced": 40, "defects": 0, "shift_text": "late"},
    ]
    measure_schema = "produced int, defects int, run_hours int, shift_text string"
    production_df = create_literal_df(
        spark, shift_rows, f"{key_schema}, product_id int, shift int, {measure_schema}"
    )
    downtime_rows = [base_row | {"minutes": minutes} for minutes in (120, -30)]
    downtime_df = create_literal_df(spark, downtime_rows, f"{key_schema}, minutes int")
    cost_rows = [base_row | {"amount": 80}] * 2 + [
        base_row | {"amount": 5, "department_id": None}
    ]
    costs_df = create_literal_df(
        spark, cost_rows, f"{key_schema}, cost_type string, amount int"
    )

    kpis_df = production.compute_production_kpis(
        production_df, downtime_df, costs_df, baseline_unit_cost=4.0
    )
    assert dict(values(kpis_df.filter("department_id = 1"), "kpi_code", "actual")) == {
        "PROD_OUTPUT": 100,
        "DEFECT_RATE": 20,
        "DOWNTIME_HRS": 1.5,
        "COST_PER_UNIT": 2,
        "COST_DOWN_PCT": 50,
    }
    assert values(kpis_df.filter("department_id = -1"), "actual") == [
        0,
        0,
        None,
        None,
        None,
    ]
    assert values(
        production.summarize_production(production_df), "good", "working_days"
    ) == [(80, 1)]
    assert values(
        production.summarize_costs(costs_df), "cost_type", "total_amount"
    ) == [
        ("UNKNOWN", 5),
        ("UNKNOWN", 160),
    ]
    shift_variants = values(production.count_shift_variants(production_df))
    assert shift_variants == [("S1", 1, False, 1), ("late", None, True, 1)]
    dimension_dfs = (
        spark.range(2).toDF(name) for name in ("department_id", "product_id")
    )
    rules = production.build_production_rules(
        production_df, downtime_df, *dimension_dfs, years=(2026, 2026)
    )[-2:]
    violation_counts_df = constraints.count_violations(
        constraints.violations(rules), rules
    )
    assert values(violation_counts_df) == [("DURATION", 1), ("QUANTITY", 0)]


def test_in_progress_run_has_null_duration(spark):
    run_statuses = [(1, "SUCCESS"), (2, "FAILED"), (3, "RUNNING")]
    run_rows = [
        {"run_id": n, "status": status, "started_at": NOW} for n, status in run_statuses
    ]
    runs_df = create_df(spark, "run_log", run_rows)
    finished_at = NOW.replace(second=5, microsecond=900_000)
    steps_df = create_df(
        spark,
        "step_log",
        [{"run_id": n, "finished_at": finished_at} for n in (2, 2, 3)],
    )
    health_df = summarize_etl_health(
        runs_df, steps_df, create_df(spark, "reject_log", [{"run_id": 2}]), limit=2
    )
    assert values(health_df.drop("started_at", "status")) == [
        (2, 2, 5, 2, 1),
        (3, 1, None, 1, 0),
    ]
