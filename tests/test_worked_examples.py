"""Figures worked out by hand, and checks that must fire on planted faults."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.jobs.quality import check_plant_records
from tallyhouse.operators.lineage import record_fates
from tallyhouse.plans import (
    dashboards,
    deliveries,
    mailing,
    monitoring,
    quality,
    rollups,
    staging,
)
from tallyhouse.plans.staging import classify_staged_records
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse
from tests import support
from tests.support import (
    NOW,
    account,
    delivery,
    department,
    department_fact,
    employee_fact,
    kpi,
    staged_record,
    subscription,
    values,
)

REPORTED_KPIS = [
    kpi(1, "RATE", unit="%", kpi_scope="DEPARTMENT"),
    kpi(2, "COST", direction="L", kpi_scope="DEPARTMENT"),
]


@pytest.fixture
def result(spark, tmp_path):
    """A plan's rows on the small company, with some tables added or replaced."""

    def run(plan, *columns, **tables):
        folder = support.create_snapshot(
            spark, tmp_path, support.SAMPLE_COMPANY_TABLES | tables
        ).root
        return values(plan(spark, folder), *columns)

    return run


def test_cards_limit_progress_and_know_which_way_is_better(result):
    series = {
        (1, 1): {202605: 100, 202608: 120, 202609: None},
        (2, 1): {202607: 80, 202608: 40},
    }
    series |= {(1, 2): {202608: None}, (1, -99): {202608: 1}}
    figures = [
        department_fact(m, *key, actual)
        for key, points in series.items()
        for m, actual in points.items()
    ]
    cards = result(
        dashboards.kpi_cards,
        *(
            "department_id",
            "kpi_code",
            "mom_pct",
            "progress_pct",
            "improved",
            "trend_actuals",
        ),
        kpi_definitions=REPORTED_KPIS,
        employee_facts=[employee_fact(202608, 1, 1)],
        department_facts=figures,
    )
    assert cards == [
        (1, "COST", -50, 40, True, [80, 40]),
        (1, "RATE", 20, 100, True, [100, 120, None]),
        (2, "RATE", None, 0, None, [None]),
    ]


def test_a_departments_empty_target_row_hides_the_default(result):
    setting = {"kpi_id": 1, "month_key": 202601}
    found = result(
        rollups.target_fallback,
        kpi_targets=[
            setting | {"target": 70, "baseline": 7},
            setting | {"department_id": 1},
        ],
        department_facts=[
            department_fact(202601, 1, 1, 0, target=None),
            department_fact(202601, 1, 2, 0, target=None),
            department_fact(202601, 1, 3, 0, baseline=1),
            department_fact(202602, 1, 2, 0, target=None, baseline=1),
        ],
    )
    assert [row[3:] for row in found] == [
        (None, None, "DEPARTMENT"),
        (70, 7, "DEFAULT"),
        (100, 7, "DEFAULT"),
        (None, None, "NONE"),
    ]


def test_a_company_rate_is_a_ratio_of_sums_and_a_stated_one_may_stray_a_little(result):
    parts = {1: (1, 1), 2: (9, 99), 3: (5, None)}
    stated = {202601: "10.05", 202602: "10.0501"}
    figures = [
        department_fact(
            month, kpi_id, place, 0, numerator=numerator, denominator=denominator
        )
        for month in stated
        for kpi_id in (1, 2)
        for place, (numerator, denominator) in parts.items()
    ]
    figures += [
        department_fact(month, 1, -99, Decimal(rate), denominator=9)
        for month, rate in stated.items()
    ]
    tables = {"kpi_definitions": REPORTED_KPIS, "department_facts": figures}
    january = [(202601, 1, 2, 10, 100, 10), (202601, 2, 3, 15, None, 15)]
    assert result(rollups.company_rollup, **tables)[:2] == january
    assert result(quality.check_company_total, **tables) == [
        (202602, 1, Decimal("10.0501"), 10)
    ]


def test_the_scorecard_counts_a_mover_once_and_lets_ties_share_a_rank(result):
    facts = [
        employee_fact(202601, 1, 1),
        employee_fact(202602, 1, 1, department_id=2),
        *[
            employee_fact(
                202601, 2, n, "DONE" if n == 1 else "NOT_STARTED", department_id=3
            )
            for n in (1, 2, 3)
        ],
        employee_fact(202413, 1, 1),
    ]
    assert [
        row[2:] for row in result(monitoring.fiscal_scorecard, employee_facts=facts)
    ] == [
        (1, 1, 1, 1, 1, 100, 1),
        (2, 1, 1, 1, 1, 100, 1),
        (3, 1, 1, 3, 1, Decimal("33.3"), 3),
        (None, 2, 2, 5, 3, 60, None),
    ]


def test_a_restatement_lists_only_the_lights_that_change(result):
    facts = [
        employee_fact(month, 1, 1, actual=12, target=10)
        for month in (202601, 202602, 202603)
    ]
    staged = [staged_record(1, 1, 202601, 1, "9"), staged_record(2, 1, 202602, 1, "15")]
    assert result(
        rollups.restatement_impact, employee_facts=facts, employee_feed=staged
    ) == [
        (202601, 1, 1, 12, 9, "GREEN", "YELLOW"),
        (202601, 3, 1, 100, 0, "GREEN", "RED"),
    ]


def test_missing_kpis_transfers_and_stale_roll_ups_are_found(result):
    facts = [
        employee_fact(month, 1, kpi_id)
        for month in (202601, 202602)
        for kpi_id in (1, 2)
    ]
    facts += [employee_fact(202603, 3, 1), employee_fact(202603, 99, 1, "NOT_STARTED")]
    stored = {202601: "99.95", 202602: "99.9499"}
    figures = [
        department_fact(month, 3, 1, Decimal(share)) for month, share in stored.items()
    ]
    tables = {"employee_facts": facts, "department_facts": figures}
    assert result(quality.check_kpi_coverage, **tables) == [
        (202603, 3, 1, 2),
        (202603, 99, 1, 2),
    ]
    assert result(quality.check_department_match, **tables) == [(202603, 3, 1, 1, 2)]
    assert result(quality.check_rollup, **tables) == [
        (202602, 1, "DRIFT", Decimal("99.9499"), 100),
        (202603, 1, "MISSING", None, 50),
    ]


def test_every_staged_record_has_one_fate(spark, tmp_path, result):
    sent = {1: "7", 2: "5.0001", 3: "5.0002", 4: "N/A", 5: "5"}
    staged = [
        staged_record(n, 1, 202600 + max(n, 2), 1, actual) for n, actual in sent.items()
    ]
    tables = {
        "employee_feed": [*staged, staged_record(6, None, 202602, 99, "1")],
        "employee_facts": [
            employee_fact(month, 1, 1, actual=5) for month in (202602, 202603, 202604)
        ],
    }
    assert result(quality.check_stage_fidelity, "stg_id", **tables) == [3, 4]
    stored = Snapshot(spark, str(tmp_path))
    fates = record_fates(
        classify_staged_records(stored), stored["employee_facts"], ["run_id"]
    )
    assert values(fates) == [(1, 5, 0, 1, 1, 2, 1), (None, 1, 1, 0, 0, 0, 0)]


def test_each_constraint_fires_on_its_fault(result):
    counts = result(
        quality.check_constraints,
        employees=[support.employee(1, 1), support.employee(2, 1, employee_code="e 1")],
        departments=[
            support.department(n, code)
            for n, code in enumerate(["a", "A.", "_a", "b"], 1)
        ],
        employee_facts=[
            *[employee_fact(202601, 1, 1)] * 2,
            employee_fact(202601, 9, 9),
            employee_fact(202602, 1, 1, "done"),
        ],
        department_facts=[department_fact(202601, 1, place, 0) for place in (1, 8, 9)],
        subscriptions=[
            support.subscription(1, send_day=32, send_hour=24),
            support.subscription(2, email="S1@works.example"),
            support.subscription(3, email=None),
            support.subscription(4),
        ],
        delivery_log=[support.delivery(1, "SENT"), support.delivery(2, "LOST")],
    )
    assert dict(counts) == {
        "FACT_KEY": 2,
        "FACT_REFERENCE": 1,
        "FACT_STATUS": 1,
        "DEPARTMENT_FACT_REFERENCE": 2,
        "EMPLOYEE_CODE": 2,
        "DEPARTMENT_CODE": 3,
        "SCHEDULE": 1,
        "RECIPIENT": 3,
        "DELIVERY_STATUS": 1,
    }


def test_each_plant_rule_fires_on_its_fault(spark, tmp_path):
    good = {
        "day": date(2026, 1, 5),
        "department_id": 0,
        "product_id": 0,
        "produced": 5.0,
        "defects": 5,
    }
    faults = [
        {},
        {"day": None},
        {"department_id": 7},
        {"defects": 6},
        {"produced": float("nan")},
    ]
    made = [good | {"shift": shift} | fault for shift, fault in enumerate(faults)]
    made += [good | {"product_id": None}] * 2
    columns = "day date, department_id int, product_id int, shift int, produced double, defects int"
    stops = [{"minutes": minutes} for minutes in (-0.0, -1.0, None, float("inf"))]
    warehouse = Warehouse(spark, str(tmp_path))
    counts = check_plant_records(
        warehouse,
        create_literal_df(spark, made, columns),
        create_literal_df(spark, stops, "minutes double"),
        *(spark.range(1).toDF(name) for name in ("department_id", "product_id")),
        years=(2026, 2026),
    )
    assert values(counts) == [
        ("CALENDAR", 7, 1),
        ("DEPARTMENT", 7, 1),
        ("DURATION", 4, 3),
        ("KEY", 7, 2),
        ("PRODUCT", 7, 2),
        ("QUANTITY", 7, 2),
    ]
    assert warehouse["production_violations"].count() == 11


def test_only_a_standing_scheduled_delivery_counts_as_sent(result):
    log = [
        delivery(1, "SENT", email="S1@WORKS.example", report_name="monthly:all"),
        delivery(2, "SENT", email="s2@works.example", superseded_at=NOW),
        delivery(3, "FAILED", email="s2@works.example"),
        delivery(
            4, "SENT", email="s3@works.example", report_name="Monthly_Manual:Line-A"
        ),
    ]
    found = result(
        mailing.unsent_reports,
        *("subscription_id", "month_key", "report_name", "attempts"),
        accounts=[],
        subscriptions=[
            *map(subscription, (1, 2)),
            subscription(3, "LINE-A"),
            subscription(4, "X"),
        ],
        employee_facts=[employee_fact(202608, 1, 1)],
        delivery_log=log,
    )
    assert found == [(2, 202608, "Monthly:ALL", 2), (3, 202608, "Monthly:Line-A", 0)]


def test_savings_are_measured_against_the_baseline(result):
    cases = {
        202601: (90, 120),
        202602: (110, 100),
        202603: (111, 0),
        202604: (None, 100),
    }
    figures = [
        department_fact(m, 1, 1, actual, baseline=b) for m, (actual, b) in cases.items()
    ]
    found = result(
        dashboards.cost_down,
        *("month_key", "saving", "cost_down_pct", "status_flag"),
        kpi_definitions=[kpi(1, "COST_PER_UNIT", direction="L"), kpi(2, "OTHER")],
        department_facts=[
            *figures,
            department_fact(202601, 2, 1, 1),
            department_fact(1, 1, 77, 1),
        ],
    )
    assert found == [
        (202601, 30, 25, "GREEN"),
        (202602, -10, -10, "YELLOW"),
        (202603, -111, None, "RED"),
        (202604, None, None, None),
    ]


def test_a_trend_is_the_last_twelve_rows_whatever_their_gaps(result):
    months = [*range(202501, 202513), 202603, 202609]
    figures = [department_fact(month, 1, 1, None) for month in months]
    figures += [department_fact(202501, 1, -99, 5), department_fact(202501, 1, 77, 5)]
    shown = "department_id", "position", "month_key"
    assert result(dashboards.kpi_trend, *shown, department_facts=figures) == [
        (-99, 1, 202501),
        *((1, position, month) for position, month in enumerate(months[2:], 1)),
    ]


def test_an_alias_beats_a_code_and_no_text_is_left_without_a_department(result):
    texts = ["line a", "Line.B", "PAINT SHOP", "-", None, "depot"]
    staged = [
        staged_record(n, 1, 1, 1, "") | {"department_text": t}
        for n, t in enumerate(texts)
    ]
    registry = [
        department(1, "LINE-A", department_name="Paint shop"),
        department(2, "LINE-B", aliases=["linea"], is_active=False),
        department(3, "PAINT_SHOP"),
    ]
    found = result(
        staging.resolve_department_lenient, employee_feed=staged, departments=registry
    )
    assert found == [
        *[(0, 2, "ALIAS"), (1, 2, "CODE_OR_NAME"), (2, 1, "CODE_OR_NAME")],
        *((stg_id, -1, "NONE") for stg_id in (3, 4, 5)),
    ]


def test_a_delivery_is_stale_only_after_fifteen_minutes(result):
    log = [
        delivery(
            1, "PENDING", created_at=NOW - timedelta(minutes=15), subscription_id=1
        ),
        delivery(
            2, "PENDING", created_at=NOW - timedelta(seconds=901), size_bytes=1280
        ),
        delivery(3, "SENT", size_bytes=1 << 20, scope_label="Old scope"),
        delivery(4, "SENT", size_bytes=1023, trigger_type="manual"),
    ]
    found = result(
        deliveries.delivery_detail,
        *("delivery_id", "display_name", "current_department_count", "scope_label"),
        *("is_stale", "can_reset", "size_text"),
        accounts=[account("ann")],
        subscriptions=[subscription(1, "LINE-A", "LINE-A", "GONE", user_id="ann")],
        delivery_log=log,
    )
    assert found == [
        (1, "ann@works.example", 1, "-", False, False, "-"),
        (2, None, None, "-", True, False, "1.3 KB"),
        (3, None, None, "Old scope", False, True, "1 MB"),
        (4, None, None, "-", False, False, "1023 B"),
    ]


def test_a_silent_subscription_names_its_first_reason(result):
    subscriptions = [
        subscription(1, "LINE-B", "LINE-A", user_id="free"),
        subscription(2, user_id="gone", is_active=False),
        subscription(3, "LINE-B", user_id="locked", is_active=False),
        subscription(4, "line-a", is_active=False),
    ]
    lockouts = {"free": NOW, "locked": NOW + timedelta(seconds=1)}
    found = result(
        mailing.subscription_health,
        *("position", "email", "department_ids", "silent_reason", "will_receive"),
        accounts=[account(user, lockout_end=end) for user, end in lockouts.items()],
        subscriptions=subscriptions,
    )
    assert found == [
        (1, "s2@works.example", None, "ACCOUNT_MISSING", False),
        (2, "s4@works.example", None, "PAUSED", False),
        (3, "free@works.example", "1,2", None, True),
        (4, "locked@works.example", "2", "ACCOUNT_DISABLED", False),
    ]


def test_the_department_checks_count_their_planted_faults(result):
    sent = [("LINE-A", 50), ("LINE-B", 60), ("ALL", 55), ("Depot", 1)]
    records = [
        {"metricCode": "RATE", "department": code, "actual": n} for code, n in sent
    ]
    content = json.dumps({"period": "2026-08", "metrics": records})
    found = result(
        quality.verify_department_model,
        *("check_name", "measured", "result"),
        kpi_definitions=REPORTED_KPIS[:1],
        feed_files=[
            {"file_path": "department/a.json", "modified_at": NOW, "content": content}
        ],
        department_facts=[
            department_fact(202608, 1, 1, 51, numerator=1, denominator=2, run_id=1),
            department_fact(202608, 1, -99, 55),
        ],
    )
    assert found == [
        ("COMPANY_TOTAL", 1, "FAIL"),
        ("NOT_LOADED", 1, "FAIL"),
        ("UNKNOWN_DEPARTMENT", 1, "FAIL"),
        ("VALID_MONTHS", 1, "PASS"),
        ("VALUE_CHANGED", 1, "FAIL"),
        ("WITHOUT_RUN", 1, "FAIL"),
    ]
