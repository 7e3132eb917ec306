"""Tests for access control rules, using hand-computed results for a synthetic company."""

import pytest

from tallyhouse.plans import access
from tests.support import (
    NOW,
    account,
    department,
    department_fact,
    create_snapshot,
    subscription,
    values,
)

# (user ID, request detail, expected department ID, expected denied flag)
DASHBOARD_REQUESTS = [
    ("admin", None, 3, False),
    ("admin", "B", 2, False),
    ("admin", "OLD", 3, False),
    ("admin", "ALL", 3, False),
    ("two", "", 2, False),
    ("two", "A", 1, False),
    ("two", "C", 2, True),
    ("two", " A", 2, True),
    ("stale", "OLD", 1, True),
    ("company", "ALL", 2, False),
    ("none", None, None, False),
    ("none", "A", None, True),
]

# (user ID, request detail, expected unrestricted flag, remaining codes, code count)
# The last two are None when the scope is unrestricted.
MONITORING_REQUESTS = [
    ("admin", " , ", True, None, None),
    ("admin", "X, B,B", False, "B,X", 2),
    ("two", None, False, "A,B", 2),
    ("two", "C, B ,a", False, "B", 1),
    ("two", "C", False, "", 0),
    ("stale", "OLD", False, "", 0),
    ("none", None, False, "", 0),
]


def build_request_rows(action, cases, first_id):
    return [
        {
            "audit_id": n,
            "occurred_at": NOW,
            "action_type": action,
            "user_id": user,
            "detail": detail,
        }
        for n, (user, detail, *_) in enumerate([*cases, ("deleted", "A")], first_id)
    ]


@pytest.fixture(scope="module")
def shown(spark, tmp_path_factory):
    two_dept_account = account("two", "A", "B", "A")
    two_dept_account["assignments"][1]["is_primary"] = True
    scopes = [
        (),
        ("A",),
        ("A", "B"),
        ("A", "OLD"),
        ("A", "GONE"),
        ("GONE",),
        ("B", "C"),
    ]
    tables = {
        "departments": [
            department(-99, "ALL", department_name="A company"),
            department(1, "A", department_name="Zinc"),
            department(2, "B", department_name="Brass"),
            department(3, "C", department_name="Alloy"),
            department(4, "OLD", is_active=False),
        ],
        "accounts": [
            account("admin", "A", role_names=["Admin"]),
            two_dept_account,
            account("stale", "OLD", "A", "b", role_names=["admin"]),
            account("company", "ALL", "A", "B"),
            account("none", email="s1@works.example"),
        ],
        "subscriptions": [
            subscription(
                n, *codes, is_active=False, user_id={2: "two", 3: "company"}.get(n)
            )
            for n, codes in enumerate(scopes, 1)
        ],
        "department_facts": [
            department_fact(month, 1, department_id, 5)
            for month in (202607, 202608)
            for department_id in (-99, 1, 2, 3, 4)
        ],
        "audit_log": build_request_rows("VIEW_DASHBOARD", DASHBOARD_REQUESTS, 0)
        + build_request_rows("VIEW_MONITORING", MONITORING_REQUESTS, 100),
    }
    folder = create_snapshot(spark, tmp_path_factory.mktemp("access"), tables).root
    return lambda plan, *columns: values(plan(spark, folder), *columns)


def test_row_access_requires_exact_code_of_active_department(shown):
    assert shown(access.visible_rows, "user_id", "department_id", "sees_all") == [
        ("admin", None, True),
        *[("company", department_id, False) for department_id in (-99, 1, 2)],
        ("stale", 1, False),
        *[("two", department_id, False) for department_id in (1, 2)],
    ]


def test_denied_request_falls_back_to_primary_department(shown):
    expected = [
        (n, user, *outcome) for n, (user, _, *outcome) in enumerate(DASHBOARD_REQUESTS)
    ]
    assert shown(access.effective_department) == expected


def test_empty_scope_intersection_does_not_grant_full_access(shown):
    expected = [
        (n, *outcome) for n, (_, _, *outcome) in enumerate(MONITORING_REQUESTS, 100)
    ]
    assert shown(access.intersect_scope) == expected


def test_managing_subscription_requires_access_to_all_its_departments(shown):
    assert shown(access.manageable_subscriptions) == [
        ("admin", 7, 1, 7),
        ("company", 3, 2, 5),
        ("none", 0, None, None),
        ("stale", 2, 2, 5),
        ("two", 3, 2, 5),
    ]


def test_coverage_counts_paused_subscriptions_but_not_email_matches(shown):
    assert shown(access.coverage_gaps, "user_id", "gap", "primary_department_id") == [
        ("admin", "NO_SUBSCRIPTION", 1),
        ("none", "NO_DEPARTMENT", None),
        ("none", "NO_SUBSCRIPTION", None),
        ("stale", "NO_SUBSCRIPTION", 1),
    ]
