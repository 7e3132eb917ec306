"""Edge-case tables for a small company, constrained only by their keys and required columns.

All names, addresses and malformed strings are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product
from random import Random

from tests import support
from tests.support import BYTE_ORDER_MARK, NOW, Rows, department, kpi

MONTHS = [202412, 202512, 202604, 202605, 202607, 202608]
AMOUNTS = [
    None,
    *map(Decimal, "0 1 -1 90 89.9999 100 110 110.0001 -0.0004 1234.5 2.0005".split()),
]
CODES = [
    "ALL",
    "HUB",
    "hub",
    "PKG-1",
    "PKG_1",
    "OLD",
    "EMPTY",
    "ZERO",
    "GONE",
    " HUB",
    None,
]
EMAILS = [
    "a@works.example",
    "A@WORKS.example",
    "b@works.example",
    " b@works.example",
    "",
    None,
]
ROLES = ["Admin", "admin", "Manager", "Manager", "Viewer", "", None]
USERS = [f"u{number}" for number in range(14)]

DEPARTMENTS = [
    department(-99, "ALL", aliases=["everyone"]),
    department(0, "ZERO", aliases=["nil", ""]),
    department(
        1,
        "HUB",
        department_name="R&D <\"Hub\">, 1: 'x'",
        aliases=["main", None, "main"],
    ),
    department(
        2,
        "PKG-1",
        department_name="Packing",
        department_name_th="บรรจุ",
        aliases=["hub"],
    ),
    department(3, "PKG_1", department_name="Packing", aliases=["main"]),
    department(4, "OLD", department_name="\N{GRINNING FACE} old", is_active=False),
    department(5, "hub", department_name="\N{FULLWIDTH TILDE} wide"),
    department(6, "EMPTY", department_name="-"),
]
DEPARTMENT_IDS = [-99, -1, 0, 1, 2, 3, 4, 5, 77]

KPIS = [
    kpi(1, "SHIFT_PRESENCE", unit="%", decimal_places=9, source_metric_code="M-1"),
    kpi(2, "COACHING_HOURS", direction="L", decimal_places=-1, source_metric_code="M2"),
    kpi(3, "DRILL_ATTENDED", is_checklist=True, sort_order=2, source_metric_code="M3"),
    kpi(4, "SIDEWAYS", direction="h", category="OPERATIONS", source_metric_code="M4"),
    kpi(5, "TWIN", category="Operations ", source_metric_code="m_1"),
    kpi(6, "RETIRED", is_active=False, source_metric_code="M6"),
    kpi(
        7,
        "DEPT_KPI_COMPLETION",
        unit="%",
        kpi_scope="DEPARTMENT",
        source_metric_code=None,
    ),
    kpi(
        8,
        "ON_TIME",
        unit="%",
        category="operations",
        kpi_scope="DEPARTMENT",
        decimal_places=3,
    ),
    kpi(9, "COST_PER_UNIT", direction="L", kpi_scope="DEPARTMENT", decimal_places=0),
]
KPI_IDS = [1, 2, 3, 4, 6, 7, 8, 9, 99]

MONTH_TEXTS = ["2026-08", " 2026/07 ", "0202608", "2-0-2607", "202512"] * 4
MONTH_TEXTS += ["2026-13", "2026-1", "190000", "299913", "202412", "202608\n", "", None]
NUMBER_TEXTS = [
    "0",
    "1",
    "90",
    "100",
    "(5)",
    "(-5)",
    "( +1,2 )",
    "฿ 1 200",
    "5.",
    ".5",
    "-.00005",
]
NUMBER_TEXTS += [
    "N/A",
    "1e3",
    "12%",
    "()",
    "(5",
    "\t5",
    "๕",
    "100000000000000",
    " ",
    None,
]
DATE_TEXTS = [
    "2026-01-15",
    "2026/02/30",
    "7/6/2025",
    "01/15/2026",
    "15-jan 49",
    "1 DEC-50",
]
DATE_TEXTS += [
    "29-Feb-2024",
    "0000-01-01",
    "1582-10-10",
    "2026-1-5",
    "2026-01/15",
    "",
    None,
]
STATUS_TEXTS = [None] * 8 + ["", " ", " yes", "wip", "0", "IN PROGRESS", "done\t"]
EMPLOYEE_TEXTS = [f"e_{n}" for n in range(-1, 14)] + [
    "OLD 3",
    "ghost",
    "New.1",
    "-",
    None,
]
DEPARTMENT_TEXTS = [*CODES, "Main", "nil", "everyone", "-99", "Total"]
DEPARTMENT_TEXTS += ["packing", "unknown", "บรรจุ"]
METRIC_TEXTS = [
    "M1",
    "m.1",
    "M2",
    "M3",
    "M4",
    "M6",
    "ON TIME",
    "cost-per-unit",
    "",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = Random(seed)
    return {
        "departments": DEPARTMENTS,
        "kpi_definitions": KPIS,
        "employees": _generate_employees(rng),
        "employee_facts": _generate_employee_facts(rng),
        "department_facts": _generate_department_facts(rng),
        "kpi_targets": _generate_targets(rng),
        "employee_feed": _random_staging_rows(rng),
        "feed_files": _random_file_rows(rng),
        "accounts": _random_accounts(rng),
        "subscriptions": _random_subscriptions(rng),
        "delivery_log": _random_deliveries(rng),
        "audit_log": _random_audit_log(rng),
    }


def _random_fields(rng: Random, **choices: list) -> dict:
    return {name: rng.choice(options) for name, options in choices.items()}


def _random_list(rng: Random, options: list, max_length: int) -> list:
    return rng.choices(options, k=rng.randint(0, max_length))


def _generate_timestamps(count: int, step: timedelta) -> list[datetime]:
    return [NOW - step * i for i in range(count)]


def _generate_employees(rng: Random) -> Rows:
    regular_employees = [
        support.employee(
            employee_id, rng.choice(DEPARTMENT_IDS), is_active=rng.random() < 0.8
        )
        for employee_id in range(4, 12)
    ]
    return [
        support.employee(-1, -1, aliases=["ghost"]),
        support.employee(0, 4),
        support.employee(1, 1, aliases=["e2", None, ""]),
        support.employee(2, 2),
        support.employee(3, 4, employee_code="e.2", aliases=["old3"]),
        *regular_employees,
    ]


def _generate_employee_facts(rng: Random) -> Rows:
    statuses = ["DONE"] * 5 + ["IN_PROGRESS", "NOT_STARTED", "done"]
    keys = [
        *product(MONTHS, range(-1, 14), KPI_IDS),
        *product([202613], [1, 2], KPI_IDS),
    ]
    return [
        support.employee_fact(*key, rng.choice(statuses))
        | _random_fields(
            rng,
            department_id=[DEPARTMENT_IDS[key[1] % len(DEPARTMENT_IDS)]] * 6 + [1],
            actual=[*AMOUNTS, Decimal("99999999999999.9999")],
            target=AMOUNTS,
            completed_date=[None, date(2026, 1, 15), date(2031, 1, 1)],
            run_id=[None, 1, 2, 9],
        )
        for key in keys
        if rng.random() < 0.5
    ]


def _generate_department_facts(rng: Random) -> Rows:
    amounts = dict.fromkeys(
        ["actual", "target", "baseline", "numerator", "denominator"], AMOUNTS
    )
    return [
        support.department_fact(*key, None)
        | _random_fields(rng, **amounts, run_id=[None, 1])
        for key in product([*MONTHS, 202609, 202613], KPI_IDS, DEPARTMENT_IDS)
        if rng.random() < (0.1 if key[2] == 3 else 0.7)
    ]


def _generate_targets(rng: Random) -> Rows:
    return [
        {"month_key": month, "kpi_id": kpi_id, "department_id": department_id}
        | _random_fields(rng, target=AMOUNTS, baseline=AMOUNTS)
        for month, kpi_id, department_id in product(
            [*MONTHS, 202701], KPI_IDS, [None, -99, 1, 2]
        )
        if rng.random() < 0.4
    ]


def _random_staging_rows(rng: Random) -> Rows:
    return [
        {"stg_id": stg_id, "loaded_at": NOW - timedelta(days=6 * (stg_id % 3))}
        | _random_fields(
            rng,
            run_id=[None, 1, 2, 3],
            source_name=["a", "A", None],
            month_text=MONTH_TEXTS,
            employee_code_text=EMPLOYEE_TEXTS,
            employee_name_text=["Name 2", " Other ", "", None],
            department_text=DEPARTMENT_TEXTS,
            kpi_code_text=METRIC_TEXTS,
            target_text=NUMBER_TEXTS,
            actual_text=NUMBER_TEXTS,
            status_text=STATUS_TEXTS,
            completed_date_text=DATE_TEXTS,
        )
        for stg_id in rng.sample(range(-50, 5000), 900)
    ]


def _random_file_rows(rng: Random) -> Rows:
    def generate_document() -> str:
        records = [
            _random_fields(
                rng,
                period=[None] * 20 + [202607, "2026-13", ""],
                employeeCode=EMPLOYEE_TEXTS,
                department=DEPARTMENT_TEXTS,
                metricCode=METRIC_TEXTS,
                target=[*NUMBER_TEXTS, 100],
                actual=[*NUMBER_TEXTS, 12345678.9, -3, True, {"value": 1}, [1]],
                numerator=NUMBER_TEXTS,
                denominator=NUMBER_TEXTS,
                status=[*STATUS_TEXTS, 1],
                completedDate=DATE_TEXTS,
            )
            for _ in range(40)
        ]
        payloads = [
            {"records": records},
            {"metrics": records},
            {"records": [1], "metrics": records},
        ]
        period = rng.choice(["2026-08", "2026-08", "2026-07", None])
        bom = rng.choice(["", BYTE_ORDER_MARK])
        return bom + json.dumps({"period": period, **rng.choice(payloads)})

    contents = [generate_document() for _ in range(8)]
    contents += [
        "",
        '{"records": []}',
        '{"note": 1}',
        contents[0][:300],
        contents[1] + "}",
    ]
    file_names = [
        f"{stem}_{i}.json" for stem in ("Z_202608", "a_202607") for i in range(7)
    ]
    return [
        {"file_path": f"{folder}/{file_name}"}
        | _random_fields(
            rng,
            content=contents,
            modified_at=_generate_timestamps(4, timedelta(days=5)),
        )
        for folder in ("employee", "department", "employee_old")
        for file_name in [*file_names, "202608/deep.json", "copy.json.tmp"]
    ]


def _random_accounts(rng: Random) -> Rows:
    assignments = [
        {"department_code": code, "is_primary": is_primary}
        for code, is_primary in product(CODES, [True, False, None])
    ]
    return [
        support.account(
            user,
            user_name=user
            + rng.choice(["@works.example", "@Works.example", "@worksXexample"]),
            role_names=_random_list(rng, ROLES, 2),
            assignments=_random_list(rng, [*assignments, None], 6),
        )
        | _random_fields(
            rng, email=EMAILS, lockout_end=[None, None, NOW, NOW + timedelta(seconds=1)]
        )
        for user in USERS[:-2]
    ]


def _random_subscriptions(rng: Random) -> Rows:
    return [
        support.subscription(subscription_id, *_random_list(rng, CODES, 3))
        | _random_fields(
            rng,
            user_id=[None] * 14 + USERS,
            email=[*EMAILS, f"s{subscription_id}@works.example"],
            display_name=[None, "<b>O'Neil & Co</b>"],
            is_active=[True] * 5 + [False],
            send_day=[-1, 1, 3, 15, 31, 40],
            send_hour=[-1, 12, 13, 99],
        )
        for subscription_id in range(50)
    ]


def _random_deliveries(rng: Random) -> Rows:
    report_names = ["Monthly:ALL"] * 3 + [
        "monthly:all",
        "Monthly:Packing",
        "Monthly_Manual:a: b",
        "Other",
    ]
    timestamps = _generate_timestamps(5, timedelta(minutes=5))
    return [
        support.delivery(
            delivery_id, rng.choice(["SENT", "SENT", "FAILED", "PENDING", "sent"])
        )
        | _random_fields(
            rng,
            subscription_id=[None] * 30 + list(range(55)),
            month_key=MONTHS[-3:],
            report_name=report_names,
            size_bytes=[None, -1, 0, 1000, 1023, 1024, 1280, 1048575, 1048576, 10**13],
            email=EMAILS + [f"S{i}@works.example" for i in range(10)],
            error_message=[None, "mailbox full"],
            trigger_type=["SCHEDULED", "SCHEDULED", "MANUAL", "manual"],
            scope_label=[None, "", "kept"],
            created_at=timestamps,
            sent_at=[None, *timestamps],
            superseded_at=[None] * 4 + [NOW],
            superseded_by=[None, "someone"],
        )
        for delivery_id in range(300)
    ]


def _random_audit_log(rng: Random) -> Rows:
    department_lists = [
        None,
        "",
        " , ",
        "HUB",
        "PKG-1, HUB ,HUB",
        "OLD,GONE,,hub",
        "ALL,ZERO",
    ]
    details_by_action = {
        "VIEW_DASHBOARD": [*CODES, ""],
        "VIEW_MONITORING": department_lists,
        "USER_DEPT_CHANGED": department_lists,
        "REPORT_CYCLE_RESET": ["202608", "202607", "202608 ", "2026-08", None],
        "PASSWORD_RESET_REQUESTED": [None],
        "PASSWORD_RESET_THROTTLED": [None],
        "ACCESS_DENIED": [None, "no"],
    }
    actions = rng.choices(list(details_by_action), weights=[3, 3, 1, 2, 5, 1, 1], k=900)
    return [
        {"audit_id": audit_id, "action_type": action, "is_success": True}
        | _random_fields(
            rng,
            occurred_at=_generate_timestamps(
                5 if action == "REPORT_CYCLE_RESET" else 40, timedelta(minutes=5)
            ),
            user_id=[*USERS, None],
            user_name=EMAILS + USERS,
            entity_key=USERS if action == "USER_DEPT_CHANGED" else EMAILS,
            detail=details_by_action[action],
            ip_address=["192.0.2.1", "192.0.2.1", "192.0.2.2", "", None],
        )
        for audit_id, action in enumerate(actions)
    ]
