"""Tests for feed loads: idempotency, restatements and recovery from interrupted runs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import closing, loading, quality, runs
from tallyhouse.jobs.loading import (
    LoadError,
    LoadOptions,
    load_department_feed,
    load_employee_feed,
)
from tallyhouse.jobs.quality import verify_loads
from tallyhouse.model import TABLE_SPECS
from tallyhouse.operators.documents import EMPLOYEE_FEED
from tallyhouse.operators.months import compute_month_validity_by_kpi
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.inbox import FolderInbox
from tests.support import (
    NOW,
    department,
    department_fact,
    write_feed_file,
    employee_fact,
    feed_record,
    kpi,
    values,
    create_warehouse,
)

JANUARY_RECORDS = [
    feed_record("e 1", "hours", 4),
    feed_record("E-1", "HOURS", 12),
    feed_record("E-1", "HOURS", 0, status="??"),
    feed_record("E-2", "HOURS", "N/A"),
    feed_record("E-9", "HOURS", 5, period="2025-12"),
]
LOADED = [(202512, 3, 1), (202601, 1, 12), (202601, 2, None)]


@pytest.fixture
def warehouse(spark, tmp_path):
    existing_facts = [
        employee_fact(month, 3, 1, actual=1) for month in (202512, 202601)
    ]
    return create_warehouse(spark, tmp_path, employee_facts=existing_facts)


@pytest.fixture
def folder(tmp_path) -> Path:
    write_feed_file(
        tmp_path / "inbox" / "employee" / "a_202601.json", "2026-01", JANUARY_RECORDS
    )
    return tmp_path / "inbox" / "employee"


@pytest.fixture
def inbox(spark, folder):
    return FolderInbox(spark, str(folder.parent))


def facts(warehouse):
    return values(warehouse["employee_facts"], "month_key", "employee_id", "actual")


def test_load_overwrites_month_partitions_and_skips_duplicate_files(
    warehouse, inbox, folder
):
    first_run = load_employee_feed(warehouse, inbox)
    assert facts(warehouse) == LOADED
    assert [
        first_run.counts[f"rows_{metric}"] for metric in ("read", "rejected", "written")
    ] == [5, 2, 2]
    assert values(warehouse["department_facts"], "kpi_id", "actual", "status_flag") == [
        (1, 12, "GREEN"),
        (3, 50, "RED"),
    ]
    reason, payload = values(warehouse["reject_log"], "reject_reason", "raw_payload")[0]
    assert reason == "UNKNOWN_EMPLOYEE"
    assert list(json.loads(payload).values()) == ["2025-12", "E-9", "", "HOURS", "5"]

    write_feed_file(folder / "copy.json", "2026-01", JANUARY_RECORDS)
    second_run = load_employee_feed(warehouse, inbox)
    assert {name: count for name, count in second_run.counts.items() if count} == {
        "files_skipped": 2
    }
    assert facts(warehouse) == LOADED
    assert values(runs.attempts(warehouse), "status") == ["SUCCESS", "SUCCESS"]
    assert values(warehouse["file_ledger"], "file_path", "record_count") == [
        ("employee/a_202601.json", 5)
    ]

    reload_run = load_employee_feed(warehouse, inbox, LoadOptions(reload=True))
    assert (reload_run.counts["files_loaded"], facts(warehouse)) == (1, LOADED)


@pytest.mark.parametrize("last_step", ["stage", "facts", "ledger"])
def test_restart_does_not_duplicate_rows(warehouse, inbox, last_step):
    def interrupt(step: str) -> None:
        if step == last_step:
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        load_employee_feed(warehouse, inbox, LoadOptions(on_step=interrupt))
    failed_checks_df = verify_loads(warehouse).filter("result = 'FAIL'")
    assert values(failed_checks_df, "check_name") == ["RUNS_UNFINISHED"]

    assert load_employee_feed(warehouse, inbox).counts["files_loaded"] == 1
    still_failing_df = verify_loads(warehouse).filter("result = 'FAIL'")
    assert values(still_failing_df, "check_name", "measured") == [
        ("RUNS_UNFINISHED", 1)
    ]
    assert facts(warehouse) == LOADED
    assert values(runs.attempts(warehouse), "attempt", "status") == [
        (1, "FAILED"),
        (2, "SUCCESS"),
    ]
    table_names = ["employee_feed", "reject_log", "file_ledger", "department_facts"]
    assert [warehouse[name].count() for name in table_names] == [5, 2, 1, 2]


@pytest.mark.parametrize(
    ("job", "when"), [(closing.load_month, 202601), (closing.close_month, NOW)]
)
def test_rollup_failure_fails_run_and_recovers_on_next_load(
    warehouse, inbox, monkeypatch, job, when
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loading, "rebuild_rollup", lambda *_: 1 / 0)
        job(warehouse, inbox, when)
    assert values(runs.attempts(warehouse), "status") == ["FAILED"]
    assert values(warehouse["step_log"].filter("status = 'FAILED'"), "step_name") == [
        "rollup"
    ]
    load_employee_feed(warehouse, inbox)
    assert values(warehouse["department_facts"], "kpi_id", "actual") == [
        (1, 12),
        (3, 50),
    ]


def test_failed_load_retains_records_while_other_months_load(warehouse, inbox, folder):
    def collect_load_states():
        states_df = (
            quality.get_load_states(warehouse)
            .orderBy("run_id")
            .drop("run_id", "error_message")
        )
        return list(map(tuple, states_df.collect()))

    with pytest.raises(ZeroDivisionError):
        closing.load_month(
            warehouse, inbox, 202601, LoadOptions(before_roll_up=lambda: 1 / 0)
        )
    failed_run_rows = [
        values(warehouse[name]) for name in ("employee_feed", "reject_log")
    ]
    write_feed_file(
        folder / "b_202603.json", "2026-03", [feed_record("E-1", "HOURS", 1)]
    )
    closing.load_month(warehouse, inbox, 202603)
    assert [
        values(warehouse["employee_feed"])[:5],
        values(warehouse["reject_log"]),
    ] == failed_run_rows
    assert collect_load_states() == [
        (202601, "FAILED", 5, 2, 2, 2, 0, 2),
        (202603, "SUCCESS", 1, 0, 1, 1, 0, 0),
    ]

    retry_run = closing.load_month(warehouse, inbox, 202601)
    assert collect_load_states()[::2] == [
        (202601, "FAILED", 5, 2, 2, 0, 0, 0),
        (202601, "SUCCESS", 5, 2, 2, 2, 0, 0),
    ]
    steps_df = warehouse["step_log"].filter(F.col("run_id") == retry_run.run_id)
    assert values(steps_df, "step_no", "step_name", "rows_read", "rows_written") == [
        (1, "inspect", 1, 1),
        (2, "stage", 5, 5),
        (3, "validate", 5, 2),
        (4, "facts", 3, 2),
        (5, "rollup", 2, 4),
        (6, "take over", 1, 7),
        (7, "ledger", 1, 1),
    ]
    warehouse.table("employee_feed").clear_partition(retry_run.run_id)
    assert collect_load_states()[2][-3:] == (2, 2, 0)


def test_poll_reads_only_new_and_changed_files(warehouse, inbox, folder):
    def poll(files_df):
        result = loading.load_employee_files(warehouse, files_df, LoadOptions())
        return values(
            loading.build_file_report(warehouse, result),
            "state",
            "outcome",
            "staged_rows",
        )

    # Simulate a file truncated in transfer.
    (folder / "cut.json").write_text("{")
    assert poll(inbox.files()) == [("NEW", "LOADED", 5), ("NEW", "UNREADABLE", 0)]
    invalid_paths_df = inbox.files().withColumn("location", F.lit("file:/nowhere"))
    assert poll(invalid_paths_df) == [("UNCHANGED", None, 0)] * 2

    same_size_records = [
        JANUARY_RECORDS[0],
        JANUARY_RECORDS[1] | {"actual": 13},
        *JANUARY_RECORDS[2:],
    ]
    write_feed_file(folder / "a_202601.json", "2026-01", same_size_records, day=2)
    assert poll(inbox.files()) == [("CHANGED", "LOADED", 5), ("UNCHANGED", None, 0)]
    assert (202601, 1, 13) in facts(warehouse)


def test_verify_feed_reconciles_stored_rows_with_source_files(spark, warehouse, inbox):
    expected_counts = quality.demanded_by_files(warehouse, inbox, EMPLOYEE_FEED)
    run_id = load_employee_feed(warehouse, inbox).run_id
    warehouse.table("reject_log").clear_partition(run_id)
    assert values(quality.verify_feed(warehouse, EMPLOYEE_FEED, expected_counts)) == [
        ("FACT_ROWS", 3, 3, "PASS"),
        ("LEDGER_FILES", 1, 1, "PASS"),
        ("REJECTED_ROWS", 0, 2, "FAIL"),
        ("STAGED_ROWS", 5, 5, "PASS"),
        ("UNKNOWN_DEPARTMENT", 0, 0, "PASS"),
        ("UNSUCCESSFUL_RUNS", 0, 0, "PASS"),
    ]
    assert values(quality.get_fact_lineage(warehouse)) == [
        ("department_facts", 202601, None, 2, 0, 2, True, False),
        ("employee_facts", 202512, None, 1, 0, 1, True, True),
        ("employee_facts", 202601, "EMPLOYEE_FEED", 2, 1, 0, False, True),
    ]


def test_killed_run_is_marked_failed_and_retried_as_new_run(spark, warehouse, inbox):
    killed_run = {
        "run_id": 7,
        "attempt": 1,
        "job_name": "EMPLOYEE_FEED",
        "status": "RUNNING",
    }
    run_log_df = create_literal_df(
        spark, [killed_run | {"started_at": NOW}], TABLE_SPECS["run_log"].ddl
    )
    warehouse.table("run_log").append(run_log_df)
    assert load_employee_feed(warehouse, inbox).run_id > 7
    assert values(runs.attempts(warehouse), "attempt", "status") == [
        (1, "FAILED"),
        (2, "SUCCESS"),
    ]


def test_strict_load_fails_on_unreadable_file_before_writing_data(
    warehouse, inbox, folder
):
    # Simulate a file truncated in transfer.
    (folder / "cut.json").write_text('{"records": [')
    facts_before = facts(warehouse)
    with pytest.raises(LoadError, match="cut.json"):
        load_employee_feed(warehouse, inbox, LoadOptions(strict=True))
    assert facts(warehouse) == facts_before
    assert not warehouse.table("employee_feed").is_stored()

    load_employee_feed(warehouse, inbox)
    assert facts(warehouse) == LOADED
    assert values(warehouse["unreadable_files"], "file_path") == ["employee/cut.json"]


def test_load_fails_when_month_has_no_file(warehouse, inbox):
    with pytest.raises(LoadError):
        load_employee_feed(warehouse, inbox, LoadOptions(month=202602))
    assert values(runs.attempts(warehouse), "month_key", "status") == [
        (202602, "FAILED")
    ]


def test_loads_eighteen_months_of_department_files(spark, tmp_path):
    """Load five departments and the company total.

    The feed has an incomplete first month, nonstandard spellings and two invalid records.
    """
    codes = ["ALL", "L-1", "L-2", "L-3", "L-4", "L-5"]
    metrics = ["PRESENT", "EXTRA", "ABSENT"]
    departments = [
        department(n or -99, code, aliases=[f"line{n}"]) for n, code in enumerate(codes)
    ]
    kpis = [kpi(n, code, kpi_scope="DEPARTMENT") for n, code in enumerate(metrics, 1)]
    warehouse = create_warehouse(
        spark, tmp_path, departments=departments, kpi_definitions=kpis
    )
    overrides_by_month = {
        202503: {"department": "Line 1"},
        202505: {"actual": "1,200"},
        202508: {"actual": "?"},
    }
    for month in [*range(202501, 202513), *range(202601, 202607)]:
        records = [
            {"metricCode": metric, "department": code, "actual": 96.5, "target": 95}
            for metric in (metrics[:1] if month == 202501 else metrics)
            for code in codes
        ]
        records[1] |= overrides_by_month.get(month, {})
        if month == 202511:
            records.append(records[0] | {"metricCode": "HEADS"})
        write_feed_file(
            tmp_path / "inbox" / "department" / f"{month}.json", str(month), records
        )

    for _ in range(2):
        load_department_feed(warehouse, FolderInbox(spark, str(tmp_path / "inbox")))
        table_names = [
            "staged_department_records",
            "department_facts",
            "kpi_targets",
            "file_ledger",
        ]
        assert [warehouse[name].count() for name in table_names] == [313, 311, 311, 18]
    reasons = values(warehouse["reject_log"], "reject_reason")
    assert reasons == ["MISSING_ACTUAL_VALUE", "UNKNOWN_KPI"]
    months_df = compute_month_validity_by_kpi(
        warehouse["department_facts"], warehouse["kpi_definitions"]
    )
    assert months_df.filter("is_valid").count() == 17
    assert values(months_df.filter("NOT is_valid"), "month_key") == [202501]
