"""Tests for import validation: strict, incremental and repeated imports, and quarantine reprocessing."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.jobs import importing
from tallyhouse.jobs.importing import (
    ImportRefused,
    import_rows,
    quarantined,
    readmit,
    get_pending_quarantine_rows,
)
from tallyhouse.sources.warehouse import Warehouse
from tests import support
from tests.support import department, employee, employee_fact, create_df, values


def given(spark, **tables):
    return {name: create_df(spark, name, rows) for name, rows in tables.items()}


def test_failed_strict_import_stores_nothing_and_cascades_rejections(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    invalid_delivery = support.delivery(
        1, "LOST", created_at=datetime(2026, 3, 8, 2, 30, 0, 123456)
    )
    tables = given(
        spark,
        departments=[department(1, "LINE-A"), department(2, "line a")],
        employees=[employee(1, 1), employee(2, 2)],
        employee_facts=[
            employee_fact(202601, 2, 1),
            employee_fact(202601, 2, 2, "done"),
        ],
        delivery_log=[invalid_delivery],
    )
    with pytest.raises(ImportRefused):
        import_rows(warehouse, tables, strict=True)
    assert not any(name in warehouse for name in tables)
    assert values(warehouse["quarantine"], "table_name", "rule_name") == [
        ("delivery_log", "VALUE"),
        ("departments", "KEY"),
        ("employee_facts", "REFERENCE"),
        ("employee_facts", "VALUE"),
        ("employees", "REFERENCE"),
    ]
    assert readmit(warehouse) == {}
    quarantined_df = quarantined(warehouse, "delivery_log")
    assert values(quarantined_df.drop("rule_name", "import_id")) == values(
        tables["delivery_log"]
    )
    repaired_tables = {
        "delivery_log": quarantined_df.withColumn("status", F.lit("FAILED"))
    }
    assert import_rows(warehouse, repaired_tables, strict=True) == {
        "delivery_log": (1, 0)
    }


@pytest.mark.parametrize(
    ("upsert", "names", "actuals"),
    [(False, ["Name 1", "Name 4"], [1, 3]), (True, ["Renamed", "Name 4"], [2, 3])],
)
def test_incremental_import_validates_against_existing_rows(
    spark, tmp_path, upsert, names, actuals
):
    warehouse = support.create_warehouse(
        spark, tmp_path, employee_facts=[employee_fact(202601, 1, 1, actual=1)]
    )
    employees = [
        employee(0, 1, employee_code="e_2"),
        employee(1, 1, employee_name="Renamed"),
    ]
    facts = [(1, 2), (4, 3), (0, 4), (2, 5), (2, 6)]
    tables = given(
        spark,
        employees=[*employees, employee(4, 2), employee(5, 77)],
        employee_facts=[
            employee_fact(202601, employee_id, 1, actual=actual)
            for employee_id, actual in facts
        ],
    )
    assert import_rows(warehouse, tables, upsert=upsert) == {
        "employees": (1 + upsert, 3 - upsert),
        "employee_facts": (1 + upsert, 4 - upsert),
    }
    names_by_id = dict(values(warehouse["employees"], "employee_id", "employee_name"))
    assert (
        list(names_by_id) == [1, 2, 3, 4] and [names_by_id[1], names_by_id[4]] == names
    )
    assert values(warehouse["employee_facts"], "actual") == actuals
    rejected_rows = values(
        quarantined(warehouse, "employee_facts"), "actual", "rule_name"
    )
    assert rejected_rows[-3:] == [(4, "REFERENCE"), (5, "KEY"), (6, "KEY")]


def test_interrupted_readmit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    warehouse = support.create_warehouse(spark, tmp_path)
    facts = [employee_fact(202601, 1, 1, "done"), employee_fact(202601, 77, 1)]
    import_rows(warehouse, given(spark, employee_facts=facts))
    repairs = {
        "employee_facts": lambda df: df.replace("done", "DONE", "completion_status")
    }
    original_store = importing._store

    def store_and_interrupt(*args):
        original_store(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(importing, "_store", store_and_interrupt)
        readmit(warehouse, repairs)
    assert values(get_pending_quarantine_rows(warehouse), "rule_name") == [
        "REFERENCE",
        "VALUE",
    ]

    assert readmit(warehouse, repairs) == {"employee_facts": (0, 1)}
    assert values(warehouse["employee_facts"], "employee_id", "completion_status") == [
        (1, "DONE")
    ]
    assert values(get_pending_quarantine_rows(warehouse), "rule_name") == ["REFERENCE"]


def test_readmit_deduplicates_quarantined_rows_once_parent_exists(
    spark, tmp_path, capsys
):
    warehouse = support.create_warehouse(spark, tmp_path)
    default_target = {
        "kpi_id": 9,
        "month_key": 202601,
        "department_id": None,
        "target": 5,
    }
    import_rows(warehouse, given(spark, kpi_targets=[default_target] * 2))
    parent_df = create_df(spark, "kpi_definitions", [support.kpi(9, "LATE")])
    assert warehouse.table("kpi_definitions").merge(parent_df) == (1, [0])
    assert warehouse.table("kpi_definitions").merge(parent_df.limit(0)) == (0, [])
    assert values(warehouse["kpi_definitions"], "kpi_id") == [1, 2, 3, 9]

    for expected in {"kpi_targets": {"stored": 1, "quarantined": 0}}, {}:
        assert main([warehouse.root, "readmit", "--upsert"]) == 0
        assert json.loads(capsys.readouterr().out) == expected
    assert values(warehouse["kpi_targets"], "kpi_id", "department_id", "target") == [
        (9, None, 5)
    ]
    assert quarantined(warehouse, "kpi_targets").count() == 2
