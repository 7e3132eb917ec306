"""Helpers for building small test tables and comparing results."""

import json
import os
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.model import TABLE_SPECS
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse

Rows = Sequence[Mapping[str, Any]]

NOW = datetime(2026, 9, 15, 12)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def department(department_id: int, code: str, **others: Any) -> dict[str, Any]:
    row = {
        "department_id": department_id,
        "department_code": code,
        "department_name": code.title(),
    }
    return row | {"is_active": True, "aliases": []} | others


def employee(employee_id: int, department_id: int, **others: Any) -> dict[str, Any]:
    row = {
        "employee_id": employee_id,
        "department_id": department_id,
        "is_active": True,
    }
    names = {
        "employee_code": f"E-{employee_id}",
        "employee_name": f"Name {employee_id}",
    }
    return row | names | {"aliases": []} | others


def kpi(kpi_id: int, code: str, **others: Any) -> dict[str, Any]:
    row = {
        "kpi_id": kpi_id,
        "kpi_code": code,
        "kpi_name": code.title(),
        "sort_order": kpi_id,
    }
    display = {"category": "People", "unit": "", "decimal_places": 1, "direction": "H"}
    source = {
        "source_metric_code": code,
        "kpi_scope": "EMPLOYEE",
        "is_checklist": False,
    }
    return row | display | source | {"is_active": True} | others


def account(user_id: str, *codes: str, **others: Any) -> dict[str, Any]:
    assignments = [{"department_code": code, "is_primary": False} for code in codes]
    row = {
        "user_id": user_id,
        "user_name": f"{user_id}@works.example",
        "assignments": assignments,
    }
    return row | {"role_names": ["Manager"]} | others


def subscription(subscription_id: int, *codes: str, **others: Any) -> dict[str, Any]:
    row = {
        "subscription_id": subscription_id,
        "email": f"s{subscription_id}@works.example",
    }
    schedule = {"is_active": True, "send_day": 3, "send_hour": 8}
    return row | schedule | {"department_codes": list(codes)} | others


def delivery(delivery_id: int, status: str, **others: Any) -> dict[str, Any]:
    row = {
        "delivery_id": delivery_id,
        "status": status,
        "month_key": 202608,
        "retry_count": 0,
    }
    report = {
        "report_name": "Monthly:ALL",
        "file_format": "XLSX",
        "trigger_type": "SCHEDULED",
    }
    return row | report | {"created_at": datetime(2026, 9, 3, 8)} | others


def employee_fact(
    month: int, employee_id: int, kpi_id: int, status: str = "DONE", **others: Any
) -> dict[str, Any]:
    key = {"month_key": month, "employee_id": employee_id, "kpi_id": kpi_id}
    return key | {"department_id": 1, "completion_status": status} | others


def department_fact(
    month: int, kpi_id: int, department_id: int, actual: Any, **others: Any
) -> dict[str, Any]:
    key = {"month_key": month, "kpi_id": kpi_id, "department_id": department_id}
    return key | {"actual": actual, "target": 100} | others


def staged_record(
    stg_id: int,
    run_id: int | None,
    month: int,
    employee_id: int,
    actual: str,
    metric: str = "HOURS",
) -> dict[str, Any]:
    key = {
        "month_text": str(month),
        "employee_code_text": f"E-{employee_id}",
        "kpi_code_text": metric,
    }
    metadata = {"stg_id": stg_id, "run_id": run_id, "loaded_at": NOW}
    return metadata | key | {"target_text": "10", "actual_text": actual}


SAMPLE_COMPANY_TABLES = {
    "departments": [
        department(-99, "ALL"),
        department(1, "LINE-A"),
        department(2, "LINE-B"),
    ],
    "employees": [employee(1, 1), employee(2, 1), employee(3, 2)],
    "kpi_definitions": [
        kpi(1, "HOURS"),
        kpi(2, "DRILL", is_checklist=True),
        kpi(3, "DEPT_KPI_COMPLETION", kpi_scope="DEPARTMENT", source_metric_code=None),
    ],
}


def create_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the declared schema of ``table``."""
    return create_literal_df(spark, rows, TABLE_SPECS[table].columns)


def write_rows(path: Path, table: str, rows: Rows) -> None:
    """Write ``rows`` to a single Parquet file using the declared schema of ``table``."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SPECS[table].columns))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def create_snapshot(
    spark: SparkSession, folder: Path, tables: Mapping[str, Rows]
) -> Snapshot:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return Snapshot(spark, str(folder))


def create_warehouse(spark: SparkSession, folder: Path, **tables: Rows) -> Warehouse:
    """Create a warehouse from the sample company data, with ``tables`` added or overridden."""
    all_tables = SAMPLE_COMPANY_TABLES | tables
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    warehouse.import_tables(
        create_snapshot(spark, folder / "export", all_tables), list(all_tables)
    )
    return warehouse


def list_data_files(warehouse: Warehouse, table: str) -> set[Path]:
    """Return all base and change set Parquet files of a warehouse table."""
    return set(Path(warehouse.table(table).path).rglob("part-*.parquet"))


def feed_record(code: str, metric: str, actual: Any, **others: Any) -> dict[str, Any]:
    return {
        "employeeCode": code,
        "metricCode": metric,
        "target": 10,
        "actual": actual,
    } | others


def write_feed_file(path: Path, period: str, records: Rows, day: int = 1) -> None:
    """Write a JSON feed file and set its modification time to ``day`` of September 2026."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps({"period": period, "records": records}))
    os.utime(path, (datetime(2026, 9, day, tzinfo=UTC).timestamp(),) * 2)


def generate_typos(examples: Sequence[str], alphabet: str, attempts: int) -> list[str]:
    """Fuzz ``examples`` by inserting, deleting or replacing up to three characters."""
    rng, variants = Random(0), set()
    for text in rng.choices(examples, k=attempts):
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            replacement = rng.choice(alphabet) * (rng.random() < 0.8)
            text = text[:index] + replacement + text[index + rng.randint(0, 1) :]
        variants.add(text)
    return sorted(variants)


def _sort_key(row: Sequence[Any]) -> list[tuple[bool, Any]]:
    return [
        (value is None, str(value) if isinstance(value, list) else value)
        for value in row
    ]


def values(df: DataFrame, *columns: str) -> list[Any]:
    """Collect sorted rows (nulls last) as tuples, or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(map(tuple, selected_df.collect()), key=_sort_key)
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def run_sql(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``folder`` and return column names and rows."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df: DataFrame, folder: Path, sql: str) -> None:
    """Assert that ``df`` matches the SQL result, ignoring row order and float rounding error."""

    def sort_key_without_floats(row: Sequence[Any]) -> list[tuple[bool, Any]]:
        return _sort_key([0.0 if isinstance(value, float) else value for value in row])

    def approx_if_float(value: Any) -> Any:
        return (
            pytest.approx(value, rel=1e-9, abs=1e-7)
            if isinstance(value, float)
            else value
        )

    columns, expected = run_sql(folder, sql)
    actual = sorted(map(tuple, df.collect()), key=sort_key_without_floats)
    assert df.columns == columns
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        actual, sorted(expected, key=sort_key_without_floats), strict=True
    ):
        assert row == tuple(map(approx_if_float, expected_row))
