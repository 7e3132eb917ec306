"""Tests for column expressions on typical and boundary values."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import formatting, measures, parsing, periods, text
from tallyhouse.model import MEASURE_TYPE
from tallyhouse.runtime import create_literal_df


def assert_function_results(
    spark, function: Callable[..., Column], types: list[str], cases: dict
) -> None:
    """Assert that ``function`` returns the expected value for each input in ``cases``."""
    columns = [f"argument_{index}" for index in range(len(types))]
    arguments = [case if len(types) > 1 else (case,) for case in cases]
    rows = [dict(zip(columns, case, strict=True)) for case in arguments]
    ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in zip(columns, types, strict=True)
    )
    results = (
        create_literal_df(spark, rows, ddl)
        .select(function(*map(F.col, columns)))
        .collect()
    )
    assert dict(zip(cases, [row[0] for row in results], strict=True)) == cases


def test_normal_form_only_lowercases_and_removes_separators(spark):
    cases = {
        "LINE-A ": "linea",
        "Q.C.": "qc",
        "-99": "99",
        "a_\tb": "ab",
        "R&D": "r&d",
        None: None,
    }
    cases |= {"ฝ่าย ผลิต": "ฝ่ายผลิต", "a\N{NO-BREAK SPACE}b": "a\N{NO-BREAK SPACE}b"}
    assert_function_results(spark, text.normal_form, ["string"], cases)


def test_split_codes_trims_and_deduplicates(spark):
    assert_function_results(
        spark, text.split_codes, ["string"], {"B, A ,,B": ["B", "A"], " ": [], None: []}
    )


def test_parse_month(spark):
    cases = {
        "2026-01": 202601,
        " 2026/01 ": 202601,
        "0202601": 202601,
        "2026-13": 202613,
    }
    cases |= {"190001": 190001, "299912": 299912, "299899": 299899}
    invalid = ["2026-1", "01/2026", "190000", "299913", "299920", "2026.01", "202601\n"]
    invalid += ["", None]
    assert_function_results(
        spark, parsing.parse_month, ["string"], cases | dict.fromkeys(invalid)
    )


def test_parse_number(spark):
    cases = {
        "1,234.50": D("1234.5"),
        "(500)": -500,
        "(-5)": -5,
        "( +5 )": -5,
        "฿ 1 200": 1200,
    }
    cases |= {"5.": 5, "+.5": D("0.5"), "-0.00005": D("-0.0001"), "0" * 50 + "1": 1}
    cases |= {"99999999999999.99994": D("99999999999999.9999"), "0.00004" + "9" * 50: 0}
    invalid = ["N/A", "12%", "1e3", "$5", "(5", "()", "(--5)", ".", "1.2.3", "5\n", "๕"]
    invalid += ["", None, "99999999999999.99995", "9" * 50]
    assert_function_results(
        spark, parsing.parse_number, ["string"], cases | dict.fromkeys(invalid)
    )


def test_parse_date(spark):
    same_day = [
        "2026-01-15",
        "2026/01/15",
        "15/1/2026",
        "01/15/2026",
        "15-Jan-26",
        " 15 JAN 2026 ",
    ]
    cases = dict.fromkeys(same_day, date(2026, 1, 15))
    cases |= {"07/06/2025": date(2025, 6, 7), "29-feb 00": date(2000, 2, 29)}
    cases |= {"1-Dec-49": date(2049, 12, 1), "1-Dec-50": date(1950, 12, 1)}
    cases |= {"0001-01-01": date(1, 1, 1), "1582-10-10": date(1582, 10, 10)}
    invalid = [
        "31/02/2026",
        "13/13/2026",
        "0/1/2026",
        "2026-1-15",
        "2026-01/15",
        "15-01-2026",
    ]
    invalid += [
        "15/01/26",
        "0000-01-01",
        "15-January-26",
        "2026-01-15 10:00",
        "soon",
        "",
        None,
    ]
    assert_function_results(
        spark, parsing.parse_date, ["string"], cases | dict.fromkeys(invalid)
    )


def test_parse_shift(spark):
    cases = {
        "1": 1,
        "Shift 2": 2,
        " S3 ": 3,
        "S12": 2,
        "Shift 4": None,
        " ": None,
        None: None,
    }
    assert_function_results(spark, parsing.parse_shift, ["string"], cases)


def test_traffic_light_boundaries(spark):
    cases = {
        (100, 100, "H"): "GREEN",
        (90, 100, "H"): "YELLOW",
        (D("89.9999"), 100, "H"): "RED",
        (100, 100, "L"): "GREEN",
        (110, 100, "L"): "YELLOW",
        (D("110.0001"), 100, "L"): "RED",
        (-101, -100, "H"): "RED",
        (0, 0, "other"): "GREEN",
        (None, 100, "H"): None,
        (100, None, "L"): None,
    }
    assert_function_results(
        spark, measures.traffic_light, [MEASURE_TYPE, MEASURE_TYPE, "string"], cases
    )


def test_inferred_status(spark):
    cases = {
        (6, 6, "H", False): "DONE",
        (3, 6, "H", False): "IN_PROGRESS",
        (0, 6, "H", False): "NOT_STARTED",
        (0, 0, "H", False): "DONE",
        (None, 6, "L", False): "NOT_STARTED",
        (0, 20, "L", False): "DONE",
        (21, 20, "L", False): "IN_PROGRESS",
        (0, None, "H", False): "IN_PROGRESS",
        (1, 5, "H", True): "DONE",
        (-1, None, "L", True): "NOT_STARTED",
    }
    assert_function_results(
        spark,
        measures.inferred_status,
        [MEASURE_TYPE, MEASURE_TYPE, "string", "boolean"],
        cases,
    )


def test_stated_status(spark):
    cases = {
        " yes": "DONE",
        "wip": "IN_PROGRESS",
        "0": "NOT_STARTED",
        "IN PROGRESS": None,
    }
    assert_function_results(spark, measures.stated_status, ["string"], cases)


def test_percent_tolerance_is_inclusive(spark):
    max_measure = D("99999999999999.9999")
    cases = {
        (D("50.05"), 1, 2): False,
        (D("50.0501"), 1, 2): True,
        (D("33.3833"), 1, 3): False,
        (D("33.3834"), -1, -3): True,
        (max_measure, 1, max_measure): True,
        (50, 1, 0): False,
        (None, 1, 2): False,
    }
    assert_function_results(
        spark,
        lambda *cols: measures.exceeds_percent_tolerance(*cols, D("0.05")),
        [MEASURE_TYPE] * 3,
        cases,
    )


def test_number_formatting(spark):
    cases = {(D("1234.5"), 0): "1,235", (D("-2.5"), -3): "-3", (D("-0.04"), 1): "0.0"}
    cases |= {(D("99999999999999.9999"), 7): "99,999,999,999,999.9999", (None, 2): "-"}
    assert_function_results(spark, formatting.number_text, [MEASURE_TYPE, "int"], cases)


def test_percent_formatting(spark):
    cases = {
        (1, 16): "6.3%",
        (1, -16): "-6.3%",
        (-1, 10_000): "0.0%",
        (1, 0): "-",
        (None, 1): "-",
    }
    cases |= {(10**13, D("0.0001")): "10,000,000,000,000,000,000.0%"}
    assert_function_results(spark, formatting.percent_text, [MEASURE_TYPE] * 2, cases)
    signed_cases = {(0, -5): "+0.0%", (-1, 10_000): "-0.0%", (-30, -2): "+1,500.0%"}
    assert_function_results(
        spark,
        lambda *cols: formatting.percent_text(*cols, signed=True),
        [MEASURE_TYPE] * 2,
        signed_cases,
    )


def test_file_size_formatting(spark):
    cases = {
        None: "-",
        0: "-",
        1000: "1000 B",
        1024: "1 KB",
        1280: "1.3 KB",
        10_240: "10 KB",
    }
    assert_function_results(
        spark,
        formatting.size_text,
        ["bigint"],
        cases | {2**20 - 1: "1024 KB", 2**20: "1 MB"},
    )


def test_fiscal_periods_start_in_october(spark):
    assert_function_results(
        spark, periods.fiscal_year, ["int"], {202509: 2025, 202510: 2026}
    )
    assert_function_results(
        spark, periods.fiscal_quarter, ["int"], {202509: 4, 202510: 1, 202601: 2}
    )


def test_scheduled_send_time_clamps_day_and_hour(spark):
    cases = {(31, 8): datetime(2026, 2, 28, 8), (0, 99): datetime(2026, 2, 1, 23)}
    assert_function_results(
        spark,
        lambda *cols: periods.scheduled_send_time(2026, 2, *cols),
        ["int", "int"],
        cases,
    )
