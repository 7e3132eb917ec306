"""Tests for the CLI commands and their exit codes."""

import json

import pytest

from tallyhouse.cli import main
from tests import support


def test_cli_end_to_end_workflow(spark, tmp_path, capsys):
    tables = {"accounts": [], "subscriptions": [support.subscription(1, "LINE-A")]}
    export = support.create_snapshot(
        spark, tmp_path / "export", support.SAMPLE_COMPANY_TABLES | tables
    )
    inbox = tmp_path / "inbox"

    def run(*args) -> tuple[int, str]:
        exit_code = main([str(tmp_path / "warehouse"), *map(str, args)])
        return exit_code, capsys.readouterr().out

    assert run("rollup")[0] == 1
    assert run("import", export.root)[0] == 0
    assert run("import", export.root)[0] == 1
    assert run("calendar", "2026-01-01", "2026-12-31")[0] == 0
    assert run("load", inbox)[0] == 1
    (inbox / "employee").mkdir(parents=True)
    assert run("load", inbox)[0] == 1

    record = support.feed_record("E-1", "HOURS", 12)
    support.write_feed_file(
        inbox / "employee" / "site_202608.json", "2026-08", [record]
    )
    for expected_rows_written in (1, 0):
        exit_code, stdout = run("load", inbox, "--month", 202608)
        assert (exit_code, json.loads(stdout)["rows_written"]) == (
            0,
            expected_rows_written,
        )

    assert json.loads(run("send", "--dry-run", "--zone", "UTC")[1])["sent"] == 1
    assert "EMPLOYEE_FEED" in run("trace")[1]
    (tmp_path / "kpis.csv").write_text(
        "kpi_code,source_metric_code,is_checklist\nAUDIT,M_AUDIT,true"
    )
    assert run("onboard", tmp_path / "kpis.csv")[0] == 0
    assert json.loads(run("reprocess", 1)[1])["rows_written"] == 0
    assert "LINE-A" in run("query", "monitoring.department_monitoring")[1]
    assert run("health")[1].count("SUCCESS") == 3
    exit_code, stdout = run("verify")
    assert exit_code == 1 and "FAIL  EMPLOYEES: 3" in stdout
    assert "PASS  ROLLUP_DRIFT" in stdout and "PASS  DERIVED_STALE" in stdout

    assert run("purge", 202608)[0] == 0
    assert "LINE-A" not in run("query", "monitoring.department_monitoring")[1]


@pytest.mark.parametrize(
    "words",
    [
        ["purge"],
        ["purge", "202613"],
        ["query", "monitoring.nothing"],
        ["send", "--zone", "Nowhere"],
    ],
)
def test_rejects_invalid_arguments(words):
    with pytest.raises(SystemExit):
        main(["warehouse", *words])
