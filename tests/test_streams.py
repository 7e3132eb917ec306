"""Streams must end where their batch forms do, in any order of arrival and across restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import streams_sql
from tallyhouse.sources.inbox import FolderInbox
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.completion import apply_records, start_completion_stream
from tallyhouse.streaming.deliveries import start_delivery_state_stream
from tallyhouse.streaming.feed import start_feed_stream
from tallyhouse.streaming.limits import start_request_limit_stream
from tests import support
from tests.support import write_feed_file, feed_record, values

# Each stream's source table, the table it maintains, and what that must hold in the end.
STREAMS = {
    start_completion_stream: (
        "employee_feed",
        "live_completion",
        streams_sql.COMPLETION_STREAM_SQL,
    ),
    start_delivery_state_stream: (
        "delivery_log",
        "delivery_states",
        streams_sql.DELIVERY_STATE_STREAM_SQL,
    ),
    start_request_limit_stream: (
        "audit_log",
        "limit_alerts",
        f"SELECT *, 202609 AS month_key FROM ({streams_sql.REQUEST_LIMIT_STREAM_SQL})",
    ),
}


def inject_failure_after_write(patch: pytest.MonkeyPatch, name: str) -> None:
    """Let a batch write its table and then fail, so that Spark hands the batch over again."""
    write = Table.write_changes

    def write_and_fail(table, *rows, **options):
        written = write(table, *rows, **options)
        if table.name == name:
            raise InterruptedError(name)
        return written

    patch.setattr(Table, "write_changes", write_and_fail)


@pytest.mark.parametrize("start", STREAMS, ids=lambda start: start.__name__)
def test_shuffled_arrivals_with_a_repeated_batch(
    spark, awkward, tmp_path, monkeypatch, start
):
    source, maintained, sql = STREAMS[start]
    rows = [row.asDict() for row in awkward[source].collect()]
    Random(3).shuffle(rows)
    warehouse = Warehouse.sandbox(awkward)
    arrivals = Snapshot(spark, str(tmp_path))

    def catch_up():
        start(warehouse, arrivals.stream(source)).awaitTermination()

    for wave, arrived in enumerate([rows[2::2], rows[3::2], rows[:2]]):
        support.write_rows(
            Path(arrivals.path(source), f"{wave}.parquet"), source, arrived
        )
        if wave == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                inject_failure_after_write(patch, maintained)
                catch_up()
        catch_up()
    support.assert_matches_sql(warehouse[maintained], Path(awkward.root), sql)


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (start_completion_stream, "live_statuses"),
        (start_delivery_state_stream, "delivery_states"),
    ],
)
def test_one_more_row_is_all_that_its_batch_writes(spark, tmp_path, start, table):
    source = STREAMS[start][0]
    rows = [
        support.delivery(n, "SENT", email=f"{n}@works.example")
        | support.staged_record(n, 1, 202608, n, "1")
        for n in range(1, 100)
    ]
    staff = [support.employee(n, 1) for n in range(1, 100)]
    warehouse = support.create_warehouse(spark, tmp_path, employees=staff)
    arrivals = Snapshot(spark, str(tmp_path))
    files = []
    for wave, arrived in enumerate([rows[1:], rows[:1]]):
        support.write_rows(
            Path(arrivals.path(source), f"{wave}.parquet"), source, arrived
        )
        start(warehouse, arrivals.stream(source)).awaitTermination()
        files.append(support.list_data_files(warehouse, table))
    assert files[0] < files[1]
    assert [pq.read_metadata(file).num_rows for file in files[1] - files[0]] == [1]


def test_a_transfer_moves_a_corrected_fact_out_of_its_old_department(spark, tmp_path):
    warehouse = support.create_warehouse(spark, tmp_path)
    for stg_id, department_id in (1, 2), (2, 1):
        moved = support.create_df(
            spark, "employees", [support.employee(3, department_id)]
        )
        warehouse.table("employees").upsert(moved)
        record = support.staged_record(stg_id, 1, 202608, 3, "10")
        apply_records(warehouse, support.create_df(spark, "employee_feed", [record]))
        assert values(warehouse["live_completion"], "department_id", "done") == [
            (department_id, 1)
        ]


def test_the_feed_stream_restates_by_key_and_resumes(spark, tmp_path, monkeypatch):
    stored = [support.employee_fact(202601, 2, 1, actual=20)]
    warehouse = support.create_warehouse(spark, tmp_path, employee_facts=stored)
    folder = tmp_path / "inbox" / "employee"

    def catch_up(files_per_batch=None):
        inbox = FolderInbox(spark, str(folder.parent))
        start_feed_stream(
            warehouse, inbox, files_per_batch=files_per_batch
        ).awaitTermination()

    first = [feed_record("E-1", "HOURS", 1), feed_record("E-9", "HOURS", 1)]
    write_feed_file(folder / "z_first.json", "2026-01", first, day=20)
    write_feed_file(
        folder / "a_correction.json",
        "2026-01",
        [feed_record("E-1", "HOURS", 10)],
        day=21,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_write(patch, "employee_facts")
        catch_up(files_per_batch=1)
    catch_up()

    delayed = [feed_record("E-1", "HOURS", 99), feed_record("E-3", "HOURS", 3)]
    write_feed_file(folder / "delayed.json", "2026-01", delayed, day=1)
    write_feed_file(folder / "copy.json", "2026-01", first, day=25)
    (folder / "empty.json").touch()
    catch_up()

    assert values(
        warehouse["employee_facts"], "employee_id", "actual", "file_path"
    ) == [
        (1, 10, "employee/a_correction.json"),
        (2, 20, None),
        (3, 3, "employee/delayed.json"),
    ]
    hours = warehouse["department_facts"].filter("kpi_id = 1")
    assert values(hours, "department_id", "actual") == [(1, 15), (2, 3)]
    assert values(warehouse["reject_log"], "file_path") == ["employee/z_first.json"]
    assert values(warehouse["unreadable_files"], "file_path") == ["employee/empty.json"]


def test_a_cut_between_simultaneous_files_changes_nothing(spark, tmp_path):
    warehouse = support.create_warehouse(spark, tmp_path)
    folder = tmp_path / "inbox" / "employee"
    for name, actual in {"a": 1, "b": 2, "c_copy_of_a": 1, "d_copy_of_a": 1}.items():
        write_feed_file(
            folder / f"{name}.json", "2026-01", [feed_record("E-1", "HOURS", actual)]
        )
    inbox = FolderInbox(spark, str(folder.parent))
    start_feed_stream(warehouse, inbox, files_per_batch=2).awaitTermination()
    assert values(warehouse["employee_facts"], "actual", "file_path") == [
        (2, "employee/b.json")
    ]
    assert values(warehouse["file_ledger"], "file_path") == [
        "employee/a.json",
        "employee/b.json",
    ]
