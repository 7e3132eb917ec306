"""Run logging: one entry when a run starts, one when it ends, and one per step.

Every run gets a unique id and is never resumed, so failures stay in the log. A run that follows
a failed run of the same job and month is logged as a new run with ``attempt`` incremented.
"""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import FAILED, RUNNING, SUCCESS
from tallyhouse.operators.keyed import latest_per_key, union_all
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

IMPORT_JOB, READMIT_JOB = IMPORTING_JOBS = ("IMPORT", "READMIT")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """The state of a single job run. ``counts`` holds the file and row counts for the run log.

    ``unsuccessful`` holds the ids of earlier runs that failed or never finished.
    """

    warehouse: Warehouse
    run_id: int
    attempt: int
    unsuccessful: list[int]
    on_step: Callable[[str], None] | None = None
    counts: dict[str, int] = field(default_factory=dict)
    steps: list[dict[str, Any]] = field(default_factory=list)

    @contextmanager
    def step(self, name: str) -> Iterator[dict[str, int]]:
        """Log the enclosed block as a step, with any row counts it adds to the yielded dict."""
        status, step_counts = FAILED, {}
        try:
            yield step_counts
            status = SUCCESS
        finally:
            entry = {
                "step_no": len(self.steps) + 1,
                "step_name": name,
                "status": status,
            }
            self.steps.append(
                self.entry() | entry | step_counts | {"finished_at": utc_now()}
            )
            log.info("run %d: %s %s %s", self.run_id, name, status, step_counts)
        if self.on_step:
            self.on_step(name)

    def store(self, table: str, df: DataFrame) -> int:
        """Overwrite this run's partition of ``table`` with ``df`` and return the row count."""
        return self.warehouse.table(table).replace_partition(self.run_id, df).rows

    def of_successful_runs(self, table: str) -> DataFrame:
        """Read ``table``, excluding rows written by earlier runs that did not succeed."""
        return self.warehouse[table].filter(~F.col("run_id").isin(self.unsuccessful))

    def entry(self) -> dict[str, Any]:
        """Return the fields common to all of this run's log entries."""
        return {"run_id": self.run_id, "attempt": self.attempt}


def attempts(warehouse: Warehouse) -> DataFrame:
    """Return the latest run log entry for each attempt."""
    key = ["job_name", "run_id", "attempt"]
    return latest_per_key(warehouse["run_log"], key, ["finished_at"]).drop("versions")


def get_latest_attempts(warehouse: Warehouse) -> DataFrame:
    """Return the latest run log entry for each job and run."""
    order_by = ["attempt", "finished_at"]
    return latest_per_key(warehouse["run_log"], ["job_name", "run_id"], order_by).drop(
        "versions"
    )


@contextmanager
def logged_run(
    warehouse: Warehouse,
    job_name: str,
    month: int | None = None,
    triggered_by: str | None = None,
    on_step: Callable[[str], None] | None = None,
) -> Iterator[Run]:
    """Log the enclosed block as RUNNING, then as SUCCESS, or as FAILED if it raises."""
    run = Run(warehouse, *_allocate_run(warehouse, job_name, month), on_step)
    run_metadata = {
        "job_name": job_name,
        "month_key": month,
        "triggered_by": triggered_by,
        "started_at": utc_now(),
    }

    def finish(status: str, error: str | None = None) -> None:
        outcome = {"status": status, "error_message": error, "finished_at": utc_now()}
        outcome |= run.counts
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("step_log").append_entries(run.steps),
            lambda: warehouse.table("run_log").append_entries(
                [run_metadata | run.entry() | outcome]
            ),
        )

    warehouse.table("run_log").append_entries(
        [run_metadata | run.entry() | {"status": RUNNING}]
    )
    try:
        yield run
    except BaseException as error:
        finish(FAILED, f"{type(error).__name__}: {error}")
        raise
    finish(SUCCESS)


def _allocate_run(
    warehouse: Warehouse, job_name: str, month: int | None
) -> tuple[int, int, list[int]]:
    """Return a new run id, the attempt number and the ids of unsuccessful runs.

    If the job's previous run was killed and is still logged as RUNNING, it is marked FAILED.
    Ids are based on the current timestamp, but always exceed those in the run log and, on a job's
    first run since an import, those on imported rows.
    """
    jobs = (
        get_latest_attempts(warehouse)
        .groupBy("job_name")
        .agg(
            F.max_by(F.struct("*"), "run_id").alias("last"),
            F.collect_list(F.when(F.col("status") != SUCCESS, F.col("run_id"))).alias(
                "unsuccessful"
            ),
        )
    )
    jobs = jobs.collect() if "run_log" in warehouse else []
    latest_by_job = {job.job_name: job.last for job in jobs}
    last_run, used_ids = latest_by_job.get(job_name), [
        entry.run_id for entry in latest_by_job.values()
    ]
    import_run_ids = [
        latest_by_job[name].run_id for name in IMPORTING_JOBS if name in latest_by_job
    ]
    if last_run is None or any(run_id >= last_run.run_id for run_id in import_run_ids):
        used_ids += _get_max_stored_run_id(warehouse)
    if last_run and last_run.status == RUNNING:
        outcome = {
            "status": FAILED,
            "error_message": "never finished",
            "finished_at": utc_now(),
        }
        warehouse.table("run_log").append_entries([last_run.asDict() | outcome])
    is_retry = last_run and last_run.status != SUCCESS and last_run.month_key == month
    return (
        max([int(time.time()), *(run_id + 1 for run_id in used_ids)]),
        last_run.attempt + 1 if is_retry else 1,
        [run_id for job in jobs for run_id in job.unsuccessful],
    )


def _get_max_stored_run_id(warehouse: Warehouse) -> list[int]:
    tables = map(
        warehouse.table, ["employee_feed", "employee_facts", "department_facts"]
    )
    run_id_dfs = [
        table.read().select("run_id") for table in tables if table.is_present()
    ]
    return (
        [union_all(run_id_dfs).agg(F.max("run_id")).first()[0] or 0]
        if run_id_dfs
        else []
    )
