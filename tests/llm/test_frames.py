"""Tests for fitting a model on an executor instead of the driver."""

import os

from tallyhouse.llm.frames import fit_on_executor


def test_fit_runs_on_executor_with_rows_from_all_partitions(spark):
    numbers_df = spark.range(1000, numPartitions=5)
    total, worker_pid = fit_on_executor(
        numbers_df, lambda table: (sum(table["id"].to_pylist()), os.getpid())
    )
    assert total == sum(range(1000))
    assert worker_pid != os.getpid()


def test_empty_input_fits_on_empty_table(spark):
    assert fit_on_executor(spark.range(0), lambda table: table.to_pydict()) == {
        "id": []
    }
