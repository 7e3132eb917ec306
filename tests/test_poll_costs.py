"""Tests for the overhead of each inbox poll: reading files and restating facts."""

import re

from pyspark.sql import functions as F

from tallyhouse.operators import documents, rollup
from tests.support import SAMPLE_COMPANY_TABLES, department_fact, create_df, values


def test_file_read_parallelism_depends_on_cores_not_shuffle_partitions(spark, setting):
    cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", str(50 * cores))
    files_df = spark.range(1000).selectExpr("string(id) AS file_path")
    result_df = documents.read_selected_files(files_df, files_df, lambda df: df)
    assert cores <= result_df.rdd.getNumPartitions() <= 2 * cores
    assert result_df.count() == 1000


def test_restate_facts_sorts_once_and_adds_end_marker_per_series(spark, capsys):
    def create_facts_df(*rows):
        return create_df(
            spark, "department_facts", [department_fact(*row) for row in rows]
        )

    kpis_df = create_df(
        spark, "kpi_definitions", SAMPLE_COMPANY_TABLES["kpi_definitions"]
    )
    stored_df = create_facts_df((202602, 1, 1, 5)).withColumns(
        {"previous_value": F.col("actual") - 1, "status_flag": F.lit("RED")}
    )
    series_ends_df = stored_df.select(
        *rollup.SERIES_KEY, F.col("actual").alias("last_actual")
    )
    updates_df = create_facts_df(
        (202601, 1, 1, 6), (202601, 1, 2, None), (202603, 1, 2, 8)
    )
    restated_df = rollup.restate_facts(
        stored_df, series_ends_df, updates_df, kpis_df, F.lit(False)
    )
    restated_df.explain()
    assert len(re.findall(r"Sort \[department_id", capsys.readouterr().out)) == 1
    assert values(
        restated_df, "department_id", "month_key", "actual", "previous_value"
    ) == [
        (1, 202601, 6, 4),
        (1, 202602, 5, 6),
        (1, rollup.SERIES_END, None, 5),
        (2, 202601, None, None),
        (2, 202603, 8, None),
        (2, rollup.SERIES_END, None, 8),
    ]
