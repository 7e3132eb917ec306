"""Tests for task sizing when staged records are written and reconciled."""

import json

from tallyhouse import runtime
from tallyhouse.operators import lineage
from tallyhouse.plans import quality
from tallyhouse.sources.warehouse import Table
from tests import support
from tests.support import NOW, employee_fact, staged_record, values


def test_scan_and_shuffle_partitions_scale_with_row_count(spark, tmp_path, setting):
    setting("spark.sql.files.openCostInBytes", "1")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    spark.range(100_000).write.parquet(path := str(tmp_path / "rows"))
    original_conf = spark.conf.getAll
    num_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    with runtime.tasks_for(spark, 0):
        assert spark.conf.getAll == original_conf
    with runtime.tasks_for(spark, num_tasks * runtime.ROWS_PER_TASK):
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 0.75 * num_tasks
        assert (
            spark.read.parquet(path).distinct().rdd.getNumPartitions()
            >= 0.75 * num_tasks
        )
    assert spark.conf.getAll == original_conf


def test_unsorted_write_keeps_all_rows_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    df = spark.range(0, 1000, numPartitions=1).selectExpr(
        "id % 500 id", "nullif(id % 50, 7) run"
    )
    with runtime.unsorted_writes(spark):
        df.write.partitionBy("run").parquet(path := str(tmp_path / "rows"))
    assert values(spark.read.parquet(path)) == values(df)


def test_reconciliation_writes_unsorted_and_sizes_tasks_by_row_count(
    spark, tmp_path, monkeypatch
):
    content = json.dumps(
        {"period": "202608", "records": [support.feed_record("E-1", "HOURS", 3)]}
    )
    duplicate_record = staged_record(1, 1, 202601, 1, "5")
    stored_fact = employee_fact(202601, 1, 1, actual=5)
    hot_key_records = [
        staged_record(stg_id, None, 202602, 2, "7") for stg_id in range(2, 20)
    ]
    tables = support.SAMPLE_COMPANY_TABLES | {
        "feed_files": [
            {"file_path": "employee/a.json", "modified_at": NOW, "content": content}
        ],
        "employee_feed": [
            duplicate_record,
            duplicate_record,
            *hot_key_records,
            {"stg_id": 20, "loaded_at": NOW},
        ],
        "employee_facts": [stored_fact, stored_fact],
        "department_facts": [],
    }
    root = support.create_snapshot(spark, tmp_path, tables).root
    table_ddl = "(id bigint, run bigint) USING parquet PARTITIONED BY (run)"
    spark.sql(f"CREATE TABLE probe {table_ddl} LOCATION '{tmp_path / 'probe'}'")
    write_plans = []
    task_counts = []
    original_save = Table._save
    original_record_fates = lineage.record_fates

    def spy_save(*args):
        plan_df = spark.sql("EXPLAIN INSERT INTO probe SELECT id, id % 3 FROM range(9)")
        write_plans.append(plan_df.first()[0])
        original_save(*args)

    def spy_record_fates(*args):
        task_counts.append(runtime.get_shuffle_partitions(spark))
        return original_record_fates(*args)

    monkeypatch.setattr(Table, "_save", spy_save)
    monkeypatch.setattr(lineage, "record_fates", spy_record_fates)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 2, raising=False)
    outcomes = values(quality.reconcile_feed_sources(spark, root))
    spark.sql("DROP TABLE probe")
    assert outcomes == [
        (False, None, 21, 1, 18, 1, 0, 1),
        (True, "employee/a.json", 1, 0, 0, 0, 0, 1),
    ]
    assert write_plans and all(
        "Range" in plan and "Sort" not in plan for plan in write_plans
    )
    assert task_counts == [13]
