"""Tests for recovery from executor loss and interrupted pipeline runs."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import plans
from tallyhouse.llm.stages import run_stages
from tests.support import values

PLANS_WITH_SHUFFLE = [
    plans.repeated_passages,
    plans.near_duplicates,
    plans.benchmark_leaks,
    plans.exact_duplicates,
    plans.url_verdicts,
]


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached partitions, as Spark does when an executor is lost."""
    java_context = spark.sparkContext._jsc
    env = java_context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        env.blockManager().master().removeRdd(rdd_id, True)


def test_lost_shuffle_output_is_recomputed(spark, spread_out):
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
    timestamped_df = spark.range(4).withColumn("time", nano_time).repartition("time")
    before = values(timestamped_df)
    assert values(timestamped_df) == before
    simulate_executor_loss(spark)
    assert values(timestamped_df) != before


@pytest.mark.parametrize("report", PLANS_WITH_SHUFFLE)
def test_result_is_unchanged_after_executor_loss(spark, data_root, spread_out, report):
    result_df = report(spark, str(data_root / "sf0.001"))
    before = values(result_df)
    simulate_executor_loss(spark)
    assert before and values(result_df) == before


class RecordingFilterStages:
    """Two-stage pipeline that filters out multiples of 2 and 3 and records each stage execution."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.ran = []
        self.broken = None
        self.add("documents", 0, 8)
        self.add("labels", 0, 1)

    def add(self, table_name, start, end):
        df = self.spark.range(start, end, numPartitions=1).toDF("doc_id")
        df.write.parquet(f"{self.folder}/{table_name}.parquet", mode="append")

    def stage(self, divisor):
        def drop_multiples(spark, docs_df, folder):
            self.ran.append(divisor)
            if divisor == self.broken:
                return docs_df.withColumn(
                    "doc_id", F.raise_error("planted failure").cast("long")
                )
            return docs_df.filter(F.col("doc_id") % divisor != 0)

        return f"by_{divisor}", drop_multiples

    def run(self):
        stages = [self.stage(2), self.stage(3)]
        output_dir = f"{self.folder}/output"
        return values(
            run_stages(self.spark, stages, str(self.folder), output_dir, ["labels"])
        )


def test_failed_run_resumes_from_incomplete_stage(spark, tmp_path):
    pipeline = RecordingFilterStages(spark, tmp_path)
    pipeline.broken = 3
    with pytest.raises(Exception, match="planted failure"):
        pipeline.run()
    pipeline.broken = None
    assert pipeline.run() == pipeline.run() == [1, 5, 7]
    assert pipeline.ran == [2, 3, 3]


@pytest.mark.parametrize(
    "table, kept", [("documents", [1, 5, 7, 11]), ("labels", [1, 5, 7])]
)
def test_changed_input_table_reruns_all_stages(spark, tmp_path, table, kept):
    pipeline = RecordingFilterStages(spark, tmp_path)
    pipeline.run()
    previous_files = set(tmp_path.glob("output/**/*.parquet"))
    pipeline.add(table, 8, 12)
    assert pipeline.run() == kept
    assert pipeline.ran == [2, 3, 2, 3]
    assert previous_files < set(tmp_path.glob("output/**/*.parquet"))
