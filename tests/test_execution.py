"""Tests for the physical plan properties that the operators need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tallyhouse.jobs import backfill
from tallyhouse.operators import documents, lineage, quality, records, rollup
from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.plans import deliveries, monitoring, staging
from tallyhouse.sources.archive import ArchiveInbox
from tallyhouse.sources.warehouse import Table, Warehouse

# The JVM does not JIT-compile methods above this size, so they run several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def capture_explain_output(capsys, df: DataFrame, mode: str = "formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def test_scan_uses_month_predicate_pushdown_and_column_pruning(spark, capsys, awkward):
    plan = capture_explain_output(
        capsys, monitoring.employee_matrix(spark, awkward.root)
    )
    assert "EqualTo(month_key,202608)" in plan
    assert "actual" not in " ".join(re.findall("ReadSchema: .*", plan))


def test_read_partitions_prunes_other_months(capsys, awkward):
    table = Warehouse.sandbox(awkward, "employee_facts").table("employee_facts")
    plan = capture_explain_output(capsys, table.read_partitions([202607, 202608]))
    assert re.search(r"PartitionFilters: .*month_key.* IN \(202607,202608\)", plan)


def test_uses_skew_join_when_aggregate_is_too_large_to_broadcast(
    spark, capsys, setting, spread_out
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, 1) AS key", "id"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in capture_explain_output(capsys, joined_df)


def test_delivery_history_applies_window_group_limit_before_shuffle(
    spark, capsys, awkward
):
    plan = capture_explain_output(
        capsys, deliveries.delivery_history(spark, awkward.root), "simple"
    )
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_record_parsing_codegen_stays_below_jit_method_limit(
    spark, capsys, setting, awkward
):
    setting("spark.sql.adaptive.enabled", "false")
    code = capture_explain_output(
        capsys, staging.latest_wins(spark, awkward.root), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_file_contents_are_not_shuffled(capsys, spread_out, awkward):
    files_df = ArchiveInbox(awkward).files("employee")
    index_df = Warehouse.sandbox(awkward)["file_index"]
    for df in (
        documents.scan_changed_files(files_df, index_df),
        documents.read_distinct_file_records(files_df, documents.EMPLOYEE_FEED),
    ):
        exchanges = re.findall(
            r"\) Exchange\nInput .*", capture_explain_output(capsys, df)
        )
        assert exchanges and "content" not in "".join(exchanges)


def test_restatement_reads_only_corrected_partitions(capsys, awkward):
    facts_df = Warehouse.sandbox(awkward, "employee_facts")["employee_facts"]
    corrections_df = awkward["employee_facts"].filter("month_key = 202607")
    plan = capture_explain_output(
        capsys,
        rollup.compute_restatement_impact(
            facts_df, corrections_df, awkward["kpi_definitions"]
        ),
    )
    assert len(re.findall(r"PartitionFilters: .*month_key#\d+ = 202607", plan)) == 2


@pytest.mark.parametrize(
    "job", [backfill.merge_corrections, backfill.transform_staged_runs]
)
def test_fact_and_reject_writes_do_not_recompute_classification(
    capsys, monkeypatch, awkward, job
):
    plans, original_write = [], Table._write

    def spy_write(table, df, *args, **kwargs):
        plans.append(capture_explain_output(capsys, df))
        return original_write(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_write", spy_write)
    job(Warehouse.sandbox(awkward, "employee_facts"))
    assert len(plans) > 1 and "month_text" not in "".join(plans)


def test_latest_statuses_use_hash_aggregation(capsys, awkward):
    plan = capture_explain_output(
        capsys,
        records.get_latest_statuses(staging.classify_staged_records(awkward)),
        "simple",
    )
    assert re.findall(r"(\w+Aggregate)\(.*max_by", plan) == ["HashAggregate"] * 2


def test_employee_model_verification_rolls_up_facts_once(capsys, awkward):
    plan = capture_explain_output(capsys, quality.verify_employee_model(awkward))
    assert len(re.findall("ReadSchema: .*completion_status", plan)) == 1


def test_record_lineage_uses_single_scan_and_hash_aggregation(capsys, awkward):
    classified_df = staging.classify_staged_records(awkward)
    facts_df = awkward["employee_facts"]
    plan = capture_explain_output(
        capsys, lineage.record_fates(classified_df, facts_df, ["source_name"])
    )
    assert len(re.findall("ReadSchema: .*employee_code_text", plan)) == 1
    aggregates = re.findall(r"\) (\w+Aggregate).*\n.*\n.*\nFunctions .*max_by", plan)
    assert aggregates == ["HashAggregate"] * 2
