"""ETL run health, and lineage from stored facts to the runs that loaded them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_number
from tallyhouse.model import EMPLOYEE_FACT_KEY, RUNNING
from tallyhouse.operators.keyed import with_match_flag, join_aggregate
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.operators.quality import values_differ
from tallyhouse.operators.records import get_staged_months
from tallyhouse.runtime import materialize


def summarize_etl_health(
    runs: DataFrame, steps: DataFrame, rejects: DataFrame, limit: int = 200
) -> DataFrame:
    """Return the latest runs with their step and reject counts and their duration.

    The duration is measured to the end of the last step. Runs are selected first, so ``limit``
    bounds the broadcast that filters steps and rejects.
    """
    newest_first = [F.desc_nulls_last("started_at"), F.desc("run_id")]
    latest_runs = materialize(
        get_top_n(runs.select("run_id", "started_at", "status"), newest_first, limit)
    )
    entries = steps.select(
        "run_id", "finished_at", F.lit(True).alias("is_step")
    ).unionByName(
        rejects.select("run_id", F.lit(False).alias("is_step")),
        allowMissingColumns=True,
    )
    run_stats = (
        entries.join(F.broadcast(latest_runs), "run_id", "left_semi")
        .groupBy("run_id")
        .agg(
            F.max("finished_at").alias("finished_at"),
            F.count_if("is_step").alias("step_count"),
            F.count_if(~F.col("is_step")).alias("reject_count"),
        )
    )
    duration = (F.col("finished_at") - F.col("started_at")).cast("bigint")
    return latest_runs.join(F.broadcast(run_stats), "run_id", "left").select(
        "run_id",
        "position",
        "started_at",
        "status",
        F.when(F.col("status") != RUNNING, duration).alias("duration_seconds"),
        F.zeroifnull("step_count").alias("step_count"),
        F.zeroifnull("reject_count").alias("reject_count"),
    )


def build_fact_lineage(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Count facts per month and run, with the run's staged row count and a month-staged flag."""
    fact_counts = facts.groupBy("month_key", "run_id").agg(
        F.count("*").alias("fact_rows")
    )
    staged_counts = staged.groupBy("run_id").agg(F.count("*").alias("staged_rows"))
    lineage = fact_counts.join(staged_counts, "run_id", "left").select(
        *fact_counts.columns,
        F.zeroifnull("staged_rows").alias("staged_rows"),
        F.isnull("staged_rows").alias("is_orphan"),
    )
    return with_match_flag(
        lineage, get_staged_months(staged), ["month_key"], "month_staged"
    )


def find_orphan_facts(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the facts whose ``run_id`` is null or not in ``runs``."""
    run_ids = runs.select("run_id").distinct()
    return join_aggregate(facts, run_ids, "run_id", "left_anti").select(*facts.columns)


def build_job_lineage(
    facts: DataFrame, run_log: DataFrame, staged: DataFrame, job_name: str
) -> DataFrame:
    """Count facts per month and job, looking up each run's job in the run log.

    Facts are orphans unless their job is ``job_name``, their own feed's load job, which takes
    precedence if several jobs logged the same run. ``month_staged`` indicates whether that feed's
    staging table contains the month.
    """
    preferred_job = F.min(F.struct(F.col("job_name") != job_name, "job_name"))[
        "job_name"
    ]
    run_jobs = run_log.groupBy("run_id").agg(preferred_job.alias("job_name"))
    fact_counts = facts.groupBy("month_key", "run_id").agg(F.count("*").alias("rows"))
    lineage = (
        fact_counts.join(run_jobs, "run_id", "left")
        .groupBy("month_key", "job_name")
        .agg(
            F.sum("rows").alias("fact_rows"),
            F.count("run_id").alias("run_count"),
            F.sum(F.when(F.isnull("run_id"), F.col("rows")).otherwise(0)).alias(
                "without_run"
            ),
        )
        .withColumn("is_orphan", ~F.col("job_name").eqNullSafe(job_name))
    )
    return with_match_flag(
        lineage, get_staged_months(staged), ["month_key"], "month_staged"
    )


def record_fates(
    classified: DataFrame, facts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Reconcile staged employee records against ``facts``, counting outcomes per ``by`` group.

    Each record has exactly one outcome. It may be ``rejected``, or ``superseded`` by a later record
    with the same key. The latest record per key is ``lost`` if it has no fact, ``changed`` if the
    fact has a different actual, and ``stored`` otherwise.

    The records are read once, with no large sort or join. A single aggregate counts each record
    toward its group and matches accepted records to the fact with the same key. Hot keys are
    partially aggregated before the shuffle. The latest record identifies its group by a 128-bit
    hash, because Spark only uses hash aggregation when all values are fixed-width.
    """
    group_hashes = {f"group_hash_{seed}": _seeded_hash(seed, by) for seed in (1, 2)}
    is_accepted = F.isnull("reject_reason")
    is_candidate = F.col("competes")
    records = classified.select(
        *by,
        *(F.col(name).alias(f"key_{name}") for name in EMPLOYEE_FACT_KEY),
        *(value.alias(name) for name, value in group_hashes.items()),
        F.coalesce("stg_id", F.lit(-(2**63))).alias("arrival"),
        parse_number("actual_text").alias("sent"),
        is_accepted.alias("is_accepted"),
    )
    key_cols = [f"key_{name}" for name in EMPLOYEE_FACT_KEY]
    candidate_flags = F.when(F.col("is_accepted"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    exploded = records.withColumn("competes", F.explode(candidate_flags)).withColumns(
        {name: F.when(is_candidate, F.col(name)) for name in key_cols}
        | {name: F.when(~is_candidate, F.col(name)) for name in by}
    )
    fact_values = facts.select(*EMPLOYEE_FACT_KEY, "actual", F.lit(True)).toDF(
        *key_cols, "kept", "is_fact"
    )
    aggregated = (
        exploded.unionByName(fact_values, allowMissingColumns=True)
        .groupBy(*key_cols, *by)
        .agg(
            *(
                F.max_by(name, "arrival").alias(name)
                for name in [*group_hashes, "sent"]
            ),
            *(F.max(name).alias(name) for name in ["kept", "is_fact"]),
            F.count_if(~is_candidate).alias("rows_read"),
            F.count_if(~F.col("is_accepted")).alias("rejected"),
        )
        .dropna(subset=list(group_hashes))
    )
    is_latest = F.col("rows_read") == 0
    is_lost = F.isnull("is_fact")
    is_changed = values_differ(F.col("sent"), F.col("kept"))
    outcomes = {
        "lost": is_lost,
        "changed": ~is_lost & is_changed,
        "stored": ~is_lost & ~is_changed,
    }
    partial_counts = aggregated.groupBy(*group_hashes, *by).agg(
        *(F.sum(name).alias(name) for name in ["rows_read", "rejected"]),
        *(
            F.count_if(is_latest & condition).alias(outcome)
            for outcome, condition in outcomes.items()
        ),
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ["rows_read", "rejected", *outcomes]
    ]
    # At most two rows per window: the group's counts (with the ``by`` values) and its outcomes.
    group_values = {
        name: F.max(name).over(Window.partitionBy(*group_hashes)) for name in by
    }
    totals = partial_counts.withColumns(group_values).groupBy(*by).agg(*sums)
    superseded = F.expr("rows_read - rejected - lost - changed - stored").alias(
        "superseded"
    )
    return totals.select(*by, "rows_read", "rejected", superseded, *outcomes)


def _seeded_hash(seed: int, columns: Sequence[str]) -> Column:
    """Hash ``columns`` together with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
