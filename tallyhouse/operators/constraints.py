"""Unique key, foreign key, enum and range constraints that a database enforces but files do not."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normal_form
from tallyhouse.model import (
    COMPLETION_STATUSES,
    DELIVERY_STATUSES,
    EMPLOYEE_FACT_KEY,
    TableProvider,
)
from tallyhouse.operators.keyed import join_aggregate, union_all
from tallyhouse.operators.subscriptions import recipient_key


class Rule(NamedTuple):
    """A named constraint and the rows of one table that violate it."""

    name: str
    table: str
    offenders: DataFrame


def find_duplicate_keys(rows: DataFrame, key: Column) -> DataFrame:
    """Return all rows whose non-null ``key`` occurs more than once."""
    keyed = rows.withColumn("_key", key)
    duplicate_keys = keyed.groupBy("_key").count().filter("count > 1").select("_key")
    return join_aggregate(keyed, duplicate_keys, "_key", "left_semi").drop("_key")


def find_orphan_rows(rows: DataFrame, **parents: DataFrame) -> DataFrame:
    """Return rows with no match in at least one parent table. Each keyword names the join key."""
    joined = rows
    for column, parent in parents.items():
        parent_keys = parent.select(column, F.lit(True).alias(f"_has_{column}"))
        joined = joined.join(parent_keys, column, "left")
    is_orphan = " OR ".join(f"_has_{column} IS NULL" for column in parents)
    return joined.filter(is_orphan).select(*rows.columns)


def find_failing_rows(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the rows for which ``condition`` is false or null."""
    return rows.filter(~condition.eqNullSafe(True))


def build_warehouse_rules(tables: TableProvider) -> list[Rule]:
    """Build the constraints for the fact and dimension tables, subscriptions and delivery log."""
    facts = tables["employee_facts"]
    department_facts = tables["department_facts"]
    employees = tables["employees"]
    departments = tables["departments"]
    subscriptions = tables["subscriptions"]
    deliveries = tables["delivery_log"]
    parents = {"department_id": departments, "kpi_id": tables["kpi_definitions"]}

    valid_completion_status = F.col("completion_status").isin(*COMPLETION_STATUSES)
    valid_delivery_status = F.col("status").isin(*DELIVERY_STATUSES)
    valid_schedule = F.col("send_day").between(1, 31) & F.col("send_hour").between(
        0, 23
    )
    duplicate_employees = find_duplicate_keys(employees, normal_form("employee_code"))
    duplicate_departments = find_duplicate_keys(
        departments, normal_form("department_code")
    )
    invalid_recipients = find_duplicate_keys(
        subscriptions, recipient_key()
    ).unionByName(find_failing_rows(subscriptions, recipient_key().isNotNull()))
    return [
        Rule(
            "FACT_KEY",
            "employee_facts",
            find_duplicate_keys(facts, F.struct(*EMPLOYEE_FACT_KEY)),
        ),
        Rule(
            "FACT_REFERENCE",
            "employee_facts",
            find_orphan_rows(facts, employee_id=employees, **parents),
        ),
        Rule(
            "FACT_STATUS",
            "employee_facts",
            find_failing_rows(facts, valid_completion_status),
        ),
        Rule(
            "DEPARTMENT_FACT_REFERENCE",
            "department_facts",
            find_orphan_rows(department_facts, **parents),
        ),
        Rule("EMPLOYEE_CODE", "employees", duplicate_employees),
        Rule("DEPARTMENT_CODE", "departments", duplicate_departments),
        Rule(
            "SCHEDULE",
            "subscriptions",
            find_failing_rows(subscriptions, valid_schedule),
        ),
        Rule("RECIPIENT", "subscriptions", invalid_recipients),
        Rule(
            "DELIVERY_STATUS",
            "delivery_log",
            find_failing_rows(deliveries, valid_delivery_status),
        ),
    ]


def violations(rules: Sequence[Rule]) -> DataFrame:
    """Return every violating row as JSON, with its rule and table name."""
    return union_all(
        [
            rule.offenders.select(
                F.lit(rule.name).alias("rule_name"),
                F.lit(rule.table).alias("table_name"),
                F.to_json(F.struct("*")).alias("offending_row"),
            )
            for rule in rules
        ]
    )


def count_violations(violation_rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the :func:`violations` of each rule, including rules with none."""
    counts = [
        F.count_if(F.col("rule_name") == rule.name).alias(rule.name) for rule in rules
    ]
    return violation_rows.agg(*counts).unpivot([], None, "rule_name", "violations")
