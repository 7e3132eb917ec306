"""Pre-write validation: flag the rows a database would reject, with the constraint they violate.

Each check first finds the invalid *values*, using only distinct ids or keys. There are normally
few of them, so Spark broadcasts them and the rows themselves are flagged without a shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normal_form
from tallyhouse.model import (
    COMPLETION_STATUSES,
    DELIVERY_STATUSES,
    TABLE_SPECS,
    TRIGGER_TYPES,
    TableProvider,
)
from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.operators.subscriptions import recipient_key
from tallyhouse.runtime import materialize_as_table

VALUE = "VALUE"
REFERENCE = "REFERENCE"
KEY = "KEY"

# Tables that can be validated, in dependency order. Each references only tables in earlier groups.
LOAD_ORDER = (
    ("departments", "kpi_definitions", "delivery_log"),
    ("employees", "department_facts", "kpi_targets", "subscriptions"),
    ("employee_facts",),
)

# Maps each foreign key column to its parent table.
FOREIGN_KEY_TABLES = {
    "department_id": "departments",
    "department_codes": "departments",
    "employee_id": "employees",
    "kpi_id": "kpi_definitions",
}


class TableConstraints(NamedTuple):
    """A table's check constraint, foreign key columns and optional unique business key."""

    allowed: Column
    references: tuple[str, ...] = ()
    business_key: Column | None = None


def get_table_constraints() -> Mapping[str, TableConstraints]:
    """Return the constraints for each table in ``LOAD_ORDER``."""

    def not_null(*names: str) -> Column:
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in names))

    def one_of(name: str, *choices: str) -> Column:
        return F.col(name).isin(*choices)

    valid_kpi = one_of("direction", "H", "L") & one_of(
        "kpi_scope", "EMPLOYEE", "DEPARTMENT"
    )
    valid_delivery = one_of("status", *DELIVERY_STATUSES) & one_of(
        "trigger_type", *TRIGGER_TYPES
    )
    valid_schedule = F.col("send_day").between(1, 31) & F.col("send_hour").between(
        0, 23
    )
    valid_status = one_of("completion_status", *COMPLETION_STATUSES)
    department_fks = ("department_id", "kpi_id")
    employee_fks = ("employee_id", "department_id", "kpi_id")
    return {
        "departments": TableConstraints(
            not_null("department_id"), (), normal_form("department_code")
        ),
        "kpi_definitions": TableConstraints(
            not_null("kpi_id") & valid_kpi, (), normal_form("kpi_code")
        ),
        "employees": TableConstraints(
            not_null("employee_id"), ("department_id",), normal_form("employee_code")
        ),
        "employee_facts": TableConstraints(
            not_null("month_key", *employee_fks) & valid_status, employee_fks
        ),
        "department_facts": TableConstraints(
            not_null("month_key", *department_fks), department_fks
        ),
        "kpi_targets": TableConstraints(
            not_null("month_key", "kpi_id"), department_fks
        ),
        "subscriptions": TableConstraints(
            not_null("subscription_id") & valid_schedule & recipient_key().isNotNull(),
            ("department_codes",),
            recipient_key(),
        ),
        "delivery_log": TableConstraints(
            not_null("delivery_id", "month_key") & valid_delivery
        ),
    }


def validate_rows(
    table_name: str,
    df: DataFrame,
    existing: DataFrame,
    reserved_keys: DataFrame,
    parents: TableProvider,
) -> DataFrame:
    """Add ``rule_name``: the first constraint of ``table_name`` that each row violates, or null.

    ``VALUE``: a key is null, or a value is not allowed. ``REFERENCE``: a non-null id or code is
    not in ``parents``. ``KEY``: the primary key is duplicated or is in ``reserved_keys``, or the
    business key belongs to another ``existing`` row or, failing that, to an otherwise valid row
    with a lower id.
    """
    constraints = get_table_constraints()[table_name]
    key = TABLE_SPECS[table_name].key
    flagged = df.withColumn(
        "rule_name", F.when(~constraints.allowed.eqNullSafe(True), VALUE)
    )
    for column in constraints.references:
        parent = parents[FOREIGN_KEY_TABLES[column]]
        if column == "department_codes":
            exploded = df.select(
                *key, F.explode(column).alias("department_code")
            ).dropna()
            orphans = exploded.join(parent, "department_code", "left_anti").select(*key)
        else:
            orphans = (
                df.select(column).dropna().distinct().join(parent, column, "left_anti")
            )
        flagged = _flag_violations(flagged, orphans.distinct(), REFERENCE)

    all_keys = df.select(*key).union(reserved_keys.select(*key))
    flagged = _flag_violations(
        flagged, all_keys.groupBy(*key).count().filter("count > 1").drop("count"), KEY
    )
    if constraints.business_key is None:
        return flagged
    valid = flagged.filter(F.isnull("rule_name"))
    return _flag_violations(
        flagged,
        _find_unique_key_conflicts(valid, existing, *key, constraints.business_key),
        KEY,
    )


def _flag_violations(df: DataFrame, invalid_values: DataFrame, rule: str) -> DataFrame:
    """Set ``rule_name`` to ``rule`` on unflagged rows matching the distinct ``invalid_values``."""
    join_key = F.struct(*invalid_values.columns)
    lookup = materialize_as_table(invalid_values).select(join_key.alias("_offending"))
    rule_name = F.coalesce("rule_name", F.when(F.isnotnull("_offending"), rule))
    joined = df.join(lookup, join_key == F.col("_offending"), "left")
    return joined.withColumn("rule_name", rule_name).drop("_offending")


def _find_unique_key_conflicts(
    incoming: DataFrame, existing: DataFrame, id_col: str, business_key: Column
) -> DataFrame:
    def select_keys(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            id_col, business_key.alias("claimed"), F.lit(is_new).alias("is_new")
        )

    owner = F.min_by(id_col, F.struct("is_new", id_col)).alias("owner")
    owners = (
        select_keys(incoming, True)
        .union(select_keys(existing, False))
        .groupBy("claimed")
        .agg(owner)
    )
    joined = join_aggregate(select_keys(incoming, True), owners, "claimed", "inner")
    return joined.filter(F.col(id_col) != F.col("owner")).select(id_col)
