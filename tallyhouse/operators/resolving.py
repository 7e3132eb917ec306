"""Resolve inconsistently spelled codes against the dimension tables.

Each dimension becomes a lookup index with one row per normalized value, so a match is a single
equi-join that never duplicates a record. Ties between members are broken by the lowest id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normal_form
from tallyhouse.model import COMPANY_ID, UNKNOWN_ID, TableProvider
from tallyhouse.operators.keyed import join_aggregate, union_all
from tallyhouse.operators.ordering import with_row_number

# Normalized values that the department feed uses for the whole company.
COMPANY_ALIASES = ["all", "99", "company", "total"]


def build_alias_index(
    dimension: DataFrame, alias_arrays: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Build a lookup with one row per ``spelling`` and the matching member's ``columns``.

    ``columns`` must start with the id. ``alias_arrays`` are arrays of normalized values in
    priority order; the ``choice`` column holds the index of the array that matched.
    """
    exploded = dimension.select(
        *columns, F.posexplode(F.array(*alias_arrays)).alias("choice", "forms")
    )
    candidates = exploded.withColumn("spelling", F.explode("forms")).filter(
        "spelling != ''"
    )
    best_match = F.min(F.struct("choice", *columns)).alias("best")
    return candidates.groupBy("spelling").agg(best_match).select("spelling", "best.*")


def _index_by_code_then_alias(
    dimension: DataFrame, code_column: str, columns: Sequence[str]
) -> DataFrame:
    normalized_code = F.array(F.when(F.col(columns[0]) > 0, normal_form(code_column)))
    return build_alias_index(
        dimension, [normalized_code, F.col("aliases")], columns
    ).drop("choice")


def build_employee_index(employees: DataFrame) -> DataFrame:
    """Index employees and their current department by code, falling back to aliases."""
    return _index_by_code_then_alias(
        employees, "employee_code", ["employee_id", "department_id"]
    )


def get_departments_with_aliases(tables: TableProvider) -> DataFrame:
    """Return the departments, merging the alias table into ``aliases`` if that table exists."""
    departments = tables["departments"]
    if "department_aliases" not in tables:
        return departments
    grouped_aliases = tables["department_aliases"].groupBy("department_id")
    joined = departments.join(
        grouped_aliases.agg(F.collect_set("alias_text").alias("more")),
        "department_id",
        "left",
    )
    aliases = F.coalesce(F.array_union("aliases", "more"), "aliases")
    return joined.withColumn("aliases", aliases).drop("more")


def build_department_index(departments: DataFrame) -> DataFrame:
    """Index departments by code, falling back to aliases."""
    return _index_by_code_then_alias(departments, "department_code", ["department_id"])


def build_kpi_index(kpis: DataFrame, scope: str | None = None) -> DataFrame:
    """Index active KPIs by source system code, optionally filtered to one ``scope``."""
    active_kpis = kpis.filter("is_active")
    if scope is not None:
        active_kpis = active_kpis.filter(F.col("kpi_scope") == scope)
    source_code = F.array(normal_form("source_metric_code"))
    columns = ["kpi_id", "direction", "is_checklist"]
    return build_alias_index(active_kpis, [source_code], columns).drop("choice")


def match(
    df: DataFrame, text_column: str, index: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``index`` on the normalized value of ``text_column``."""
    keyed = df.withColumn("spelling", normal_form(text_column))
    return join_aggregate(keyed, index, "spelling", how).drop("spelling")


def resolve_feed_keys(
    staged: DataFrame, employees: DataFrame, departments: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Add ``employee_id``, ``department_id`` and ``kpi_id``, each null if unmatched.

    The employee dimension is the source of truth for an employee's department, so the feed's
    value is only a fallback for unknown employees.
    """
    department_index = build_department_index(departments).withColumnRenamed(
        "department_id", "stated_department"
    )
    df = match(staged, "employee_code_text", build_employee_index(employees))
    df = match(df, "department_text", department_index)
    df = match(df, "kpi_code_text", build_kpi_index(kpis, "EMPLOYEE"))
    department_id = F.coalesce("department_id", "stated_department")
    return df.withColumn("department_id", department_id).drop("stated_department")


def resolve_department_or_company(
    staged: DataFrame, departments: DataFrame
) -> DataFrame:
    """Add ``department_id`` to department feed rows, mapping company aliases to ``COMPANY_ID``."""
    df = match(staged, "department_text", build_department_index(departments))
    company_id = F.when(
        normal_form("department_text").isin(COMPANY_ALIASES), COMPANY_ID
    )
    return df.withColumn("department_id", F.coalesce(company_id, "department_id"))


def resolve_department_lenient(staged: DataFrame, departments: DataFrame) -> DataFrame:
    """Resolve ``department_id`` by alias, then by code or name, defaulting to ``UNKNOWN_ID``."""
    code_and_name = F.array(
        normal_form("department_code"), normal_form("department_name")
    )
    index = build_alias_index(
        departments, [F.col("aliases"), code_and_name], ["department_id"]
    )
    matched_by = F.get(F.lit(["ALIAS", "CODE_OR_NAME"]), "choice")
    df = match(staged, "department_text", index).withColumn("matched_by", matched_by)
    return df.fillna({"department_id": UNKNOWN_ID, "matched_by": "NONE"}).drop("choice")


def find_unresolved_aliases(
    staged: DataFrame, employees: DataFrame, departments: DataFrame, kpis: DataFrame
) -> DataFrame:
    """Return unmatched normalized values, ranked by frequency, as candidates for new aliases.

    Rows are pre-aggregated by raw text so that each distinct value is normalized only once.
    """
    lookups = {
        "EMPLOYEE": ("employee_code_text", build_employee_index(employees)),
        "DEPARTMENT": ("department_text", build_department_index(departments)),
        "KPI": ("kpi_code_text", build_kpi_index(kpis, "EMPLOYEE")),
    }
    known_values = union_all(
        [
            index.select(
                F.lit(kind).alias("kind"), F.col("spelling").alias("normal_form")
            )
            for kind, (_, index) in lookups.items()
        ]
    )
    text_columns = [F.col(column).alias(kind) for kind, (column, _) in lookups.items()]
    raw_counts = (
        staged.unpivot("stg_id", text_columns, "kind", "text")
        .groupBy("kind", "text")
        .agg(F.count("*").alias("row_count"), F.max("stg_id").alias("last_stg_id"))
    )
    normalized_counts = raw_counts.groupBy(
        "kind", normal_form("text").alias("normal_form")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("spelling_count"),
        F.min("text").alias("example"),
        F.max("last_stg_id").alias("last_stg_id"),
    )
    unmatched = normalized_counts.filter("normal_form != ''").join(
        known_values, ["kind", "normal_form"], "left_anti"
    )
    return with_row_number(
        unmatched, [F.desc("row_count"), "normal_form"], within=["kind"]
    )
