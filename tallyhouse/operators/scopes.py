"""Filter rows by department id and resolve lists of department codes."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DepartmentIds = str | Collection[int] | None


def filter_departments(df: DataFrame, department_ids: DepartmentIds) -> DataFrame:
    """Filter rows by department ids, given as a collection or a comma-separated string.

    None or a blank string selects all departments. An empty collection selects none, and invalid
    tokens match nothing, so malformed input never widens the filter.
    """
    if isinstance(department_ids, str):
        tokens = [token.strip() for token in department_ids.split(",")]
        ids = [
            int(token) for token in tokens if re.fullmatch(r"[+-]?[0-9]{1,18}", token)
        ]
        department_ids = ids if department_ids.strip() else None
    if department_ids is None:
        return df
    return df.filter(F.col("department_id").isin(list(department_ids)))


def with_listed_departments(
    df: DataFrame, id_column: str, codes: Column | str, departments: DataFrame
) -> DataFrame:
    """Add a ``departments`` array of the departments matching each row's ``codes``.

    Elements are structs of code, id and name, sorted by code. The array size is bounded by the
    row's number of codes.
    """
    department_struct = F.struct("department_code", "department_id", "department_name")
    department_lists = (
        df.select(
            id_column, F.explode(F.array_distinct(codes)).alias("department_code")
        )
        .join(departments, "department_code")
        .groupBy(id_column)
        .agg(F.sort_array(F.collect_list(department_struct)).alias("departments"))
    )
    joined = df.join(department_lists, id_column, "left")
    return joined.withColumn("departments", F.coalesce("departments", F.array()))
