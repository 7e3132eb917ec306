"""Jobs that maintain the KPI targets table. Each job returns the rows it wrote."""

from pyspark.sql import DataFrame

from tallyhouse.operators.targets import (
    generate_missing_targets,
    compute_target_changes,
)
from tallyhouse.runtime import materialize
from tallyhouse.sources.warehouse import Warehouse


def upsert_targets(warehouse: Warehouse, reported_df: DataFrame) -> DataFrame:
    """Upsert the targets from the department figures in ``reported_df``, preserving baselines."""
    return warehouse.table("kpi_targets").upsert(
        compute_target_changes(warehouse["kpi_targets"], reported_df)
    )


def fill_target_grid(warehouse: Warehouse, year: int) -> DataFrame:
    """Append a target row for each series and month of ``year`` that does not have one."""
    missing_df = materialize(generate_missing_targets(warehouse["kpi_targets"], year))
    warehouse.table("kpi_targets").append(missing_df)
    return missing_df
