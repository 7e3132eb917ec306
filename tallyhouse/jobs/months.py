"""Resolve the reporting month from cached counts, avoiding a full table scan on every poll."""

from tallyhouse.model import TABLE_SPECS
from tallyhouse.operators import months
from tallyhouse.runtime import create_literal_df
from tallyhouse.sources.warehouse import Warehouse


def get_latest_valid_month(warehouse: Warehouse, remember: bool = True) -> int | None:
    """Return the latest month with enough employees, or None if there is none.

    ``month_sizes`` caches each month's employee count along with its partition version. Only
    partitions that any job has written since they were cached are read.
    """
    facts = warehouse.table("employee_facts")
    if not facts.is_stored():
        return months.resolve_reporting_month(facts.read())
    versions = facts.versions()
    counts = {
        row.month_key: row.employee_count
        for row in warehouse["month_sizes"].collect()
        if (row.month_key, row.version) in versions.items()
    }
    if changed_months := versions.keys() - counts.keys():
        counts |= dict(
            months.employee_counts(facts.read_partitions(changed_months)).collect()
        )
    entries = [
        {"month_key": month, "version": version, "employee_count": counts.get(month, 0)}
        for month, version in versions.items()
    ]
    month_sizes = create_literal_df(
        warehouse.spark, entries, TABLE_SPECS["month_sizes"].ddl
    )
    if changed_months and remember:
        warehouse.table("month_sizes").replace(month_sizes)
    latest = (
        months.with_validity(month_sizes.filter("employee_count > 0"))
        .filter("recency = 1")
        .first()
    )
    return latest and latest.month_key
