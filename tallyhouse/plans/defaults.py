"""Shared plan defaults: reference dates, fact key columns and load options."""

from datetime import datetime

from tallyhouse.jobs.loading import LoadOptions

PER_EMPLOYEE_FACT = ["month_key", "employee_id", "kpi_id"]
PER_DEPARTMENT_FACT = ["month_key", "kpi_id", "department_id"]

NOW = datetime(2026, 9, 15, 12)
MONTH_END = datetime(2026, 9, 30, 23)
MONTH = 202608

# Files modified before this cutoff are in the inbox for the first of two polls.
FIRST_POLL = datetime(2026, 9, 6)

# An empty archive is valid; replaying it leaves the tables unchanged.
REPLAY_OPTIONS = LoadOptions(require_files=False)
