"""Orchestrate multiple jobs for an on-demand monthly load or a full daily run."""

from dataclasses import replace
from datetime import datetime

from tallyhouse.jobs.loading import (
    DEFAULT_OPTIONS,
    LoadResult,
    LoadOptions,
    load_employee_feed,
)
from tallyhouse.jobs.mailing import MailingResult, send_scheduled_reports
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse


def load_month(
    warehouse: Warehouse,
    inbox: Inbox,
    month: int,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load one month's files and refresh its department facts, even if there are no new files.

    Other months are not rolled up, even if late-arriving records changed their employee facts.
    """
    return load_employee_feed(
        warehouse, inbox, replace(options, month=month, roll_up=[month])
    )


def close_month(
    warehouse: Warehouse,
    inbox: Inbox,
    now: datetime,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> tuple[LoadResult, MailingResult]:
    """Load the inbox, roll up all months, then send reports for the latest valid month.

    The reporting month is selected after the load, which can change the latest valid month.
    """
    load_result = load_employee_feed(warehouse, inbox, replace(options, roll_up="all"))
    return load_result, send_scheduled_reports(warehouse, now)
