"""Plans for user accounts, access control and audit log analysis."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import sorted_distinct_codes
from tallyhouse.jobs import administration
from tallyhouse.operators import access, throttle
from tallyhouse.operators.keyed import with_lookup_column
from tallyhouse.operators.monitoring import compute_department_completion
from tallyhouse.operators.months import filter_month, resolve_reporting_month
from tallyhouse.plans.defaults import MONTH, NOW
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def visible_rows(spark: SparkSession, data_dir: str, month: int = MONTH) -> DataFrame:
    """Return the department facts for ``month`` that each account is authorized to view."""
    tables = Snapshot(spark, data_dir)
    facts = filter_month(tables["department_facts"], month).select(
        "department_id", "kpi_id", "actual"
    )
    return access.filter_visible_rows(tables["accounts"], tables["departments"], facts)


def overall_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion across each user's visible departments for the latest valid month."""
    tables = Snapshot(spark, data_dir)
    facts = tables["employee_facts"]
    departments = tables["departments"]
    latest_facts = filter_month(facts, resolve_reporting_month(facts))
    completion = compute_department_completion(
        latest_facts, tables["employees"], departments
    )
    return access.compute_overall_completion(
        tables["accounts"], departments, completion
    )


def effective_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the department shown for each dashboard request and flag denied requests."""
    tables = Snapshot(spark, data_dir)
    return access.resolve_effective_department(
        tables["audit_log"], tables["accounts"], tables["departments"]
    )


def intersect_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict each monitoring request to the departments its user is authorized to view."""
    tables = Snapshot(spark, data_dir)
    return access.intersect_scope(
        tables["audit_log"], tables["accounts"], tables["departments"]
    )


def manageable_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subscriptions whose scope is a subset of each user's departments."""
    tables = Snapshot(spark, data_dir)
    return access.find_manageable_subscriptions(
        tables["accounts"], tables["departments"], tables["subscriptions"]
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find managers without a department and accounts without a report subscription."""
    tables = Snapshot(spark, data_dir)
    return access.find_coverage_gaps(
        tables["accounts"], tables["departments"], tables["subscriptions"]
    )


def account_roster(
    spark: SparkSession, data_dir: str, now: datetime = NOW, search: str = "@WORKS."
) -> DataFrame:
    """Build the user roster with warning flags, paginate ``search`` matches, and log totals."""
    tables = Snapshot(spark, data_dir)
    roster = access.build_account_roster(
        tables["accounts"], tables["departments"], now, search
    )
    log.info("roster: %s", access.summarize_roster(roster).first().asDict())
    return roster


def roster_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 2,
    now: datetime = NOW,
    search: str = "",
) -> DataFrame:
    """Return one page of the user roster, clamping ``page`` to the valid range."""
    tables = Snapshot(spark, data_dir)
    roster = access.build_account_roster(
        tables["accounts"], tables["departments"], now, search
    )
    return access.get_roster_page(roster, page)


def reassign_role(
    spark: SparkSession,
    data_dir: str,
    old_role: str = "Viewer",
    new_role: str = access.MANAGER,
) -> DataFrame:
    """Replace ``old_role`` with ``new_role`` and return all resulting role memberships."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "accounts")
    members = administration.reassign_role(warehouse, old_role, new_role)
    is_reassigned = F.col("moved").eqNullSafe(True) & (F.col("role_name") == new_role)
    return (
        with_lookup_column(warehouse["accounts"], members, ["user_id"], "moved")
        .withColumn("role_name", F.explode(sorted_distinct_codes("role_names")))
        .select("user_id", "role_name", is_reassigned.alias("moved"))
    )


def replace_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply department reassignment requests and flag the users whose assignments changed."""
    warehouse = Warehouse.sandbox(Snapshot(spark, data_dir), "accounts")
    return administration.replace_assignments(warehouse).select(
        "user_id", "audit_id", "old_codes", "new_codes", "changed", "new_primary_code"
    )


def recent_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent access-denied events."""
    return access.get_recent_denials(Snapshot(spark, data_dir)["audit_log"])


def trailing_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing-window counts by email and IP address for each password reset request."""
    requests = throttle.extract_password_reset_requests(
        Snapshot(spark, data_dir)["audit_log"]
    )
    return throttle.compute_trailing_counts(requests)


def replay_request_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the password reset rate limiter and compare its decisions with the audit log."""
    requests = throttle.extract_password_reset_requests(
        Snapshot(spark, data_dir)["audit_log"]
    )
    return throttle.replay_throttle(requests)
