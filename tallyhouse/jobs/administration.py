"""Bulk updates to accounts, subscriptions and the delivery log."""

from pyspark.sql import DataFrame

from tallyhouse.operators import access, deliveries, subscriptions
from tallyhouse.runtime import materialize
from tallyhouse.sources.warehouse import Warehouse


def reassign_role(warehouse: Warehouse, old_role: str, new_role: str) -> DataFrame:
    """Move all members of ``old_role`` to ``new_role`` and return the updated accounts."""
    updates_df = access.migrate_role_members(warehouse["accounts"], old_role, new_role)
    return warehouse.table("accounts").upsert(updates_df)


def replace_assignments(warehouse: Warehouse) -> DataFrame:
    """Apply each account's latest department assignment request and return the requests."""
    changes_df = materialize(
        access.compute_assignment_changes(
            warehouse["audit_log"], warehouse["accounts"], warehouse["departments"]
        )
    )
    warehouse.table("accounts").upsert(changes_df.filter("changed"))
    return changes_df


def deduplicate_subscriptions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate subscriptions by recipient in a single write and return the remaining rows."""
    deduplicated_df = materialize(
        subscriptions.merge_subscriptions(warehouse["subscriptions"])
    )
    warehouse.table("subscriptions").replace(deduplicated_df)
    return deduplicated_df


def backfill_deliveries(warehouse: Warehouse) -> DataFrame:
    """Backfill missing values in old delivery log rows and return the updated rows."""
    backfilled_df = deliveries.backfilled_deliveries(
        warehouse["delivery_log"], _get_addressed_subscriptions(warehouse)
    )
    return warehouse.table("delivery_log").upsert(backfilled_df)


def reset_report_cycles(warehouse: Warehouse) -> DataFrame:
    """Apply logged reset requests so that those months are resent, and return the reset rows.

    Deliveries are marked as superseded rather than deleted, to preserve their history.
    """
    requests_df = deliveries.reset_requests(warehouse["audit_log"])
    superseded_df = deliveries.find_superseded_deliveries(
        warehouse["delivery_log"], _get_addressed_subscriptions(warehouse), requests_df
    )
    return warehouse.table("delivery_log").upsert(superseded_df)


def _get_addressed_subscriptions(warehouse: Warehouse) -> DataFrame:
    return subscriptions.resolve_subscription_addresses(
        warehouse["subscriptions"], warehouse["accounts"]
    )
