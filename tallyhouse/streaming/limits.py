"""Streaming rate limit alerts for password reset requests in the audit log."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.periods import to_month_key, wall_clock
from tallyhouse.operators import throttle
from tallyhouse.operators.keyed import join_aggregate
from tallyhouse.runtime import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import start_stream


def start_request_limit_stream(
    warehouse: Warehouse,
    audit_log: DataFrame,
    every: str | None = None,
    limits: throttle.RateLimits = throttle.DEFAULT_RATE_LIMITS,
) -> StreamingQuery:
    """Maintain ``limit_alerts`` by event time, with one row per request and exceeded limit.

    An alert is written in the micro-batch that detects the violation. Requests are persisted to a
    table, so an arbitrarily late request still corrects the counts of subsequent requests.
    """
    requests_df = throttle.extract_password_reset_requests(audit_log)
    apply_batch = partial(apply_requests, warehouse, limits=limits)
    return start_stream(requests_df, warehouse, "request_limits", apply_batch, every)


def apply_requests(
    warehouse: Warehouse, batch: DataFrame, limits: throttle.RateLimits
) -> None:
    """Persist a micro-batch and recompute alerts for its keys over the affected time range."""
    incoming_df = materialize(
        batch.withColumn("month_key", to_month_key("occurred_at"))
    )
    min_time, max_time = incoming_df.agg(
        F.min("occurred_at"), F.max("occurred_at")
    ).first()
    if min_time is None:
        return
    request_table = warehouse.table("reset_requests")
    request_table.append(
        incoming_df.join(
            _filter_time_range(request_table.read(), min_time, max_time),
            "audit_id",
            "anti",
        )
    )

    join_keys = ["limit_kind", "limit_key"]
    in_range_df = _filter_time_range(
        request_table.read(), min_time - limits.window, max_time + limits.window
    )
    affected_keys_df = (
        throttle.explode_limit_keys(incoming_df).select(*join_keys).distinct()
    )
    history_df = join_aggregate(
        throttle.explode_limit_keys(in_range_df),
        affected_keys_df,
        join_keys,
        "left_semi",
    )
    # Earlier requests only contribute to the counts; their own lookback windows are incomplete.
    alerts_df = throttle.limit_alerts(history_df, limits).filter(
        F.col("occurred_at") >= wall_clock(min_time)
    )
    warehouse.table("limit_alerts").upsert(
        alerts_df.withColumn("month_key", to_month_key("occurred_at"))
    )


def _filter_time_range(
    requests_df: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    start = wall_clock(start_time)
    end = wall_clock(end_time)
    partition_filter = F.col("month_key").between(
        to_month_key(start), to_month_key(end)
    )
    return requests_df.filter(
        partition_filter & F.col("occurred_at").between(start, end)
    )
