"""Rate limiting of password reset requests, per submitted email address and per IP address."""

import heapq
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.keyed import with_match_flag, join_aggregate
from tallyhouse.operators.ordering import with_running_total
from tallyhouse.runtime import materialize, ship_library

REQUESTED = "PASSWORD_RESET_REQUESTED"
THROTTLED = "PASSWORD_RESET_THROTTLED"

_LIMIT_KINDS = ("email", "ip")

# Sentinel burst ID for a key that is not at risk of reaching its limit.
_NO_BURST = 0


@dataclass(frozen=True)
class RateLimits:
    """Maximum number of requests per email and per IP address within a sliding ``window``."""

    email: int = 3
    ip: int = 10
    window: timedelta = timedelta(minutes=15)

    def reached(self, kind: str) -> Column:
        return F.col(f"{kind}_count") >= getattr(self, kind)


DEFAULT_RATE_LIMITS = RateLimits()


def extract_password_reset_requests(audit_log: DataFrame) -> DataFrame:
    """Return reset requests with ``email`` and ``ip`` keys; ``counted`` is false if throttled."""
    action = F.col("action_type")
    return audit_log.filter(action.isin(REQUESTED, THROTTLED)).select(
        "audit_id",
        "occurred_at",
        F.lower("user_name").alias("email"),
        F.nullif("ip_address", F.lit("")).alias("ip"),
        (action == REQUESTED).alias("counted"),
    )


def explode_limit_keys(requests: DataFrame) -> DataFrame:
    """Unpivot each request into two rows, one per ``limit_kind``, with its ``limit_key``."""
    key_cols = [F.col(kind).alias(kind.upper()) for kind in _LIMIT_KINDS]
    return requests.unpivot(
        ["audit_id", "occurred_at", "counted"], key_cols, "limit_kind", "limit_key"
    )


def with_recent_count(keyed_requests: DataFrame, window: timedelta) -> DataFrame:
    """Add ``recent_count``, the number of earlier counted requests per key within ``window``.

    Each counted request emits a +1 event on arrival and a -1 event on expiry. A key's events sum
    to zero, so one global running total yields every count. This takes linear time and stays
    parallel under key skew, such as a gateway that sends most of the requests.
    """
    weight = (F.col("counted") & F.isnotnull("limit_key")).cast("int")
    is_expiry = F.col("is_expiry")
    arrival_time = F.col("occurred_at")
    events = (
        keyed_requests.withColumn("is_expiry", F.explode(F.lit([False, True])))
        .filter(~is_expiry | (weight == 1))
        .withColumns(
            {
                "step_at": F.when(is_expiry, arrival_time + F.lit(window)).otherwise(
                    arrival_time
                ),
                "step": F.when(is_expiry, -weight).otherwise(weight),
            }
        )
    )
    sort_cols = ["limit_key", "limit_kind", "step_at", "is_expiry", "audit_id"]
    totals = with_running_total(events, sort_cols, F.col("step"), "live").filter(
        ~is_expiry
    )
    return totals.selectExpr(*keyed_requests.columns, "live - step AS recent_count")


def compute_trailing_counts(
    requests: DataFrame, limits: RateLimits = DEFAULT_RATE_LIMITS
) -> DataFrame:
    """Return each request's trailing-window counts by email and IP, with an ``over_limit`` flag."""
    counts = (
        with_recent_count(explode_limit_keys(requests), limits.window)
        .groupBy("audit_id")
        .agg(
            *[
                F.max(_recent_count_for_kind(kind)).alias(f"{kind}_count")
                for kind in _LIMIT_KINDS
            ]
        )
    )
    return counts.withColumn(
        "over_limit", limits.reached("email") | limits.reached("ip")
    )


def _recent_count_for_kind(kind: str) -> Column:
    return F.when(F.col("limit_kind") == kind.upper(), F.col("recent_count"))


def limit_alerts(
    keyed_requests: DataFrame, limits: RateLimits = DEFAULT_RATE_LIMITS
) -> DataFrame:
    """Return the :func:`explode_limit_keys` rows that exceed their rate limit."""
    is_over_limit = (_recent_count_for_kind("email") >= limits.email) | (
        _recent_count_for_kind("ip") >= limits.ip
    )
    alerts = with_recent_count(keyed_requests, limits.window).filter(is_over_limit)
    return alerts.select(
        "audit_id", "limit_kind", "limit_key", "occurred_at", "recent_count"
    )


def replay_throttle(
    requests: DataFrame, limits: RateLimits = DEFAULT_RATE_LIMITS
) -> DataFrame:
    """Replay the rate limiter, counting only admitted requests, and compare with the audit log.

    A request is admitted directly unless one of its keys is in a burst that could reach the limit.
    :func:`build_contended_queues` sorts the rest in parallel into one queue per key and period.
    Each decision depends on earlier ones, so connected queues are then replayed sequentially by
    period. The replay skips requests that arrive while a key is at its limit, so a saturated
    gateway costs ten steps per period.
    """
    burst_requests = materialize(with_bursts(requests, limits))
    queues = build_contended_queues(burst_requests, limits)
    ship_library(requests.sparkSession)
    admitted_ids = queues.mapInArrow(partial(_replay_queues, limits), "audit_id bigint")
    is_admitted = F.coalesce("ip_burst", "email_burst").isNull() | F.col("let_in")
    return with_match_flag(burst_requests, admitted_ids, ["audit_id"], "let_in").select(
        "audit_id",
        is_admitted.alias("admitted"),
        (is_admitted != F.col("counted")).alias("differs"),
    )


def with_bursts(requests: DataFrame, limits: RateLimits) -> DataFrame:
    """Add each request's ``period`` (a tumbling window), ``email_burst`` and ``ip_burst``.

    A burst is a run of a key's consecutive non-empty periods in which the limit would be reached
    if all requests counted. Its ID is the serial number of one of its requests: negative for an IP
    address, positive for an email.
    """
    upper_bounds = compute_trailing_counts(
        requests.withColumn("counted", F.lit(True)), limits
    )
    risk_flags = [
        limits.reached(kind).alias(f"{kind}_at_risk") for kind in _LIMIT_KINDS
    ]
    period = F.call_function("div", _time_since_epoch(), F.lit(limits.window))
    index_cols = {"period": period, "serial": F.monotonically_increasing_id() + 1}
    flagged = requests.join(upper_bounds.select("audit_id", *risk_flags), "audit_id")
    result = bucketed = materialize(flagged.withColumns(index_cols))
    for kind, sign in zip(_LIMIT_KINDS, (1, -1), strict=True):
        periods = bucketed.groupBy(kind, "period").agg(
            F.bool_or(f"{kind}_at_risk").alias("at_risk"),
            F.min("serial").alias("serial"),
        )
        run_id = F.col("period") - F.row_number().over(
            Window.partitionBy(kind).orderBy("period")
        )
        run_window = Window.partitionBy(kind, "stretch")
        burst_id = F.when(
            F.bool_or("at_risk").over(run_window),
            sign * F.min("serial").over(run_window),
        )
        bursts = periods.withColumn("stretch", run_id).select(
            kind, "period", burst_id.alias(f"{kind}_burst")
        )
        result = join_aggregate(result, bursts, [kind, "period"])
    return result


def build_contended_queues(burst_requests: DataFrame, limits: RateLimits) -> DataFrame:
    """Return one row per burst and period, with a sorted array of its candidate requests.

    A request is queued under its IP burst if it has one, otherwise under its email burst. Among
    simultaneous requests that only the same keys can throttle, those beyond the larger limit can
    never be admitted and are pruned. A flood of any size therefore adds only a few entries per
    timestamp. Queues that affect each other, directly or transitively, share a ``chain`` and are
    placed in the same partition, sorted by period.
    """
    tie_window = Window.partitionBy(
        "queue", F.when(F.col("email_at_risk"), F.col("email_burst")), "occurred_at"
    )
    entry = F.struct(
        F.call_function(
            "div", _time_since_epoch(), F.lit(timedelta(microseconds=1))
        ).alias("time"),
        "audit_id",
        F.coalesce("email_burst", F.lit(_NO_BURST)).alias("email_burst"),
    )
    queues = (
        burst_requests.withColumn("queue", F.coalesce("ip_burst", "email_burst"))
        .filter("queue IS NOT NULL")
        .withColumn("turn", F.row_number().over(tie_window.orderBy("audit_id")))
        .filter(F.col("turn") <= max(limits.email, limits.ip))
        .groupBy("queue", "period")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    components = find_connected_components(
        burst_requests.selectExpr("email_burst AS a", "ip_burst AS b").dropna()
    )
    joined = queues.join(components.withColumnRenamed("node", "queue"), "queue", "left")
    chains = joined.select(
        F.coalesce("root", "queue").alias("chain"), "period", "queue", "entries"
    )
    return chains.repartition("chain").sortWithinPartitions("chain", "period")


def _time_since_epoch() -> Column:
    return F.col("occurred_at") - F.lit("1970-01-01").cast("timestamp_ntz")


class _HostQueue(NamedTuple):
    """A host's sorted requests. ``turnovers`` holds the end offset of each same-address run."""

    host: int
    times: np.ndarray
    audit_ids: np.ndarray
    addresses: np.ndarray
    turnovers: np.ndarray


class _ThrottleState:
    """Tracks the expiry times of each burst's most recently admitted requests."""

    def __init__(self, limits: RateLimits) -> None:
        self.limits = limits
        self.window = limits.window // timedelta(microseconds=1)
        self.expiries: dict[int, deque[int]] = {}

    def admit(self, queues: list[_HostQueue]) -> Iterator[int]:
        """Merge one period's queues in time order and yield the IDs of the admitted requests."""
        heap = sorted(
            (queue.times[0], queue.audit_ids[0], 0, i) for i, queue in enumerate(queues)
        )
        self.expiries = {
            key: expiry_times
            for key, expiry_times in self.expiries.items()
            if expiry_times[-1] >= heap[0][0]
        }
        while heap:
            time, audit_id, pos, queue_idx = heapq.heappop(heap)
            queue = queues[queue_idx]
            email_burst = int(queue.addresses[pos])
            if time <= (blocked_until := self._full_until(queue.host)):
                pos = np.searchsorted(queue.times, blocked_until, "right")
            elif time <= (blocked_until := self._full_until(email_burst)):
                run_end = queue.turnovers[queue.turnovers.searchsorted(pos, "right")]
                pos = min(run_end, queue.times.searchsorted(blocked_until, "right"))
            else:
                for key, limit in (queue.host, self.limits.ip), (
                    email_burst,
                    self.limits.email,
                ):
                    if key != _NO_BURST:
                        expiry_times = self.expiries.setdefault(
                            key, deque(maxlen=limit)
                        )
                        expiry_times.append(time + self.window)
                yield int(audit_id)
                pos += 1
            if pos < len(queue.times):
                heapq.heappush(
                    heap, (queue.times[pos], queue.audit_ids[pos], pos, queue_idx)
                )

    def _full_until(self, key: int) -> int:
        expiry_times = self.expiries.get(key)
        return (
            expiry_times[0]
            if expiry_times and len(expiry_times) == expiry_times.maxlen
            else np.iinfo(np.int64).min
        )


def _replay_queues(
    limits: RateLimits, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_queues() -> Iterator[tuple[int, int, _HostQueue]]:
        for batch in batches:
            for chain, period, key, entries in zip(*batch.columns, strict=True):
                *fields, email_bursts = (
                    field.to_numpy() for field in entries.values.flatten()
                )
                run_ends = np.append(
                    np.flatnonzero(np.diff(email_bursts)) + 1, len(email_bursts)
                )
                queue = _HostQueue(
                    min(key.as_py(), _NO_BURST), *fields, email_bursts, run_ends
                )
                yield chain.as_py(), period.as_py(), queue

    def iter_admitted_ids() -> Iterator[int]:
        for _, chain_rows in groupby(iter_queues(), key=lambda row: row[0]):
            state = _ThrottleState(limits)
            for _, period_rows in groupby(chain_rows, key=lambda row: row[1]):
                yield from state.admit([queue for *_, queue in period_rows])

    for audit_ids in batched(iter_admitted_ids(), 10_000):
        yield pa.record_batch({"audit_id": pa.array(audit_ids, pa.int64())})
