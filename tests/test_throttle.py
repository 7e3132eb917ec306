"""Compare rate limiting with a sequential reference implementation in plain Python."""

import time
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import throttle
from tallyhouse.operators.throttle import REQUESTED, THROTTLED
from tallyhouse.plans.access import replay_request_throttle
from tests.support import create_df, values

WINDOW = timedelta(minutes=15)

# Just before the one-hour daylight saving time jump in the session time zone.
START = datetime(2026, 3, 8, 1, 30)


def password_request(
    audit_id: int, minutes: float, email: str | None, ip: str | None, action=REQUESTED
):
    row = {"audit_id": audit_id, "occurred_at": START + timedelta(minutes=minutes)}
    return row | {"user_name": email, "ip_address": ip, "action_type": action}


def generate_high_traffic_log(seed: int) -> list[dict]:
    """Generate requests with a saturated gateway, emails used from several IPs, and a burst."""
    rng = Random(seed)
    emails = [None, "", "A", "a", *(f"user{number}" for number in range(25))]
    ips = [None, "", *["gateway"] * 6, "home", "cafe"]
    minutes = [*range(120), *range(200, 230), *[215] * 30]
    return [
        password_request(
            audit_id, *map(rng.choice, [minutes, emails, ips, [REQUESTED, THROTTLED]])
        )
        for audit_id in range(700)
    ]


def compute_expected_decisions(log: list[dict]) -> list[tuple]:
    admitted, decisions = [], []
    for row in sorted(log, key=lambda row: (row["occurred_at"], row["audit_id"])):
        email, ip = (
            row["user_name"] and row["user_name"].lower(),
            row["ip_address"] or None,
        )
        admitted = recent = [
            entry for entry in admitted if entry[0] >= row["occurred_at"] - WINDOW
        ]
        email_count = sum(email is not None and entry[1] == email for entry in recent)
        ip_count = sum(ip is not None and entry[2] == ip for entry in recent)
        is_admitted = email_count < 3 and ip_count < 10
        if is_admitted:
            admitted.append((row["occurred_at"], email, ip))
        decisions.append(
            (
                row["audit_id"],
                is_admitted,
                is_admitted != (row["action_type"] == REQUESTED),
            )
        )
    return sorted(decisions)


def create_requests_df(spark, log):
    return throttle.extract_password_reset_requests(create_df(spark, "audit_log", log))


def test_trailing_counts_include_window_boundary_and_exclude_throttled_requests(
    spark, spread_out
):
    log = [
        password_request(4, 0, "A", ""),
        password_request(5, 0, "a", "", THROTTLED),
        password_request(1, 15, "a", "host"),
        password_request(2, 15.001, "a", "host"),
        password_request(3, 16, None, "host"),
    ]
    counts = values(
        throttle.compute_trailing_counts(create_requests_df(spark, log)).drop(
            "over_limit"
        )
    )
    assert counts == [(1, 1, 0), (2, 1, 1), (3, 0, 2), (4, 0, 0), (5, 1, 0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_matches_reference_for_linked_emails_and_ips(spark, spread_out, seed):
    log = generate_high_traffic_log(seed)
    assert values(
        throttle.replay_throttle(create_requests_df(spark, log))
    ) == compute_expected_decisions(log)


def test_hot_ip_is_aggregated_to_one_row_per_period_before_sequential_replay(
    spark, spread_out
):
    rng = Random(3)
    offsets_seconds = [*range(20_000), *rng.choices(range(5000, 5040), k=40_000)]
    log = [
        password_request(n, offset / 60, f"user{rng.randrange(10**6)}", "gateway")
        for n, offset in enumerate(offsets_seconds)
    ]
    requests_df = create_requests_df(spark, log)
    assert values(throttle.replay_throttle(requests_df)) == compute_expected_decisions(
        log
    )

    limits = throttle.DEFAULT_RATE_LIMITS
    queues_df = throttle.build_contended_queues(
        throttle.with_bursts(requests_df, limits), limits
    )
    partition_sizes_df = queues_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum(F.size("entries"))
    )
    row_count, entry_count = max(row[1:] for row in values(partition_sizes_df))
    assert row_count <= 20_000 / 900 + 1 and entry_count < 20_000 + 40 * 20


def test_replay_matches_reference_on_sample_log(spark, tables_folder):
    log = pq.read_table(tables_folder / "audit_log.parquet").to_pylist()
    expected = compute_expected_decisions(
        [row for row in log if row["action_type"] in (REQUESTED, THROTTLED)]
    )
    assert values(replay_request_throttle(spark, str(tables_folder))) == expected


def test_alternating_addresses_replay_in_linear_time():
    def time_replay(count: int) -> float:
        entries_type = pa.list_(
            pa.struct(dict.fromkeys(["time", "audit_id", "address"], pa.int64()))
        )
        entries = pa.array([[(n, n, 1 + n % 2) for n in range(count)]], entries_type)
        queue_batch = pa.record_batch(
            {"chain": [1], "period": [0], "queue": [-1], "entries": entries}
        )
        start_time = time.process_time()
        [admitted] = throttle._replay_queues(
            throttle.DEFAULT_RATE_LIMITS, [queue_batch]
        )
        assert admitted["audit_id"].to_pylist() == list(range(6))
        return time.process_time() - start_time

    assert time_replay(200_000) < 25 * time_replay(20_000)
