"""Streaming job that aggregates delivery attempts into a delivery state per report."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.deliveries import delivery_states
from tallyhouse.runtime import temporary_setting
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import start_stream

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_delivery_state_stream(
    warehouse: Warehouse, attempts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``delivery_states`` from a stream of delivery log rows.

    Spark's state store holds the running aggregates, and only changed totals are emitted and
    written. Writing totals rather than increments makes batch replays idempotent. Rows can arrive
    arbitrarily late, so state never expires and is stored off-heap in RocksDB.
    """
    write_batch = warehouse.table("delivery_states").write_changes
    with temporary_setting(warehouse.spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        return start_stream(
            delivery_states(attempts), warehouse, "delivery_states", write_batch, every
        )
