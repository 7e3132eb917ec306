"""Helper for starting a streaming query that writes to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.warehouse import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each micro-batch of ``stream_df``.

    ``trigger_interval`` is a duration such as ``"5 minutes"``. Without it, the query processes all
    available data and stops. Its checkpoint is stored in the warehouse under ``name``, so a
    restart resumes where it left off.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _batch_id: apply_batch(batch_df))
        .start()
    )
