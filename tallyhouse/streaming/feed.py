"""Streaming ingestion of feed files."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.jobs.loading import LoadOptions, load_employee_files
from tallyhouse.operators.documents import EMPLOYEE_FEED
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.base import start_stream

STREAM_OPTIONS = LoadOptions(
    by_key=True, require_files=False, triggered_by="feed stream"
)


def start_feed_stream(
    warehouse: Warehouse,
    inbox: Inbox,
    every: str | None = None,
    files_per_batch: int | None = None,
    options: LoadOptions = STREAM_OPTIONS,
) -> StreamingQuery:
    """Watch the inbox, upsert employee records into the fact table, and refresh the roll-ups.

    Each micro-batch runs as a regular logged load, so the ledger deduplicates files by content,
    even across renames and restarts. A corrected file is only detected under a new file name.
    Zero-byte files never appear in a batch and are recorded as unreadable when the stream starts.
    """
    file_stream = inbox.stream(EMPLOYEE_FEED.name, files_per_batch)
    if file_stream.left_out is not None:
        empty_file_columns = {
            "file_hash": F.lit(hashlib.sha256().hexdigest()),
            "run_id": F.lit(None),
        }
        warehouse.table("unreadable_files").insert_missing(
            file_stream.left_out.withColumns(empty_file_columns)
        )

    def load_batch(batch: DataFrame) -> None:
        load_employee_files(warehouse, file_stream.files_of(batch), options)

    return start_stream(file_stream.source, warehouse, "feed", load_batch, every)
