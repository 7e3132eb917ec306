"""Streaming plans. Each runs its query until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loads import EMPLOYEE_FACT_COLUMNS, rehearsal
from tallyhouse.runtime import LISTING_TASKS_SETTING, temporary_setting
from tallyhouse.sources.snapshot import Snapshot
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.completion import start_completion_stream
from tallyhouse.streaming.deliveries import start_delivery_state_stream
from tallyhouse.streaming.feed import start_feed_stream
from tallyhouse.streaming.limits import start_request_limit_stream


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the employee files into the fact table and return each fact with its source file."""
    warehouse, inbox = rehearsal(spark, data_dir)
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with temporary_setting(spark, LISTING_TASKS_SETTING, listing_parallelism):
        start_feed_stream(warehouse, inbox).awaitTermination()
    return warehouse["employee_facts"].select(*EMPLOYEE_FACT_COLUMNS, "file_path")


def completion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged records and return monthly completion metrics per department."""
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables)
    start_completion_stream(
        warehouse, tables.stream("employee_feed")
    ).awaitTermination()
    return warehouse["live_completion"]


def delivery_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivery log and return the delivery state per report and email address."""
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables)
    start_delivery_state_stream(
        warehouse, tables.stream("delivery_log")
    ).awaitTermination()
    return warehouse["delivery_states"]


def request_limit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit log and return rate limit alerts for password reset requests."""
    tables = Snapshot(spark, data_dir)
    warehouse = Warehouse.sandbox(tables)
    start_request_limit_stream(warehouse, tables.stream("audit_log")).awaitTermination()
    return warehouse["limit_alerts"].drop("month_key")
