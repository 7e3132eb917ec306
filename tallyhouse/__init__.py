"""A monthly KPI warehouse on PySpark: feed ingestion, rollups, monitoring and reporting."""

__version__ = "0.1.0"
