"""The calendar (date dimension) table, with ISO weeks and fiscal periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import periods
from tallyhouse.model import DEFAULT_CALENDAR, DONE, TableProvider


def build_calendar(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    fiscal_start_month: int = periods.FISCAL_START_MONTH,
) -> DataFrame:
    """Build one row per day in the inclusive range. ``day_of_week`` is 1 (Monday) to 7 (Sunday)."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError(f"the fiscal year cannot start in month {fiscal_start_month}")
    start = F.lit(first_day.isoformat()).cast("date")
    days = spark.range((last_day - first_day).days + 1).select(
        F.date_add(start, F.col("id").cast("int")).alias("full_date")
    )
    day = F.col("full_date")
    month_key = periods.to_month_key(day)
    return days.withColumns(
        {
            "date_key": month_key * 100 + F.dayofmonth(day),
            "month_key": month_key,
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month_no": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "month_short_name": F.date_format(day, "MMM"),
            "month_name_th": F.element_at(
                F.lit(periods.THAI_MONTH_NAMES), F.month(day)
            ),
            "day_of_month": F.dayofmonth(day),
            "day_of_week": F.weekday(day) + 1,
            "day_name": F.date_format(day, "EEEE"),
            "iso_week": F.weekofyear(day),
            "is_weekend": F.weekday(day) >= 5,
            "fiscal_year": periods.fiscal_year(month_key, fiscal_start_month),
            "fiscal_quarter": periods.fiscal_quarter(month_key, fiscal_start_month),
        }
    )


def get_calendar_range(tables: TableProvider) -> tuple[int, int]:
    """Return the first and last month that loads accept, from the stored calendar or the default."""
    if "calendar" not in tables:
        return DEFAULT_CALENDAR
    first_month, last_month = (
        tables["calendar"].agg(F.min("month_key"), F.max("month_key")).first()
    )
    return DEFAULT_CALENDAR if first_month is None else (first_month, last_month)


def with_completion_counts(calendar: DataFrame, employee_facts: DataFrame) -> DataFrame:
    """Add the number of KPIs completed on each day."""
    daily_counts = (
        employee_facts.filter(F.col("completion_status") == DONE)
        .groupBy(F.col("completed_date").alias("full_date"))
        .agg(F.count("*").alias("completions"))
    )
    return calendar.join(daily_counts, "full_date", "left").fillna({"completions": 0})
