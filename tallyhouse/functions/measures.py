"""Column expressions for percentages, traffic light statuses and completion statuses.

Thresholds are decimals rather than floats, so values exactly on a boundary are classified correctly.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.model import DONE, GREEN, IN_PROGRESS, NOT_STARTED, RED, YELLOW

# Source system values that map to each canonical completion status.
STATUS_SYNONYMS = {
    DONE: ["DONE", "COMPLETED", "COMPLETE", "FINISHED", "Y", "YES", "1"],
    IN_PROGRESS: ["IN_PROGRESS", "INPROGRESS", "PARTIAL", "WIP"],
    NOT_STARTED: ["NOT_STARTED", "NOTSTARTED", "NONE", "N", "NO", "0"],
}

# A KPI is yellow if it misses its target by at most this fraction of the target.
YELLOW_MARGIN = Decimal("0.10")

# Minimum completion percentage for a department to show as yellow on the monitoring page.
YELLOW_COMPLETION_PCT = 80


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [low, high]. Null maps to ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole as a double, or null if either is null or ``whole`` is zero."""
    return F.try_divide(part.cast("double") * 100, whole.cast("double"))


def count_percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole for two counts, as a decimal with enough scale to round safely."""
    return F.try_divide((part * 100).cast("decimal(19,0)"), whole.cast("decimal(18,0)"))


def completion_percent(part_col: str, whole_col: str) -> Column:
    """Compute a percentage from two count columns, rounded half up to one decimal place."""
    return count_percent(F.col(part_col), F.col(whole_col)).cast("decimal(5,1)")


def exceeds_percent_tolerance(
    reported_pct: Column, part: Column, whole: Column, tolerance: Decimal
) -> Column:
    """Check whether ``reported_pct`` differs from 100 * part / whole by more than ``tolerance``.

    Values are scaled by 10,000 to integers and cross-multiplied to avoid rounding in a division.
    Decimal overflow is treated as exceeding the tolerance.
    """

    def to_fixed_point(value: Column) -> Column:
        return (value * 10_000).cast("decimal(30,0)")

    diff = F.try_subtract(
        F.try_multiply(to_fixed_point(reported_pct), to_fixed_point(whole)),
        to_fixed_point(part) * 1_000_000,
    )
    exceeds_tolerance = F.abs(diff) > to_fixed_point(F.lit(tolerance)) * F.abs(
        to_fixed_point(whole)
    )
    is_comparable = reported_pct.isNotNull() & part.isNotNull() & (whole != 0)
    return is_comparable & F.coalesce(exceeds_tolerance, F.lit(True))


def traffic_light(
    actual: Column, target: Column, direction: Column, margin: Decimal = YELLOW_MARGIN
) -> Column:
    """Return GREEN if on target, YELLOW if within ``margin``, else RED; null if any input is null.

    Direction ``H`` means higher is better; any other value means lower is better.
    """
    higher_is_better_status = F.when(actual >= target, GREEN).when(
        actual >= target * (1 - margin), YELLOW
    )
    lower_is_better_status = F.when(actual <= target, GREEN).when(
        actual <= target * (1 + margin), YELLOW
    )
    return (
        F.when(actual.isNull() | target.isNull() | direction.isNull(), None)
        .when(direction == "H", higher_is_better_status.otherwise(RED))
        .otherwise(lower_is_better_status.otherwise(RED))
    )


def completion_band(
    completion_pct: Column, yellow_threshold: int = YELLOW_COMPLETION_PCT
) -> Column:
    """Return GREEN at 100% completion, YELLOW at or above ``yellow_threshold``, else RED."""
    return (
        F.when(completion_pct >= 100, GREEN)
        .when(completion_pct >= yellow_threshold, YELLOW)
        .otherwise(RED)
    )


def stated_status(text: Column | str) -> Column:
    """Normalize raw status text to a completion status, or null if blank or unrecognized."""
    normalized = F.upper(F.trim(text))
    return F.coalesce(
        *[
            F.when(normalized.isin(synonyms), status)
            for status, synonyms in STATUS_SYNONYMS.items()
        ]
    )


def inferred_status(
    actual: Column, target: Column, direction: Column, is_checklist: Column
) -> Column:
    """Infer the completion status from actual and target, for records with no explicit status."""
    higher_is_better = direction == "H"
    lower_is_better = direction == "L"
    on_target = (higher_is_better & (actual >= target)) | (
        lower_is_better & (actual <= target)
    )
    is_done = F.when(is_checklist, actual > 0).otherwise(on_target)
    is_not_started = (
        actual.isNull()
        | is_checklist
        | (higher_is_better & (actual == 0) & target.isNotNull())
    )
    return (
        F.when(is_done, DONE).when(is_not_started, NOT_STARTED).otherwise(IN_PROGRESS)
    )
