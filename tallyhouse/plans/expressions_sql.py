"""Scalar SQL expressions shared by the DuckDB queries.

DuckDB divides decimals as doubles, so rounded ratios are computed with integer arithmetic.
"""

NOW = "TIMESTAMP '2026-09-15 12:00:00'"


def normal_form(text: str) -> str:
    """Normalize a string by lowercasing it and removing separators."""
    return rf"regexp_replace(lower({text}), '[ \t._-]', '', 'g')"


def month(text: str) -> str:
    """Parse a string into a yyyyMM month key, or null if parsing fails."""
    digits = f"translate(trim({text}, ' '), '-/', '')"
    return f"""CASE WHEN regexp_full_match({digits}, '[0-9]+')
        AND try_cast({digits} AS INT) BETWEEN 190001 AND 299912
        THEN try_cast({digits} AS INT) END"""


def in_calendar(month_key: str) -> str:
    """Check whether ``month_key`` is a valid month within the default calendar range."""
    return f"""coalesce({month_key} // 100 BETWEEN 2025 AND 2027
        AND {month_key} % 100 BETWEEN 1 AND 12, false)"""


def number(text: str) -> str:
    """Parse a string into a DECIMAL(18, 4), or null if parsing fails."""

    def parse_decimal(expr: str) -> str:
        cleaned = f"translate({expr}, ', ฿', '')"
        return rf"""CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast({cleaned} AS DECIMAL(18, 4)) END"""

    trimmed = f"trim({text}, ' ')"
    return f"""CASE WHEN {trimmed} LIKE '(%)' THEN -abs({parse_decimal(f"{trimmed}[2:-2]")})
        ELSE {parse_decimal(trimmed)} END"""


def to_scaled_integer(value: str) -> str:
    """Convert a decimal with scale 4 to an integer by multiplying it by 10,000."""
    return f"(({value})::DECIMAL(32, 4) * 10000)::HUGEINT"


def rounded_ratio(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Divide two integers, rounding half away from zero."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"({divisor})::HUGEINT"
    magnitude = f"(2 * {10**scale} * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    scaled = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(30, 0)"
    )
    return f"({scaled} * {10**-scale:.{scale}f})::DECIMAL({precision}, {scale})"


def completion_percent(completed: str, total: str) -> str:
    """Compute a completion percentage from two counts, rounded to one decimal place."""
    return rounded_ratio(f"100 * {completed}", total, 5, 1)


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage, or null if the denominator is zero."""
    return f"100 * ({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE"


def traffic_light(actual: str = "actual", target: str = "target") -> str:
    """Classify a row as GREEN, YELLOW or RED. Requires the KPI's ``direction`` column."""
    return f"""CASE WHEN {actual} IS NULL OR {target} IS NULL OR direction IS NULL THEN NULL
        WHEN direction = 'H' THEN CASE WHEN {actual} >= {target} THEN 'GREEN'
            WHEN 10 * {to_scaled_integer(actual)} >= 9 * {to_scaled_integer(target)} THEN 'YELLOW' ELSE 'RED' END
        WHEN {actual} <= {target} THEN 'GREEN'
        WHEN 10 * {to_scaled_integer(actual)} <= 11 * {to_scaled_integer(target)} THEN 'YELLOW' ELSE 'RED' END"""


def format_number_sql(value: str, decimal_places: str) -> str:
    """Format a number with comma thousands separators and zero to four decimal places."""
    scale = f"least(greatest({decimal_places}, 0), 4)"
    rounding_step = f"(10 ** (4 - {scale}))::HUGEINT"
    scale_factor = f"(10 ** {scale})::HUGEINT"
    magnitude = f"((2 * abs({to_scaled_integer(value)}) + {rounding_step}) // (2 * {rounding_step}))"
    return f"""(CASE WHEN {value} < 0 AND {magnitude} > 0 THEN '-' ELSE '' END
        || format('{{:,}}', {magnitude} // {scale_factor})
        || CASE WHEN {scale} = 0 THEN ''
            ELSE '.' || lpad(({magnitude} % {scale_factor})::VARCHAR, {scale}, '0') END)"""


def substitute_table(table: str, replacement: str, query: str) -> str:
    """Wrap ``query`` in a CTE that shadows ``table`` with the result of ``replacement``."""
    return f"""
    WITH other_{table} AS MATERIALIZED ({replacement})
    FROM (WITH {table} AS (FROM other_{table}) FROM ({query}))"""
