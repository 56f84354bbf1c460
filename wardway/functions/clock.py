"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``timestampdiff`` and ``date_trunc`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers use intervals to stay time zone independent.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE, HOUR, DAY = 60, 3600, 86400


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert a number of seconds to an interval for timestamp arithmetic and comparisons."""
    return expr("INTERVAL 1 SECOND") * seconds


def whole_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return expr(f"bigint({end} - {start})")


def whole_minutes(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return expr(f"bigint({end} - {start}) DIV {MINUTE}")


def exact_seconds(start: str, end: str) -> Column:
    """Return the fractional seconds from ``start`` to ``end`` as a decimal, so sums are exact."""
    return expr(f"CAST({end} - {start} AS decimal(18,6))")


def legacy_length(start: str, end: str) -> Column:
    """Return a duration truncated to its largest whole unit: 45 s gives 45, 90 min gives 1.

    Legacy name-based tables summed these values as if they were all minutes.
    """
    seconds = f"bigint({end} - {start})"
    cases = " ".join(
        f"WHEN abs({seconds}) >= {unit} THEN {unit}" for unit in (DAY, HOUR, MINUTE)
    )
    return expr(f"{seconds} DIV CASE {cases} ELSE 1 END")


def floor_time(timestamp: str, step_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its time bucket, counting buckets from midnight."""
    midnight = f"CAST(date({timestamp}) AS timestamp_ntz)"
    bucket_index = f"bigint({timestamp} - {midnight}) DIV {step_seconds:d}"
    return expr(f"{midnight} + INTERVAL {step_seconds:d} SECOND * ({bucket_index})")
