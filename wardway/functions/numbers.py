"""Numeric helpers for durations in minutes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

TOLERANCE = 1e-9
"""Absolute tolerance for comparing minutes; rounding error in sums of means is far smaller."""

INFINITY = "double('Infinity')"


def round_half_even(value: str, digits: int = 1) -> Column:
    """Round half to even (banker's rounding), preserving Infinity.

    A value within ``TOLERANCE`` of a midpoint is treated as a tie, so the result does not depend
    on the order in which the legs of a path were summed.
    """
    scale = 10**digits
    scaled = f"({value}) * {scale}D"
    half = f"(rint({scaled} - 0.5D) + 0.5D)"
    return expr(
        f"rint(IF(abs({scaled} - {half}) <= {TOLERANCE * scale}D, {half}, {scaled})) / {scale}"
    )


def null_if_infinite(value: str) -> Column:
    """Replace positive Infinity with null."""
    return expr(f"IF({value} < {INFINITY}, {value}, NULL)")


def presence_flag(value: str) -> Column:
    """Return 1 for non-null values, including blank strings, and 0 for nulls."""
    return expr(f"int({value} IS NOT NULL)")
