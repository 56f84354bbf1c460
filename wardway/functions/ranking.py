"""Struct sort keys that let ``min`` select an entire row.

Using an aggregate instead of a window reduces each key to one row before the shuffle, and works
the same way in streaming queries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in order, ascending with nulls last."""
    return expr(_nulls_last_sql(columns))


def newest_first(time: str, details: Sequence[str]) -> Column:
    """Build a sort key whose minimum is the latest row, with fields ``at`` and ``details``.

    Null timestamps sort last. Ties are broken by ``details``, ascending with nulls last.
    """
    return expr(
        f"struct({time} IS NULL AS untimed, {_EPOCH} - {time} AS age,"
        f" {time} AS at, {_nulls_last_sql(details)} AS details)"
    )


def youngest_first(time: str, details: Sequence[str]) -> Column:
    """Build a compact ``newest_first`` sort key for non-null timestamps.

    Use ``sort_key_time_sql`` to recover the timestamp.
    """
    return expr(
        f"struct({_EPOCH} - {time} AS age, {_nulls_last_sql(details)} AS details)"
    )


def sort_key_time_sql(sort_key: str) -> str:
    """Return SQL that recovers the timestamp from a ``newest_first`` or ``youngest_first`` key."""
    return f"{_EPOCH} - {sort_key}.age"


def _nulls_last_sql(columns: Sequence[str]) -> str:
    fields = ", ".join(f"{name} IS NULL AS no_{name}, {name}" for name in columns)
    return f"struct({fields})"
