"""Reference implementations of the jobs in DuckDB SQL, over views named after the input tables.

The statements are stored in the ``sql`` folders next to the jobs and assume the default settings.
They favour readability over performance and are used to validate results against a second engine.
A first line such as ``-- uses: trips_by_id`` declares dependencies on other statements, which can
then be queried as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.+)")


@cache
def available() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load(name: str) -> str:
    """Return a self-contained SQL statement with its dependencies included as CTEs."""
    *dependencies, _ = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})" for dep in dependencies
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"
        if dependencies
        else _read_sql(name)
    )


def _read_sql(name: str) -> str:
    return available()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.match(_read_sql(name))
    dependencies = uses_match[1].split(", ") if uses_match else []
    return [
        *(upstream for dep in dependencies for upstream in _resolve_dependencies(dep)),
        name,
    ]
