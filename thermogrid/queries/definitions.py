"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

They are written for clarity, not speed, and share no code with the Spark jobs they validate.
A file that starts with `-- uses: a, b` can reference `a.sql` and `b.sql` as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCIES_PREFIX = "-- uses:"
_EXCLUDED_COLUMNS_PREFIX = "-- Leaves out"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def is_defined(name: str) -> bool:
    return name in _load_sql_files()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_excluded_columns(name: str) -> list[str]:
    """Return the columns omitted from the reference SQL because they contain run timestamps or free text."""
    comments = [
        line
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_EXCLUDED_COLUMNS_PREFIX)
    ]
    return re.findall(r"`(\w+)`", " ".join(comments))


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by `name` itself."""
    first_line = _load_sql_files()[name].splitlines()[0]
    dependencies = (
        first_line.removeprefix(_DEPENDENCIES_PREFIX).replace(",", " ").split()
        if first_line.startswith(_DEPENDENCIES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in dependencies
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
