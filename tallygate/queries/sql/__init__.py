"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

The statements require the input tables as views and a UTC session time zone. A first-line header
`-- uses: a, b` makes `a.sql` and `b.sql` available as CTEs named `a` and `b`.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def _sql_file(name: str) -> Traversable:
    return resources.files(__package__) / f"{name}.sql"


def _read_sql(name: str) -> str:
    return _sql_file(name).read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by `name`."""
    header = re.match(r"-- uses: (.+)", _read_sql(name))
    deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )


def statement(name: str) -> str:
    """Build a self-contained SELECT statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return _sql_file(name).is_file()
