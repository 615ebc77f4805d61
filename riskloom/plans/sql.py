"""Loader for the ``.sql`` files that express each query's result in DuckDB SQL.

A file can declare other files as dependencies on a ``-- uses:`` line and query them as tables.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _FILES


def load_sql(name: str) -> str:
    """Load the statement in ``<name>.sql``, inlining its dependencies as CTEs."""
    sql = _FILES[name].read_text()
    dependencies = [dep for line in _USES.findall(sql) for dep in line.split(", ")]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
