"""Load the SQL files stored alongside the query modules.

Each statement favors clarity over performance and reads from views named after the input tables.
A `-- uses: a, b` directive makes other statements available as CTEs named after their files.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement and its transitive dependencies, keyed by name in topological order."""
    sql_text = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(sql_text):
        for dependency in directive.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql_text}


def has_sql(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load `<name>.sql` as a self-contained query with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_text})"
        for cte_name, sql_text in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
