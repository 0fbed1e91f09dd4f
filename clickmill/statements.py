"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each statement is in the ``sql`` directory next to its query's code. They favour clarity over performance
and serve as an independent check. They require one view per table and the UTC time zone.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement, inlining the dependencies on its ``-- uses:`` line as CTEs.

    A ``table=other`` entry substitutes the statement ``other`` for that table.
    """
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = [
        dep
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for dep in line.removeprefix(_USES_DIRECTIVE).split()
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep.partition('=')[0]} AS (\n{load_statement(dep.rpartition('=')[2])})"
        for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
