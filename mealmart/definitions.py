"""Reference SQL definitions of the queries, in DuckDB's dialect, used to validate results.

Each definition is named after its query and stored in the `sql` folder of the query's package. It
reads the raw tables of a snapshot or references other definitions by file name.
"""

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class DefinitionRegistry:
    """Registry of the SQL definitions in this library and in the packages under `extra_roots`."""

    def __init__(self, *extra_roots: Path):
        roots = (Path(__file__).parent, *extra_roots)
        self._paths = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._paths

    def statement(self, name: str) -> str:
        """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
        ctes: dict[str, str] = {}
        self._include(name, ctes)
        clauses = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
        return f"WITH {clauses}\nSELECT * FROM {name}"

    def _include(self, name: str, ctes: dict[str, str]) -> None:
        sql = self._paths[name].read_text(encoding="utf-8")
        for table in _TABLE_NAME_PATTERN.findall(sql):
            if table in self and table not in ctes:
                self._include(table, ctes)
        ctes[name] = sql
