"""Reference SQL in DuckDB's dialect, used by tests to verify query results.

Each package keeps its statements in its `sql` folder, one SELECT per file. They assume the default
period and parameters and are not optimized for scale. A file's `-- needs:` lines declare the statements
it depends on; `name AS alias` substitutes a statement for another table.
"""

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Return the SQL files of all packages, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Build a self-contained SQL statement over the raw tables, with all dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        statement_name, _, alias = reference.partition(" AS ")
        if (alias or statement_name) not in ctes:
            sql = statement_files()[statement_name].read_text(encoding="utf-8")
            for line in _DEPENDENCY_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[alias or statement_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
