"""DuckDB reference implementations of the queries, stored in each package's `sql` directory.

They favour clear correctness over performance, and the tests compare the Spark queries against them.
A file may select from the input tables and from the statements listed in its `-- uses:` line.
An entry `a as b` aliases statement `a` as `b`, which is how shared rules receive their input.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies included as CTEs."""
    return prepend_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(body: str) -> None:
        for entry in (
            entry for line in _USES_PATTERN.findall(body) for entry in line.split(", ")
        ):
            name, _, alias = entry.partition(" as ")
            if (alias or name) not in dependencies:
                definition = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                dependencies[alias or name] = definition

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
