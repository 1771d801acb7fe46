"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps its definitions in its ``sql`` folder. They are written for clarity rather than
scale, and the tests compare the Spark results against them. A file may select from other files by
declaring them as dependencies on a line of the form ``-- uses: first, second``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_definition_files(*extra_folders: Path) -> dict[str, Path]:
    """Return all SQL files in the library and in ``extra_folders``, keyed by file stem."""
    folders = (Path(__file__).parent, *extra_folders)
    return {path.stem: path for folder in folders for path in folder.rglob("*.sql")}


def build_definition_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained query for the SQL file ``name``, inlining its dependencies as CTEs."""
    files = find_definition_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
