"""Reference SQL for the predefined queries, in DuckDB's dialect.

The SQL favours readability over performance, and tests compare the Spark results against it. A
file declares its dependencies with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def list_sql_queries() -> list[str]:
    """List the queries that have reference SQL, excluding helper files prefixed with ``_``."""
    return sorted(path.stem for path in _SQL_DIR.glob("[a-z]*.sql"))


def build_plain_sql(name: str) -> str:
    """Build one statement, with dependencies as CTEs, over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
