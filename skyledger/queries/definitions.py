"""Reference implementations of the queries in DuckDB SQL, used to test the Spark jobs.

`sql/NAME.sql` defines the query `NAME` over views named after the input tables. It may reference the
relations defined in `sql/terms/`, which are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_CTE_PATHS = {path.stem: path for path in (_SQL_DIR / "terms").glob("*.sql")}


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Return the CTEs that `sql` references, directly or transitively, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in _CTE_PATHS:
            cte_sql = _CTE_PATHS[name].read_text(encoding="utf-8")
            ctes |= {**_resolve_ctes(cte_sql), name: cte_sql}
    return ctes


def build_reference_sql(name: str) -> str:
    """Build a self-contained SELECT statement equivalent to the query `name`."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _resolve_ctes(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
