"""SQL specifications of each job's output, used for documentation and testing.

A job's spec is ``sql/<job name>.sql`` next to its module, written in DuckDB SQL against the tables of a data
directory. It may reference any of the shared CTEs in ``ratinglake/sql``, which are prepended in a WITH clause.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_CTE_PATHS = {path.stem: path for path in (Path(__file__).parent / "sql").glob("*.sql")}


def build_sql_spec(job: Callable) -> str | None:
    """Build a self-contained query for the job's output, or return None if the job has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    query = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_ctes(query: str) -> dict[str, str]:
    """Recursively collect the shared CTEs that a query references, in dependency order."""
    ctes = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        if name in _CTE_PATHS:
            cte_sql = _CTE_PATHS[name].read_text(encoding="utf-8")
            ctes |= _resolve_ctes(cte_sql) | {name: cte_sql}
    return ctes
