"""Reference implementations of the jobs in DuckDB SQL, for documentation and independent checks.

The queries live in the ``sql`` directory next to each job. They favour readability over
performance and share no code with the jobs. ``{name}`` references the result of another query, and
``{name on rows}`` references that query run against ``rows`` instead of ``loan_snapshots``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_QUERY_REF_PATTERN = re.compile(r"\{([a-z]\w+)\}")
_QUERY_REF_WITH_SOURCE_PATTERN = re.compile(r"\{([a-z]\w+) on (\w+)\}")


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def render_plain_sql(name: str, snapshots: str | None = None) -> str:
    """Render a query with its dependencies as CTEs, over views named after the input tables."""
    ctes = {"loan_snapshots": f"SELECT * FROM {snapshots}\n"} if snapshots else {}

    def add_cte(cte_name: str) -> str:
        if cte_name not in ctes:
            sql = _QUERY_REF_PATTERN.sub(
                lambda m: add_cte(m[1]),
                _SQL_FILES[cte_name].read_text(encoding="utf-8"),
            )
            ctes[cte_name] = _QUERY_REF_WITH_SOURCE_PATTERN.sub(
                lambda m: f"({render_plain_sql(*m.groups())})", sql
            )
        return cte_name

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
