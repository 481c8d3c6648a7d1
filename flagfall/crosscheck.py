"""Reference DuckDB SQL for validating query results, written independently of the Spark code.

Each query's SQL is in a file of the same name in the ``sql`` directory next to its module. It reads the dataset's
tables as views of the same names, can use the CTEs in ``sql/common_tables.sql``, and can include any other
file from the top-level ``sql`` directory with a ``{name}`` placeholder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def complete(statement: str) -> str:
    """Prepend the shared CTEs to ``statement`` and substitute the shared SQL fragments."""
    fragments = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    return f"{fragments['common_tables']}SELECT * FROM (\n{statement}\n)".format_map(
        fragments
    )


def get_query_sql(query: Callable) -> str | None:
    """Return a query function's full reference SQL, or None if it has no SQL file (non-deterministic queries)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return complete(path.read_text(encoding="utf-8")) if path.exists() else None
