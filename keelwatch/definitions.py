"""Reference definitions of each query's result in DuckDB SQL.

The statements live in `sql/` next to each query's code. They favor clarity over speed and share no code with the
Spark jobs, so they provide an independent check on the results. A `{{name}}` placeholder expands to the named
statement as a subquery. Approximate queries have a separately named statement that computes the exact values to
compare against.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str) -> str:
    """Load a query's SQL statement, which reads from views named after the input tables."""
    path = next(PACKAGE_DIR.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"{name} has no SQL definition")
    return expand_query_references(path.read_text(encoding="utf-8"))


def has_sql_definition(name: str) -> bool:
    return any(PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def expand_query_references(statement: str) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        statement,
    )
