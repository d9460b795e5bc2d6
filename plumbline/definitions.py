"""Reference DuckDB SQL queries that define each job's expected output over the same tables.

The queries live in a `sql` directory next to the jobs. They favor clarity over speed, and the tests
compare each job against its query. Within a query, `$name` expands to the query in `name.sql`.
"""

import re
from importlib.resources import files

_PACKAGES = ("plumbline.plans", "plumbline.streaming")


def load_sql_definition(name: str) -> str:
    """Load the query `name`, recursively inlining referenced queries as subqueries."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\$(\w+)", lambda match: f"(\n{load_sql_definition(match[1])})", sql
            )
    raise KeyError(f"there is no SQL definition of {name!r}")
