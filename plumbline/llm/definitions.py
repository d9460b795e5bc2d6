"""Brute-force DuckDB SQL reference implementations of some corpus jobs, used as test oracles."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the reference query for the job `name` from the `sql` directory."""
    return (files("plumbline.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
