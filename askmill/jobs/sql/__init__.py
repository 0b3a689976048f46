"""DuckDB reference queries for jobs with exact results, using their default parameters.

The queries favour readability over performance and share no code with the jobs, so tests can compare the two
implementations. They reference the raw tables, each other and the subqueries in ``views`` by name.
"""

import re
from functools import cache
from importlib import resources


def load_job_statements() -> dict[str, str]:
    """Return the available reference queries as self-contained SQL, keyed by job name."""
    return {name: inline_dependencies(sql) for name, sql in _load_statements().items()}


def inline_dependencies(sql: str) -> str:
    """Recursively inline the queries and views that ``sql`` references as CTEs."""
    statements = {**_load_statements("views"), **_load_statements()}
    dependencies = [
        name for name in statements if re.search(rf"\b(?:FROM|JOIN) {name}\b", sql)
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{inline_dependencies(statements[name])})"
        for name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


@cache
def _load_statements(*subfolder: str) -> dict[str, str]:
    files = resources.files(__name__).joinpath(*subfolder).iterdir()
    sql_by_filename = {
        file.name: file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
    return {
        filename.removesuffix(".sql"): sql_by_filename[filename]
        for filename in sorted(sql_by_filename)
    }
