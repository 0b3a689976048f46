"""DuckDB reference queries for the training-data jobs that have exact results, using their default parameters.

The queries compare words and lines directly, without hashes or sketches, so they are only suitable for small tables.
"""

from importlib import resources


def load_job_statement(job_name: str) -> str:
    """Load the reference SQL for the given job. The query refers to its input tables by name."""
    return (
        resources.files(__name__)
        .joinpath(f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
