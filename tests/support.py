"""Helpers for writing small test tables and comparing results."""

import io
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from askmill.jobs.sql import load_job_statements, inline_dependencies
from askmill.operators import skew
from askmill.sources.schemas import SCHEMAS

DEFINITIONS = load_job_statements()

# Jobs whose output has a defined row order.
ORDERED_JOBS = {
    "active_users",
    "daily_user_score",
    "daily_user_score_lookup",
    "domain_counts",
    "host_counts",
    "preview_questions",
    "prolific_answerers",
    "top_domains",
    "user_score_in_range",
    "user_score_lookup",
    "well_answered_questions",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_question(
    question_id,
    owner_id="1",
    created="2008-06-01T12:00:00Z",
    closed="NA",
    score=0,
    title="",
    body="",
):
    """Build a raw question row."""
    return (question_id, owner_id, created, closed, score, title, body)


def make_answer(
    answer_id, parent_id, owner_id="2", created="2008-06-01T13:00:00Z", score=0
):
    """Build a raw answer row."""
    return (answer_id, owner_id, created, parent_id, score)


def append_raw_rows(folder, table_name, rows):
    """Append rows to a raw table as a new Parquet file."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    table_path = Path(folder) / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
    )


def write_forum(folder, **tables):
    """Write all raw tables, empty unless rows are given, and return their folder."""
    for table_name in SCHEMAS:
        rows = tables.get(table_name, [])
        append_raw_rows(folder, table_name, rows[0::2])
        if rows[1::2]:
            append_raw_rows(folder, table_name, rows[1::2])
    return str(folder)


def collect_rows(df):
    """Collect rows as tuples, with timestamps in UTC regardless of the session or system time zone."""
    columns = [column.to_pylist() for column in _to_arrow(df).columns]
    return [
        tuple(_normalize_timestamp(value) for value in row) for row in zip(*columns)
    ]


def sort_rows(rows):
    """Sort rows deterministically, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(folder, sql):
    """Query a folder's raw tables and the job definitions in DuckDB, and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            table_path = Path(folder) / f"{table_name}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(inline_dependencies(sql))
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(df, expected, ordered=False):
    """Assert that a DataFrame has the expected rows, comparing floats with a small tolerance."""
    actual, expected = collect_rows(df), list(expected)
    if not ordered:
        actual, expected = sort_rows(actual), sort_rows(expected)
    assert actual == [tuple(map(_approx_if_float, row)) for row in expected]


def assert_matches_definition(df, job, folder):
    """Assert that a job's result matches its SQL definition, and return the row count."""
    columns, expected = run_sql(folder, f"SELECT * FROM {job}")
    result = _to_arrow(df)
    assert result.column_names == columns
    assert_rows(result, expected, ordered=job in ORDERED_JOBS)
    return len(expected)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_scale_ways(spark):
    """Force large-scale code paths on small tables by splitting hot keys and disabling auto-broadcast joins."""
    with (
        patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=3),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def run_concurrently(request, run_job):
    """Call ``run_job(job)`` for each selected test in the requesting class, and return the futures by job.

    Spark scheduling overhead dominates on small tables, so running jobs concurrently saves minutes.
    """
    jobs = {
        item.callspec.params["job"]: None
        for item in request.session.items
        if item.cls is request.cls
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def get_physical_plan(df):
    """Return a DataFrame's initial physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_scanned_rows(df):
    """Execute a DataFrame and return the number of rows read by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _to_arrow(df):
    return df if isinstance(df, pa.Table) else df.toArrow()


def _normalize_timestamp(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
