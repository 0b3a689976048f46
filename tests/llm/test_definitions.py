"""Compare the exact training-data jobs with their SQL definitions on sample tables with added edge cases."""

import duckdb
import pytest

from askmill.llm import jobs
from askmill.llm.sql import load_job_statement
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.support import assert_rows

EXACT_JOBS = [
    "archived_pages",
    "language_model_scores",
    "near_duplicate_groups",
    "texts_without_boilerplate",
]
COLUMNS = {"documents": "doc_id, text, source", "pages": "page_id, url, html"}


@pytest.fixture(scope="module")
def folder(spark, sample, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    html = f"<p>{generate_text('page', 50)}</p>"
    pages = [
        (-1, None, None),
        (-2, "", ""),
        (-3, "a b\r\né", html),
        (None, "no id", html),
        *[(-4, "twice", html)] * 2,
    ]
    edge_cases = {
        "documents": table(spark, make_edge_case_documents(-100)),
        "pages": table(spark, pages, "page_id long, url string, html string"),
    }
    for name, edge_case_df in edge_cases.items():
        combined_df = jobs.read_table(spark, sample, name).unionByName(
            edge_case_df, allowMissingColumns=True
        )
        combined_df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_sql_definition(spark, folder, job):
    with duckdb.connect() as connection:
        for name, columns in COLUMNS.items():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {columns} FROM '{folder}/{name}.parquet/*.parquet'"
            )
        sql_result = connection.sql(load_job_statement(job))
        columns, expected = sql_result.columns, sql_result.fetchall()
    result_df = getattr(jobs, job)(spark, folder)
    assert result_df.columns == columns
    assert_rows(result_df, expected)
