"""Tests that the number of rows scanned by a small micro-batch does not grow with state size."""

from unittest.mock import patch

import pytest

from askmill.sources.table import Table
from askmill.streaming.bursts import SameDayBursts
from askmill.streaming.distinct import WellAnswered
from askmill.streaming.prolific import ProlificAnswerers
from askmill.streaming.sessions import AnswerSessions
from tests.support import count_scanned_rows

PAGE_ROWS = 1000


def well_answered(spark, folder, ids):
    job = WellAnswered(spark, folder, ids.toDF("question_id"))
    return job, ["id AS question_id", "0L AS block", "6 AS answers"]


def same_day_bursts(spark, folder, _):
    post_exprs = [
        "id AS question_id",
        "DATE '2008-06-01' AS created_on",
        "'answer' AS post_type",
        "1 AS user_id",
    ]
    return SameDayBursts(spark, folder), post_exprs


def answer_sessions(spark, folder, _):
    post_exprs = [
        "int(id) AS user_id",
        "TIMESTAMP '2008-06-01 12:00:00' AS created_at",
        "1 AS score",
    ]
    return AnswerSessions(spark, folder, gap_minutes=30), post_exprs


def prolific_answerers(spark, folder, _):
    change_exprs = [
        "batch AS change_id",
        "'update' AS change_kind",
        "id",
        "string(id) AS owneruserid",
    ]
    return ProlificAnswerers(spark, folder), [
        *change_exprs,
        "'NA' AS creationdate",
        "1L AS parentid",
        "1 AS score",
    ]


@pytest.fixture
def small_pages(spark):
    """Limit the Parquet page size so that a few thousand state rows span multiple pages."""
    spark.conf.set("parquet.page.row.count.limit", PAGE_ROWS)
    yield
    spark.conf.unset("parquet.page.row.count.limit")


@pytest.mark.parametrize(
    "stream", [well_answered, same_day_bursts, answer_sessions, prolific_answerers]
)
def test_scanned_rows_do_not_grow_with_state_size(spark, tmp_path, small_pages, stream):
    original_overlay = Table._overlay

    def measure_scanned_rows(state_size):
        job, select_exprs = stream(
            spark, str(tmp_path / str(state_size)), spark.range(state_size)
        )
        job.process(
            spark.range(state_size)
            .selectExpr("id", "0L AS batch")
            .selectExpr(*select_exprs),
            "batch-0",
        )
        row_counts = []

        def instrumented_overlay(*args):
            df = original_overlay(*args)
            row_counts.append(count_scanned_rows(df))
            return df

        min_max_keys_df = spark.range(0, state_size, state_size - 1, 1).selectExpr(
            "id", "1L AS batch"
        )
        with patch.object(Table, "_overlay", instrumented_overlay):
            job.process(min_max_keys_df.selectExpr(*select_exprs), "batch-1")
        return sum(row_counts)

    assert (
        0
        < measure_scanned_rows(50 * PAGE_ROWS)
        <= measure_scanned_rows(5 * PAGE_ROWS)
        < 5 * PAGE_ROWS
    )
