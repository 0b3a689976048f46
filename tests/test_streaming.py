"""Tests that streaming results match batch results regardless of arrival order, restarts and crashes."""

from datetime import datetime
from unittest.mock import patch

import pytest

from askmill import Forum
from askmill.jobs import all_jobs, streams
from askmill.sources import table
from askmill.streaming.distinct import WellAnswered
from askmill.streaming.prolific import ProlificAnswerers
from askmill.streaming.totals import LanguageMentions
from tests.awkward_forum import generate_edge_case_tables
from tests.crashes import crashing_after_writes, restart_until_done
from tests.support import (
    make_answer,
    assert_matches_definition,
    assert_rows,
    append_raw_rows,
    large_scale_ways,
    make_question,
    run_concurrently,
    write_forum,
)

STREAMED_TABLES = {
    "stream_prolific_answerers": ["answer_changes"],
    "stream_well_answered": ["answers"],
    "stream_same_day_bursts": ["questions", "answers"],
    "stream_hourly_changes": ["answer_changes"],
    "stream_answer_sessions": ["answers"],
    "stream_document_ingest": ["post_documents"],
    "stream_daily_user_score": ["questions", "answers"],
    "stream_domain_weeks": ["questions"],
    "stream_language_mentions": ["questions"],
}


@pytest.fixture(scope="class")
def interrupted(request, spark, tmp_path_factory):
    """Run each stream on four out-of-order batches, stopping after the first and crashing during the third.

    A crash is injected after every write in that batch, which also triggers compaction. Hot keys are split throughout.
    """
    root_dir = tmp_path_factory.mktemp("streams")

    def run_with_restarts(job):
        tables = generate_edge_case_tables(seed=1)
        streamed_names = STREAMED_TABLES[job]
        data_dir = write_forum(
            root_dir / job,
            **{**tables, **{name: tables[name][0::4] for name in streamed_names}},
        )

        def run_stream(trigger):
            return all_jobs()[job](
                spark, data_dir, output=f"{data_dir}/output", pace=trigger
            )

        run_stream(streams.AVAILABLE_NOW)
        for name in streamed_names:
            for batch_id in (1, 2, 3):
                append_raw_rows(data_dir, name, tables[name][batch_id::4])
        result_df, crash_count = restart_until_done(
            lambda: run_stream(streams.TriggerConfig(files_per_batch=1))
        )
        return data_dir, result_df.toArrow(), crash_count

    with crashing_after_writes("batch-2"), large_scale_ways(spark), patch.object(
        table, "COMPACT_AFTER", 2
    ):
        return run_concurrently(request, run_with_restarts)


@pytest.mark.parametrize("job", STREAMED_TABLES)
class TestInterruptedStreams:
    def test_no_rows_are_lost_or_duplicated(self, interrupted, job):
        data_dir, result, crash_count = interrupted[job].result()
        assert crash_count > 0
        assert assert_matches_definition(result, job, data_dir) > 0


def test_late_answer_merges_sessions_at_exact_gap_boundary(spark, tmp_path):
    def make_answers_at(*times):
        return [
            make_answer(1, 1, created=f"2008-06-01T{event_time}Z", score=1)
            for event_time in times
        ]

    data_dir = write_forum(
        tmp_path, answers=make_answers_at("10:00:00", "11:00:00", "11:30:01")
    )
    assert (
        streams.stream_answer_sessions(
            spark, data_dir, output=f"{data_dir}/output"
        ).count()
        == 3
    )
    append_raw_rows(data_dir, "answers", make_answers_at("10:30:00"))
    expected = [
        (2, datetime(2008, 6, 1, 10), datetime(2008, 6, 1, 11), 3, 3),
        (2, datetime(2008, 6, 1, 11, 30, 1), datetime(2008, 6, 1, 11, 30, 1), 1, 1),
    ]
    assert_rows(
        streams.stream_answer_sessions(spark, data_dir, output=f"{data_dir}/output"),
        expected,
    )


def test_well_answered_emits_one_notification_per_question(spark, tmp_path):
    data_dir = write_forum(
        tmp_path,
        questions=[make_question(1)],
        answers=[make_answer(i // 2, 1) for i in range(12)],
    )
    streams.stream_well_answered(spark, data_dir, output=f"{data_dir}/output")
    append_raw_rows(data_dir, "answers", [make_answer(0, 1), make_answer(10**12, 1)])
    assert_rows(
        streams.stream_well_answered(spark, data_dir, output=f"{data_dir}/output"),
        [(1, 7)],
    )
    assert_rows(
        WellAnswered(
            spark, f"{data_dir}/output", Forum(spark, data_dir).questions()
        ).notices.read(),
        [(1, 6)],
    )


def test_delete_removes_prolific_user_and_supersedes_late_stale_update(spark, tmp_path):
    now = datetime(2011, 1, 1)
    delete_event = (2, now, now, "delete", 1, None, None, None, None)
    data_dir = write_forum(
        tmp_path,
        answers=[make_answer(1, 1, score=600), make_answer(2, 1)],
        answer_changes=[delete_event],
    )
    assert_rows(
        streams.stream_prolific_answerers(spark, data_dir, output=f"{data_dir}/output"),
        [],
    )
    append_raw_rows(
        data_dir,
        "answer_changes",
        [(1, now, now, "update", *make_answer(1, 1, score=900))],
    )
    assert_rows(
        streams.stream_prolific_answerers(spark, data_dir, output=f"{data_dir}/output"),
        [],
    )
    assert_rows(
        ProlificAnswerers(spark, f"{data_dir}/output").store.raw("answers"),
        [make_answer(2, 1)],
    )


def test_results_are_readable_while_query_is_active(spark, tmp_path):
    data_dir = write_forum(tmp_path, questions=[make_question(1, body="Go")])
    job = LanguageMentions(spark, f"{data_dir}/output")
    query = job.start(Forum(spark, data_dir).stream("questions"), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert_rows(job.result(), [("Go", 1, datetime(2008, 6, 1, 12))])
    finally:
        query.stop()
