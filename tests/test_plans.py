"""Check physical plans for column pruning, predicate pushdown, redundant parsing and shuffle counts."""

import re

import pytest

from askmill.jobs import all_jobs
from tests.support import (
    assert_rows,
    get_physical_plan,
    make_question,
    session_settings,
    write_forum,
)

JOBS = all_jobs()

# Per job: the raw columns it may read and its shuffle count when nothing is small enough to broadcast.
PLAN_BUDGETS = {
    "clean_answers": ("id owneruserid creationdate parentid score", 0),
    "question_matches": ("id body", 0),
    "language_mentions": ("body", 1),
    "language_mentions_whole_word": ("body", 1),
    "custom_extractor_counts": ("body", 1),
    "top_domains": ("body", 1),
    "tumbling_window_scores": ("owneruserid creationdate score", 1),
    "daily_user_score": ("owneruserid creationdate score", 2),
    "user_score_lookup": ("owneruserid creationdate score", 2),
    "well_answered_count": ("id parentid", 3),
    "answerer_standing": ("id owneruserid creationdate score", 1),
    "answer_score_history": ("change_id changed_at change_kind id score", 1),
}


@pytest.mark.parametrize("job", PLAN_BUDGETS)
def test_column_pruning_and_shuffle_count(spark, sample, job):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(JOBS[job](spark, sample))
    expected_columns, expected_shuffles = PLAN_BUDGETS[job]
    scanned = {
        col
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for col in re.findall(r"(\w+):", schema)
    }
    assert scanned == set(expected_columns.split())
    assert plan.count("Exchange ") == expected_shuffles
    assert not re.search("EvalPython|Cartesian|NestedLoop", plan)


def test_filter_does_not_reparse_dates(spark, sample):
    plan = get_physical_plan(JOBS["user_score_in_range"](spark, sample))
    assert plan.count("RLIKE(creationdate") == 1


def test_documents_are_parsed_once_and_collection_filter_is_pushed_down(spark, sample):
    plan = get_physical_plan(JOBS["load_document_collections"](spark, sample))
    # The second parse is a fallback for duplicate JSON keys and only runs when the first fails.
    assert plan.count("parseJson") == 2
    assert "PushedFilters: [In(collection_name" in plan


@pytest.mark.parametrize("job", ["top_domains", "preview_questions"])
def test_top_n_avoids_global_sort(spark, sample, job):
    assert "TakeOrderedAndProject" in get_physical_plan(JOBS[job](spark, sample))


def test_date_and_user_filters_are_pushed_down_as_string_predicates(spark, sample):
    pushed_filters = get_physical_plan(
        JOBS["user_score_lookup"](spark, sample)
    ).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(creationdate,2008-01-01T00:00:00Z)" in pushed_filters
    assert "StringContains(owneruserid,1580)" in pushed_filters


def test_preview_pushes_down_score_threshold_without_losing_ties_or_nulls(
    spark, tmp_path
):
    folder = write_forum(
        tmp_path,
        questions=[
            make_question(n, score=s) for n, s in enumerate([None, 7, 9, 7, -1])
        ],
    )
    assert "GreaterThanOrEqual(score,7)" in get_physical_plan(
        JOBS["preview_questions"](spark, folder, top=2)
    )
    for limit in (0, 2, 4, 5, 6):
        preview = (
            JOBS["preview_questions"](spark, folder, top=limit)
            .toArrow()
            .select(["question_id"])
        )
        assert_rows(preview, [(2,), (1,), (3,), (4,), (0,)][:limit], ordered=True)
