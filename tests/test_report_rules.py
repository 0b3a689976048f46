"""Threshold and boundary tests for the standard reports, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from askmill.jobs import engagement, scores, text
from askmill.plans.engagement import ActivityRules
from tests.support import make_answer, assert_rows, make_question, write_forum

QUESTIONS = [
    make_question(1, "10", "2007-12-31T23:59:59Z", score=5, body="Java TypeError"),
    make_question(2, "10", "2008-01-01T00:00:00Z", score=3, body="Javascript and Rust"),
    make_question(3, "10", "2008-01-01T23:59:59Z", score=-1, body=None),
    make_question(4, "NA", "2008-02-29T12:00:00Z", score=7),
    make_question(5, "20", "2009-01-01T23:59:59Z", score=4),
    make_question(6, "20", "2009-01-02T00:00:00Z", score=100),
    make_question(7, "30", "NA", score=900),
]
# (number of answers, question ID, owner ID, creation time, score)
ANSWERS = [
    (6, 2, "10", "2008-01-01T08:00:00Z", 1),
    (6, 4, "10", "2008-02-29T13:00:00Z", 100),
    (5, 3, "40", "2008-01-01T23:59:59Z", 100),
    (6, 1, "50", "2008-01-01T00:00:01Z", 0),
    (6, 5, "NA", "2009-01-01T23:59:59Z", 100),
    (50, 999, "60", "2008-06-01T00:00:00Z", 0),
    (51, 999, "70", "2008-06-01T00:00:00Z", 0),
    (1, 6, "80", "2009-01-03T00:00:00Z", 501),
    (3, 2, "90", "2008-01-01T09:00:00Z", 0),
    (3, 4, "90", "2008-02-29T14:00:00Z", 0),
]


@pytest.fixture(scope="module")
def forum(tmp_path_factory):
    answer_args = [args for count, *args in ANSWERS for _ in range(count)]
    answers = [
        make_answer(answer_id, *args) for answer_id, args in enumerate(answer_args)
    ]
    return write_forum(
        tmp_path_factory.mktemp("rules"), questions=QUESTIONS, answers=answers
    )


def test_daily_scores_sum_both_post_types_and_are_not_cumulative(spark, forum):
    expected = [
        (10, date(2007, 12, 31), 5),
        (10, date(2008, 1, 1), 8),
        (10, date(2008, 2, 29), 600),
    ]
    assert_rows(
        scores.daily_user_score_lookup(spark, forum, users=[10, 30]),
        expected,
        ordered=True,
    )


def test_score_range_is_inclusive_and_counts_only_questions(spark, forum):
    assert_rows(
        scores.user_score_in_range(spark, forum),
        [(None, 7), (10, 2), (20, 4)],
        ordered=True,
    )


def test_date_bounds_are_parsed_day_first(spark, forum):
    result_df = scores.user_score_lookup(
        spark, forum, start="02-01-2009", end="2-1-2009", users=[10, 20]
    )
    assert_rows(result_df, [(20, 100)])


def test_window_length_is_configurable(spark, forum):
    windows_df = scores.tumbling_window_scores(spark, forum, length="1 day").filter(
        "user_id = 80"
    )
    assert_rows(windows_df, [(datetime(2009, 1, 3), datetime(2009, 1, 4), 80, 1, 501)])


def test_well_answered_requires_more_than_five_answers_and_excludes_orphans(
    spark, forum
):
    assert_rows(
        engagement.well_answered_questions(spark, forum),
        [(1, 6), (2, 9), (4, 9), (5, 6)],
        ordered=True,
    )
    assert_rows(engagement.well_answered_count(spark, forum, more_than=6), [(2,)])


def test_duplicate_question_multiplies_answer_count(spark, tmp_path):
    data_dir = write_forum(
        tmp_path,
        questions=[make_question(1)] * 2,
        answers=[make_answer(answer_id, 1) for answer_id in range(3)],
    )
    assert_rows(engagement.well_answered_questions(spark, data_dir), [(1, 6)])


def test_prolific_answerers_uses_strict_thresholds_and_registers_view(spark, forum):
    expected = [(None, 6, 600), (10, 12, 606), (70, 51, 0), (80, 1, 501)]
    assert_rows(
        engagement.prolific_answerers(spark, forum, view="tidy"), expected, ordered=True
    )
    assert_rows(spark.sql("SELECT max(score) FROM tidy WHERE user_id = 80"), [(501,)])


def test_burst_requires_same_question_and_calendar_day(spark, forum):
    assert_rows(
        engagement.same_day_bursts(spark, forum), [(None, 5, 6), (10, 2, 6), (10, 4, 6)]
    )


def test_active_users_returns_one_row_per_rule_match(spark, forum):
    assert_rows(
        engagement.active_users(spark, forum),
        [(10,), (10,), (10,), (70,), (80,)],
        ordered=True,
    )


def test_active_users_supports_custom_rules_and_deduplication(spark, forum):
    rules = ActivityRules(answers_over=49, score_over=1000, burst_over=4)
    assert_rows(
        engagement.active_users(spark, forum, rules=rules, distinct=True),
        [(10,), (40,), (60,), (70,)],
    )


def test_milestone_burst_can_span_questions_but_not_days(spark, forum):
    expected = [
        (10, None, date(2008, 2, 29), date(2008, 1, 1)),
        (70, date(2008, 6, 1), None, None),
        (80, None, date(2009, 1, 3), None),
    ]
    assert_rows(engagement.active_user_milestones(spark, forum), expected)


def test_term_order_determines_match_precedence(spark, forum):
    result_df = text.language_mentions(
        spark, forum, terms=["Javascript", "Java", "Rust"]
    )
    assert_rows(result_df, [("Java", 1), ("Javascript", 1), ("Rust", 1)])


def test_python_extractor_never_receives_null(spark, forum):
    result_df = text.custom_extractor_counts(
        spark, forum, extractor=lambda body: (word[0] for word in body.split())
    )
    assert_rows(result_df, [("J", 2), ("T", 1), ("a", 1), ("R", 1)])
