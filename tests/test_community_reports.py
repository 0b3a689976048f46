"""Tests for forum user interaction reports, using synthetic posts and hand-computed results."""

from datetime import date

from askmill.jobs import network, questions, text, users
from tests.support import make_answer, assert_rows, make_question, write_forum


def test_link_counts_ignore_duplicates_and_self_links_and_flag_dead_links(
    spark, tmp_path
):
    def make_links(*target_ids):
        return " ".join(
            f"https://forum.example/questions/{target_id}/" for target_id in target_ids
        )

    closed_question = make_question(
        3, closed="2008-06-02T00:00:00Z", body=make_links(1)
    )
    folder = write_forum(
        tmp_path,
        questions=[
            make_question(1, body=make_links(1, 9)),
            make_question(2, body=make_links(1, 1)),
            closed_question,
        ]
        * 2,
    )
    assert_rows(
        questions.linked_question_counts(spark, folder),
        [(1, 2, 1, False), (9, 1, 0, True)],
    )


def test_mutual_answer_pairs_require_two_questions_in_each_direction(spark, tmp_path):
    question_rows = [
        make_question(question_id, str(question_id // 10))
        for question_id in (10, 11, 20, 21, 22, 30, 31)
    ]
    parent_ids_by_user = {
        "1": (20, 21, 22, 30, 31, 10, 11),
        "2": (10, 11),
        "3": (10, 10),
    }
    answer_rows = [
        make_answer(1, parent_id, user)
        for user, parent_ids in parent_ids_by_user.items()
        for parent_id in parent_ids
    ]
    folder = write_forum(tmp_path, questions=question_rows, answers=answer_rows)
    assert_rows(network.mutual_answer_pairs(spark, folder), [(1, 2, 3, 2)])


def test_language_migration_tracks_primary_language_across_consecutive_years(
    spark, tmp_path
):
    question_specs = [
        ("1", 2008, "Go"),
        ("1", 2008, "Go"),
        ("1", 2008, "PHP PHP PHP"),
        ("1", 2009, "Ruby"),
    ]
    question_specs += [
        ("2", 2008, "Go"),
        ("2", 2009, "Go SQL"),
        ("3", 2008, "Go"),
        ("3", 2010, "PHP"),
    ]
    question_rows = [
        make_question(n, user, f"{year}-01-01T00:00:00Z", body=body)
        for n, (user, year, body) in enumerate(question_specs)
    ]
    migration_df = text.language_migration(
        spark, write_forum(tmp_path, questions=question_rows)
    )
    assert_rows(
        migration_df, [(2009, "Go", "Go", 1, 0.5), (2009, "Go", "Ruby", 1, 0.5)]
    )


def test_answer_concentration_with_one_dominant_user(spark, tmp_path):
    folder = write_forum(
        tmp_path, answers=[make_answer(1, 1, user) for user in (*"11111123", "NA")]
    )
    # Gini coefficient: absolute differences over the nine ordered user pairs sum to 20; twice the mean is 16 / 3.
    assert_rows(
        users.answer_concentration(spark, folder),
        [(date(2008, 6, 1), 8, 3, 1, 20 / 9 / (16 / 3))],
    )


def test_newcomer_retention_by_first_question_outcome(spark, tmp_path):
    question_rows = [
        make_question(1, "1"),
        make_question(2, "2"),
        make_question(3, "3"),
        make_question(4, "4", closed="2008-06-02T00:00:00Z"),
    ]
    too_recent_question = make_question(5, "5", "2008-12-01T00:00:00Z")
    answer_at_cutoff = make_answer(1, 1, "9", "2008-06-02T12:00:00Z")
    answer_after_cutoff = make_answer(2, 3, "2", "2008-06-02T12:00:01Z")
    self_answer = make_answer(3, 2, "2")
    answer_after_91_days = make_answer(4, 1, "1", "2008-08-31T00:00:00Z")
    folder = write_forum(
        tmp_path,
        questions=[*question_rows, too_recent_question],
        answers=[
            answer_at_cutoff,
            answer_after_cutoff,
            self_answer,
            answer_after_91_days,
        ],
    )
    expected = [
        (2008, "answered", 1, 0, 0.0),
        (2008, "ignored", 2, 1, 0.5),
        (2008, "closed", 1, 0, 0.0),
    ]
    assert_rows(users.newcomer_return(spark, folder), expected)
