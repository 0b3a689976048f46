"""Join questions to their answers, as row pairs or nested documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    collect_list,
    floor,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from askmill.operators.cleaning import drop_missing
from askmill.operators.ordered import add_prefix_sums
from askmill.operators.skew import find_hot_keys, grid_join, salted_join

PAGE_SCHEMA = (
    "question_id bigint, page int, title string, "
    "answers array<struct<answer_id: bigint, user_id: int, created_on: date, score: int>>"
)
_PAIR_COLUMNS = (
    "question_id",
    "answer_id",
    "asker_id",
    "answerer_id",
    "asked_on",
    "answered_on",
)


def question_answer_pairs(
    questions: DataFrame, answers: DataFrame, same_day: bool = False
) -> DataFrame:
    """Join question rows to answer rows on question id, and also on creation date if ``same_day`` is set."""
    join_keys = ["question_id", "created_on"] if same_day else ["question_id"]
    hot_answers = find_hot_keys(answers, *join_keys)
    hot_questions = find_hot_keys(questions, *join_keys)
    if same_day:
        questions = drop_missing(questions, "created_on")
        answers = drop_missing(answers, "created_on")
    pairs = grid_join(
        _select_answer_columns(answers, join_keys),
        _select_question_columns(questions, join_keys),
        hot_answers,
        hot_questions,
    )
    return pairs.select(*_PAIR_COLUMNS)


def bucketed_pairs(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute :func:`question_answer_pairs` for tables that are both bucketed by question id.

    Matching buckets are sort-merge joined without a shuffle, one task per bucket. A bucket cannot be split, so rows
    with hot keys are handled in a separate salted join.
    """
    join_keys = ["question_id"]
    hot_answers = find_hot_keys(answers, *join_keys)
    hot_questions = find_hot_keys(questions, *join_keys)
    answers = _select_answer_columns(answers, join_keys)
    questions = _select_question_columns(questions, join_keys)
    is_hot = hot_answers.is_hot | hot_questions.is_hot
    pairs = answers.filter(~is_hot).join(
        questions.filter(~is_hot).hint("merge"), join_keys
    )
    if hot_answers or hot_questions:
        hot_pairs = grid_join(
            answers.filter(is_hot), questions.filter(is_hot), hot_answers, hot_questions
        )
        pairs = pairs.unionByName(hot_pairs)
    return pairs.select(*_PAIR_COLUMNS)


def thread_pages(questions: DataFrame, answers: DataFrame, page_size: int) -> DataFrame:
    """Paginate each question's answers into nested arrays of ``page_size``, sorted by id and then score.

    An unanswered question has one empty page, and answers to unknown questions are dropped. The page size
    bounds every document, and the numbering and nesting of a very long thread is spread across many tasks.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one answer")
    answer_fields = ["answer_id", "user_id", "created_on", "score"]
    answers = answers.filter(col("question_id").isNotNull()).select(
        "question_id", *answer_fields
    )
    titles = (
        questions.filter(col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(F.min("title").alias("title"))
    )
    hot_keys = find_hot_keys(answers, "question_id")
    sort_keys = [
        asc_nulls_last(name) for name in ("answer_id", "score", "user_id", "created_on")
    ]
    sorted_answers = sort_array(
        collect_list(struct("position", struct(*answer_fields).alias("answer")))
    )
    pages = (
        add_prefix_sums(answers, hot_keys, sort_keys, {"position": lit(1)})
        .groupBy(
            "question_id",
            (floor(col("position") / page_size) + 1).cast("int").alias("page"),
        )
        .agg(sorted_answers["answer"].alias("answers"))
    )
    unanswered = titles.join(
        answers.groupBy("question_id").count(), "question_id", "left_anti"
    )
    return (
        salted_join(pages, titles, hot_keys)
        .unionByName(unanswered.withColumns({"page": lit(1), "answers": array()}))
        .select("question_id", "page", "title", "answers")
    )


def page_summaries(pages: DataFrame) -> DataFrame:
    """Compute each page's answer count, minimum and maximum answer id, and total score."""
    scores = array_compact("answers.score")
    total_score = aggregate(scores, lit(0).cast("long"), lambda acc, score: acc + score)
    return pages.select(
        "question_id",
        "page",
        "title",
        size("answers").alias("answers"),
        array_min("answers.answer_id").alias("first_answer_id"),
        array_max("answers.answer_id").alias("last_answer_id"),
        when(size(scores) > 0, total_score).alias("total_score"),
    )


def _select_question_columns(questions: DataFrame, join_keys: list[str]) -> DataFrame:
    return questions.select(
        *join_keys,
        col("user_id").alias("asker_id"),
        col("created_on").alias("asked_on")
    )


def _select_answer_columns(answers: DataFrame, join_keys: list[str]) -> DataFrame:
    return answers.select(
        *join_keys,
        "answer_id",
        col("user_id").alias("answerer_id"),
        col("created_on").alias("answered_on")
    )
