"""Jobs that report on how questions are answered and closed."""

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.links import QUESTION_URL
from askmill.plans import links, questions, threads
from askmill.sources.forum import Forum, Source


def question_answer_join(spark: SparkSession, source: str | Source) -> DataFrame:
    """Join questions to their answers, reading directly from the source collections."""
    forum = Forum(spark, source)
    return threads.question_answer_pairs(forum.questions(), forum.answers())


def same_day_join(spark: SparkSession, source: str | Source) -> DataFrame:
    """Join each question to the answers it received on the day it was asked."""
    forum = Forum(spark, source)
    return threads.question_answer_pairs(
        forum.questions(), forum.answers(), same_day=True
    )


def first_answer_delay(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute the time to first answer for each question."""
    forum = Forum(spark, source)
    return questions.first_answer_delay(forum.questions(), forum.answers())


def top_answer_per_question(spark: SparkSession, source: str | Source) -> DataFrame:
    """Return each question's highest-scoring answer and its score margin over the runner-up."""
    forum = Forum(spark, source)
    return questions.top_answers(forum.questions(), forum.answers())


def unanswered_questions(spark: SparkSession, source: str | Source) -> DataFrame:
    """List open, unanswered questions with their age."""
    forum = Forum(spark, source)
    return questions.unanswered_questions(forum.questions(), forum.answers())


def closure_by_month(spark: SparkSession, source: str | Source) -> DataFrame:
    """Report closed question counts and time to close by creation month."""
    return questions.closure_by_month(Forum(spark, source).questions())


def closed_question_chains(
    spark: SparkSession, source: str | Source, *, question_url: str = QUESTION_URL
) -> DataFrame:
    """Resolve each closed question's chain of links to its final target question."""
    return questions.closed_question_chains(
        Forum(spark, source).questions(), question_url
    )


def linked_question_counts(
    spark: SparkSession, source: str | Source, *, question_url: str = QUESTION_URL
) -> DataFrame:
    """Count the questions that link to each question, to identify canonical answers and dead links."""
    return links.linked_question_counts(Forum(spark, source).questions(), question_url)
