"""Question outcomes: answer and closure metrics.

The collection may contain multiple versions of a question. Unless a function refers to rows, questions are
deduplicated by id, and the creation time is the earliest valid timestamp among their rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from askmill.functions.links import QUESTION_URL, linked_question
from askmill.functions.periods import seconds_between
from askmill.operators.cleaning import drop_missing
from askmill.operators.ordered import top_per_group, add_prefix_sums
from askmill.operators.pointers import resolve_pointer_chains
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.scratch import Checkpoint


def question_creation_times(questions: DataFrame) -> DataFrame:
    """Return each question's earliest timestamp as ``asked_at``, or null if none of its rows has one."""
    valid_questions = questions.filter(col("question_id").isNotNull())
    return valid_questions.groupBy("question_id").agg(
        F.min("created_at").alias("asked_at")
    )


def answer_delays(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute ``delay_seconds`` between each answer row and its question, dropping null and negative delays."""
    answer_times = drop_missing(answers, "created_at").select(
        "question_id", "created_at"
    )
    return (
        salted_join(
            answer_times,
            question_creation_times(questions),
            find_hot_keys(answers, "question_id"),
        )
        .withColumn("delay_seconds", seconds_between("asked_at", "created_at"))
        .filter(col("delay_seconds") >= 0)
    )


def first_answer_delay(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the time to first answer for each question with a timestamp; null if it has no valid answer."""
    first_answers = (
        answer_delays(questions, answers)
        .groupBy("question_id")
        .agg(
            F.min("created_at").alias("first_answer_at"),
            F.min("delay_seconds").alias("delay_seconds"),
        )
    )
    return (
        question_creation_times(questions)
        .filter(col("asked_at").isNotNull())
        .join(first_answers, "question_id", "left")
    )


def top_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each question's highest-scoring answer (lowest id on ties) and its ``margin`` over the runner-up.

    Answer versions are deduplicated first, keeping the highest score and then the lowest user id.
    """
    score = col("score").cast("long")
    best_version = F.min(struct(-score, col("user_id").isNull(), "user_id", "score"))
    candidates = (
        answers.dropna(subset=["question_id", "answer_id", "score"])
        .groupBy("question_id", "answer_id")
        .agg(best_version.alias("version"))
        .select("question_id", "answer_id", "version.user_id", "version.score")
    )
    sort_keys = [desc("score"), "answer_id"]
    return (
        top_per_group(candidates, ["question_id"], sort_keys, 2)
        .withColumn(
            "margin",
            score
            - lead("score").over(Window.partitionBy("question_id").orderBy(*sort_keys)),
        )
        .filter(col("place") == 1)
        .drop("place")
        .join(questions.select("question_id").distinct(), "question_id")
    )


def unanswered_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Return open questions with no answers, and their age as of the forum's latest question date."""
    latest_day = questions.agg(F.max("created_on")).scalar()
    answer_counts = answers.groupBy("question_id").count()
    return (
        questions.filter(col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(
            F.min("created_on").alias("created_on"),
            F.max("score").alias("score"),
            count("closed_on").alias("closings"),
        )
        .filter(col("closings") == 0)
        .join(answer_counts, "question_id", "left_anti")
        .select(
            "question_id",
            "created_on",
            "score",
            datediff(latest_day, "created_on").alias("age_days"),
        )
    )


def closure_by_month(questions: DataFrame) -> DataFrame:
    """Compute the closure rate of each month's question rows, and the exact median and p90 time to close.

    Spark's exact percentile collects a group's values in one buffer. Ranking them by cumulative count instead
    lets a large month be split across many tasks. The broadcast side has one row per calendar month.
    """
    close_delays = questions.select(
        trunc("created_on", "month").alias("month"),
        seconds_between("created_at", "closed_at").alias("wait"),
    )
    delay_counts = Checkpoint(
        drop_missing(close_delays, "month").groupBy("month", "wait").count()
    ).frame
    is_valid_delay = col("wait") >= 0

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def compute_delay_percentile(percent: int) -> Column:
        reaches_percentile = (col("shorter") + col("count")) * 100 >= col(
            "waits"
        ) * percent
        return F.min(when(reaches_percentile, col("wait")))

    monthly_counts = delay_counts.groupBy("month").agg(
        F.sum("count").alias("questions"),
        count_rows_where(col("wait").isNotNull()).alias("closed"),
        count_rows_where(is_valid_delay).alias("waits"),
    )
    valid_delays = delay_counts.filter(is_valid_delay)
    percentiles = (
        add_prefix_sums(
            valid_delays,
            find_hot_keys(valid_delays, "month"),
            ["wait"],
            {"shorter": col("count")},
        )
        .join(broadcast(monthly_counts.select("month", "waits")), "month")
        .groupBy("month")
        .agg(
            compute_delay_percentile(50).alias("median_seconds"),
            compute_delay_percentile(90).alias("p90_seconds"),
        )
    )
    closed_share = (col("closed") / col("questions")).alias("closed_share")
    return monthly_counts.select("month", "questions", "closed", closed_share).join(
        percentiles, "month", "left"
    )


def closed_question_chains(
    questions: DataFrame, question_url: str = QUESTION_URL
) -> DataFrame:
    """Resolve link chains from closed questions to their final targets.

    A closed question points to the first question linked in its body, or the lowest such id if its rows conflict.
    ``status`` is ``resolved``, ``missing`` if the chain ends at an unknown id, or ``loop`` if it reaches a cycle.
    """
    closed_questions = questions.filter(
        col("question_id").isNotNull() & col("closed_on").isNotNull()
    )
    links = closed_questions.select(
        col("question_id").alias("source"),
        linked_question(col("body"), question_url).alias("target"),
    )
    chains = resolve_pointer_chains(
        drop_missing(links, "target")
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )
    known_ids = (
        questions.select(col("question_id").alias("end"))
        .distinct()
        .withColumn("known", lit(True))
    )
    status = (
        when(col("end").isNull(), "loop")
        .when(col("known"), "resolved")
        .otherwise("missing")
    )
    return salted_join(chains, known_ids, find_hot_keys(chains, "end"), "left").select(
        col("source").alias("question_id"),
        col("target").alias("next_id"),
        col("end").alias("final_id"),
        col("hops").cast("int"),
        status.alias("status"),
    )
