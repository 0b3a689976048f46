"""Engagement metrics for well-answered questions and active users. All thresholds are exclusive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from askmill.operators.cleaning import drop_missing
from askmill.operators.counting import total
from askmill.operators.ordered import add_strict_prefix_sums
from askmill.operators.skew import find_hot_keys, salted_join

WELL_ANSWERED_OVER = 5


@dataclass(frozen=True)
class ActivityRules:
    """Thresholds for classifying a user as active by answer count, total score or a burst of same-day answers."""

    answers_over: int = 50
    score_over: int = 500
    burst_over: int = 5

    def is_prolific(self, answers: Column, score: Column) -> Column:
        """Return whether the answer count or total score exceeds its threshold; never null."""
        return (answers > self.answers_over) | coalesce(
            score > self.score_over, lit(False)
        )


RULES = ActivityRules()


def answers_per_question(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Count the question-answer row pairs for each answered question id.

    Both sides are pre-aggregated and their counts multiplied, so the join has one row per id on each side.
    """
    question_counts = questions.groupBy("question_id").agg(count("*").alias("copies"))
    answer_counts = answers.groupBy("question_id").count()
    return answer_counts.join(question_counts, "question_id").select(
        "question_id", (col("count") * col("copies")).alias("answers")
    )


def well_answered_questions(
    questions: DataFrame, answers: DataFrame, more_than: int = WELL_ANSWERED_OVER
) -> DataFrame:
    """Return questions with more than ``more_than`` answers, ordered by id."""
    return (
        answers_per_question(questions, answers)
        .filter(col("answers") > more_than)
        .orderBy("question_id")
    )


def well_answered_count(
    questions: DataFrame, answers: DataFrame, more_than: int = WELL_ANSWERED_OVER
) -> DataFrame:
    """Return a single row with the count of :func:`well_answered_questions`."""
    return well_answered_questions(questions, answers, more_than).agg(
        count("*").alias("questions")
    )


def prolific_answerers(answers: DataFrame, rules: ActivityRules = RULES) -> DataFrame:
    """Return users above the answer count or score threshold. Answers with a null user id form one group."""
    totals = answers.groupBy("user_id").agg(
        count("*").alias("answers"), F.sum("score").alias("total_score")
    )
    return totals.filter(rules.is_prolific(col("answers"), col("total_score")))


def same_day_bursts(
    questions: DataFrame, answers: DataFrame, rules: ActivityRules = RULES
) -> DataFrame:
    """Return user-question pairs with more than ``rules.burst_over`` answers on the question's creation date."""
    return (
        _join_same_day_question_counts(questions, answers, "inner")
        .groupBy("user_id", "question_id")
        .agg(F.sum("copies").alias("answers"))
        .filter(col("answers") > rules.burst_over)
    )


def active_users(
    questions: DataFrame,
    answers: DataFrame,
    rules: ActivityRules = RULES,
    distinct: bool = False,
) -> DataFrame:
    """Return sorted active user ids: one row if prolific plus one per burst, deduplicated if ``distinct`` is set."""
    answers_with_user = drop_missing(answers, "user_id")
    rule_matches = prolific_answerers(answers_with_user, rules).unionByName(
        same_day_bursts(questions, answers_with_user, rules), allowMissingColumns=True
    )
    if distinct:
        return rule_matches.select("user_id").distinct().orderBy("user_id")
    # Including question_id in the sort key lets one user's bursts span multiple partitions.
    return rule_matches.orderBy("user_id", "question_id").select("user_id")


def activity_milestones(
    questions: DataFrame, answers: DataFrame, rules: ActivityRules = RULES
) -> DataFrame:
    """Return the first date on which each user met each rule. Here a burst may span multiple questions."""
    cumulative_window = Window.partitionBy("user_id").orderBy("created_on")
    daily_activity = (
        _join_same_day_question_counts(
            questions, drop_missing(answers, "user_id"), "left"
        )
        .groupBy("user_id", "created_on")
        .agg(
            count("*").alias("answers"),
            total("score").alias("score"),
            count("copies").alias("burst"),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("answers", "score")}
        )
    )
    conditions = {
        "count_day": col("answers") > rules.answers_over,
        "score_day": col("score") > rules.score_over,
        "burst_day": col("burst") > rules.burst_over,
    }
    first_dates = (
        F.min(when(condition, col("created_on"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        daily_activity.groupBy("user_id")
        .agg(*first_dates)
        .dropna(how="all", subset=list(conditions))
    )


def answerer_standing(answers: DataFrame, rules: ActivityRules = RULES) -> DataFrame:
    """For each answer with a user and timestamp, return the user's answer count and score strictly before it."""
    valid_answers = drop_missing(answers, "user_id", "created_at").select(
        "answer_id", "user_id", unix_seconds("created_at").alias("second"), "score"
    )
    measures = {"earlier_answers": lit(1), "earlier_score": col("score")}
    return add_strict_prefix_sums(
        valid_answers, find_hot_keys(answers, "user_id"), "second", measures
    ).select(
        "answer_id",
        "user_id",
        timestamp_seconds("second").alias("answered_at"),
        *measures,
        rules.is_prolific(col("earlier_answers"), col("earlier_score")).alias(
            "was_prolific"
        ),
    )


def _join_same_day_question_counts(
    questions: DataFrame, answers: DataFrame, how: str
) -> DataFrame:
    """Join dated answers to ``copies``, the count of question rows with the same question id and creation date."""
    join_keys = ["question_id", "created_on"]
    question_counts = (
        drop_missing(questions, "created_on")
        .groupBy(join_keys)
        .agg(count("*").alias("copies"))
    )
    dated_answers = drop_missing(answers, "created_on").select(
        *join_keys, "user_id", "score"
    )
    return salted_join(
        dated_answers,
        question_counts,
        find_hot_keys(answers, "question_id"),
        how,
        also_on=["created_on"],
    )
