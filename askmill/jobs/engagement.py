"""Engagement jobs that identify well-answered questions and active users."""

from pyspark.sql import DataFrame, SparkSession

from askmill.plans import engagement
from askmill.plans.engagement import RULES, WELL_ANSWERED_OVER, ActivityRules
from askmill.sources.forum import Forum, Source


def well_answered_questions(
    spark: SparkSession, source: str | Source, *, more_than: int = WELL_ANSWERED_OVER
) -> DataFrame:
    """List questions above the answer count threshold, with their answer counts."""
    forum = Forum(spark, source)
    return engagement.well_answered_questions(
        forum.questions(), forum.answers(), more_than
    )


def well_answered_count(
    spark: SparkSession, source: str | Source, *, more_than: int = WELL_ANSWERED_OVER
) -> DataFrame:
    """Count questions above the answer count threshold."""
    forum = Forum(spark, source)
    return engagement.well_answered_count(forum.questions(), forum.answers(), more_than)


def prolific_answerers(
    spark: SparkSession,
    source: str | Source,
    *,
    rules: ActivityRules = RULES,
    view: str = "clean_answers"
) -> DataFrame:
    """Find users with a high answer count or total answer score.

    The cleaned answers are registered as the temporary view ``view`` and remain queryable in this session.
    """
    Forum(spark, source).answers().createOrReplaceTempView(view)
    return engagement.prolific_answerers(spark.table(view), rules).orderBy("user_id")


def same_day_bursts(
    spark: SparkSession, source: str | Source, *, rules: ActivityRules = RULES
) -> DataFrame:
    """Find users who repeatedly answered the same question on the day it was asked."""
    forum = Forum(spark, source)
    return engagement.same_day_bursts(forum.questions(), forum.answers(), rules)


def active_users(
    spark: SparkSession,
    source: str | Source,
    *,
    rules: ActivityRules = RULES,
    distinct: bool = False
) -> DataFrame:
    """List users with a high answer count, a high total answer score, or a burst of answers to one question."""
    forum = Forum(spark, source)
    return engagement.active_users(forum.questions(), forum.answers(), rules, distinct)


def active_user_milestones(
    spark: SparkSession, source: str | Source, *, rules: ActivityRules = RULES
) -> DataFrame:
    """Return one row per active user with the date they first met each activity rule."""
    forum = Forum(spark, source)
    return engagement.activity_milestones(forum.questions(), forum.answers(), rules)


def answerer_standing(
    spark: SparkSession, source: str | Source, *, rules: ActivityRules = RULES
) -> DataFrame:
    """Enrich each answer with its author's activity metrics as of the time it was posted."""
    return engagement.answerer_standing(Forum(spark, source).answers(), rules)
