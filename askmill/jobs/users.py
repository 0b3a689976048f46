"""User profile, activity and retention jobs."""

from pyspark.sql import DataFrame, SparkSession

from askmill.plans import users
from askmill.sources.forum import Forum, Source
from askmill.sources.scratch import new_scratch_path, save_once


def user_profiles(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Write a user table derived from all questions and answers, since the forum dump has none."""
    return save_once(
        users.user_profiles(Forum(spark, source).posts()),
        output or new_scratch_path(spark, "users"),
    )


def user_posting_streaks(spark: SparkSession, source: str | Source) -> DataFrame:
    """Find each user's longest streak of consecutive posting days."""
    return users.posting_streaks(Forum(spark, source).posts())


def cohort_retention(spark: SparkSession, source: str | Source) -> DataFrame:
    """Measure how many users in each monthly cohort still post in later months."""
    return users.cohort_retention(Forum(spark, source).posts())


def activity_rollup(spark: SparkSession, source: str | Source) -> DataFrame:
    """Roll up forum activity into daily, monthly, yearly and grand totals in one table."""
    return users.activity_rollup(Forum(spark, source).posts())


def answer_concentration(spark: SparkSession, source: str | Source) -> DataFrame:
    """Measure the monthly concentration of answers among the most active users."""
    return users.answer_concentration(Forum(spark, source).answers())


def newcomer_return(
    spark: SparkSession, source: str | Source, *, within_days: int = 90
) -> DataFrame:
    """Compute new-user retention by the outcome of each user's first question."""
    forum = Forum(spark, source)
    return users.newcomer_retention(forum.questions(), forum.answers(), within_days)
