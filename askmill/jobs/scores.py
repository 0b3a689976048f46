"""Jobs that aggregate user scores by day, time window and date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.fields import parse_date_parameter
from askmill.operators.cleaning import user_prefilter, date_range_prefilter
from askmill.plans import scores
from askmill.plans.scores import FOLLOWED_USERS, RANGE_END, RANGE_START, WATCHED_USERS
from askmill.sources.forum import Forum, Source


def union_post_scores(spark: SparkSession, source: str | Source) -> DataFrame:
    """List the score, date and user of every question and answer."""
    return scores.post_scores(Forum(spark, source).posts())


def owned_post_scores(spark: SparkSession, source: str | Source) -> DataFrame:
    """List the score, date and user of every question and answer, excluding anonymous posts."""
    return scores.post_scores(Forum(spark, source).posts(), keep_anonymous=False)


def daily_user_score(spark: SparkSession, source: str | Source) -> DataFrame:
    """Sum question and answer scores per user and day."""
    return scores.daily_user_score(Forum(spark, source).posts())


def daily_user_score_lookup(
    spark: SparkSession, source: str | Source, *, users: Sequence[int] = FOLLOWED_USERS
) -> DataFrame:
    """Return daily scores for the given users."""
    posts_df = Forum(spark, source).posts(user_prefilter(users))
    return scores.daily_user_score(scores.filter_by_users(posts_df, users))


def user_score_in_range(
    spark: SparkSession,
    source: str | Source,
    *,
    start: str = RANGE_START,
    end: str = RANGE_END,
) -> DataFrame:
    """Total every user's question score between two day-month-year dates, both included."""
    date_range = parse_date_parameter(start), parse_date_parameter(end)
    return scores.user_score_in_range(
        Forum(spark, source).questions(date_range_prefilter(*date_range)), *date_range
    )


def user_score_lookup(
    spark: SparkSession,
    source: str | Source,
    *,
    start: str = RANGE_START,
    end: str = RANGE_END,
    users: Sequence[int] = WATCHED_USERS,
) -> DataFrame:
    """Total the named users' question score between two day-month-year dates, both included."""
    date_range = parse_date_parameter(start), parse_date_parameter(end)
    questions_df = Forum(spark, source).questions(
        date_range_prefilter(*date_range) & user_prefilter(users)
    )
    return scores.user_score_in_range(
        scores.filter_by_users(questions_df, users), *date_range
    )


def score_request_totals(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute the total score for each user and date range in ``score_requests``, flagging invalid requests."""
    forum = Forum(spark, source)
    return scores.request_totals(
        forum.questions(), scores.parse_requests(forum.raw("score_requests"))
    )


def tumbling_window_scores(
    spark: SparkSession, source: str | Source, *, length: str = "6 hours"
) -> DataFrame:
    """Aggregate each user's post count and score over tumbling windows."""
    return scores.window_scores(Forum(spark, source).posts(), length)


def user_running_score(spark: SparkSession, source: str | Source) -> DataFrame:
    """Compute each user's cumulative score and 30-day rolling score."""
    return scores.running_score(Forum(spark, source).posts())


def monthly_leaderboard(
    spark: SparkSession, source: str | Source, *, top: int = 10
) -> DataFrame:
    """Rank each month's highest-scoring users and include their rank in the previous month."""
    return scores.monthly_leaderboard(Forum(spark, source).posts(), top)
