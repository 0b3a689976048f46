"""User activity over time.

Each analysis first aggregates posts to one row per user and day or month. Later per-user aggregations and sorts
are therefore bounded by the number of calendar periods, regardless of how many posts an account has.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    desc,
    lag,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    year,
)

from askmill.functions.periods import month_index, explode_periods, seconds_between
from askmill.operators.cleaning import union_posts, drop_missing
from askmill.operators.counting import total
from askmill.operators.skew import find_hot_keys, grid_join
from askmill.sources.scratch import Checkpoint

_ADDITIVE_COLUMNS = ("questions", "answers", "question_score", "answer_score")


def user_profiles(posts: DataFrame) -> DataFrame:
    """Return one row per user: counts and scores by post type, first and last day, and number of active days."""
    return (
        _aggregate_by_user_day(drop_missing(posts, "user_id"))
        .groupBy("user_id")
        .agg(
            *_build_sum_columns(_ADDITIVE_COLUMNS),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("day").alias("active_days"),
        )
    )


def posting_streaks(posts: DataFrame) -> DataFrame:
    """Count each user's streaks of consecutive posting days and find the longest (earliest on ties)."""
    active_days = (
        drop_missing(posts, "user_id", "created_on")
        .select("user_id", "created_on")
        .distinct()
    )
    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = unix_date("created_on") - row_number().over(
        Window.partitionBy("user_id").orderBy("created_on")
    )
    streaks = (
        active_days.withColumn("run", streak_id)
        .groupBy("user_id", "run")
        .agg(
            count("*").cast("int").alias("longest_days"),
            F.min("created_on").alias("start_day"),
            F.max("created_on").alias("end_day"),
        )
    )
    longest = min_by(
        struct("longest_days", "start_day", "end_day"),
        struct(-col("longest_days"), "run"),
    )
    return (
        streaks.groupBy("user_id")
        .agg(count("*").alias("streaks"), longest.alias("longest"))
        .select("user_id", "streaks", "longest.*")
    )


def cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first post."""
    months_since = month_index("month") - month_index("cohort_month")
    # Every member posts in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        drop_missing(posts, "user_id", "created_on")
        .select("user_id", trunc("created_on", "month").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def activity_rollup(posts: DataFrame) -> DataFrame:
    """Roll up post counts, exact distinct users and scores by day, month, year and all time.

    A user is counted on their first active day of each period. This makes distinct users additive like the other
    measures, so coarser grains can be summed from one row per day.
    """
    day = col("day")
    prev_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    first_day_flags = {
        "day": lit(True),
        "month": prev_day.isNull() | (prev_day < trunc(day, "month")),
        "year": prev_day.isNull() | (prev_day < trunc(day, "year")),
        "all": prev_day.isNull(),
    }
    new_users = create_map(
        *chain(*((lit(grain), count(f"new_in_{grain}")) for grain in first_day_flags))
    )
    daily_totals = (
        _aggregate_by_user_day(drop_missing(posts, "created_on"))
        .withColumns(
            {
                f"new_in_{grain}": when(flag, col("user_id"))
                for grain, flag in first_day_flags.items()
            }
        )
        .groupBy("day")
        .agg(*_build_sum_columns(_ADDITIVE_COLUMNS), new_users.alias("new_users"))
    )
    return (
        daily_totals.select("*", explode_periods("day", list(first_day_flags)))
        .groupBy("grain", "period_start")
        .agg(
            *_build_sum_columns(("questions", "answers")),
            F.sum(col("new_users")[col("grain")]).alias("users"),
            F.sum(col("question_score") + col("answer_score")).alias("total_score"),
        )
    )


def answer_concentration(answers: DataFrame) -> DataFrame:
    """Measure how concentrated each month's answers are among users.

    ``gini`` is 0 if all answerers have equal counts and approaches 1 if one wrote nearly all answers. ``half_from`` is
    the minimum number of users who account for half of the answers. Both use a histogram of per-user answer counts,
    which has at most sqrt(2n) bins for n answers, so a month's users never need to be sorted.
    """
    histogram = (
        drop_missing(answers, "user_id", "created_on")
        .groupBy(trunc("created_on", "month").alias("month"), "user_id")
        .agg(count("*").alias("each"))
        .groupBy("month", "each")
        .agg(count("*").alias("users"), F.sum("each").alias("given"))
    )
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy(desc("each"))
    ranked = histogram.withColumns(
        {
            "answers": F.sum("given").over(month_window),
            "users_ahead": F.sum("users").over(cumulative_window) - col("users"),
            "given_ahead": F.sum("given").over(cumulative_window) - col("given"),
        }
    )
    remaining_to_half = col("answers") / 2 - col("given_ahead")
    users_for_half = when(
        remaining_to_half > 0,
        col("users_ahead") + ceil(remaining_to_half / col("each")),
    )
    curve_area = (
        F.sum(col("users") * (col("given_ahead") + col("given") / 2))
        / F.sum("users")
        / col("answers")
    )
    return ranked.groupBy("month", "answers").agg(
        F.sum("users").alias("answerers"),
        F.max(users_for_half).alias("half_from"),
        (2 * curve_area - 1).alias("gini"),
    )


def newcomer_retention(
    questions: DataFrame, answers: DataFrame, within_days: int
) -> DataFrame:
    """Compute retention after a user's first question, by that question's year and reception.

    ``reception`` is ``closed``, else ``answered`` if another user answered within 24 hours, else ``ignored``.
    A user is retained if they post on any of the next ``within_days`` days. Users whose retention window
    extends past the forum's latest question date are excluded.
    """
    valid_questions = drop_missing(
        questions.filter(col("question_id").isNotNull()), "user_id", "created_at"
    )
    earliest = F.min(
        struct(
            "created_at",
            "question_id",
            col("closed_on").isNull().alias("open"),
            "created_on",
        )
    )
    first_questions = Checkpoint(
        valid_questions.groupBy("user_id")
        .agg(earliest.alias("first"))
        .select("user_id", "first.*")
        .toDF("asker_id", "asked_at", "question_id", "open", "asked_on")
        .filter(
            date_add("asked_on", within_days)
            <= questions.agg(F.max("created_on")).scalar()
        )
    ).frame

    replies = answers.select("question_id", "user_id", "created_at")
    answered_askers = (
        grid_join(
            replies,
            first_questions,
            find_hot_keys(replies, "question_id"),
            find_hot_keys(first_questions, "question_id"),
        )
        .filter(seconds_between("asked_at", "created_at").between(0, 86_400))
        .filter(~col("user_id").eqNullSafe(col("asker_id")))
        .groupBy("asker_id")
        .agg(lit(True).alias("answered"))
    )
    active_days = drop_missing(
        union_posts(questions, answers), "user_id", "created_on"
    ).select("user_id", "created_on")
    in_window = datediff("created_on", "asked_on").between(1, within_days)
    retained = first_questions.join(
        active_days.distinct(),
        (col("user_id") == col("asker_id")) & in_window,
        "left_semi",
    )

    reception = (
        when(~col("open"), "closed")
        .when(col("answered"), "answered")
        .otherwise("ignored")
    )
    return (
        first_questions.join(answered_askers, "asker_id", "left")
        .join(
            retained.select("asker_id", lit(True).alias("returned")), "asker_id", "left"
        )
        .groupBy(year("asked_on").alias("year"), reception.alias("reception"))
        .agg(count("*").alias("askers"), count("returned").alias("returned"))
        .withColumn("return_share", col("returned") / col("askers"))
    )


def _aggregate_by_user_day(posts: DataFrame) -> DataFrame:
    is_question = col("post_type") == "question"
    return posts.groupBy("user_id", col("created_on").alias("day")).agg(
        count_if(is_question).alias("questions"),
        count_if(~is_question).alias("answers"),
        total(when(is_question, col("score"))).alias("question_score"),
        total(when(~is_question, col("score"))).alias("answer_score"),
    )


def _build_sum_columns(column_names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in column_names]
