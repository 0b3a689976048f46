"""User scores over time.

A post's entire score is attributed to its creation date. Posts are aggregated by user and day before any window
function runs, so even the most active account contributes at most one row per calendar day to a task.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    desc,
    explode_outer,
    lit,
    struct,
    trunc,
    unix_date,
    when,
    window,
)

from askmill.functions.fields import parse_day_first_date, parse_user_id
from askmill.operators.cleaning import block_filter_pushdown, drop_missing
from askmill.operators.counting import total
from askmill.operators.ordered import top_per_group
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.scratch import Checkpoint

# The standard score report's date range (day-month-year), its users, and the users tracked daily.
RANGE_START = "01-01-2008"
RANGE_END = "01-01-2009"
WATCHED_USERS = (1580, 4101, 18051, 18866, 2376109)
FOLLOWED_USERS = (26, 83)


def filter_by_users(posts: DataFrame, user_ids: Sequence[int]) -> DataFrame:
    """Filter posts to the given user ids."""
    return posts.filter(col("user_id").isin(list(user_ids)))


def post_scores(posts: DataFrame, keep_anonymous: bool = True) -> DataFrame:
    """Return one score event per post, with its score, date and user."""
    events = posts.select("score", "created_on", "user_id")
    return events if keep_anonymous else drop_missing(events, "user_id")


def dated_scores(posts: DataFrame) -> DataFrame:
    """Select ``user_id``, ``day`` and ``score`` for each post with a creation date."""
    return drop_missing(posts, "created_on").select(
        "user_id", col("created_on").alias("day"), "score"
    )


def sum_by_day(scores: DataFrame) -> DataFrame:
    """Aggregate :func:`dated_scores` by user and day. Anonymous posts are grouped under a null user id."""
    return scores.groupBy("user_id", "day").agg(
        count("*").alias("posts"), F.sum("score").alias("total_score")
    )


def daily_user_score(posts: DataFrame) -> DataFrame:
    """Sum each user's score per active day, sorted by day and then user."""
    return sum_by_day(dated_scores(posts)).drop("posts").orderBy("day", "user_id")


def user_score_in_range(posts: DataFrame, start: date, end: date) -> DataFrame:
    """Sum scores per user from ``start`` to ``end`` inclusive, sorted by user. Users with no posts in range are omitted."""
    return (
        block_filter_pushdown(posts, "created_on")
        .filter(col("created_on").between(start, end))
        .groupBy("user_id")
        .agg(F.sum("score").alias("total_score"))
        .orderBy("user_id")
    )


def window_scores(posts: DataFrame, window_duration: str) -> DataFrame:
    """Aggregate each user's post count and score in tumbling windows aligned to 1970-01-01 00:00 UTC."""
    return (
        drop_missing(posts, "created_at")
        .groupBy(window("created_at", window_duration), "user_id")
        .agg(count("*").alias("posts"), F.sum("score").alias("total_score"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "user_id",
            "posts",
            "total_score",
        )
    )


def running_score(posts: DataFrame) -> DataFrame:
    """Compute each user's daily, cumulative and rolling 30-calendar-day score through each active day."""
    user_window = Window.partitionBy("user_id").orderBy("day_number")
    return (
        drop_missing(posts, "user_id", "created_on")
        .groupBy("user_id", col("created_on").alias("day"))
        .agg(total("score").alias("day_score"))
        .withColumn("day_number", unix_date("day"))
        .select(
            "user_id",
            "day",
            "day_score",
            F.sum("day_score").over(user_window).alias("running_score"),
            F.sum("day_score")
            .over(user_window.rangeBetween(-29, 0))
            .alias("score_30_days"),
        )
    )


def monthly_leaderboard(posts: DataFrame, top_n: int) -> DataFrame:
    """Return each month's highest-scoring users, with their rank among all users in the previous month.

    To avoid sorting an entire month, the previous rank is computed as one plus the number of higher-ranked users.
    The broadcast sides hold ``top_n`` rows per calendar month.
    """
    monthly_totals = Checkpoint(
        drop_missing(posts, "user_id", "created_on")
        .groupBy(trunc("created_on", "month").alias("month"), "user_id")
        .agg(total("score").alias("total_score"))
    ).frame
    leaders = top_per_group(
        monthly_totals, ["month"], [desc("total_score"), "user_id"], top_n
    )
    lookup_keys = leaders.select(add_months("month", -1).alias("month"), "user_id")
    prev_scores = monthly_totals.join(
        broadcast(lookup_keys), ["month", "user_id"]
    ).toDF("month", "leader", "leader_score")
    ranks_higher = struct(-col("total_score"), "user_id") < struct(
        -col("leader_score"), "leader"
    )
    prev_ranks = (
        monthly_totals.join(broadcast(prev_scores), "month")
        .groupBy(add_months("month", 1).alias("month"), col("leader").alias("user_id"))
        .agg((count_if(ranks_higher) + 1).cast("int").alias("previous_place"))
    )
    return leaders.join(prev_ranks, ["month", "user_id"], "left").select(
        "month", "place", "user_id", "total_score", "previous_place"
    )


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse score requests into typed columns and set ``status`` to ``bad_bounds``, ``bad_user`` or ``ok``."""
    status = (
        when(col("start_day").isNull() | col("end_day").isNull(), "bad_bounds")
        .when(col("user_id").isNull(), "bad_user")
        .otherwise("ok")
    )
    parsed_requests = raw_requests.select(
        "request_id",
        parse_user_id(col("owneruserid")).alias("user_id"),
        parse_day_first_date(col("start_text")).alias("start_day"),
        parse_day_first_date(col("end_text")).alias("end_day"),
    )
    return block_filter_pushdown(
        parsed_requests, "user_id", "start_day", "end_day"
    ).withColumn("status", status)


def request_totals(questions: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the question count and total score for each parsed request's user and date range.

    A range join would pair every request for a highly active user with all that user's questions. Prefix sums need
    only two lookups per request: the running total on the end date minus that on the day before the start date.
    """
    start, end = col("start_day"), col("end_day")
    is_ok = col("status") == "ok"
    bound_signs = when(
        is_ok & (start <= end), create_map(date_sub(start, 1), lit(-1), end, lit(1))
    )
    bounds = requests.select("*", explode_outer(bound_signs).alias("day", "sign"))

    measures = {
        "questions": lit(1),
        "scored": col("score").isNotNull().cast("int"),
        "points": col("score"),
    }
    events = drop_missing(questions, "user_id", "created_on").select(
        "user_id",
        col("created_on").alias("day"),
        *(value.alias(name) for name, value in measures.items())
    )
    lookup_days = bounds.select("user_id", "day", lit(True).alias("asked")).dropna()
    cumulative_window = Window.partitionBy("user_id").orderBy("day")
    running_totals = (
        events.unionByName(lookup_days, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.max("asked").alias("asked"),
            *(total(name).alias(name) for name in measures)
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .filter("asked")
    )
    range_totals = {name: total(col(name) * col("sign")) for name in measures}
    return (
        salted_join(
            bounds, running_totals, find_hot_keys(bounds, "user_id", "day"), "left"
        )
        .groupBy(requests.columns)
        .agg(
            when(is_ok, range_totals["questions"]).alias("questions"),
            when(range_totals["scored"] > 0, range_totals["points"]).alias(
                "total_score"
            ),
        )
    )
