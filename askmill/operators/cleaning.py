"""Parse raw collections into typed posts. All analyses use these functions to read owners and dates."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from askmill.functions.fields import parse_post_date, parse_post_time, parse_user_id

# Above this many users, parsing the owner id is cheaper than one substring search per user.
_MAX_USERS_TO_PUSH_DOWN = 20


def clean_questions(raw: DataFrame, *keep: str) -> DataFrame:
    """Return one typed question per raw row, with the passthrough columns in ``keep`` first.

    Each date is exposed as both a date (``_on``) and a timestamp (``_at``). Spark parses only the columns in use.
    """
    return raw.select(
        *keep,
        col("id").alias("question_id"),
        parse_user_id(col("owneruserid")).alias("user_id"),
        parse_post_date(col("creationdate")).alias("created_on"),
        parse_post_date(col("closeddate")).alias("closed_on"),
        parse_post_time(col("creationdate")).alias("created_at"),
        parse_post_time(col("closeddate")).alias("closed_at"),
        "score",
        "title",
        "body",
    )


def clean_answers(raw: DataFrame, *keep: str) -> DataFrame:
    """Return one typed answer per raw row, with the passthrough columns in ``keep`` first."""
    return raw.select(
        *keep,
        col("id").alias("answer_id"),
        col("parentid").alias("question_id"),
        parse_user_id(col("owneruserid")).alias("user_id"),
        parse_post_date(col("creationdate")).alias("created_on"),
        parse_post_time(col("creationdate")).alias("created_at"),
        "score",
    )


def union_posts(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Union cleaned questions and answers, adding a ``post_type`` column to distinguish them."""
    return questions.withColumn("post_type", lit("question")).unionByName(
        answers.withColumn("post_type", lit("answer")), allowMissingColumns=True
    )


def date_range_prefilter(start: date, end: date) -> Column:
    """Build a predicate that keeps at least the raw posts dated from ``start`` through ``end``.

    Valid timestamp strings sort chronologically. Unlike a filter on the parsed date, this predicate is pushed down
    to the scan, where file statistics let Spark skip data outside the range.
    """
    return col("creationdate").between(
        f"{start.isoformat()}T00:00:00Z", f"{end.isoformat()}T23:59:59Z"
    )


def user_prefilter(user_ids: Sequence[int]) -> Column:
    """Build a pushdown predicate that keeps at least the given users' raw posts, regardless of id padding."""
    if not 0 < len(user_ids) <= _MAX_USERS_TO_PUSH_DOWN:
        return lit(True)
    return reduce(
        or_, (col("owneruserid").contains(str(abs(user_id))) for user_id in user_ids)
    )


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, preventing downstream filters on ``columns`` from recomputing them.

    Spark pushes a filter below a projection by copying the expression, which for parsed text doubles the dominant
    cost of a scan. A filter cannot be pushed through a generator, and this one emits each row exactly once.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(df.columns)


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the parsed ``columns``."""
    return block_filter_pushdown(df, *columns).dropna(subset=list(columns))
