"""Approximate aggregations using fixed-size, mergeable sketches. Tasks shuffle sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from askmill.functions.links import extract_domains
from askmill.functions.periods import explode_periods, utc_year
from askmill.functions.terms import LANGUAGES
from askmill.operators.cleaning import drop_missing
from askmill.operators.counting import explode_ordered_pairs
from askmill.plans.languages import answers_by_language
from askmill.plans.questions import answer_delays

MONTHLY_SUMMARY_SCHEMA = "month date, posts bigint, users_sketch binary"

# Sketches of 2^15 entries have a standard error of about 0.5%.
_LOG2_SKETCH_SIZE = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Sketches are pre-merged in this many groups, so that no single task merges one from every input partition.
_MERGE_GROUPS = 256


def monthly_poster_summaries(posts: DataFrame) -> DataFrame:
    """Count each month's non-anonymous posts and build a HyperLogLog sketch of their users."""
    return (
        drop_missing(posts, "user_id", "created_on")
        .groupBy(trunc("created_on", "month").alias("month"))
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("user_id", _LOG2_SKETCH_SIZE).alias("users_sketch"),
        )
    )


def distinct_posters(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries into monthly, yearly and all-time post counts and estimated distinct users."""
    return (
        summaries.select("*", explode_periods("month", ("month", "year", "all")))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("posts").alias("posts"),
            hll_sketch_estimate(hll_union_agg("users_sketch")).alias("users"),
        )
    )


def answer_delay_quantiles(
    questions: DataFrame, answers: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the delay from question to answer, by the UTC year of the question."""
    quantiles = percentile_approx(
        "delay_seconds", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        answer_delays(questions, answers)
        .groupBy(utc_year("asked_at").alias("year"))
        .agg(count("*").alias("answers"), quantiles.alias("delay_seconds"))
        .withColumn("percent", lit(list(percents)))
        .select("year", "answers", inline(arrays_zip("percent", "delay_seconds")))
        .select("year", "percent", "answers", "delay_seconds")
    )


def heavy_domains(questions: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every domain with at least ``min_share`` of all links, and none below half that share.

    A single pass builds frequent-items sketches whose size depends only on ``min_share``. Their error is
    less than a tenth of that share, and the threshold is set midway between the two limits.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    capacity = int(100 / min_share)
    top_k = int(2 / min_share)
    return (
        questions.select(explode(extract_domains(col("body"))).alias("domain"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("links"),
            expr(f"approx_top_k_accumulate(domain, {capacity})").alias("sketch"),
        )
        # Grouping by a constant returns no rows, rather than an unusable sketch, when there are no links.
        .groupBy(lit("all"))
        .agg(
            F.sum("links").alias("total_links"),
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
        )
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
                "domain", "links"
            ),
            "total_links",
        )
        .filter(col("links") >= 0.75 * min_share * col("total_links"))
    )


def audience_overlap(
    questions: DataFrame, answers: DataFrame, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Estimate the union and intersection sizes of the answerer sets for each pair of languages.

    Each language's answerers are aggregated into a theta sketch, so only one sketch per term needs to be paired.
    """
    language_sketches = (
        answers_by_language(questions, answers, terms)
        .groupBy("language")
        .agg(theta_sketch_agg("user_id", _LOG2_SKETCH_SIZE).alias("users"))
        .agg(sort_array(collect_list(struct("language", "users"))).alias("audiences"))
    )
    return explode_ordered_pairs(language_sketches, "audiences", "a", "b").select(
        col("a.language").alias("language_a"),
        col("b.language").alias("language_b"),
        theta_sketch_estimate(
            theta_union("a.users", "b.users", _LOG2_SKETCH_SIZE)
        ).alias("either_users"),
        theta_sketch_estimate(theta_intersection("a.users", "b.users")).alias(
            "shared_users"
        ),
    )
