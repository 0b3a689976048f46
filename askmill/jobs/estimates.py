"""Jobs that compute approximate aggregates using sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.terms import LANGUAGES
from askmill.plans import sketches
from askmill.sources.forum import Forum, Source
from askmill.sources.scratch import new_scratch_path
from askmill.sources.table import Table


def approx_distinct_posters(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct poster counts per month, per year and overall from persisted monthly sketches.

    Sketches are upserted by month, leaving other stored months unchanged, so an incremental run only needs
    the months that have changed.
    """
    sketch_table = Table(
        spark,
        output or new_scratch_path(spark, "posters"),
        sketches.MONTHLY_SUMMARY_SCHEMA,
        ["month"],
    )
    sketch_table.upsert(sketches.monthly_poster_summaries(Forum(spark, source).posts()))
    return sketches.distinct_posters(sketch_table.read())


def approx_answer_delay_quantiles(
    spark: SparkSession, source: str | Source, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the delay between question and answer, per year."""
    forum = Forum(spark, source)
    return sketches.answer_delay_quantiles(forum.questions(), forum.answers(), percents)


def approx_heavy_domains(
    spark: SparkSession, source: str | Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find frequently linked domains (heavy hitters) without tracking a count for every rare domain."""
    return sketches.heavy_domains(Forum(spark, source).questions(), min_share)


def approx_language_audience_overlap(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Estimate how many answerers each pair of languages shares."""
    forum = Forum(spark, source)
    return sketches.audience_overlap(forum.questions(), forum.answers(), terms)
