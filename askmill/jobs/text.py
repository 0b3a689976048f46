"""Text analysis jobs for language mentions, links and other terms in question bodies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.terms import LANGUAGES
from askmill.functions.text import (
    PythonExtractor,
    extract_error_names,
    python_extractor,
)
from askmill.plans import languages, links, text
from askmill.plans.engagement import WELL_ANSWERED_OVER
from askmill.sources.forum import Forum, Source


def language_mentions(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Count mentions of each programming language in question bodies."""
    return languages.language_mentions(Forum(spark, source).questions(), terms)


def language_mentions_whole_word(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Count whole-word language mentions, excluding substring matches such as Good and NoSQL."""
    return languages.whole_word_mentions(Forum(spark, source).questions(), terms)


def dictionary_term_mentions(spark: SparkSession, source: str | Source) -> DataFrame:
    """Count mentions of each term in the ordered lookup table of languages and tools."""
    forum = Forum(spark, source)
    return languages.dictionary_mentions(forum.questions(), forum.raw("mention_terms"))


def language_monthly_trend(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Compute each language's monthly share of questions."""
    return languages.monthly_trend(Forum(spark, source).questions(), terms)


def language_pairs(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Measure the co-occurrence of language pairs in questions."""
    return languages.language_pairs(Forum(spark, source).questions(), terms)


def language_top_domains(
    spark: SparkSession,
    source: str | Source,
    *,
    top: int = 5,
    terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Find the most frequently linked domains in each language's questions."""
    return languages.top_domains(Forum(spark, source).questions(), top, terms)


def language_outcomes(
    spark: SparkSession,
    source: str | Source,
    *,
    more_than: int = WELL_ANSWERED_OVER,
    terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Compare languages by how often their questions are answered, well answered or closed."""
    forum = Forum(spark, source)
    return languages.question_outcomes(
        forum.questions(), forum.answers(), more_than, terms
    )


def language_top_answerers(
    spark: SparkSession,
    source: str | Source,
    *,
    top: int = 10,
    terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return the top users by total answer score for each language."""
    forum = Forum(spark, source)
    return languages.top_answerers(forum.questions(), forum.answers(), top, terms)


def language_migration(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Compute year-over-year retention and migration of askers between languages."""
    return languages.migration(Forum(spark, source).questions(), terms)


def domain_counts(spark: SparkSession, source: str | Source) -> DataFrame:
    """Count links per domain in question bodies, sorted by descending count."""
    return links.domain_counts(Forum(spark, source).questions())


def top_domains(
    spark: SparkSession, source: str | Source, *, top: int = links.TOP_DOMAINS
) -> DataFrame:
    """Rank the domains most often linked from question bodies."""
    return links.top_domains(Forum(spark, source).questions(), top)


def domain_lookup(spark: SparkSession, source: str | Source) -> DataFrame:
    """Count links to each watched domain."""
    forum = Forum(spark, source)
    return links.domain_lookup(forum.questions(), forum.raw("watched_domains"))


def host_counts(spark: SparkSession, source: str | Source) -> DataFrame:
    """Rank linked hosts after normalising case and stripping markup and ports."""
    return links.host_counts(Forum(spark, source).questions())


def frequent_domain_sets(
    spark: SparkSession,
    source: str | Source,
    *,
    min_questions: int = 3,
    min_support: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of two or three domains linked from the same question."""
    return links.frequent_domain_sets(
        Forum(spark, source).questions(), min_questions, min_support
    )


def question_matches(
    spark: SparkSession, source: str | Source, *, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """List every language mention and linked domain in each question, in order of appearance."""
    return text.question_matches(Forum(spark, source).questions(), terms)


def custom_extractor_counts(
    spark: SparkSession,
    source: str | Source,
    *,
    extractor: PythonExtractor | None = None
) -> DataFrame:
    """Count matches from a custom extractor (string to list of strings), or error names by default."""
    extract = extract_error_names if extractor is None else python_extractor(extractor)
    return text.extractor_counts(Forum(spark, source).questions(), extract)


def preview_questions(
    spark: SparkSession, source: str | Source, *, top: int = 20, width: int = 20
) -> DataFrame:
    """Preview the highest-scoring questions, truncating long text."""
    return text.preview(Forum(spark, source).questions(), top, width)
