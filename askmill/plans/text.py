"""Text extraction and previews for individual questions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
)

from askmill.functions.links import extract_domains
from askmill.functions.terms import LANGUAGES, extract_terms
from askmill.functions.text import Extractor, truncate_text
from askmill.operators.counting import count_items

_MAX_PREVIEW_TASKS = 8_192


def question_matches(
    questions: DataFrame, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Extract all languages and domains from each question row, numbered from 1 per ``kind`` in text order."""
    body = col("body")
    matches = create_map(
        lit("language"),
        extract_terms(body, terms),
        lit("domain"),
        extract_domains(body),
    )
    return (
        questions.select("question_id", explode(matches).alias("kind", "matches"))
        .select(
            "question_id", "kind", posexplode("matches").alias("ordinal", "matched")
        )
        .withColumn("ordinal", col("ordinal") + 1)
    )


def extractor_counts(questions: DataFrame, extractor: Extractor) -> DataFrame:
    """Count the occurrences of each item that ``extractor`` finds in question bodies.

    The extractor maps a text column to an array column; ``python_extractor`` builds one from a Python function.
    """
    return count_items(questions, extractor(col("body")), "item", "occurrences")


def preview(questions: DataFrame, top_n: int, width: int) -> DataFrame:
    """Return the highest-scoring question rows, with title and body truncated to ``width`` characters for display.

    A first pass reads only the scores. Filtering on the lowest qualifying score lets the scan skip data pages below it.
    """
    num_scored, min_score = (
        questions.orderBy(desc("score"))
        .limit(top_n)
        .agg(count("score"), F.min("score"))
        .first()
    )
    if num_scored == top_n:
        questions = questions.filter(col("score") >= min_score)
    tie_breakers = (asc_nulls_last(name) for name in ("question_id", "title", "body"))
    # Each task returns its own top rows, bodies included, so coalesce first to cap the task count on large scans.
    candidates = questions.select("question_id", "score", "title", "body").coalesce(
        _MAX_PREVIEW_TASKS
    )
    top_questions = candidates.orderBy(desc("score"), *tie_breakers).limit(top_n)
    return top_questions.withColumns(
        {name: truncate_text(col(name), width) for name in ("title", "body")}
    )
