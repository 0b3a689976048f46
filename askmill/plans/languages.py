"""Analyses of programming language mentions in questions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    lit,
    min_by,
    sort_array,
    struct,
    trunc,
    year,
)

from askmill.functions.links import extract_domains
from askmill.functions.periods import month_index
from askmill.functions.terms import LANGUAGES, extract_terms
from askmill.operators.cleaning import drop_missing
from askmill.operators.counting import (
    count_items,
    count_items_and_rows,
    explode_ordered_pairs,
    total,
)
from askmill.operators.dictionary import match_dictionary
from askmill.operators.ordered import top_per_group
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.plans.engagement import WELL_ANSWERED_OVER


def extract_distinct_languages(terms: Sequence[str] = LANGUAGES) -> Column:
    """Return the distinct languages mentioned in ``body``, or an empty array if it is null."""
    return array_distinct(extract_terms(coalesce("body", lit("")), terms))


def question_languages(
    questions: DataFrame, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return one row per question id and language mentioned in any of that question's rows."""
    questions_with_id = questions.filter(col("question_id").isNotNull())
    return questions_with_id.select(
        "question_id", explode(extract_distinct_languages(terms)).alias("language")
    ).distinct()


def answers_by_language(
    questions: DataFrame, answers: DataFrame, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return the user and score of each answer with a user id, once per language its question mentions."""
    valid_answers = drop_missing(
        answers.filter(col("question_id").isNotNull()), "user_id"
    )
    return salted_join(
        valid_answers.select("question_id", "user_id", "score"),
        question_languages(questions, terms),
        find_hot_keys(answers, "question_id"),
    )


def language_mentions(
    questions: DataFrame, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Count mentions of each language in question bodies, including substring matches."""
    return count_items(
        questions, extract_terms(col("body"), terms), "language", "mentions"
    )


def whole_word_mentions(
    questions: DataFrame, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Count whole-word mentions and matching question rows for each language."""
    matches = extract_terms(col("body"), terms, whole_word=True)
    return count_items_and_rows(questions, matches, "language", "mentions", "questions")


def dictionary_mentions(questions: DataFrame, terms: DataFrame) -> DataFrame:
    """Count mentions and matching question rows for each term in the ordered ``terms`` table."""
    matches = match_dictionary(questions, "body", terms)
    return count_items_and_rows(
        matches, col("matches"), "term", "mentions", "questions"
    )


def monthly_trend(questions: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Compute each language's monthly mention count, question row count and share of all question rows.

    A null language is appended to every row as a sentinel. Its count gives the monthly total without a second scan.
    """
    dated_questions = drop_missing(questions, "created_on").withColumn(
        "month", trunc("created_on", "month")
    )
    matches = array_append(extract_terms(coalesce("body", lit("")), terms), lit(None))
    counts = count_items_and_rows(
        dated_questions, matches, "language", "mentions", "questions", by=("month",)
    )
    previous_month_window = (
        Window.partitionBy("language")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return (
        counts.withColumn(
            "share",
            col("questions") / F.max("questions").over(Window.partitionBy("month")),
        )
        .filter(col("language").isNotNull())
        .withColumn(
            "previous_questions",
            coalesce(F.max("questions").over(previous_month_window), lit(0)),
        )
    )


def language_pairs(questions: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Compute the co-occurrence count and lift of each language pair across question rows.

    Rows are pre-aggregated by language set, so pairs are generated from a few distinct sets instead of every row.
    """
    set_counts = questions.groupBy(
        sort_array(extract_distinct_languages(terms)).alias("languages")
    ).count()
    language_counts = (
        set_counts.select(explode_outer("languages").alias("language"), "count")
        .groupBy("language")
        .agg(F.sum("count").alias("rows"))
    )
    pair_counts = (
        explode_ordered_pairs(set_counts, "languages", "language_a", "language_b")
        .groupBy("language_a", "language_b")
        .agg(F.sum("count").alias("questions"))
    )
    lift = (
        col("questions")
        / col("rows_a")
        * set_counts.agg(F.sum("count")).scalar()
        / col("rows_b")
    )
    return (
        pair_counts.join(language_counts.toDF("language_a", "rows_a"), "language_a")
        .join(language_counts.toDF("language_b", "rows_b"), "language_b")
        .select("language_a", "language_b", "questions", lift.alias("lift"))
    )


def top_domains(
    questions: DataFrame, top_n: int, terms: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Return the ``top_n`` most linked domains in the question rows that mention each language."""
    link_counts = (
        questions.filter(col("body").contains("://"))
        .select(
            extract_distinct_languages(terms).alias("languages"),
            extract_domains(col("body")).alias("domains"),
        )
        .select("languages", explode_outer("domains").alias("domain"))
        .select(explode_outer("languages").alias("language"), "domain")
        .dropna()
        .groupBy("language", "domain")
        .agg(count("*").alias("links"))
    )
    ranked = top_per_group(link_counts, ["language"], [desc("links"), "domain"], top_n)
    return ranked.select("language", "place", "domain", "links")


def question_outcomes(
    questions: DataFrame,
    answers: DataFrame,
    more_than: int = WELL_ANSWERED_OVER,
    terms: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Count answered, well-answered and closed questions for each language.

    Questions and answers are counted by distinct id, so duplicate imports do not affect the result.
    """
    per_question = (
        questions.filter(col("question_id").isNotNull())
        .select("question_id", col("closed_on").isNotNull().alias("closed"), "body")
        .select(
            "question_id",
            "closed",
            explode_outer(extract_distinct_languages(terms)).alias("language"),
        )
        .groupBy("question_id")
        .agg(
            collect_set("language").alias("languages"), F.max("closed").alias("closed")
        )
    )
    answer_counts = (
        answers.filter(col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(count_distinct("answer_id").alias("answers"))
    )
    return (
        per_question.join(answer_counts, "question_id", "left")
        .select(explode("languages").alias("language"), "closed", "answers")
        .groupBy("language")
        .agg(
            count("*").alias("questions"),
            count_if(col("answers") > 0).alias("answered"),
            count_if(col("answers") > more_than).alias("well_answered"),
            count_if("closed").alias("closed"),
            (total("answers") / count("*")).alias("mean_answers"),
        )
    )


def top_answerers(
    questions: DataFrame,
    answers: DataFrame,
    top_n: int,
    terms: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Return the ``top_n`` users by total answer score for each language."""
    totals = (
        answers_by_language(questions, answers, terms)
        .groupBy("language", "user_id")
        .agg(count("*").alias("answers"), total("score").alias("total_score"))
    )
    ranked = top_per_group(
        totals, ["language"], [desc("total_score"), "user_id"], top_n
    )
    return ranked.select("language", "place", "user_id", "answers", "total_score")


def migration(questions: DataFrame, terms: Sequence[str] = LANGUAGES) -> DataFrame:
    """Count askers for each year-over-year transition in primary language.

    A user's primary language is the one mentioned in the most of their question rows that year, with ties broken
    by code point order. ``share`` is relative to the users with the same ``from_language`` who asked in both years.
    """
    previous_year_window = (
        Window.partitionBy("user_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        drop_missing(questions, "user_id", "created_on")
        .select(
            "user_id",
            year("created_on").alias("year"),
            explode(extract_distinct_languages(terms)).alias("language"),
        )
        .groupBy("user_id", "year", "language")
        .count()
        .groupBy("user_id", "year")
        .agg(min_by("language", struct(-col("count"), "language")).alias("to_language"))
        .withColumn("from_language", F.max("to_language").over(previous_year_window))
        .filter(col("from_language").isNotNull())
        .groupBy("year", "from_language", "to_language")
        .agg(count("*").alias("users"))
        .withColumn(
            "share",
            col("users")
            / F.sum("users").over(Window.partitionBy("year", "from_language")),
        )
    )
