"""Analyses of links from questions to websites and other questions."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, explode, lit

from askmill.functions.links import (
    QUESTION_URL,
    extract_domains,
    extract_hosts,
    extract_linked_question_ids,
)
from askmill.operators.counting import count_items, count_items_and_rows
from askmill.operators.itemsets import find_frequent_itemsets
from askmill.sources.scratch import Checkpoint

TOP_DOMAINS = 20


def domain_counts(questions: DataFrame) -> DataFrame:
    """Count links per domain, sorted by descending count."""
    return most_linked_first(_count_links_per_domain(questions))


def most_linked_first(counts: DataFrame) -> DataFrame:
    """Sort ``domain, links`` rows by descending link count, breaking ties by domain name."""
    return counts.orderBy(desc("links"), "domain")


def top_domains(questions: DataFrame, top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows of :func:`domain_counts`. Each task keeps a local top N, avoiding a full sort."""
    return domain_counts(questions).limit(top_n)


def domain_lookup(questions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count links to each domain in ``watchlist.domain_name``. Domains with no links are omitted."""
    domains = watchlist.select(col("domain_name").alias("domain"))
    return _count_links_per_domain(questions).join(domains, "domain", "left_semi")


def host_counts(questions: DataFrame) -> DataFrame:
    """Count links and linking question rows per normalized hostname, sorted by descending link count."""
    counts = count_items_and_rows(
        questions, extract_hosts(col("body")), "host", "links", "questions"
    )
    return counts.orderBy(desc("links"), "host")


def frequent_domain_sets(
    questions: DataFrame, min_questions: int, min_support: float
) -> DataFrame:
    """Find pairs and triples of domains that are frequently linked from the same question.

    Each distinct question id is one basket, containing the links from all its rows. ``support`` is relative to
    the number of questions with at least one link.
    """
    basket_items = Checkpoint(
        questions.filter(col("question_id").isNotNull())
        .select(
            col("question_id").alias("basket"),
            explode(extract_domains(col("body"))).alias("item"),
        )
        .distinct()
    ).frame
    basket_count = basket_items.select("basket").distinct().count()
    threshold = max(min_questions, math.ceil(Fraction(str(min_support)) * basket_count))
    return find_frequent_itemsets(basket_items, threshold).select(
        *(col(item_col).alias(f"domain_{item_col}") for item_col in "abc"),
        col("baskets").alias("questions"),
        (col("baskets") / basket_count).alias("support"),
    )


def linked_question_counts(
    questions: DataFrame, question_url: str = QUESTION_URL
) -> DataFrame:
    """For each linked question id, count the other questions that link to it and how many of them are closed.

    Frequently linked questions are the forum's canonical references. ``dead`` flags ids missing from ``questions``.
    """
    inbound_counts = (
        questions.select(
            "question_id",
            "closed_on",
            explode(extract_linked_question_ids(col("body"), question_url)),
        )
        .toDF("source", "closed_on", "question_id")
        .filter("source != question_id")
        .groupBy("question_id", "source")
        .agg(count("closed_on").alias("closings"))
        .groupBy("question_id")
        .agg(
            count("*").alias("linked_from"),
            count_if(col("closings") > 0).alias("from_closed"),
        )
    )
    existing_ids = questions.groupBy("question_id").agg(lit(False).alias("dead"))
    return inbound_counts.join(existing_ids, "question_id", "left").fillna(
        {"dead": True}
    )


def _count_links_per_domain(questions: DataFrame) -> DataFrame:
    return count_items(questions, extract_domains(col("body")), "domain", "links")
