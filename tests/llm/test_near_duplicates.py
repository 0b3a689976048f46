"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from unittest.mock import patch

import numpy as np

from askmill.llm import linking
from askmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    replace_random_words,
    generate_text,
    table,
    tokenize,
)
from tests.support import assert_rows, collect_rows


def shingles(text, shingle_size):
    words = tokenize(text)
    return {
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def expected_groups(rows, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text, _ in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(
        (
            doc_id
            for doc_id in shingle_sets
            if doc_id is not None and shingle_sets[doc_id]
        ),
        2,
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            100 * overlap
            >= 80 * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            and right not in groups[left]
        ):
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _, _ in rows
    ]


def test_matches_brute_force_for_large_groups_chains_and_shared_passages(
    spark, as_if_large
):
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        replace_random_words(generate_text("popular", 120), n % 12 / 100, n)
        for n in range(200)
    ]
    texts += [
        replace_random_words(
            replace_random_words(generate_text("popular", 120), 0.12, f"sect {n % 5}"),
            0.02,
            n,
        )
        for n in range(40)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(n, n)}" for n in range(80)
    ]
    texts += [
        " ".join(unique_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [
        generate_text("copied", 50).upper(),
        generate_text("copied", 50).replace(" ", "\n"),
    ] * 40
    texts += [
        replace_random_words(generate_text(n // 2, 20 + n // 2), 0.03, n)
        for n in range(200)
    ]
    texts += ["a b c d e", "a b c d e f", "k l m n", "k l m n o"]
    rows = [
        (n * 37 % 641, text, "web") for n, text in enumerate(texts)
    ] + make_edge_case_documents(1000)
    with patch.object(linking, "CHUNK_MEMBERS", 12):
        assert_rows(
            group_near_duplicates(
                table(spark, rows), SimilarityConfig(shingle_words=2)
            ),
            expected_groups(rows, 2),
        )


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (n, replace_random_words(generate_text(n % 20, 150), 0.01, n), "web")
        for n in range(60)
    ] + make_edge_case_documents(1000)
    docs_df = table(spark, rows)
    expected_ids = {
        doc_id
        for doc_id, _, _, is_representative in expected_groups(rows, 5)
        if is_representative
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and len(expected_ids) < 60
    assert_rows(
        deduplicated_df,
        {row for row in collect_rows(docs_df) if row[0] in expected_ids},
    )


def test_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).isEmpty()


def test_similar_group_members_need_one_comparison_each(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def always_similar(values, bounds, cells):
        def compare(left, right):
            comparison_count.add(len(right))
            return np.ones(len(right), bool)

        return compare

    members_df = spark.range(5000).selectExpr(
        "0L AS group", "id", "1 AS size", "0 AS rank"
    )
    clusters_df = linking.cluster_groups(
        members_df, members_df.selectExpr("id", "array(id) AS values"), always_similar
    )
    assert_rows(clusters_df.distinct(), [(0, n) for n in range(5000)])
    assert comparison_count.value == 4999
