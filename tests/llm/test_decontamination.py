"""Tests for decontamination with injected leaks, and for its linear algebra against dense matrices."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from askmill.llm.decontamination import LeakRules, drop_leaks, find_leaks
from askmill.llm.latent import (
    Passages,
    TfIdfMatrix,
    compute_idf,
    compute_latent_basis,
    build_vocabulary,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import assert_rows, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
BENCHMARK_TEXTS = [generate_text(f"item {n}", 15 + n % 60) for n in range(300)]
EDGE_CASE_ITEMS = [
    (900, None, None),
    (901, "", None),
    (902, generate_text(0, 3), None),
    (0, BENCHMARK_TEXTS[0], None),
]


def hidden(text, seed):
    return f"{generate_text(seed, 5 + seed % 90)} {text} {generate_text(-seed, 60)}"


def replace_every_fourth_word(text):
    return " ".join(
        f"other{n}" if n % 4 == 1 else word for n, word in enumerate(text.split())
    )


@pytest.fixture(scope="module")
def matches(spark):
    long_item = generate_text("long item", 900)
    question = generate_text("question", 48)
    texts = {n: hidden(item, n) for n, item in enumerate(BENCHMARK_TEXTS)}
    texts |= {1000 + n: generate_text(n, 400) for n in range(600)}
    texts |= {
        2000 + n: hidden(replace_random_words(BENCHMARK_TEXTS[n], 0.1, n), n)
        for n in range(25, 60)
    }
    texts |= {
        3000: hidden(BENCHMARK_TEXTS[7].upper().replace(" ", ",\n"), 1),
        3001: hidden(f"{replace_every_fourth_word(question)} swallow unladen", 2),
        3002: hidden(replace_every_fourth_word(question), 3),
        3003: hidden(" ".join(long_item.split()[400:440]), 4),
        3004: f"{generate_text('very long', 40_000)} {BENCHMARK_TEXTS[1]} {BENCHMARK_TEXTS[2]}",
        3005: hidden(" ".join(reversed(BENCHMARK_TEXTS[50].split())), 5),
        3006: f"{'spam ' * 99}{BENCHMARK_TEXTS[0]}{' spam' * 99}",
    }
    items = [
        *((n, item, None) for n, item in enumerate(BENCHMARK_TEXTS)),
        (500, question, "unladen swallow"),
        (501, long_item, None),
    ]
    docs_df = table(
        spark,
        [
            *((n, text, "web") for n, text in texts.items()),
            *make_edge_case_documents(4001),
        ],
    )
    results = find_leaks(
        docs_df, table(spark, items + EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    ).collect()
    assert len(results) == docs_df.count() and all(
        row.contaminated == bool(row.matches) for row in results
    )
    return {
        row.doc_id: [(match.item_id, match.kind) for match in row.matches]
        for row in results
    }


def test_detects_verbatim_copies_at_any_position(matches):
    assert all(matches[n] == [(n, "copy")] for n in range(len(BENCHMARK_TEXTS)))
    assert matches[3000] == [(7, "copy")]
    assert matches[3004] == [(1, "copy"), (2, "copy")]
    assert matches[3006] == [(0, "copy")]


def test_detects_edited_copies_and_excerpts(matches):
    assert all(
        [item_id for item_id, _ in matches[2000 + n]] == [n] for n in range(25, 60)
    )
    assert matches[3003] == [(501, "excerpt")]


def test_detects_excerpts_only_at_or_above_minimum_length(spark):
    # Surround excerpts of common words with rare words so they barely contribute to cosine similarity.
    common_words = [
        word
        for word, _ in Counter(generate_text("everyday", 5000).split()).most_common(25)
    ]

    def pad_with_rare_words(words, prefix, offset):
        rare_words = [f"{prefix}x{n}" for n in range(60)]
        return " ".join(rare_words[:offset] + words + rare_words[offset:])

    docs = [(-n, generate_text(n, 400), "web") for n in range(1, 50)]
    items = []
    expected = []
    for n in range(100):
        words, length = random.Random(n).sample(common_words, 16), 12 + n % 5
        items.append((n, pad_with_rare_words(words, f"item{n}", 30), None))
        docs.append((n, pad_with_rare_words(words[:length], f"text{n}", n % 61), "web"))
        expected += [(n, n, "excerpt")] * (length >= 13)
    leaks_df = find_leaks(table(spark, docs), table(spark, items, BENCHMARK_SCHEMA))
    assert_rows(
        leaks_df.selectExpr("doc_id", "inline(matches)").drop("overlap"), expected
    )


def test_paraphrase_match_requires_answer(matches):
    assert (matches[3001], matches[3002]) == ([(500, "paraphrase")], [])


def test_does_not_flag_clean_reordered_or_edge_case_documents(matches):
    assert not any(
        matches[n] for n in (*range(1000, 1600), 3005, *range(4000, 4009), None)
    )


def test_drops_leaks_and_preserves_columns_with_sharded_benchmark(spark):
    docs_df = table(
        spark,
        [(n, hidden(BENCHMARK_TEXTS[n], n), "web") for n in range(12)]
        + make_edge_case_documents(100),
    )
    benchmark_df = table(
        spark, [(n, BENCHMARK_TEXTS[n]) for n in range(6)], "item_id long, text string"
    )
    clean_df = drop_leaks(docs_df, benchmark_df, LeakRules(rank=16), shard_chars=500)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df, [row for row in collect_rows(docs_df) if row[0] not in range(6)]
    )


def test_empty_tables(spark):
    assert find_leaks(
        table(spark, []), table(spark, EDGE_CASE_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert_rows(
        find_leaks(table(spark, [(1, "a", None)]), table(spark, [], BENCHMARK_SCHEMA)),
        [(1, False, 0.0, [])],
    )
    assert_rows(
        find_leaks(
            table(spark, [(1, None, None)]),
            table(spark, EDGE_CASE_ITEMS, BENCHMARK_SCHEMA),
        ),
        [(1, False, 0.0, [])],
    )


def test_distributed_svd_matches_dense_singular_vectors(spark):
    texts = [generate_text(n, n) for n in range(120)]
    texts_df = table(spark, [(0, text, None) for text in texts]).select("text")
    idf, strip_count = compute_idf(texts_df)
    corpus = Passages(pa.array(texts))
    benchmark = Passages(pa.array(BENCHMARK_TEXTS[:2]))
    vocabulary = build_vocabulary(benchmark, idf)

    def build_dense_tfidf(passages):
        rows = []
        for start in passages.first_strips:
            terms, counts = np.unique(
                passages.strips[start : start + 2], return_counts=True
            )
            weights = dict(
                zip(terms, counts * idf[terms] / np.linalg.norm(counts * idf[terms]))
            )
            rows.append([weights.get(term, 0) for term in vocabulary.terms])
        return np.array(rows)

    identity = np.eye(len(vocabulary.terms), dtype=np.float32)
    assert np.allclose(
        TfIdfMatrix(corpus, vocabulary).times(identity),
        build_dense_tfidf(corpus),
        atol=1e-6,
    )
    expected_vectors = np.linalg.svd(
        np.vstack(
            (
                build_dense_tfidf(corpus) / strip_count**0.5,
                build_dense_tfidf(benchmark) / len(benchmark.strips) ** 0.5,
            )
        )
    )[2]
    basis = compute_latent_basis(texts_df, strip_count, benchmark, vocabulary, rank=32)
    assert np.allclose(
        np.abs(np.diag(expected_vectors[:4] @ basis[:, :4])), 1, atol=1e-3
    )
