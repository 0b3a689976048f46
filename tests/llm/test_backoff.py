"""Tests for Stupid Backoff scoring against a word-by-word reference implementation."""

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from askmill.llm import backoff
from askmill.llm.backoff import score_documents
from tests.llm.corpus import make_edge_case_documents, generate_text, table, tokenize
from tests.support import assert_rows


def count_ngrams(text, order):
    words = tokenize(text)
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def expected_scores(rows, order, corpus=None):
    counts = Counter()
    for _, text, _ in rows if corpus is None else corpus:
        counts.update(count_ngrams(text, order))
    for doc_id, text, _ in rows:
        words = tokenize(text)
        held_out = count_ngrams(text, order) if corpus is None else Counter()
        log_score, backoffs = 0.0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and counts[ngram] == held_out[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            log_score += math.log10(
                (counts[ngram] - held_out[ngram] if ngram else 1)
                / max(counts[ngram[:-1]] - held_out[ngram[:-1]], 1)
            )
        log_score += backoffs * math.log10(0.4)
        yield doc_id, len(words), backoffs, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def test_scores_documents_with_leave_one_out_counts(spark):
    rows = [
        (
            n,
            generate_text(n % 150, 5 + n % 70) + " All rights reserved" * (n % 3),
            "web",
        )
        for n in range(200)
    ]
    rows += make_edge_case_documents(1000)
    assert_rows(
        score_documents(table(spark, rows), block_bytes=10_000),
        expected_scores(rows, 3),
    )


def test_reference_corpus_word_order_has_lowest_perplexity(spark):
    corpus = [(n, generate_text(n, 50), "web") for n in range(20)]
    shuffled_text = " ".join(random.Random(0).sample(generate_text(3, 50).split(), 50))
    rows = [
        (1, generate_text(3, 50), "web"),
        (2, shuffled_text, "web"),
        (3, "wholly unknown words", "web"),
    ]
    expected = list(expected_scores(rows, 2, corpus))
    assert_rows(
        score_documents(table(spark, rows), table(spark, corpus), order=2), expected
    )
    assert expected[0][-1] < expected[1][-1] < expected[2][-1]


@pytest.mark.parametrize(
    "corpus",
    [None, [(0, generate_text(3, 50), "web")], []],
    ids=["others", "corpus", "nothing"],
)
def test_counts_are_complete_when_blocks_span_multiple_bands(
    spark, monkeypatch, corpus
):
    monkeypatch.setattr(backoff, "BLOCKS_PER_BAND", 3)
    rows = [
        (n, f"{generate_text(n % 40, 30)} All rights reserved", "web")
        for n in range(60)
    ] + [(60, None, None)]
    scores = score_documents(
        table(spark, rows),
        None if corpus is None else table(spark, corpus),
        2,
        block_bytes=1000,
    )
    assert_rows(scores, expected_scores(rows, 2, corpus))


def test_large_partition_is_written_in_bounded_row_groups(spark):
    # Synthetic texts of pseudo-random hex digits, 20 MB in a single partition.
    text_expr = "array_join(transform(sequence(1, 60), n -> md5(concat(id, ' ', n))), ' ') AS text"
    blocks = backoff._blocks(
        spark.range(10_000, numPartitions=1).selectExpr("id AS doc_id", text_expr),
        2 << 20,
    )
    file_metadata = [
        pq.read_metadata(uri.removeprefix("file://")) for uri in blocks.inputFiles()
    ]
    sizes = [
        meta.row_group(n).total_byte_size
        for meta in file_metadata
        for n in range(meta.num_row_groups)
    ]
    assert sum(sizes) > 18 << 20 and max(sizes) < 5 << 20


def test_scoring_block_in_slices_preserves_scores(spark):
    rows = [
        (n, generate_text(n % 30, 20 + n) + " " * 40_000, "web") for n in range(60)
    ] + [(60, None, None)]
    assert_rows(
        score_documents(table(spark, rows).coalesce(1)), expected_scores(rows, 3)
    )


def test_handles_empty_input_and_null_text(spark):
    assert score_documents(table(spark, []), order=1).isEmpty()
    assert_rows(
        score_documents(table(spark, [(1, None, None)]), order=2),
        [(1, 0, 0, 0.0, None)],
    )
