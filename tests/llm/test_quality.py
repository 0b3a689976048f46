"""Tests for the quality classifier on held-out documents."""

import zlib

import numpy as np

from askmill.llm.jobs import quality_scores, read_table
from askmill.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.support import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"


def generate_mixed_quality_text(seed):
    """Generate text, corrupting it in one of three ways for every fourth seed."""
    words = generate_text(seed, 20 + seed % 100).split()
    corrupted_texts = {
        0: " | ".join(words),
        4: "!! ".join(words).upper(),
        8: " ".join(words[:1] * len(words)),
    }
    return corrupted_texts.get(seed % 12, " ".join(words))


def test_held_out_accuracy_on_sample_data(spark, sample):
    scored_rows = (
        quality_scores(spark, sample)
        .join(read_table(spark, sample, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_trains_on_capped_sample_and_scores_edge_case_rows(spark):
    rows = [
        (n, generate_mixed_quality_text(n), "web") for n in range(2400)
    ] + make_edge_case_documents(5000)
    labels = [(n, int(n % 4 > 0)) for n in range(2000)] + [
        (None, 1),
        (2001, None),
        (2002, 7),
        (1, 1),
    ]
    docs_df = table(spark, rows)
    labels = table(spark, labels, LABEL_SCHEMA)
    config = TrainingConfig(max_examples=1200)
    model = train_quality_model(docs_df, labels, config)
    assert model.examples == 1200
    assert np.allclose(
        model.weights,
        train_quality_model(docs_df.repartition(5), labels, config).weights,
    )

    scored_rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[5000] == scores[5001] == scores[5002]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    held_out_df = filtered_df.filter("doc_id BETWEEN 2000 AND 2399").select("doc_id")
    assert_rows(held_out_df, [(n,) for n in range(2000, 2400) if n % 4])
    assert score_quality(table(spark, []), model).isEmpty()


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = table(spark, [(1, "some text", None)])
    model = train_quality_model(docs_df, table(spark, [], LABEL_SCHEMA))
    assert_rows(score_quality(docs_df, model), [(1, 0.5, 0)])
    assert drop_low_quality(docs_df, model).count() == 1
