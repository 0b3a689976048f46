"""End-to-end pipeline tests on a corpus that exercises every filtering stage."""

from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from tests.crashes import restart_until_done
from tests.llm.corpus import (
    make_edge_case_documents,
    replace_random_words,
    generate_text,
    table,
)
from tests.support import assert_rows


def write_tables(spark, folder, documents, labels, benchmark):
    table(spark, documents).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    benchmark_text = generate_text("item", 30)
    texts = {n: f"{generate_text(n, 200)}\nAll rights reserved" for n in range(100)}
    # Inject low-quality texts, near-duplicates and a benchmark leak.
    texts |= {
        n: generate_text(n, 200).upper().replace(" ", "!! ") for n in range(100, 130)
    }
    texts |= {
        130: replace_random_words(generate_text(1, 200), 0.005, 0),
        131: generate_text(2, 200),
    }
    texts |= {
        132: f"{generate_text(132, 99)} {benchmark_text} {generate_text(133, 99)}"
    }
    documents = [
        (n, text, f"site {n % 12}") for n, text in texts.items()
    ] + make_edge_case_documents(1001)
    labels = [(n, int(not 100 <= n < 130)) for n in (*range(120), *range(1000, 1009))]
    folder = write_tables(
        spark, tmp_path, documents, labels, [(1, benchmark_text), (2, None)]
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == expected_dtypes
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [set(range(100, 130)), set(), {130, 131}, {132}]

    segments = corpus_pipeline.mix(spark, docs_df, folder).collect()
    total_words = sum(
        len((row.text or "").encode().split()) for row in docs_df.collect()
    )
    assert abs(sum(segment.words for segment in segments) - 1.5 * total_words) < 10
    assert not any("rights" in segment.text for segment in segments)


def test_deduplicates_text_shared_by_all_sources_to_one_document(spark, tmp_path):
    text = f"{generate_text('first', 60)}\n{generate_text('second', 60)}"
    documents = [
        (n, text if n < 20 else generate_text(n, 120), f"site {n % 20}")
        for n in range(40)
    ]
    segments = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents, [], [])
    ).collect()
    assert {segment.doc_id for segment in segments if segment.doc_id < 20} == {0}
    assert text in {segment.text for segment in segments}


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_restart_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(_spark, docs_df, _folder):
            started_stages.append(doc_id)
            # Inject a failure partway through the second stage's first write.
            crash_expr = (
                "raise_error('made-up crash') IS NULL"
                if started_stages == [0, 1]
                else "true"
            )
            return docs_df.filter(
                f"doc_id != {doc_id} AND IF(doc_id = 4, {crash_expr}, true)"
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(n) for n in range(3)]
    )
    folder = write_tables(
        spark, tmp_path, [(n, "text", "web") for n in range(5)], [], []
    )
    result_df, crash_count = restart_until_done(
        lambda: corpus_pipeline.run(spark, folder, output=f"{folder}/stages")
    )
    assert (started_stages, crash_count) == ([0, 1, 1, 2], 1)
    assert_rows(result_df.select("doc_id"), [(3,), (4,)])


def test_run_deletes_only_intermediate_outputs(spark, tmp_path, monkeypatch):
    input_files = []

    def stage(_spark, docs_df, _folder):
        input_files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("unchanged", stage)] * 3)
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [(1, "text", "web")], [], [])
        ).count()
        == 1
    )
    assert [file.exists() for file in input_files] == [True, False, False]
