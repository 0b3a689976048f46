"""Tests for source mixing: word targets, proportional scheduling and output text."""

from collections import Counter, defaultdict

import pytest

from askmill.llm.mixing import mix_sources
from tests.llm.corpus import make_edge_case_documents, generate_text, table, tokenize
from tests.support import assert_rows, get_physical_plan, collect_rows, session_settings

SOURCES = ["big", "big", "big", "B", "a", "é", None, "😀", "Ａ"]
ROWS = [(n, generate_text(n, n % 97), SOURCES[n % 9]) for n in range(900)]
ROWS += [
    (900, "only three words", "tiny"),
    (901, None, "void"),
    *make_edge_case_documents(1000),
]
BLOCK_SIZE = 50


def expected_targets():
    word_counts = Counter()
    for _, text, source in ROWS:
        word_counts[source] += len(tokenize(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2.0 * word_counts[source]
            for source in weights
            if words_per_weight * weights[source] > 2 * word_counts[source]
        }
        if not capped_targets:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        table(spark, ROWS), (5, 2, 1), budget=1.5, block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def stream(spark, mix):
    return sorted(
        mix.texts(table(spark, ROWS)).collect(),
        key=lambda segment: (segment.slot, segment.offset),
    )


def test_sources_meet_targets_using_each_document_at_most_twice(mix):
    shares = mix.shares().collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in ROWS
    )
    for row in shares:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert {row.source: row.target for row in shares} == pytest.approx(
        expected_targets()
    )
    assert dict(sampled_words) == pytest.approx(expected_targets(), abs=0.5)


def test_blocks_have_equal_size_and_every_schedule_prefix_is_proportional(stream):
    words_by_slot, source_by_slot = Counter(), {}
    for segment in stream:
        assert (
            segment.offset == words_by_slot[segment.slot]
            and source_by_slot.setdefault(segment.slot, segment.source)
            == segment.source
        )
        words_by_slot[segment.slot] += segment.words
    last_slots = {source: slot for slot, source in source_by_slot.items()}
    assert all(
        word_count == BLOCK_SIZE
        for slot, word_count in words_by_slot.items()
        if slot not in last_slots.values()
    )
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for prefix_length, source in enumerate(source_by_slot.values(), start=1):
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[other]
                - prefix_length * totals[other] / len(source_by_slot)
            )
            <= 5
            for other in totals
        )


def test_segment_text_matches_word_range(stream):
    words_by_doc = {doc_id: tokenize(text) for doc_id, text, _ in ROWS}
    doc_ids_by_epoch = defaultdict(list)
    for segment in stream:
        assert (
            tokenize(segment.text)
            == words_by_doc[segment.doc_id][
                segment.first_word : segment.first_word + segment.words
            ]
        )
        doc_ids_by_epoch[segment.source, segment.epoch].append(segment.doc_id)
    assert (
        sorted(doc_ids_by_epoch["B", 0])
        != doc_ids_by_epoch["B", 0]
        != doc_ids_by_epoch["B", 1]
        != []
    )


def test_mix_is_independent_of_partitioning_and_avoids_python_udfs(
    spark, mix, as_if_large
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "9"}):
        repartitioned_mix = mix_sources(
            table(spark, ROWS[::-1]).repartition(5),
            (5, 2, 1),
            budget=1.5,
            block_words=BLOCK_SIZE,
        )
        assert_rows(
            repartitioned_mix.pieces.drop("row", "identity"),
            collect_rows(mix.pieces.drop("row", "identity")),
        )
    assert not any(
        node in get_physical_plan(repartitioned_mix.shares())
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_named_weights_with_budget_exceeding_source_caps(spark):
    docs_df = table(spark, [(1, "a b", "x"), (2, "c d e", None), (3, "f", "unnamed")])
    shares_df = mix_sources(docs_df, {"x": 1, None: 9}, budget=10).shares()
    assert_rows(
        shares_df.select("doc_id", "target", "taken"),
        [(1, 4.0, 4), (2, 6.0, 6), (3, 0.0, 0)],
    )


def test_empty_input(spark):
    assert mix_sources(table(spark, []), (1,)).shares().isEmpty()
