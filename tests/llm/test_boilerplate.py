"""Tests for cross-site boilerplate removal against exact counts."""

from collections import defaultdict

import pytest

from askmill.llm.boilerplate import (
    drop_boilerplate,
    remove_boilerplate,
    find_cross_site_lines,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import assert_rows, session_settings


def expected_texts(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip()].add(site)
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("options", "min_sites"), [({}, 3), ({"min_sites": 10}, 10)])
def test_removes_lines_by_distinct_site_count_not_frequency(
    spark, as_if_large, options, min_sites
):
    rows = []
    for n in range(300):
        site = n % 30 if n % 3 else 0
        shared_lines = [
            f"shared by sites below {limit}" for limit in range(site + 1, 30)
        ]
        lines = [
            " Accept cookies\r",
            generate_text(n, 8),
            "",
            *shared_lines,
            f"motto of site {site}",
            "Accept cookies",
        ]
        rows.append((n % 290, "\n".join(lines), f"site {site}" if site else None))
    rows += [
        *make_edge_case_documents(1000),
        (None, "Accept cookies\nmine\n" * 20_000, "odd"),
    ]
    assert_rows(
        remove_boilerplate(table(spark, rows), **options),
        expected_texts(rows, min_sites),
    )


def test_removes_only_boilerplate_from_text_duplicated_across_sites(spark):
    duplicate_text = f"{generate_text('first', 20)}\n{generate_text('second', 20)}"
    texts = {n: duplicate_text if n < 40 else generate_text(n, 20) for n in range(60)}
    rows = [
        (n, f"{body}\nAccept cookies", f"site {n % 20}") for n, body in texts.items()
    ]
    assert_rows(
        remove_boilerplate(table(spark, rows)),
        [(n, body, 3 if n < 40 else 2, 1) for n, body in texts.items()],
    )


def test_removes_line_on_three_sites_but_preserves_near_duplicates(spark):
    article = "\n".join(generate_text(f"paragraph {n}", 40) for n in range(5))
    clean_rows = [(n, f"{article} version {n}", f"site {n}") for n in range(20)]
    clean_rows += [
        (n, f"{generate_text(n, 20)}\nOn two sites", f"site {n % 2}")
        for n in range(20, 30)
    ]
    boilerplate_rows = [
        (n, f"{generate_text(n, 20)}\nAll rights reserved.", f"site {n % 3}")
        for n in range(30, 33)
    ]
    expected = [(n, text, text.count("\n") + 1, 0) for n, text, _ in clean_rows]
    expected += [(n, generate_text(n, 20), 2, 1) for n, *_ in boilerplate_rows]
    assert_rows(
        remove_boilerplate(table(spark, clean_rows + boilerplate_rows)), expected
    )


def test_exact_counts_correct_low_precision_sketch_errors(spark):
    lines = spark.range(150, 250).selectExpr(
        "id AS line", "explode(sequence(id * 1000, id * 1001 - 1)) AS site"
    )
    assert_rows(
        find_cross_site_lines(lines, min_sites=200, sketch_bits=6),
        [(n,) for n in range(200, 250)],
    )


def test_preserves_schema_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "Menu\nhé", "a", 7),
        (2, "Menu\n \n", "b", 7),
        (3, "", "c", None),
        (4, None, None, None),
    ]
    docs = table(spark, rows, "doc_id long, text string, source string, n_chars long")
    result = drop_boilerplate(docs, min_sites=2)
    assert result.dtypes == docs.dtypes
    assert_rows(
        result, [(*row, *CONFLICTING_COLUMNS) for row in [(1, "hé", "a", 2), *rows[2:]]]
    )


def test_unchanged_texts_are_not_shuffled(spark, as_if_large):
    rows = [
        (n, generate_text(n, 20) + "\nAccept cookies" * (n < 10), f"site {n % 5}")
        for n in range(500)
    ]
    cleaned = remove_boilerplate(table(spark, rows))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(cleaned.collect()) == [
            (n, generate_text(n, 20), 1 + (n < 10), int(n < 10)) for n in range(500)
        ]

    def count_shuffle_records(node):
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    assert count_shuffle_records(cleaned._jdf.queryExecution().executedPlan()) < 50


def test_handles_empty_input(spark):
    assert remove_boilerplate(table(spark, [])).isEmpty()
