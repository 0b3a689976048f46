"""Tests for matching text against a large dictionary of terms."""

import random
import string
import time

import pyarrow as pa

from askmill.operators.dictionary import match_dictionary
from tests.support import assert_rows


def matches(spark, texts, terms):
    terms_df = spark.createDataFrame(
        pa.table({"term_order": range(len(terms)), "term": terms})
    )
    return match_dictionary(
        spark.createDataFrame(pa.table({"body": texts})).coalesce(1), "body", terms_df
    )


def test_large_dictionary_is_not_rebuilt_per_row(spark):
    rng = random.Random(0)
    terms = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(50_000)]
    start = time.monotonic()
    actual = matches(
        spark, [f"See {term}, not {term[:-1]}." for term in terms[:20_000]], terms
    )
    assert_rows(actual, [([term],) for term in terms[:20_000]])
    assert time.monotonic() - start < 60


def test_match_offsets_handle_text_boundaries_non_bmp_characters_and_long_gaps(spark):
    gap = "-\n" * 100_000
    texts = ["abcb", "😀😀ab😀c", f"{gap}bc{gap}abc{gap}", gap, "", None]
    actual = matches(spark, texts, ["abc", "bc", "b", "😀c", "ab"])
    assert_rows(actual, [(["abc", "b"],), (["ab", "😀c"],), (["bc", "abc"],)])
