"""Tests for vectorised word hashing against plain string tokenization."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from askmill.llm.words import split_normalized_words, split_words
from tests.llm.corpus import tokenize

TEXTS = st.lists(st.none() | st.text("aaaAbbé\x00  \t\n\x0c", max_size=60), max_size=8)


@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    assert [end - start for start, end in pairwise(tokenized.bounds)] == [
        len(tokenize(text)) for text in texts
    ]
    words = [word for text in texts for word in tokenize(text)]
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_hash_depends_on_every_byte_of_long_word():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


def test_normalized_words_ignore_case_and_punctuation():
    plain, punctuated = (
        split_normalized_words(pa.array([text]))
        for text in ("ça va très bien", "«ÇA va—“Très” BIEN?!»")
    )
    assert plain.hashes().tolist() == punctuated.hashes().tolist()
