"""Search text for a list of literal terms."""

import os.path
import string
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

# Programming languages that the reports search for, in order of precedence.
LANGUAGES = (
    "Java",
    "Python",
    "C++",
    "C#",
    "Go",
    "Ruby",
    "Javascript",
    "PHP",
    "HTML",
    "CSS",
    "SQL",
)


def extract_terms(
    text: Column, terms: Iterable[str] = LANGUAGES, whole_word: bool = False
) -> Column:
    """Extract all case-sensitive, non-overlapping matches of the terms, from left to right.

    If several terms match at the same position, the first listed takes precedence, so ``Javascript`` counts as
    ``Java``. Terms also match as substrings, so ``Good`` counts as ``Go``. With ``whole_word``, a match must not
    be adjacent to an ASCII letter, digit or underscore, and the longest such match takes precedence.
    """
    return regexp_extract_all(text, lit(build_term_pattern(terms, whole_word)), 0)


def build_term_pattern(terms: Iterable[str], whole_word: bool = False) -> str:
    """Build the Java regex used by :func:`extract_terms`.

    A plain ``a|b|c`` alternation tries every term at every position. This trie-based pattern rejects most positions
    with one check of the first character and factors out common prefixes, so its cost barely grows with more terms.
    """
    words = [term for term in terms if term]
    words = sorted(set(words) if whole_word else _drop_shadowed_terms(words))
    if not words:
        return "(?!)"
    first_chars, branches = [], []
    for group in _group_by_first_char(words):
        first_char = _escape_regex(group[0][0])
        boundary = rf"(?<!\w{first_char})" if whole_word else ""
        first_chars.append(first_char)
        branches.append(
            f"(?<={first_char}){boundary}{_longest_match_pattern([word[1:] for word in group])}"
        )
    return f"[{''.join(first_chars)}](?:{'|'.join(branches)})" + (
        r"(?!\w)" if whole_word else ""
    )


def _drop_shadowed_terms(terms: list[str]) -> set[str]:
    """Drop terms that have an earlier term as a prefix, so the first listed match is always the longest."""
    unshadowed_terms: set[str] = set()
    for term in terms:
        if not any(term[:length] in unshadowed_terms for length in range(1, len(term))):
            unshadowed_terms.add(term)
    return unshadowed_terms


def _longest_match_pattern(words: list[str]) -> str:
    """Build a regex that prefers the longest match among ``words``, which must be sorted and distinct."""
    prefix = os.path.commonprefix(words)
    suffixes = [word[len(prefix) :] for word in words if word != prefix]
    if not suffixes:
        return _escape_regex(prefix)
    branches = "|".join(
        _longest_match_pattern(group) for group in _group_by_first_char(suffixes)
    )
    return f"{_escape_regex(prefix)}(?:{branches})" + ("?" if prefix in words else "")


def _group_by_first_char(words: list[str]) -> Iterator[list[str]]:
    return (list(group) for _, group in groupby(words, key=lambda word: word[0]))


def _escape_regex(text: str) -> str:
    return "".join(f"\\{char}" if char in string.punctuation else char for char in text)
