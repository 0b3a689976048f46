"""Benchmark decontamination: find documents that contain a benchmark item, verbatim or paraphrased.

Candidates come from comparing every document passage with the benchmark passages by cosine similarity in a latent
semantic space. A short excerpt barely affects that similarity, so excerpt-length n-grams are also looked up by hash.
Each candidate is then verified using its longest common subsequence with the item and its coverage of the answer.
The corpus is scanned three times (IDF, SVD and search) and is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from askmill.llm.arrays import positions_in_row, row_indices
from askmill.llm.latent import (
    CHUNK_WORDS,
    Passages,
    TfIdfMatrix,
    Vocabulary,
    compute_idf,
    compute_latent_basis,
    iter_passages,
    hashes_to_terms,
    build_vocabulary,
)
from askmill.llm.steps import checkpoint, wrap_row_in_struct
from askmill.llm.words import ngram_hashes

_MATCHES_TYPE = "array<struct<item_id:long,overlap:double,kind:string>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "overlap": pa.float64(), "kind": pa.string()})
)
_PASSAGE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for matching a document span to a benchmark item. Matching ignores case and punctuation.

    *Overlap* is the fraction of the item covered by its longest common subsequence with the span. Words are weighted
    by IDF, so stop words in the right order contribute little. A span is a ``copy`` if its overlap is at least
    ``copy_overlap``. It is a ``paraphrase`` if its overlap is at least ``paraphrase_overlap`` and it contains at least
    ``answer_share`` of the answer, in any order. Otherwise it is an ``excerpt`` if it shares ``excerpt_words``
    consecutive words with the item.

    Items with fewer than ``min_item_words`` words are skipped because they could match by chance. ``rank`` and
    ``min_cosine`` control candidate generation: a lower threshold finds looser paraphrases but leaves more candidates
    to verify. Excerpts are found regardless of cosine similarity.
    """

    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.6
    excerpt_words: int = 13
    min_item_words: int = 6
    rank: int = 128
    min_cosine: float = 0.3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_chars: int = 500_000,
) -> DataFrame:
    """Return ``doc_id, contaminated, overlap, matches`` for each ``doc_id, text`` row in ``docs``.

    ``benchmark`` has columns ``item_id, text`` and optionally ``answer``. If an item has no answer, the last quarter
    of its text is used instead. ``matches`` is an array of ``item_id, overlap, kind`` sorted by item, and ``overlap``
    is their maximum overlap, or 0 if there are none. The benchmark is searched in shards of about ``shard_chars``
    characters to limit the data sent to each task.

    Null or empty documents and items never match, and long texts are not truncated. IDs are passed through, so they
    may be null or duplicated. Benchmark rows are deduplicated. An empty benchmark produces no matches.
    """
    matched = _with_matches(
        docs.select("doc_id", "text"), benchmark, rules, shard_chars
    )
    return matched.select(
        "row.doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.overlap"), lit(0.0)).alias("overlap"),
        sort_array("matches").alias("matches"),
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_chars: int = 500_000,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return (
        _with_matches(docs, benchmark, rules, shard_chars)
        .filter(size("matches") == 0)
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules, shard_chars: int
) -> DataFrame:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    total_chars = (
        items.agg(F.sum(F.length(concat_ws(" ", "text", "answer")) + 1)).first()[0] or 0
    )
    num_shards = math.ceil(total_chars / shard_chars)
    texts = docs.select("text")
    idf, num_chunks = compute_idf(texts)

    result = wrap_row_in_struct(docs, array().cast(_MATCHES_TYPE).alias("matches"))
    latest_checkpoint = None
    for shard_id in range(num_shards):
        shard = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id)
            .distinct()
            .toArrow()
        )
        shard = shard.filter(
            np.diff(Passages(shard["text"].combine_chunks()).bounds)
            >= max(rules.min_item_words, 1)
        )
        if shard.num_rows:
            queries = Passages(shard["text"].combine_chunks())
            vocabulary = build_vocabulary(queries, idf)
            matcher = _BenchmarkShardMatcher(
                shard,
                vocabulary,
                compute_latent_basis(
                    texts, num_chunks, queries, vocabulary, rules.rank
                ),
                rules,
            )
            result = result.withColumn(
                "matches", concat("matches", matcher.matches_in(col("row.text")))
            )
        if shard_id < num_shards - 1:
            latest_checkpoint, previous_checkpoint = (
                checkpoint(result),
                latest_checkpoint,
            )
            result = latest_checkpoint.frame
            if previous_checkpoint:
                previous_checkpoint.discard()
    return result


class _BenchmarkShardMatcher:
    """Matches batches of texts against one benchmark shard."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: Vocabulary,
        basis: np.ndarray,
        rules: LeakRules,
    ):
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = vocabulary
        self._basis = basis
        self._rules = rules
        self._items, self._answers = (
            Passages(items[name].combine_chunks()) for name in ("text", "answer")
        )
        vectors = TfIdfMatrix(self._items, vocabulary).times(basis)
        # Rescale so a verbatim copy scores about 1, regardless of item length or how much the projection preserves.
        squared_norms = np.maximum((vectors**2).sum(axis=1), 1e-9)
        fill_ratios = np.minimum(
            (np.diff(self._items.bounds)[self._items.owners] - self._items.offsets)
            / (2 * CHUNK_WORDS),
            1,
        )
        self._probes = (vectors.T / (squared_norms * np.sqrt(fill_ratios))).astype(
            np.float32
        )
        self._runs = _NgramIndex(
            self._items, max(rules.excerpt_words, 1), len(vocabulary.idf)
        )

    def matches_in(self, text: Column) -> Column:
        """Return an array column with the best match for each item found in ``text``."""

        @arrow_udf(_MATCHES_TYPE)
        def match_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    matches
                    for passages in iter_passages(texts)
                    for matches in self._matches(passages)
                ],
                _ARROW_MATCHES_TYPE,
            )

        return match_batch(text)

    def _matches(self, passages: Passages) -> list[list[tuple]]:
        best_matches: list[dict[int, tuple[float, str]]] = [
            {} for _ in passages.bounds[1:]
        ]
        for text_idx, item_idx, start in chain(
            self._candidates(passages), self._runs.candidates(passages)
        ):
            words = self._items.words(item_idx)
            margin = 2 * CHUNK_WORDS + len(words) // 4
            match = self._check(
                item_idx,
                passages.words(text_idx)[
                    max(start - margin, 0) : start + len(words) + margin
                ],
            )
            if match:
                best_matches[text_idx][item_idx] = max(
                    match, best_matches[text_idx].get(item_idx, match)
                )
        return [
            [(self._ids[item_idx], *match) for item_idx, match in matches.items()]
            for matches in best_matches
        ]

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, estimated word offset of the item in the text)`` for similar passages."""
        vectors = TfIdfMatrix(passages, self._vocabulary).times(self._basis)
        for batch_start in range(0, len(vectors), _PASSAGE_BATCH_SIZE):
            cosines = (
                vectors[batch_start : batch_start + _PASSAGE_BATCH_SIZE] @ self._probes
            )
            text_rows, item_cols = np.divmod(
                np.flatnonzero(cosines >= self._rules.min_cosine), cosines.shape[1]
            )
            starts = (
                passages.offsets[batch_start + text_rows]
                - self._items.offsets[item_cols]
            )
            yield from set(
                zip(
                    passages.owners[batch_start + text_rows].tolist(),
                    self._items.owners[item_cols].tolist(),
                    starts,
                )
            )

    def _check(self, item_idx: int, span: np.ndarray) -> tuple[float, str] | None:
        """Return ``(overlap, kind)`` if the span matches the item, otherwise None."""
        rules = self._rules
        words = self._items.words(item_idx)
        span_words = set(span.tolist())
        in_span = _membership_mask(words, span_words)
        may_contain_excerpt = bytes([True]) * rules.excerpt_words in in_span.tobytes()
        if (
            self._share(words, in_span) < rules.paraphrase_overlap
            and not may_contain_excerpt
        ):
            return None
        weights = self._weights(words)
        lcs_weight, longest_run = _score_common_subsequence(words, weights, span)
        overlap = round(lcs_weight / weights.sum(), 6)
        answer = (
            self._answers.words(item_idx)
            if len(self._answers.words(item_idx))
            else words[3 * len(words) // 4 :]
        )
        if overlap >= rules.copy_overlap:
            return overlap, "copy"
        if (
            overlap >= rules.paraphrase_overlap
            and self._share(answer, _membership_mask(answer, span_words))
            >= rules.answer_share
        ):
            return overlap, "paraphrase"
        return (overlap, "excerpt") if longest_run >= rules.excerpt_words else None

    def _weights(self, words: np.ndarray) -> np.ndarray:
        return self._vocabulary.idf[hashes_to_terms(words)].astype(np.float64)

    def _share(self, words: np.ndarray, mask: np.ndarray) -> float:
        weights = self._weights(words)
        return weights @ mask / weights.sum()


class _NgramIndex:
    """Index of the items' ``length``-word n-grams, sorted by hash and deduplicated within each item."""

    def __init__(self, items: Passages, length: int, terms: int):
        self._length = length
        item_indices = row_indices(items.bounds)
        positions = positions_in_row(items.bounds)
        ends = np.flatnonzero(positions >= length - 1)
        hashes = ngram_hashes(items.hashes, length)
        pairs = np.column_stack((hashes[ends], item_indices[ends].astype(np.uint64)))
        ends = ends[np.unique(pairs, axis=0, return_index=True)[1]]
        self._hashes = hashes[ends]
        self._owners = item_indices[ends]
        self._places = positions[ends]
        # This prefilter rejects most of a text's n-grams and is faster than a binary search.
        self._is_possible = np.zeros(terms, bool)
        self._is_possible[hashes_to_terms(self._hashes)] = True

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, estimated word offset of the item in the text)`` for shared n-grams."""
        hashes = ngram_hashes(passages.hashes, self._length)
        ends = np.flatnonzero(self._is_possible[hashes_to_terms(hashes)])
        lows, highs = (
            np.searchsorted(self._hashes, hashes[ends], side)
            for side in ("left", "right")
        )
        text_indices = np.searchsorted(passages.bounds, ends, "right") - 1
        positions = ends - passages.bounds[text_indices]
        hits = np.column_stack((text_indices, positions, lows, highs))[
            (lows < highs) & (positions >= self._length - 1)
        ]
        for text_idx, text_hits in groupby(hits.tolist(), key=lambda hit: hit[0]):
            alignments = set()
            for _, position, low, high in text_hits:
                alignments.update(
                    zip(
                        self._owners[low:high].tolist(),
                        (position - self._places[low:high]).tolist(),
                    )
                )
            yield from ((text_idx, item_idx, start) for item_idx, start in alignments)


def _membership_mask(words: np.ndarray, word_set: set[int]) -> np.ndarray:
    return np.array([word in word_set for word in words.tolist()])


def _score_common_subsequence(
    words: np.ndarray, weights: np.ndarray, span: np.ndarray
) -> tuple[float, int]:
    """Return the maximum weight of a common subsequence and the length of the longest contiguous match."""
    scores = np.zeros(len(span) + 1)
    run_lengths = np.zeros(len(span) + 1, np.int64)
    longest_run = 0
    for word, weight in zip(words, weights):
        is_match = span == word
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * is_match)
        )
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        longest_run = max(longest_run, run_lengths.max())
    return scores[-1], longest_run
