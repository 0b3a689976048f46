"""TF-IDF passage vectors and latent semantic analysis using a distributed randomised SVD.

Texts are split into chunks of ``CHUNK_WORDS`` words, and each pair of adjacent chunks forms a passage. A term is a
word's hash bucket. Term frequency counts each term at most once per chunk, which limits the effect of repeated words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from askmill.llm.arrays import (
    lengths_to_bounds,
    positions_in_row,
    row_indices,
    run_bounds,
    slices_by_size,
)
from askmill.llm.steps import sum_arrays
from askmill.llm.words import split_normalized_words

CHUNK_WORDS = 16

_TERM_BITS = 20
_PADDING_TERM = 1 << _TERM_BITS
_OVERSAMPLING = 8
_SLICE_BYTES = 1 << 20
# Gather rows in batches small enough to fit in the CPU cache.
_GATHER_BATCH_SIZE = 64


class Passages:
    """A tokenised batch of texts. Passage ``i`` starts at word ``offsets[i]`` of text ``owners[i]``."""

    def __init__(self, texts: pa.Array):
        words = split_normalized_words(texts)
        self.hashes = words.hashes()
        self.bounds = words.bounds
        lengths = np.diff(self.bounds)
        chunk_counts = np.where(lengths > 0, np.maximum(_count_chunks(lengths), 2), 0)
        chunk_bounds = lengths_to_bounds(chunk_counts)
        passage_bounds = lengths_to_bounds(np.maximum(chunk_counts - 1, 0))
        self.strips = _pad_to_chunks(
            hashes_to_terms(self.hashes), self.bounds, chunk_bounds, _PADDING_TERM
        )
        self.strips.sort(axis=1)
        self.strips[:, 1:][self.strips[:, 1:] == self.strips[:, :-1]] = _PADDING_TERM
        self.owners = row_indices(passage_bounds)
        self.offsets = CHUNK_WORDS * positions_in_row(passage_bounds)
        self.first_strips = chunk_bounds[self.owners] + self.offsets // CHUNK_WORDS

    def words(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of the text at ``text_idx``."""
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]


@dataclass(frozen=True)
class Vocabulary:
    """IDF weights for all terms, and the ``terms`` used as matrix columns. The last column is always zero."""

    idf: np.ndarray
    terms: np.ndarray
    column_of: np.ndarray


class TfIdfMatrix:
    """Sparse TF-IDF matrix with one row per passage, L2-normalised and then restricted to the vocabulary's columns."""

    def __init__(self, passages: Passages, vocabulary: Vocabulary):
        self._firsts = passages.first_strips
        self._columns = vocabulary.column_of.take(passages.strips)
        self._weights = vocabulary.idf[vocabulary.terms, None]
        terms = np.sort(
            np.hstack(
                (passages.strips[self._firsts], passages.strips[self._firsts + 1])
            ),
            axis=1,
        )
        squared_idf = vocabulary.idf.take(terms) ** 2
        shared_squared_idf = np.einsum(
            "ij,ij->i", squared_idf[:, 1:], terms[:, 1:] == terms[:, :-1]
        )
        self._lengths = np.sqrt(squared_idf.sum(axis=1) + 2 * shared_squared_idf)[
            :, None
        ]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A @ dense``, where ``A`` is this matrix."""
        by_chunk = _sum_rows(dense * self._weights, self._columns)
        return (by_chunk[self._firsts] + by_chunk[self._firsts + 1]) / self._lengths

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ dense``, where ``A`` is this matrix."""
        by_passage = self.times(dense) / self._lengths
        by_chunk = np.zeros((len(self._columns) + 1, dense.shape[1]), np.float32)
        by_chunk[self._firsts] = by_passage
        by_chunk[self._firsts + 1] += by_passage
        entries = np.flatnonzero(self._columns < len(dense) - 1)
        entries = np.sort(
            (self._columns.ravel()[entries].astype(np.int64) << 32)
            | (entries // CHUNK_WORDS)
        )
        bounds = run_bounds(entries >> 32)
        row_bounds = lengths_to_bounds(_count_chunks(np.diff(bounds)))
        partial_sums = _sum_rows(
            by_chunk,
            _pad_to_chunks(
                entries & 0xFFFFFFFF, bounds, row_bounds, len(self._columns)
            ),
        )
        product = np.zeros_like(dense)
        product[entries[bounds[:-1]] >> 32] = np.add.reduceat(
            partial_sums, row_bounds[:-1]
        )
        return product * self._weights


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term ID (hash bucket)."""
    return (hashes >> (64 - _TERM_BITS)).astype(np.int32)


def iter_passages(texts: pa.Array) -> Iterator[Passages]:
    """Yield the passages of a text column, one slice at a time."""
    return (Passages(texts[rows]) for rows in slices_by_size(texts, _SLICE_BYTES))


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all chunks of the ``text`` column, and the total number of chunks."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        counts = np.zeros(_PADDING_TERM + 1, np.int64)
        num_chunks = 0
        for passages in iter_passages(batch["text"]):
            np.add.at(counts, passages.strips.ravel(), 1)
            num_chunks += len(passages.strips)
        counts[_PADDING_TERM] = num_chunks
        yield counts

    counts = sum_arrays(texts, count_terms, (_PADDING_TERM + 1,))
    idf = np.log1p((counts[_PADDING_TERM] + 1) / (counts + 1)).astype(np.float32)
    idf[_PADDING_TERM] = 0
    return idf, int(counts[_PADDING_TERM])


def build_vocabulary(queries: Passages, idf: np.ndarray) -> Vocabulary:
    """Build a vocabulary from the query passages. Other terms cannot increase cosine similarity with a query."""
    terms = np.union1d(queries.strips, [_PADDING_TERM])
    term_to_column = np.full(_PADDING_TERM + 1, len(terms) - 1, np.int32)
    term_to_column[terms] = np.arange(len(terms))
    return Vocabulary(idf, terms, term_to_column)


def compute_latent_basis(
    texts: DataFrame,
    num_chunks: int,
    queries: Passages,
    vocabulary: Vocabulary,
    rank: int,
) -> np.ndarray:
    """Compute the top right singular vectors of the stacked TF-IDF matrices of ``texts`` and ``queries``.

    Both sets get roughly equal total weight so that the corpus does not dominate the queries. Each task multiplies its
    partial Gram matrix by a random matrix, and the vectors are recovered from the summed sketch (Tropp et al., 2017).
    This takes a single pass over the corpus, and the data collected to the driver does not grow with corpus size.
    """
    shape = (len(vocabulary.terms), rank + _OVERSAMPLING)
    random_matrix = np.random.default_rng(0).standard_normal(shape, np.float32)

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            TfIdfMatrix(passages, vocabulary).gram_times(random_matrix)
            for passages in iter_passages(batch["text"])
        )

    sketch = sum_arrays(texts, sketch_batch, shape) / max(num_chunks, 1)
    sketch += TfIdfMatrix(queries, vocabulary).gram_times(random_matrix) / len(
        queries.strips
    )
    core = random_matrix.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    basis, _, _ = np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return np.ascontiguousarray(basis[:, :rank], np.float32)


def _count_chunks(lengths: np.ndarray) -> np.ndarray:
    return (lengths + CHUNK_WORDS - 1) // CHUNK_WORDS


def _pad_to_chunks(
    values: np.ndarray, bounds: np.ndarray, row_bounds: np.ndarray, fill_value: int
) -> np.ndarray:
    """Split each run of values into its own rows of width ``CHUNK_WORDS``, padded with ``fill_value``."""
    padded = np.full(CHUNK_WORDS * row_bounds[-1], fill_value, np.int32)
    padded[
        np.arange(len(values))
        + np.repeat(CHUNK_WORDS * row_bounds[:-1] - bounds[:-1], np.diff(bounds))
    ] = values
    return padded.reshape(-1, CHUNK_WORDS)


def _sum_rows(dense: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather and sum the rows of ``dense`` selected by each row of ``indices``."""
    sums = np.empty((len(indices), dense.shape[1]), np.float32)
    for start in range(0, len(indices), _GATHER_BATCH_SIZE):
        rows = slice(start, start + _GATHER_BATCH_SIZE)
        dense.take(indices[rows].T, axis=0).sum(axis=0, out=sums[rows])
    return sums
