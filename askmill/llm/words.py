"""Vectorized tokenization and 64-bit word hashing for batches of texts, without creating Python strings."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askmill.llm.arrays import lengths_to_bounds, positions_in_row

# Word regex for Spark's built-in functions: one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    uppercase = string.ascii_uppercase if fold_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


_PRESERVE_CASE_TABLE = _build_translation_table(string.whitespace, fold_case=False)
_LOWER_CASE_TABLE = _build_translation_table(string.whitespace, fold_case=True)
_NORMALIZE_TABLE = _build_translation_table(
    string.whitespace + string.punctuation, fold_case=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` has the words from ``bounds[j]`` to ``bounds[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        if len(long_word_indices):
            num_tail_chunks = (lengths[long_word_indices] - 1) // 8
            bounds = lengths_to_bounds(num_tail_chunks)
            word_indices = np.repeat(long_word_indices, num_tail_chunks)
            byte_offsets = 8 * (positions_in_row(bounds) + 1)
            tail_hashes = hash_chunks(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            )
            hashes[long_word_indices] += np.add.reduceat(tail_hashes, bounds[:-1])
        return hashes


def split_words(texts: pa.Array, lower_case: bool = True) -> TokenizedTexts:
    """Tokenize each text into ``WORD_PATTERN`` matches, lowercasing A-Z by default. Null texts yield no words."""
    return _find_words(
        *_concat_texts(texts, _LOWER_CASE_TABLE if lower_case else _PRESERVE_CASE_TABLE)
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase each text and tokenize on whitespace and punctuation, including typographic marks."""
    data, text_offsets = _concat_texts(pc.utf8_lower(texts), _NORMALIZE_TABLE)
    # In UTF-8, Latin-1 symbols start with C2, general punctuation with E2 80, and CJK punctuation with E3 80.
    symbol_offsets = np.flatnonzero(data == 0xC2)
    punct_offsets = np.flatnonzero(data == 0x80)
    punct_offsets = punct_offsets[np.isin(data[punct_offsets - 1], (0xE2, 0xE3))]
    data[
        np.concatenate(
            (
                symbol_offsets,
                symbol_offsets + 1,
                punct_offsets - 1,
                punct_offsets,
                punct_offsets + 1,
            )
        )
    ] = _SPACE
    return _find_words(data, text_offsets)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each word.

    The first ``n - 1`` values of each text cross a text boundary and must be dropped by the caller.
    """
    ngrams = hashes
    for _ in range(n - 1):
        ngrams = mix64(np.roll(ngrams, 1) * _GOLDEN_GAMMA + hashes)
    return ngrams


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * _MIX64_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX64_MULTIPLIERS[1]
    return values ^ values >> 31


def _concat_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = bytearray(b" ").join([b"", *encoded, b" " * 8]).translate(translation_table)
    return np.frombuffer(data, np.uint8), lengths_to_bounds(
        np.array([len(text) + 1 for text in encoded], np.int64)
    )


def _find_words(data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, text_offsets))
