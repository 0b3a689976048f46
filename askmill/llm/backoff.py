"""Language-model scoring with stupid backoff (Brants et al., 2007), implemented with joins.

Documents are batched into blocks of a few megabytes. For each n-gram order, every block explodes its texts into
n-gram hashes and pre-aggregates them, so even the most frequent n-gram is emitted once per block. These rows are
partitioned by hash and summed into the count table, which is joined back to them. Each block then scores its documents.

N-grams are packed into arrays, with one row per block and hash partition, and only one order is shuffled at a time.
A frequent n-gram still appears in a row for every block, so blocks are hashed into *bands* of bounded size to limit
skew. Counts are aggregated per band first and joined back per band, so no task processes more than one band's rows.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from askmill.llm.arrays import (
    flatten_list_array,
    positions_in_row,
    row_indices,
    run_bounds,
    slices_by_size,
    unique_counts,
    to_lists,
)
from askmill.llm.steps import materialize
from askmill.llm.words import ngram_hashes, split_words
from askmill.session import fallback_settings, get_shuffle_partitions

BLOCKS_PER_BAND = 8192

_WORDS_PER_PARTITION = 500_000
# In leave-one-out scoring, an n-gram that occurs only once is unseen for the document that contains it.
_MIN_LEAVE_ONE_OUT_COUNT = 2
_PARTITION_BAND_KEY = ("part", "band")
_COUNT_TABLE_SCHEMA = "part long, band long, hashes array<long>, counts array<long>"
# By default Parquet buffers 100 rows before checking their size, and both writer and reader hold them all in memory.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id, n_words, backoffs, log10_score, perplexity`` for each row of ``doc_id, text``.

    A word's score is the relative frequency of the longest seen n-gram ending in it, multiplied by ``backoff`` for
    each longer unseen one. An out-of-vocabulary word backs off once more, to 1 / total word count. ``backoffs``
    counts those steps. N-grams never span documents. Text is tokenized on whitespace, and only A-Z is lowercased.

    Counts come from all texts in ``corpus``. If it is omitted, scoring is leave-one-out: each document is scored
    against all *other* rows of ``docs``, since any text would look fluent when scored on its own n-grams.

    A text that is null or has no words scores 0 with null perplexity. Ids are passed through, so they may be null
    or duplicated, and duplicate documents contribute to each other's counts. A text larger than a block is still
    scored in full. Empty input produces empty output.
    """
    leave_one_out = corpus is None
    blocks = _blocks(docs, block_bytes)
    corpus_blocks = (
        blocks
        if leave_one_out
        else _blocks(corpus.select(lit(0).alias("doc_id"), "text"), block_bytes)
    )
    (n_doc_blocks, n_doc_words), (n_corpus_blocks, n_corpus_words) = (
        _count_blocks_and_words(blocks),
        _count_blocks_and_words(corpus_blocks),
    )
    n_bands = max(1, math.ceil(max(n_doc_blocks, n_corpus_blocks) / BLOCKS_PER_BAND))
    n_partitions = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(max(n_corpus_words, n_doc_words) / _WORDS_PER_PARTITION),
    )

    counts_by_order = []
    for size in range(order, 0, -1):
        ngrams = _partition_ngrams(blocks, size, n_partitions, n_bands)
        corpus_ngrams = (
            None
            if leave_one_out
            else _partition_ngrams(corpus_blocks, size, n_partitions, n_bands)
        )
        counts_by_order.append(
            materialize(_totals(ngrams, corpus_ngrams, n_bands)).withColumn(
                "size", lit(size)
            )
        )

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            block, counts, order, backoff, n_corpus_words, leave_one_out
        )

    texts = blocks.select("block", inline(arrays_zip("doc_ids", "texts"))).toDF(
        "block", "doc_id", "text"
    )
    by_block = texts.groupBy("block").cogroup(
        reduce(DataFrame.union, counts_by_order).groupBy("block")
    )
    scores = by_block.applyInArrow(
        score_block, "doc_id long, n_words long, backoffs long, log10_score double"
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, try_divide(-col("log10_score"), col("n_words")))
    )


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Batch documents into ``block, doc_ids, texts, words`` rows, materialized to keep blocks stable across reads."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch["text"], block_bytes):
                ids, texts = batch["doc_id"][rows], batch["text"][rows]
                to_single_list = partial(pa.ListArray.from_arrays, [0, len(ids)])
                n_words = sum(
                    len(split_words(texts[chunk]).starts)
                    for chunk in slices_by_size(texts)
                )
                yield pa.record_batch(
                    {
                        "doc_ids": to_single_list(ids),
                        "texts": to_single_list(texts),
                        "words": [n_words],
                    }
                )

    schema = "doc_ids array<long>, texts array<string>, words long"
    blocks = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_blocks, schema
    )
    with fallback_settings(docs.sparkSession, _WIDE_ROW_PARQUET_OPTIONS):
        return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _count_blocks_and_words(blocks: DataFrame) -> tuple[int, int]:
    n_blocks, n_words = blocks.agg(count("*"), F.sum("words")).first()
    return n_blocks, n_words or 0


def _partition_ngrams(
    blocks: DataFrame, size: int, n_partitions: int, n_bands: int
) -> DataFrame:
    """Return each block's distinct n-grams as ``part, block, hashes, counts, band``, sorted and split by hash range."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"], batch["texts"]):
                hashes, counts = _count_ngrams(_iter_hashed_slices(texts.values), size)
                partition_ids = ((hashes >> 32) * n_partitions >> 32).view(np.int64)
                bounds = run_bounds(partition_ids)
                yield pa.record_batch(
                    {
                        "part": partition_ids[bounds[:-1]],
                        "block": pa.repeat(block, len(bounds) - 1),
                        "hashes": to_lists(hashes.view(np.int64), bounds),
                        "counts": to_lists(counts.astype(np.int32), bounds),
                    }
                )

    schema = "part long, block long, hashes array<long>, counts array<int>"
    exploded = blocks.select("block", "texts").mapInArrow(explode_ngrams, schema)
    return exploded.withColumn("band", pmod(xxhash64("block"), lit(n_bands)))


def _iter_hashed_slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word hashes and per-text offsets for each slice of ``texts``."""
    for rows in slices_by_size(texts):
        words = split_words(texts[rows])
        yield words.hashes(), words.bounds


def _count_ngrams(
    slices: Iterable[tuple[np.ndarray, np.ndarray]], size: int
) -> tuple[np.ndarray, np.ndarray]:
    ngrams = (
        ngram_hashes(hashes, size)[positions_in_row(bounds) >= size - 1]
        for hashes, bounds in slices
    )
    return unique_counts(np.concatenate(list(ngrams)))


def _totals(
    ngrams: DataFrame, corpus_ngrams: DataFrame | None, n_bands: int
) -> DataFrame:
    """Return ``block, part, counts`` with each n-gram's total in ``corpus_ngrams``, or in ``ngrams`` if None."""
    schema = "block long, part long, counts array<long>"
    if corpus_ngrams is not None:
        table = _build_band_count_tables(ngrams, corpus_ngrams, n_bands, at_least=1)
    elif n_bands > 1:
        table = _build_band_count_tables(
            ngrams, ngrams, n_bands, _MIN_LEAVE_ONE_OUT_COUNT
        )
    else:
        return ngrams.groupBy(*_PARTITION_BAND_KEY).applyInArrow(
            _count_and_join_partition, schema
        )
    return (
        ngrams.groupBy(*_PARTITION_BAND_KEY)
        .cogroup(table.groupBy(*_PARTITION_BAND_KEY))
        .applyInArrow(_join_counts, schema)
    )


def _count_and_join_partition(ngrams: pa.Table) -> pa.Table:
    """Aggregate counts and join them back in a single step. Requires all rows of the hash partition."""
    hashes, bounds = flatten_list_array(ngrams["hashes"])
    inverse = np.unique(hashes, return_inverse=True)[1]
    counts = np.bincount(inverse, flatten_list_array(ngrams["counts"])[0]).astype(
        np.int64
    )
    counts[counts < _MIN_LEAVE_ONE_OUT_COUNT] = 0
    return ngrams.select(["block", "part"]).append_column(
        "counts", to_lists(counts[inverse], bounds)
    )


def _build_band_count_tables(
    query_ngrams: DataFrame, corpus_ngrams: DataFrame, n_bands: int, at_least: int
) -> DataFrame:
    """Build a count table for each band of ``query_ngrams``, with totals taken across all of ``corpus_ngrams``."""
    if n_bands == 1:
        return _build_count_table(corpus_ngrams, _PARTITION_BAND_KEY, at_least)

    def with_totals(subtotals: pa.Table, table: pa.Table) -> pa.Table:
        return subtotals.drop_columns("counts").append_column(
            "counts", _lookup_counts(table, subtotals["hashes"])
        )

    totals = _build_count_table(
        _build_count_table(corpus_ngrams, _PARTITION_BAND_KEY), ("part",), at_least
    )
    cogrouped = (
        _build_count_table(query_ngrams, _PARTITION_BAND_KEY)
        .groupBy("part")
        .cogroup(totals.groupBy("part"))
    )
    return cogrouped.applyInArrow(with_totals, _COUNT_TABLE_SCHEMA)


def _build_count_table(
    ngrams: DataFrame, key: tuple[str, ...], at_least: int = 1
) -> DataFrame:
    """Return one ``part, band, hashes, counts`` row per ``key``, with sorted hashes and any band from that group."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        hashes, inverse = np.unique(
            flatten_list_array(rows["hashes"])[0], return_inverse=True
        )
        counts = np.bincount(inverse, flatten_list_array(rows["counts"])[0]).astype(
            np.int64
        )
        is_frequent = counts >= at_least
        to_single_list = partial(to_lists, bounds=[0, is_frequent.sum()])
        key_columns = {name: rows[name][:1] for name in _PARTITION_BAND_KEY}
        return pa.table(
            {
                **key_columns,
                "hashes": to_single_list(hashes[is_frequent]),
                "counts": to_single_list(counts[is_frequent]),
            }
        )

    return ngrams.groupBy(*key).applyInArrow(sum_counts, _COUNT_TABLE_SCHEMA)


def _join_counts(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    return ngrams.select(["block", "part"]).append_column(
        "counts", _lookup_counts(table, ngrams["hashes"])
    )


def _lookup_counts(table: pa.Table, ngrams: pa.ChunkedArray) -> pa.ListArray:
    """Look up each n-gram of one hash partition in the count table, returning 0 for missing n-grams."""
    query_hashes, bounds = flatten_list_array(ngrams)
    hashes = flatten_list_array(table["hashes"])[0]
    counts = flatten_list_array(table["counts"])[0]
    indices = np.searchsorted(hashes, query_hashes)
    query_counts = np.append(counts, 0)[indices] * (
        np.append(hashes, 0)[indices] == query_hashes
    )
    return to_lists(query_counts, bounds)


def _score_block(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score each document in a block. Relies on counts being in the same order as the block's emitted n-grams."""
    slices = list(_iter_hashed_slices(block["text"]))
    tables = []
    for size in range(1, order + 1):
        counts = ngram_counts.filter(np.asarray(ngram_counts["size"]) == size).sort_by(
            "part"
        )["counts"]
        tables.append((_count_ngrams(slices, size)[0], flatten_list_array(counts)[0]))
    scores = (
        _score_slice(hashes, bounds, tables, backoff, n_corpus_words, leave_one_out)
        for hashes, bounds in slices
    )
    return pa.concat_tables(scores).add_column(0, "doc_id", block["doc_id"])


def _score_slice(
    hashes: np.ndarray,
    bounds: np.ndarray,
    tables: list[tuple],
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score one slice of texts. ``tables`` holds the block's sorted n-grams and their total counts for each order."""
    lengths = np.diff(bounds)
    doc_indices = row_indices(bounds)
    positions = positions_in_row(bounds)
    context_counts = np.maximum(n_corpus_words - leave_one_out * lengths, 1)[
        doc_indices
    ]
    frequency = 1 / context_counts
    backoffs = np.zeros(len(hashes), np.int16)
    for size, (ngrams, totals) in enumerate(tables, start=1):
        has_context = positions >= size - 1
        unique_hashes, inverse = np.unique(
            ngram_hashes(hashes, size)[has_context], return_inverse=True
        )
        counts = np.zeros(len(hashes), np.int64)
        counts[has_context] = totals[np.searchsorted(ngrams, unique_hashes)][inverse]
        if leave_one_out:
            _, pair_inverse, in_doc_counts = np.unique(
                doc_indices[has_context] * len(unique_hashes) + inverse,
                return_inverse=True,
                return_counts=True,
            )
            counts[has_context] -= in_doc_counts[pair_inverse]
        is_seen = counts > 0
        np.divide(counts, context_counts, out=frequency, where=is_seen)
        backoffs = (backoffs + has_context) * ~is_seen
        context_counts = np.maximum(np.roll(counts, 1), 1)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(lengths)).astype(np.float64)

    return pa.table(
        {
            "n_words": lengths,
            "backoffs": sum_per_document(backoffs).astype(np.int64),
            "log10_score": sum_per_document(
                np.log10(frequency) + backoffs * math.log10(backoff)
            ),
        }
    )
