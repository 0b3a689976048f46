"""Near-duplicate detection with bottom-k MinHash sketches.

1. A single hash function maps each document's shingles to 64 bits, and the sketch keeps the ``k`` smallest values.
   Documents with identical shingle sets are deduplicated first, so exact duplicates add no further cost.
2. An inverted index on the sketch values groups overlapping sketches. Similar sketches share many values, so each
   document is indexed only under its rarest ones (prefix filtering), which avoids long posting lists for common phrases.
3. Within a posting list, similarity is estimated from the ``k`` smallest values in the union of two sketches.
   Documents whose estimates are not clearly below the threshold form a candidate cluster.
4. Within a candidate cluster, matches are verified using the Jaccard similarity of the full shingle sets.

:mod:`askmill.llm.linking` handles posting lists and clusters of any size without enumerating pairs or truncating.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from askmill.llm.arrays import (
    lengths_to_bounds,
    positions_in_row,
    slices_by_size,
    unique_counts,
    to_lists,
)
from askmill.llm.linking import PairPredicateFactory, cluster_groups
from askmill.llm.steps import (
    checkpoint,
    lookup_join,
    bitmap_semi_join,
    materialize,
    wrap_row_in_struct,
)
from askmill.llm.words import ngram_hashes, mix64, split_words
from askmill.operators.graph import (
    symmetrize_edges,
    connected_components,
    relabel_groups,
)
from askmill.operators.skew import HotKeys, find_hot_keys, salted_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent`` / 100.

    ``miss_rate`` bounds the false negative probability of sketches of ``sketch_size`` values for a pair exactly at
    the threshold. The probability drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6

    @property
    def min_shared(self) -> int:
        """Minimum shared values in a union sketch; a matching pair has fewer with probability at most ``miss_rate``."""
        k, p = self.sketch_size, self.percent / 100
        cdf = accumulate(math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    ``component_id`` is the smallest id in the connected component of matches, and ``kept`` flags that document. Text is
    split on whitespace, with ASCII letters lowercased. Texts shorter than a shingle produce a single shingle, and long
    texts are not truncated. Null or blank texts have no shingles and never match.

    Rows with a null id never match and are always kept. Rows that share an id are treated as one document with the
    union of their matches. Empty input produces empty output.
    """
    docs = docs.select(col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(
        _shingle_documents(docs, config.shingle_words, retained=config.sketch_size)
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND size > 0")
    distinct_sets = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("id").alias("id"),
            any_value("values").alias("values"),
            count("*").alias("count"),
        )
    )
    # The upper 32 bits preserve sort order and collide rarely enough for an estimate.
    truncated_hashes = transform(
        "values", lambda value: shiftright(value, 32).cast("int")
    ).alias("values")
    inverted_index = _build_inverted_index(distinct_sets, config)
    clusters = cluster_groups(
        inverted_index,
        distinct_sets.select("id", truncated_hashes),
        _make_sketch_predicate(config),
    )

    leaders = distinct_sets.filter("count > 1").select(
        "fingerprint", col("id").alias("leader")
    )
    exact_duplicates = lookup_join(
        valid_sketches.select("fingerprint", "id"),
        leaders,
        "fingerprint",
        counts=distinct_sets,
    )
    sizes = sketches.select("id", "size")
    hot_ids = find_hot_keys(docs, "id")
    verified = _verify_candidates(clusters, docs, hot_ids, config)
    edges = verified.union(exact_duplicates.select("leader", "id")).filter(
        "id != leader"
    )
    components = relabel_groups(
        connected_components(symmetrize_edges(edges.toDF("source", "target")))
    )
    grouped = salted_join(
        sizes, components.selectExpr("vertex AS id", "group"), hot_ids, "left"
    )
    component_id = coalesce("group", "id")
    return grouped.select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as kept, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    status_counts = (
        group_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(status_counts.filter("NOT kept OR count > 1"))
    wrapped = wrap_row_in_struct(docs, col("doc_id").cast("long"))
    deduped = lookup_join(wrapped, duplicate_ids, "doc_id", how="left_anti").select(
        "row"
    )
    if not duplicate_ids.filter("kept").isEmpty():
        same_id_rows = lookup_join(
            wrapped, duplicate_ids.filter("kept"), "doc_id", how="left_semi"
        )
        deduped = deduped.union(
            same_id_rows.groupBy("doc_id", "row.text")
            .agg(first("row").alias("row"))
            .select("row")
        )
    return deduped.select("row.*")


def _shingle_documents(
    docs: DataFrame, shingle_words: int, retained: int | None = None
) -> DataFrame:
    """Return each shingle set's ``id``, ``size``, 128-bit ``fingerprint`` and ``retained`` smallest ``values`` (all if None)."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(batch["text"]):
                shingle_sets = _build_shingle_sets(batch["text"][chunk], shingle_words)
                sketches = [values[:retained] for values in shingle_sets]
                yield pa.record_batch(
                    {
                        "id": batch["id"][chunk],
                        "size": [len(values) for values in shingle_sets],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(values) for values in shingle_sets
                        ],
                        "values": to_lists(
                            np.concatenate(sketches),
                            lengths_to_bounds([len(values) for values in sketches]),
                        ),
                    }
                )

    return docs.mapInArrow(
        shingle_batches, "id long, size long, fingerprint binary, values array<long>"
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = split_words(texts)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_words).view(np.int64)
    return [
        (
            unique_counts(shingles[start + shingle_words - 1 : end])[0]
            if end - start >= shingle_words
            else ngram_hashes(hashes[start:end], end - start)[-1:].view(np.int64)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _build_inverted_index(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index each document under its rarest sketch values and return ``group, id, size, rank``.

    Prefix filtering: two sketches that share ``m`` values still share one after each drops its ``m - 1`` most frequent.
    Values unique to one sketch are the rarest and need no posting list. Their count is used as the document's rank,
    since a document with fewer unique values is more representative of its neighbours.
    """
    postings = sketches.select("id", size("values").alias("size"), "values").select(
        "id", "size", explode("values").alias("value")
    )
    with checkpoint(
        postings.groupBy("value").count().filter("count > 1")
    ) as shared_values:
        values_by_frequency = sort_array(collect_list(struct("count", "value")))[
            "value"
        ]
        postings_with_counts = lookup_join(
            postings, shared_values, "value", counts=shared_values
        )
        shared_by_doc = postings_with_counts.groupBy("id", "size").agg(
            values_by_frequency.alias("shared")
        )
        min_overlap = ceil(col("size") * config.min_shared / config.sketch_size)
        prefix = F.slice(
            "shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
        )
        rank = col("size") - size("shared")
        return materialize(
            shared_by_doc.select(
                explode(prefix).alias("group"), "id", "size", rank.alias("rank")
            )
        )


def _verify_candidates(
    clusters: DataFrame, docs: DataFrame, hot_ids: HotKeys, config: SimilarityConfig
) -> DataFrame:
    """Return ``leader, id`` for matches confirmed by exact Jaccard similarity. Only candidates are re-shingled."""
    candidates = materialize(
        clusters.select("leader", explode(array("leader", "id")).alias("id")).distinct()
    )
    texts = bitmap_semi_join(docs, candidates.select("id"), "id", hot_ids).distinct()
    with checkpoint(_shingle_documents(texts, config.shingle_words)) as shingle_sets:
        members = candidates.join(shingle_sets.select("id", "size"), "id").select(
            col("leader").alias("group"),
            "id",
            "size",
            (col("id") != col("leader")).cast("int").alias("rank"),
        )
        return cluster_groups(
            materialize(members),
            shingle_sets.select("id", "values"),
            _make_jaccard_predicate(config),
        )


def _make_sketch_predicate(config: SimilarityConfig) -> PairPredicateFactory:
    """Return a predicate factory that checks whether two sketches share enough of their union's bottom-k values."""
    k = config.sketch_size
    min_shared = config.min_shared
    padding = np.iinfo(np.int32).max

    def build_predicate(values: np.ndarray, bounds: np.ndarray, _cells: np.ndarray):
        sketches = np.full((len(bounds) - 1, k), padding, np.int32)
        sketches[np.arange(k) < np.diff(bounds)[:, None]] = values

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            merged = np.sort(np.hstack((sketches[left], sketches[right])), axis=1)
            is_valid = merged[:, 1:] != padding
            is_duplicate = merged[:, 1:] == merged[:, :-1]
            dense_rank = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int16)
            num_shared = (is_valid & is_duplicate & (dense_rank <= k)).sum(axis=1)
            return num_shared * k >= min_shared * np.minimum(
                dense_rank[:, -1], k
            ).astype(np.int64)

        return is_match

    return build_predicate


def _make_jaccard_predicate(config: SimilarityConfig) -> PairPredicateFactory:
    """Return a predicate factory that checks whether two full shingle sets meet the Jaccard threshold."""

    def build_predicate(values: np.ndarray, bounds: np.ndarray, cells: np.ndarray):
        sizes = np.diff(bounds)
        # Salt the values by cell so that one membership mask can cover the left sets of all cells at once.
        salted_values = values.view(np.uint64) + np.repeat(
            mix64(cells.view(np.uint64)), sizes
        )
        unique_values, codes = np.unique(salted_values, return_inverse=True)

        def gather_codes(rows: np.ndarray) -> np.ndarray:
            return codes[
                np.repeat(bounds[rows], sizes[rows])
                + positions_in_row(lengths_to_bounds(sizes[rows]))
            ]

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            in_left = np.zeros(len(unique_values), bool)
            in_left[gather_codes(np.unique(left))] = True
            overlap = np.add.reduceat(
                in_left[gather_codes(right)],
                lengths_to_bounds(sizes[right])[:-1],
                dtype=np.int64,
            )
            return 100 * overlap >= config.percent * (
                sizes[left] + sizes[right] - overlap
            )

        return is_match

    return build_predicate
