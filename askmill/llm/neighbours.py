"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Each shard of vectors is indexed as one sorted array per random projection. In each array, a bucket is centred on the
query's projection, and a vector *collides* if it falls in that bucket. Vectors with enough collisions are verified by
computing their exact distance. The buckets then widen (virtual rehashing) until the nearest vectors found are within
the corresponding search radius. Every combination of shard and query block is searched in a task of bounded size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from askmill.llm.arrays import flatten_list_array
from askmill.llm.steps import materialize
from askmill.operators.ordered import top_per_group

# In units of the search radius. At this width, collision probability drops most sharply with distance.
_BUCKET_HALF_WIDTH = 1.5
_NUM_PROBES = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. ``miss_rate`` roughly bounds the probability that a true neighbour is never verified.

    More ``projections`` make the filter more selective, so fewer vectors are verified. Each rehashing widens the
    buckets by at most a factor of ``growth``. A task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    miss_rate: float = 0.05
    projections: int = 128
    growth: float = 1.25
    shard_rows: int = 8192
    block_rows: int = 16_384
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """Collision threshold that a vector exactly at the search radius meets with probability ``1 - miss_rate``."""
        p = 2 * NormalDist().cdf(_BUCKET_HALF_WIDTH) - 1
        collision_dist = NormalDist(
            self.projections * p, math.sqrt(self.projections * p * (1 - p))
        )
        return math.floor(collision_dist.inv_cdf(self.miss_rate))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest vectors, or all if fewer.

    Both inputs have ``vec_id, embedding``. ``score`` is the exact Euclidean distance in double precision, with ties
    broken by the smaller id. A query never matches its own id and is only compared with vectors of the same dimension.

    Rows are ignored if the id is null, or if the vector is null, all zeros or contains a null or non-finite component.
    Duplicate ids keep their first vector in sort order. The result is empty if either input is empty.
    """
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    num_shards = max(1, math.ceil(vectors.count() / search.shard_rows))
    num_blocks = max(1, math.ceil(queries.count() / search.block_rows))

    def hash_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")

    def replicate(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if shard.num_rows and block.num_rows:
            index = CollisionIndex(*_to_ids_and_matrix(shard.sort_by("vec_id")), search)
            for offset in range(0, block.num_rows, _QUERY_BATCH_SIZE):
                results.append(
                    index.nearest(
                        *_to_ids_and_matrix(block.slice(offset, _QUERY_BATCH_SIZE)), k
                    )
                )
        return pa.concat_tables(results or [_build_result_table([], [], [])])

    tile_cols = ("shard", "block", "length")
    vector_groups = vectors.withColumns(
        {"shard": hash_partition(num_shards), "block": replicate(num_blocks)}
    ).groupBy(*tile_cols)
    query_groups = queries.withColumns(
        {"shard": replicate(num_shards), "block": hash_partition(num_blocks)}
    ).groupBy(*tile_cols)
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    ranked = top_per_group(candidates, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


class CollisionIndex:
    """Index of sorted random projections. Vectors must be sorted by id. ``verified`` counts the candidates verified."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, search: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._growth = search.growth
        self._enough = search.min_collisions
        self._directions = _directions(
            search.projections, vectors.shape[1], search.seed
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._arrays = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)
        self.verified = 0

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return ``query_id, vec_id, score`` for the ``k`` nearest verified vectors of each query."""
        centres = self._directions @ queries.T
        unverified = query_ids[:, None] != self._ids
        top_k = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        radii = np.array([self._first_radius(query) for query in queries])
        active = list(range(len(queries)))
        while active:
            starts = self._search_arrays(
                centres[:, active] - _BUCKET_HALF_WIDTH * radii[active], "left"
            )
            ends = self._search_arrays(
                centres[:, active] + _BUCKET_HALF_WIDTH * radii[active], "right"
            )
            buckets, active = zip(active, starts, ends), []
            for query_idx, start, end in buckets:
                candidates = np.flatnonzero(
                    unverified[query_idx]
                    & (self._colliding(start, end) | (radii[query_idx] == math.inf))
                )
                unverified[query_idx, candidates] = False
                top_k[query_idx] = rows, distances = self._verify(
                    queries[query_idx], candidates, *top_k[query_idx], k
                )
                kth_distance = distances[-1] if len(rows) == k else math.inf
                if kth_distance > radii[query_idx] and unverified[query_idx].any():
                    radii[query_idx] = min(
                        self._growth * radii[query_idx], kth_distance
                    )
                    active.append(query_idx)
        rows, distances = zip(*top_k)
        result_query_ids = np.repeat(
            query_ids, [len(neighbours) for neighbours in rows]
        )
        return _build_result_table(
            result_query_ids, self._ids[np.concatenate(rows)], np.concatenate(distances)
        )

    def _first_radius(self, query: np.ndarray) -> float:
        """Estimate the initial radius from a sample. Overestimates cost extra verification, underestimates extra rehashing."""
        distances = _euclidean_distances(
            self._vectors[:: 1 + len(self._ids) // _NUM_PROBES], query
        )
        return distances[distances > 0].min() / 2 if distances.any() else 1.0

    def _search_arrays(self, values: np.ndarray, side: str) -> np.ndarray:
        positions = [
            np.searchsorted(array, targets, side)
            for array, targets in zip(self._arrays, values)
        ]
        return np.array(positions, self._places.dtype).T

    def _colliding(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of vectors that meet the collision threshold. Positions before a bucket underflow to large values."""
        in_bucket = self._places - starts[:, None] < (ends - starts)[:, None]
        return (
            in_bucket.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(starts)))
            >= self._enough
        )

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        rows: np.ndarray,
        distances: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        rows = np.append(rows, candidates)
        distances = np.append(
            distances, _euclidean_distances(self._vectors[candidates], query)
        )
        nearest = np.lexsort((rows, distances))[:k]
        return rows[nearest], distances[nearest]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )
    valid_vectors = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    deduped = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )
    return materialize(deduped).withColumn("length", size("embedding"))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(table["vec_id"]), flatten_list_array(table["embedding"])[
        0
    ].astype(np.float64).reshape(table.num_rows, -1)


def _directions(count: int, dim: int, seed: int) -> np.ndarray:
    """Return random directions on which a unit vector has variance 1, orthogonalised to stabilise collision counts."""
    rng = np.random.default_rng(seed)
    bases = [
        np.linalg.qr(rng.standard_normal((dim, min(dim, count))))[0].T
        for _ in range(0, count, dim)
    ]
    return math.sqrt(dim) * np.vstack(bases)[:count]


def _euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def _build_result_table(
    query_ids: Sequence[int], ids: Sequence[int], distances: Sequence[float]
) -> pa.Table:
    columns = [
        pa.array(query_ids, pa.int64()),
        pa.array(ids, pa.int64()),
        pa.array(distances, pa.float64()),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])
