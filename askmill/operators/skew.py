"""Salted joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Most joins here
have an aggregate on one side, which prevents that optimization, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from askmill.session import is_broadcastable, get_shuffle_partitions

SAMPLE_FRACTION = 0.01
# Smaller groups are cheaper to leave unsalted, regardless of their share of the rows.
MIN_HOT_ROWS = 20_000
# Keep salt buckets much smaller than a partition, so that two hashing to the same partition causes little skew.
SALTS_PER_PARTITION = 8

SALT_COLUMN = "_slice"
# Hashing strings would prevent Spark from pruning those columns, and floating-point sums can vary between runs.
_HASHED_TYPES = ("int", "bigint", "date", "timestamp")


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too frequent for a single task. They affect only partitioning, never the result."""

    key_types: Mapping[str, str]
    slices_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    @property
    def key(self) -> list[str]:
        """The key's column names."""
        return list(self.key_types)

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key; never null."""
        return self._hash().isin(list(self.slices_by_hash)) if self else lit(False)

    def spread(self, rows: DataFrame, salt_col: str = SALT_COLUMN) -> DataFrame:
        """Assign each row a salt by hashing its input partition id and its integer, date and timestamp columns.

        Including the partition id distributes exact duplicates too. Unlike a random salt, the hash is
        deterministic across task retries, so no rows are lost or duplicated.
        """
        if not self:
            return rows.withColumn(salt_col, lit(0))
        hash_cols = (
            column for column, data_type in rows.dtypes if data_type in _HASHED_TYPES
        )
        return rows.withColumn(
            salt_col, pmod(F.hash(spark_partition_id(), *hash_cols), self._slices())
        )

    def replicate(self, rows: DataFrame, salt_col: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return rows.withColumn(salt_col, explode(sequence(lit(0), self._slices() - 1)))

    def _hash(self) -> Column:
        return xxhash64(
            *(col(name).cast(data_type) for name, data_type in self.key_types.items())
        )

    def _slices(self) -> Column:
        if not self:
            return lit(1)
        hashes, salt_counts = (
            lit(list(values)) for values in zip(*self.slices_by_hash.items())
        )
        return when(
            self.is_hot, map_from_arrays(hashes, salt_counts)[self._hash()]
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, *key: str) -> HotKeys:
    """Estimate from a sample which keys, including null, exceed half the average partition size.

    Runs one small job on the key columns, unless the input is small enough for a single task. Fewer than
    two keys per shuffle partition can be that frequent, which bounds the rows collected to the driver.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys = rows.select(*key)
    if is_broadcastable(rows):
        return HotKeys(dict(keys.dtypes), {})
    counts = (
        keys.sample(SAMPLE_FRACTION, seed=0)
        .select(xxhash64(*key).alias("hash"))
        .rollup("hash")
        .agg((count("*") / SAMPLE_FRACTION).alias("rows"))
        .filter(col("hash").isNull() | (col("rows") > MIN_HOT_ROWS))
        .orderBy(desc("rows"))
        .take(2 * num_partitions + 1)
    )
    counts_by_hash = dict(counts)
    total = counts_by_hash.pop(None, 0)
    return HotKeys(
        dict(keys.dtypes), _compute_salt_counts(counts_by_hash, total, num_partitions)
    )


def find_hot_keys_from_counts(rows: DataFrame, counts: DataFrame, *key: str) -> HotKeys:
    """Like :func:`find_hot_keys`, but using precomputed counts to avoid rescanning ``rows``.

    ``counts`` is a materialized table with a ``count`` per key. It may omit rare keys.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_types = dict(rows.select(*key).dtypes)
    if is_broadcastable(rows):
        return HotKeys(key_types, {})
    frequent_keys = counts.filter(col("count") > MIN_HOT_ROWS).select(
        xxhash64(*key), "count"
    )
    counts_by_hash = dict(frequent_keys.orderBy(desc("count")).take(2 * num_partitions))
    total = counts.agg(F.sum("count")).first()[0] if counts_by_hash else 0
    return HotKeys(
        key_types, _compute_salt_counts(counts_by_hash, total, num_partitions)
    )


def _compute_salt_counts(
    counts_by_hash: Mapping[int, float], total: float, num_partitions: int
) -> dict[int, int]:
    return {
        key_hash: math.ceil(SALTS_PER_PARTITION * num_partitions * row_count / total)
        for key_hash, row_count in counts_by_hash.items()
        if row_count > max(MIN_HOT_ROWS, total / num_partitions / 2)
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    *,
    also_on: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup`` that has few rows per key, on ``hot_keys.key`` and ``also_on``.

    Without hot keys this is a regular join. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    join_keys = [*hot_keys.key, *also_on]
    if hot_keys:
        rows = hot_keys.spread(rows)
        lookup = hot_keys.replicate(lookup)
        join_keys = [*join_keys, SALT_COLUMN]
    joined = (
        null_safe_join(rows, lookup, join_keys, how)
        if nulls_match
        else rows.join(lookup, join_keys, how)
    )
    return joined.drop(SALT_COLUMN)


def grid_join(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Inner join two possibly skewed DataFrames by pairing every left and right salt bucket of each key."""
    if not right_hot_keys:
        return salted_join(left, right, left_hot_keys)
    left = right_hot_keys.replicate(
        left_hot_keys.spread(left, "_left_slice"), "_right_slice"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.spread(right, "_right_slice"), "_left_slice"
    )
    salt_cols = ["_left_slice", "_right_slice"]
    return left.join(right, left_hot_keys.key + salt_cols).drop(*salt_cols)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
