"""Spark helpers shared by several operators: checkpointing, skew-safe lookup joins and array aggregation."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode_outer,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from askmill.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from askmill.session import fallback_settings, get_shuffle_partitions
from askmill.sources.scratch import Checkpoint

BatchToArrays = Callable[[pa.RecordBatch], Iterable[np.ndarray]]

_FAN_IN = 16
_BITMAP_WORDS = 1 << 20
_STEP_SPARK_CONF = {
    # Once a result is written to shared storage, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint(df: DataFrame) -> Checkpoint:
    """Write ``df`` to shared storage and free the executor disk space used to compute it."""
    with fallback_settings(df.sparkSession, _STEP_SPARK_CONF):
        return Checkpoint(df)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a :func:`checkpoint` and return the DataFrame read back from it."""
    return checkpoint(df).frame


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *join_keys: str,
    how: str = "inner",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys to spread them across tasks.

    Pass materialized per-key row ``counts`` to skip the sampling and shuffle needed to detect hot keys.
    """
    hot_keys = (
        find_hot_keys(df, *join_keys)
        if counts is None
        else find_hot_keys_from_counts(df, counts, *join_keys)
    )
    return salted_join(df, lookup_df, hot_keys, how, nulls_match=nulls_match)


def bitmap_semi_join(
    df: DataFrame, keys_df: DataFrame, join_key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the rows of ``df`` whose ``join_key`` is in ``keys_df``. Intended for selective joins on wide rows.

    A bitmap of the key hashes filters out most non-matching rows before the shuffle. Its size is bounded, so it is
    safe to broadcast; more keys mean that more false positives reach the exact join.
    Pass ``hot_keys`` if the hot keys of ``df`` are already known.
    """
    candidates = _filter_by_bitmap(df, keys_df, [join_key], "left_semi")
    return salted_join(
        candidates,
        keys_df,
        find_hot_keys(df, join_key) if hot_keys is None else hot_keys,
        "left_semi",
    )


def bitmap_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left join a wide ``df`` to a materialized ``lookup_df``, avoiding the shuffle for most unmatched rows.

    ``df`` is scanned twice and split using the same bitmap filter as :func:`bitmap_semi_join`.
    """
    candidates, unmatched = (
        _filter_by_bitmap(df, lookup_df, join_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates.join(lookup_df, join_keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _filter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    word = pmod(shiftright(xxhash64(*join_keys), 6), lit(_BITMAP_WORDS))
    bit = pmod(xxhash64(*join_keys), lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit.cast("int"))
    bitmap = keys_df.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    is_bit_set = (word == col("word")) & (col("bits").bitwiseAND(mask) != 0)
    return df.join(broadcast(bitmap), is_bit_set, how)


def wrap_row_in_struct(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` alongside the full row, nested in a ``row`` struct to avoid name collisions. Unpack with ``row.*``."""
    return df.select(struct("*").alias("row"), *columns)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that the optimizer cannot inline it into a lambda, where it would be re-evaluated per element."""
    return explode_outer(F.array(expr))


def sum_arrays(
    df: DataFrame, batch_to_arrays: BatchToArrays, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of the arrays that ``batch_to_arrays`` yields for all batches of ``df``.

    Uses tree aggregation, so the driver collects only one array regardless of the number of tasks.
    """
    partial_sums, num_tasks = _sum_per_task(df, batch_to_arrays), max(
        get_shuffle_partitions(df.sparkSession), _FAN_IN
    )
    while num_tasks > 1:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        partial_sums = _sum_per_task(
            partial_sums.repartition(num_tasks), _decode_totals
        )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums.collect()),
        np.zeros(shape),
    )


def _sum_per_task(df: DataFrame, batch_to_arrays: BatchToArrays) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for array in batch_to_arrays(batch):
                total = (
                    array.astype(np.float64)
                    if total is None
                    else np.add(total, array, out=total)
                )
        if total is not None:
            yield pa.record_batch({"total": [total.tobytes()]})

    return df.mapInArrow(sum_partition, "total binary")


def _decode_totals(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(total.as_buffer()) for total in batch["total"])
