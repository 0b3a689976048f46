"""Skew-aware window functions.

A window processes each group in a single task. Here, rows with hot keys are instead range-partitioned into
blocks, and a per-block summary carries values across block boundaries. The number of blocks is at most the
number of hot keys plus shuffle partitions, so the summary is safe to broadcast. Other keys use a regular window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from askmill.operators.skew import HotKeys, find_hot_keys, salted_join
from askmill.session import get_shuffle_partitions
from askmill.sources.scratch import Checkpoint

BLOCK_COLUMN = "_block"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the window group limit both before and after the shuffle, so a group's task receives at most
    ``top_n`` rows per input partition. Above the optimizer's threshold, a per-shard limit has the same effect.
    """

    def limit_per_group(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= top_n)

    spark = df.sparkSession
    if top_n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        shard = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = limit_per_group(df, [*group_cols, shard]).drop("place")
    return limit_per_group(df, group_cols)


def add_prefix_sums(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add one column per named measure with its sum over the preceding rows of the same ``hot_keys.key``.

    The first row gets 0. Ties in ``order_by`` are broken in an arbitrary but fixed order.
    """
    prefix_sums = _build_prefix_sum_columns(
        Window.partitionBy(*hot_keys.key).orderBy(*order_by), measures
    )
    if not hot_keys:
        return df.withColumns(prefix_sums)
    hot_result = add_blockwise_prefix_sums(
        df.filter(hot_keys.is_hot), hot_keys.key, order_by, measures
    )
    return df.filter(~hot_keys.is_hot).withColumns(prefix_sums).unionByName(hot_result)


def add_blockwise_prefix_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Like :func:`add_prefix_sums`, for rows that all belong to a few hot keys."""
    block_key = [*key_cols, BLOCK_COLUMN]
    blocks = assign_range_blocks(df, key_cols, order_by)
    offsets = (
        blocks.groupBy(block_key)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumns(
            _build_prefix_sum_columns(
                Window.partitionBy(*key_cols).orderBy(BLOCK_COLUMN),
                {n: col(n) for n in measures},
            )
        )
    )
    block_prefix_sums = _build_prefix_sum_columns(
        Window.partitionBy(*block_key).orderBy(*order_by), measures
    )
    result = _join_block_summary(
        blocks, offsets, block_key, struct(*measures)
    ).withColumns(
        {
            name: col("_carried")[name] + prefix_sum
            for name, prefix_sum in block_prefix_sums.items()
        }
    )
    return result.drop(BLOCK_COLUMN, "_carried")


def add_strict_prefix_sums(
    df: DataFrame, hot_keys: HotKeys, order_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`add_prefix_sums` for an integer ``order_col``, but excluding rows tied with the current row."""
    window = (
        Window.partitionBy(*hot_keys.key)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: coalesce(F.sum(measure).over(window), lit(0))
        for name, measure in measures.items()
    }
    if not hot_keys:
        return df.withColumns(prefix_sums)

    hot_df = Checkpoint(df.filter(hot_keys.is_hot)).frame
    tie_sums = hot_df.groupBy(*hot_keys.key, order_col).agg(
        struct(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        ).alias("_tie")
    )
    totals = add_prefix_sums(
        tie_sums, hot_keys, [order_col], {name: col("_tie")[name] for name in measures}
    ).drop("_tie")
    hot_result = salted_join(
        hot_df,
        totals,
        find_hot_keys(hot_df, *hot_keys.key, order_col),
        nulls_match=True,
    )
    return df.filter(~hot_keys.is_hot).withColumns(prefix_sums).unionByName(hot_result)


def add_lag_or_lead(
    df: DataFrame,
    hot_keys: HotKeys,
    order_col: str,
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col`` with the lag of ``value_col`` per ``hot_keys.key``, or the lead if ``following`` is set.

    The result is null if there is no adjacent row. Rows tied on ``order_col`` must have the same ``value_col``.
    """
    shift_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    shifted_value = shift_fn(value_col).over(
        Window.partitionBy(*hot_keys.key).orderBy(order_col)
    )
    if not hot_keys:
        return df.withColumn(output_col, shifted_value)

    block_key = [*hot_keys.key, BLOCK_COLUMN]
    blocks = assign_range_blocks(df.filter(hot_keys.is_hot), hot_keys.key, [order_col])
    boundary_values = blocks.groupBy(block_key).agg(
        boundary_agg(value_col, order_col).alias(value_col)
    )
    adjacent_block_value = shift_fn(value_col).over(
        Window.partitionBy(*hot_keys.key).orderBy(BLOCK_COLUMN)
    )
    block_window = Window.partitionBy(*block_key).orderBy(order_col)
    is_boundary = shift_fn(BLOCK_COLUMN).over(block_window).isNull()
    hot_result = _join_block_summary(
        blocks, boundary_values, block_key, adjacent_block_value
    ).withColumn(
        output_col,
        when(is_boundary, col("_carried")).otherwise(
            shift_fn(value_col).over(block_window)
        ),
    )
    return (
        df.filter(~hot_keys.is_hot)
        .withColumn(output_col, shifted_value)
        .unionByName(hot_result.drop(BLOCK_COLUMN, "_carried"))
    )


def assign_range_blocks(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks, numbered in ``BLOCK_COLUMN``. Ties may span blocks.

    Range boundaries come from sampling, so the result is checkpointed to keep it stable when reused.
    """
    with Checkpoint(df) as checkpointed:
        with_row_ids = checkpointed.withColumn("_row", monotonically_increasing_id())
        partitioned = with_row_ids.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *key_cols, *order_by, "_row"
        )
        return Checkpoint(
            partitioned.withColumn(BLOCK_COLUMN, spark_partition_id()).drop("_row")
        ).frame


def _build_prefix_sum_columns(
    window: WindowSpec, measures: Mapping[str, Column]
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: coalesce(F.sum(measure).over(preceding), lit(0))
        for name, measure in measures.items()
    }


def _join_block_summary(
    blocks: DataFrame, summary: DataFrame, block_key: list[str], summary_expr: Column
) -> DataFrame:
    """Evaluate ``summary_expr`` on ``summary`` and broadcast-join it to each block's rows as ``_carried``."""
    per_block = summary.select(
        struct(*block_key).alias("_block_key"), summary_expr.alias("_carried")
    )
    return blocks.join(
        broadcast(per_block), struct(*block_key) == col("_block_key")
    ).drop("_block_key")
