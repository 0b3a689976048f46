"""Count the items in an array column, with partial aggregation in each task before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
)


def count_items(
    df: DataFrame, items: Column, item_col: str, count_col: str
) -> DataFrame:
    """Count the occurrences of each item, returning columns named ``item_col`` and ``count_col``."""
    return (
        df.select(explode(items).alias(item_col))
        .groupBy(item_col)
        .agg(count("*").alias(count_col))
    )


def count_items_and_rows(
    df: DataFrame,
    items: Column,
    item_col: str,
    count_col: str,
    row_count_col: str,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Count each item's occurrences and the rows that contain it, within each ``by`` group.

    Every row emits its distinct items followed by all its items, so no row id or second shuffle is needed.
    """
    arrays = df.select(*by, items.alias("_all")).withColumn(
        "_distinct", array_distinct("_all")
    )
    combined = arrays.select(
        *by,
        size("_distinct").alias("_kinds"),
        concat("_distinct", "_all").alias("_items")
    )
    in_distinct_prefix = col("_position") < col("_kinds")
    return (
        combined.select(
            *by, "_kinds", posexplode_outer("_items").alias("_position", item_col)
        )
        .filter(col("_position").isNotNull())
        .groupBy(*by, item_col)
        .agg(
            count_if(~in_distinct_prefix).alias(count_col),
            count_if(in_distinct_prefix).alias(row_count_col),
        )
    )


def explode_ordered_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Return one row per pair of elements in ``array_col``, in array order. Use only on arrays of bounded size."""
    other_cols = [name for name in df.columns if name != array_col]
    return df.select(
        "*", posexplode_outer(array_col).alias("_position", first_col)
    ).select(
        *other_cols,
        first_col,
        explode(F.slice(array_col, col("_position") + 2, size(array_col))).alias(
            second_col
        )
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))
