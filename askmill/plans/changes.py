"""Transformations for the answer change data capture (CDC) feed.

For a given answer, a higher ``change_id`` is newer, regardless of arrival order. A change may be delivered more
than once, and changes without an answer id are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from askmill.operators.ordered import add_lag_or_lead
from askmill.operators.skew import find_hot_keys
from askmill.sources.schemas import ANSWER_COLUMNS


def get_latest_per_id(
    df: DataFrame, value_cols: list[str], order_by: Column
) -> DataFrame:
    """Return ``value_cols`` from the latest row per id. Aggregating avoids sorting a hot id's rows in one task."""
    latest = max_by(struct(*value_cols), order_by).alias("newest")
    return (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(latest)
        .select("id", "newest.*")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per answer, with the raw answer columns, ``change_id`` and ``deleted``."""
    value_cols = [
        *(name for name in ANSWER_COLUMNS if name != "id"),
        "change_id",
        "deleted",
    ]
    return get_latest_per_id(
        changes.withColumn("deleted", _is_delete()), value_cols, col("change_id")
    )


def filter_unapplied_changes(latest_changes: DataFrame, target: DataFrame) -> DataFrame:
    """Keep rows from :func:`get_latest_changes` with a higher ``change_id`` than all ``target`` rows for their id."""
    last_applied = target.groupBy("id").agg(F.max("change_id").alias("last_applied"))
    return (
        latest_changes.join(last_applied, "id", "left")
        .filter(col("last_applied").isNull() | (col("change_id") > col("last_applied")))
        .drop("last_applied")
    )


def score_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each answer's score; ``valid_to`` is null for the current interval.

    Changes that leave the score unchanged, including redeliveries, open no new interval. A delete closes one.
    """
    score = when(~_is_delete(), col("score")).alias("score")
    states = changes.filter(col("id").isNotNull()).select(
        "id",
        "change_id",
        "changed_at",
        struct(_is_delete().alias("deleted"), score).alias("state"),
    )
    hot_keys = find_hot_keys(states, "id")
    transitions = (
        add_lag_or_lead(states, hot_keys, "change_id", "state", "previous")
        .filter(~col("state").eqNullSafe(col("previous")))
        .drop("previous")
    )
    return (
        add_lag_or_lead(
            transitions, hot_keys, "change_id", "changed_at", "valid_to", following=True
        )
        .filter(~col("state.deleted"))
        .select(
            "change_id",
            col("id").alias("answer_id"),
            "state.score",
            col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def _is_delete() -> Column:
    return col("change_kind") == "delete"
