"""Exact running counts of distinct IDs over streams with at-least-once delivery.

Seen IDs are kept in streaming state, in one set per block of consecutive IDs. This bounds the size of each set,
spreads a hot key across many blocks, and deduplicates rows before the shuffle. The per-block counts are stored
in a table, from which the totals affected by each batch are re-aggregated.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    pmod,
    shiftright,
    size,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from askmill.plans.engagement import WELL_ANSWERED_OVER
from askmill.sources.table import Table, id_range_partition
from askmill.streaming.job import StreamJob

_BLOCK_BITS = 14
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_WEEK = 7 * 24 * _SECONDS_PER_HOUR


class WellAnswered(StreamJob):
    """Tracks stored questions whose distinct answer count exceeds a threshold.

    ``counts`` holds the latest totals. ``notices`` gets one row per question, in the batch where it first qualifies.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        questions: DataFrame,
        more_than: int = WELL_ANSWERED_OVER,
    ):
        super().__init__(spark, folder)
        self.questions = questions
        self.more_than = more_than
        schema = "question_id bigint, answers bigint"
        partition_expr = id_range_partition("question_id")
        self._blocks = self.table(
            "blocks",
            f"{schema}, block bigint",
            ["question_id", "block"],
            partition_expr,
        )
        self.counts = self.table("counts", schema, ["question_id"])
        self.notices = self.table("notices", schema, ["question_id"], partition_expr)

    def transform(self, answers: DataFrame) -> DataFrame:
        return (
            answers.dropna(subset=["question_id", "answer_id"])
            .groupBy("question_id", _block_of("answer_id"))
            .agg(_distinct_count(col("answer_id")).alias("answers"))
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with self.staged(batch) as block_counts:
            self._blocks.upsert(block_counts, label)
            above_threshold = (
                self._blocks.lookup(block_counts.select("question_id"))
                .groupBy("question_id")
                .agg(F.sum("answers").alias("answers"))
                .filter(col("answers") > self.more_than)
            )
            with self.staged(above_threshold) as candidates:
                notified_ids = self.notices.lookup(
                    candidates.select("question_id"), before=label
                ).select("question_id")
                with self.staged(
                    candidates.join(notified_ids, "question_id", "left_anti")
                ) as new_candidates:
                    matched_ids = self._question_ids.lookup(
                        new_candidates.select("question_id")
                    )
                    self.notices.append(
                        new_candidates.join(matched_ids, "question_id"), label
                    )
                    self.counts.upsert(
                        candidates.join(notified_ids.union(matched_ids), "question_id"),
                        label,
                    )

    def result(self) -> DataFrame:
        return self.counts.read()

    @cached_property
    def _question_ids(self) -> Table:
        """Lookup table of distinct question IDs, written once per run so each batch reads only those it needs."""
        ids = self.table(
            "question_ids",
            "question_id bigint",
            ["question_id"],
            id_range_partition("question_id"),
        )
        ids.replace(self.questions.select("question_id").distinct())
        return ids


class HourlyChanges(StreamJob):
    """Counts distinct changes, and how many of them arrived late, per UTC hour and change kind."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, late_after_minutes: int):
        super().__init__(spark, folder)
        self.late_after_minutes = late_after_minutes
        schema = "hour_start timestamp, change_kind string, changes bigint, late_changes bigint, last_received_at timestamp"
        self.hours = self.table("hours", schema, ["hour_start", "change_kind"])
        week_partition = pmod(
            floor(unix_seconds("hour_start") / _SECONDS_PER_WEEK), lit(1024)
        )
        self._blocks = self.table(
            "blocks",
            f"{schema}, block bigint",
            [*self.hours.key, "block"],
            week_partition,
        )

    def transform(self, changes: DataFrame) -> DataFrame:
        epoch_seconds = unix_seconds("changed_at")
        hour_start = timestamp_seconds(
            epoch_seconds - pmod(epoch_seconds, lit(_SECONDS_PER_HOUR))
        )
        is_late = (
            unix_micros("received_at") - unix_micros("changed_at")
            > self.late_after_minutes * 60_000_000
        )
        return changes.groupBy(
            hour_start.alias("hour_start"), "change_kind", _block_of("change_id")
        ).agg(
            _distinct_count(col("change_id")).alias("changes"),
            _distinct_count(when(is_late, col("change_id"))).alias("late_changes"),
            F.max("received_at").alias("last_received_at"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with self.staged(batch) as block_counts:
            self._blocks.upsert(block_counts, label)
            hourly_totals = (
                self._blocks.lookup(block_counts.select(self.hours.key))
                .groupBy(self.hours.key)
                .agg(
                    F.sum("changes").alias("changes"),
                    F.sum("late_changes").alias("late_changes"),
                    F.max("last_received_at").alias("last_received_at"),
                )
            )
            self.hours.upsert(hourly_totals, label)

    def result(self) -> DataFrame:
        return self.hours.read()


def _block_of(id_column: str) -> Column:
    return shiftright(id_column, _BLOCK_BITS).alias("block")


def _distinct_count(ids: Column) -> Column:
    return size(collect_set(ids))
