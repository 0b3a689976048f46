"""Sessionization of answers. Late-arriving answers can extend or merge sessions, with no lateness limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from askmill.operators.cleaning import drop_missing
from askmill.operators.counting import total
from askmill.sources.table import id_range_partition
from askmill.streaming.job import StreamJob


class AnswerSessions(StreamJob):
    """Groups each user's answers into sessions, starting a new one after a gap longer than ``gap_minutes``.

    Spark's session windows either drop late rows or rewrite all sessions in every batch. Instead, each batch is
    pre-aggregated into spans no longer than the gap, so the rows per user are bounded by elapsed time. The spans
    are then merged with the same users' stored sessions near the batch's time range.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int):
        super().__init__(spark, folder)
        self.gap_seconds = gap_minutes * 60
        schema = "user_id int, first_at timestamp, last_at timestamp, answers bigint, total_score bigint"
        self.sessions = self.table(
            "sessions", schema, ["user_id", "first_at"], id_range_partition("user_id")
        )

    def transform(self, answers: DataFrame) -> DataFrame:
        return drop_missing(answers, "user_id", "created_at").select(
            "user_id", "created_at", "score"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        time_bucket = floor(unix_seconds("created_at") / (self.gap_seconds + 1)).alias(
            "slot"
        )
        spans = batch.groupBy("user_id", time_bucket).agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("answers"),
            total("score").alias("total_score"),
        )
        with self.staged(spans.drop("slot")) as incoming:
            stored = self.sessions.lookup(
                incoming.select("user_id"),
                before=label,
                within=self._in_reach(incoming),
            )
            combined = incoming.withColumn("is_new", lit(True)).unionByName(
                stored.withColumn("is_new", lit(False))
            )
            self.sessions.upsert(self._merge(combined), label, remove=col("absorbed"))

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _in_reach(self, spans: DataFrame) -> Column:
        """Return a predicate for sessions within one gap of the spans' time range. Sessions never shrink."""
        start, end = spans.agg(
            F.min(unix_seconds("first_at")), F.max(unix_seconds("last_at"))
        ).first()
        earliest = lit(start).cast("long") - self.gap_seconds
        latest = lit(end).cast("long") + self.gap_seconds
        return (col("last_at") >= timestamp_seconds(earliest)) & (
            col("first_at") <= timestamp_seconds(latest)
        )

    def _merge(self, spans: DataFrame) -> DataFrame:
        """Return sessions containing a new span, plus the stored sessions merged into them, flagged ``absorbed``."""
        user_window = Window.partitionBy("user_id").orderBy("first_at", "is_new")
        prev_end = F.max("last_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_start = coalesce(
            unix_seconds("first_at") - unix_seconds(prev_end) > self.gap_seconds,
            lit(True),
        )
        session_window = Window.partitionBy("user_id", "session")
        return (
            spans.withColumn("opens", is_start)
            .withColumn("session", count_if("opens").over(user_window))
            .withColumns(
                {
                    "last_at": F.max("last_at").over(session_window),
                    "answers": F.sum("answers").over(session_window),
                    "total_score": F.sum("total_score").over(session_window),
                    "changed": col("opens") & F.max("is_new").over(session_window),
                    "absorbed": ~col("opens") & ~col("is_new"),
                }
            )
            .filter("changed OR absorbed")
        )
