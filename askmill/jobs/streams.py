"""Streaming jobs that incrementally update tables from incoming posts and change events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from askmill.functions.terms import LANGUAGES
from askmill.plans.engagement import RULES, WELL_ANSWERED_OVER, ActivityRules
from askmill.sources.forum import Forum, Source
from askmill.sources.scratch import new_scratch_path
from askmill.streaming.bursts import SameDayBursts
from askmill.streaming.distinct import HourlyChanges, WellAnswered
from askmill.streaming.ingest import DocumentIngest
from askmill.streaming.job import StreamJob
from askmill.streaming.prolific import ProlificAnswerers
from askmill.streaming.sessions import AnswerSessions
from askmill.streaming.totals import DailyUserScore, DomainWindows, LanguageMentions


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    ``files_per_batch`` limits the number of new files per micro-batch. If ``every`` is set to a trigger interval
    such as ``1 minute``, the query runs indefinitely; otherwise it stops after processing all available data.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def stream_document_ingest(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Clean and ingest incoming documents into question and answer tables, quarantining invalid documents."""
    return _run_stream(
        DocumentIngest(spark, _folder(spark, output)), source, pace, "post_documents"
    )


def stream_language_mentions(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    terms: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Update language mention counts as questions arrive."""
    return _run_stream(
        LanguageMentions(spark, _folder(spark, output), terms),
        source,
        pace,
        "questions",
    )


def stream_domain_weeks(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    length: str = "28 days",
    slide: str = "7 days",
) -> DataFrame:
    """Update link counts per domain over sliding windows as questions arrive."""
    return _run_stream(
        DomainWindows(spark, _folder(spark, output), length, slide),
        source,
        pace,
        "questions",
    )


def stream_daily_user_score(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update each user's daily score as questions and answers arrive."""
    return _run_stream(
        DailyUserScore(spark, _folder(spark, output)),
        source,
        pace,
        "questions",
        "answers",
    )


def stream_well_answered(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    more_than: int = WELL_ANSWERED_OVER,
) -> DataFrame:
    """Emit each stored question once when it exceeds the answer count threshold, and keep its count up to date."""
    job = WellAnswered(
        spark, _folder(spark, output), Forum(spark, source).questions(), more_than
    )
    return _run_stream(job, source, pace, "answers")


def stream_same_day_bursts(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: ActivityRules = RULES,
) -> DataFrame:
    """Detect same-day answer bursts from the question and answer streams."""
    return _run_stream(
        SameDayBursts(spark, _folder(spark, output), rules),
        source,
        pace,
        "questions",
        "answers",
    )


def stream_prolific_answerers(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    rules: ActivityRules = RULES,
) -> DataFrame:
    """Apply the change feed to the stored answers and update the list of prolific answerers."""
    job = ProlificAnswerers(spark, _folder(spark, output), rules)
    job.seed(Forum(spark, source).raw("answers"))
    return _run_stream(job, source, pace, "answer_changes")


def stream_answer_sessions(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_minutes: int = 30,
) -> DataFrame:
    """Group each user's incoming answers into sessions separated by an inactivity gap."""
    return _run_stream(
        AnswerSessions(spark, _folder(spark, output), gap_minutes),
        source,
        pace,
        "answers",
    )


def stream_hourly_changes(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after_minutes: int = 60,
) -> DataFrame:
    """Aggregate the change feed by hour, deduplicating redelivered events and counting late arrivals."""
    return _run_stream(
        HourlyChanges(spark, _folder(spark, output), late_after_minutes),
        source,
        pace,
        "answer_changes",
    )


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "stream")


def _run_stream(
    job: StreamJob, source: str | Source, pace: TriggerConfig, *tables: str
) -> DataFrame:
    forum = Forum(job.spark, source)
    return job.run(
        *(forum.stream(table, pace.files_per_batch) for table in tables),
        every=pace.every,
    )
