"""Maintenance jobs that validate, merge and publish the collections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askmill.maintenance import merges, publishing
from askmill.maintenance.reports import REPORTS, ReportRun
from askmill.operators.cleaning import date_range_prefilter
from askmill.plans import changes, quality, threads
from askmill.sources.files import write_once
from askmill.sources.forum import Forum, Source
from askmill.sources.schemas import COLLECTIONS, QUESTION_COLUMNS
from askmill.sources.scratch import cached, new_scratch_path, save_once
from askmill.sources.store import Store


def post_field_audit(spark: SparkSession, source: str | Source) -> DataFrame:
    """Count, per raw field, the values that are null, marked NA, or silently lost in cleaning."""
    forum = Forum(spark, source)
    questions, answers = (
        quality.audit_fields(forum.raw(collection), collection)
        for collection in COLLECTIONS
    )
    return questions.unionByName(answers)


def validate_answers(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Publish valid answers, quarantine invalid ones with a reason, and return each row's verdict."""
    forum = Forum(spark, source)
    output = output or new_scratch_path(spark, "validation")
    with cached(
        quality.answer_verdicts(forum.questions(), forum.raw("answers"))
    ) as verdicts:
        valid = save_once(
            verdicts.filter("verdict = 'ok'").drop("verdict"),
            f"{output}/answers.parquet",
        )
        quarantined = save_once(
            verdicts.filter("verdict != 'ok'"), f"{output}/quarantine.parquet"
        )
    results = valid.withColumn("verdict", lit("ok")).unionByName(quarantined)
    return results.select(
        col("id").alias("answer_id"), col("parentid").alias("question_id"), "verdict"
    )


def collapse_repeated_answers(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Write the answers with exact duplicates removed, flagging ids that have conflicting versions."""
    deduplicated = quality.deduplicate_rows(Forum(spark, source).raw("answers"))
    return save_once(deduplicated, output or new_scratch_path(spark, "answers"))


def merge_question_dump(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Upsert incoming question dumps into the stored questions, and return all rows with their origin."""
    forum = Forum(spark, source)
    store = Store(spark, output or new_scratch_path(spark, "store"))
    store.seed("questions", forum.raw("questions"))
    merges.merge_dump(store, "questions", forum.raw("dump_files"))
    return (
        store.posts("questions")
        .select(*QUESTION_COLUMNS, "origin")
        .fillna({"origin": "kept"})
    )


def merge_answer_changes(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Apply a batch of inserts, updates and deletes to the stored answers, and return the full table."""
    forum = Forum(spark, source)
    store = Store(spark, output or new_scratch_path(spark, "store"))
    store.seed("answers", forum.raw("answers"))
    merges.merge_changes(store, forum.raw("answer_changes"))
    return store.raw("answers")


def refresh_daily_user_score(
    spark: SparkSession, source: str | Source, *, output: str | None = None
) -> DataFrame:
    """Incrementally update daily user scores from answer changes, building the table first if it is missing."""
    forum = Forum(spark, source)
    daily = merges.DailyScores(spark, output or new_scratch_path(spark, "daily-scores"))
    if not daily.totals.exists():
        daily.build(forum.questions(), forum.raw("answers"))
    daily.refresh(forum.raw("answer_changes"))
    return daily.read()


def answer_score_history(spark: SparkSession, source: str | Source) -> DataFrame:
    """Derive the validity interval of each answer score from the change log."""
    return changes.score_history(Forum(spark, source).raw("answer_changes"))


def bucketed_question_answer_join(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    database: str = "forum",
    buckets: int = 2,
) -> DataFrame:
    """Save the cleaned questions and answers as tables bucketed by question id, then join those tables."""
    forum, output = Forum(spark, source), output or new_scratch_path(spark, "database")
    questions, answers = (
        publishing.save_bucketed(
            posts.drop("created_at", "closed_at"), database, table, buckets, output
        )
        for table, posts in (
            ("bucketed_questions", forum.questions()),
            ("bucketed_answers", forum.answers()),
        )
    )
    return threads.bucketed_pairs(questions, answers)


def publish_posts_by_year(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    refresh_year: int = 2009,
) -> DataFrame:
    """Publish cleaned posts partitioned by type and year, overwrite one year, and summarise the partitions.

    If the posts are already published, only ``refresh_year`` is written.
    """
    forum = Forum(spark, source)
    output = output or new_scratch_path(spark, "posts")
    if not publishing.is_published(spark, output):
        publishing.publish_by_year(forum.posts(), output)
    year_filter = date_range_prefilter(
        date(refresh_year, 1, 1), date(refresh_year, 12, 31)
    )
    publishing.replace_year(forum.posts(year_filter), output, refresh_year)
    return publishing.yearly_summary(publishing.read_published(spark, output))


def export_question_threads(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Export each question with its answers as paginated JSON, then read back and summarise the pages."""
    forum = Forum(spark, source)
    output = output or new_scratch_path(spark, "threads")
    write_once(
        spark,
        output,
        threads.thread_pages(forum.questions(), forum.answers(), page_size).write.json,
    )
    return threads.page_summaries(
        spark.read.json(output, threads.PAGE_SCHEMA, mode="FAILFAST")
    )


def run_all_reports(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
    stop_after: int | None = None,
) -> DataFrame:
    """Save all or some of the six standard reports, skipping completed ones, and return their control totals.

    After each report, the run restarts from the state saved in ``output``. A later call can therefore
    resume after a crash or after the ``stop_after`` limit is reached.
    """
    forum = Forum(spark, source)
    output = output or new_scratch_path(spark, "reports")
    for _ in reports[:stop_after]:
        ReportRun(forum, output).run_next(reports)
    return ReportRun(forum, output).summary()
