"""Jobs that ingest and clean posts from delimited dumps and stored JSON documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askmill.maintenance.imports import (
    FILES_PER_BATCH,
    ResumableImport,
    compute_input_label,
    append_records,
    read_stored_posts,
)
from askmill.sources import delimited, documents
from askmill.sources.files import write_once
from askmill.sources.forum import Forum, Source
from askmill.sources.schemas import COLLECTIONS
from askmill.sources.scratch import cached, new_scratch_path, save_once
from askmill.sources.store import Store

POSTS_PER_WEEKDAY = "SELECT post_type, weekday(created_on) + 1 AS weekday, count(*) AS posts FROM clean_posts GROUP BY ALL"


def clean_questions(spark: SparkSession, source: str | Source) -> DataFrame:
    """Parse raw questions into typed rows, setting invalid owner IDs and dates to null."""
    return Forum(spark, source).questions().drop("created_at", "closed_at")


def clean_answers(spark: SparkSession, source: str | Source) -> DataFrame:
    """Parse raw answers into typed rows, setting invalid owner IDs and dates to null."""
    return Forum(spark, source).answers().drop("created_at")


def import_dump_files(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    files: str | None = None,
    file_type: str = "csv",
    collection: str = "questions",
) -> DataFrame:
    """Load delimited dumps into a store, quarantine malformed records, and return the stored posts.

    By default, reads the ``dump_files`` table, where each row specifies its file type and collection. If ``files``
    is set, loads the files at that path as ``file_type`` into ``collection`` instead. Reruns on the same input are
    idempotent and only write what is missing. Use ``resume_dump_import`` for a table that receives new files.
    """
    if files is None:
        files_df = Forum(spark, source).raw("dump_files")
        records_df = delimited.parse_dump_files(files_df)
    else:
        binary_df = spark.read.format("binaryFile").load(files)
        files_df = binary_df.select(
            "path",
            "length",
            "modificationTime",
            lit(f"{collection} {file_type}").alias("use"),
        )
        records_df = delimited.read_file_records(spark, files, file_type, collection)
    store = Store(spark, output or new_scratch_path(spark, "store"))
    with cached(records_df):
        append_records(records_df, store, compute_input_label(files_df))
    return read_stored_posts(store)


def resume_dump_import(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    trial_files: int = 4,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Import each dump file exactly once, resuming after interruptions, and return the import ledger.

    An initial trial batch imports about ``trial_files`` files to surface misconfiguration early. A second
    import then resumes from the progress recorded in the store, as does every later run.
    """
    dump_files_df = Forum(spark, source).raw("dump_files")
    store = Store(spark, output or new_scratch_path(spark, "store"))
    ResumableImport(store).run_batch(dump_files_df, trial_files)
    resumed_import = ResumableImport(store)
    resumed_import.run(dump_files_df, files_per_batch)
    return resumed_import.ledger.read()


def delimited_round_trip(
    spark: SparkSession,
    source: str | Source,
    *,
    output: str | None = None,
    file_type: str = "csv",
    collection: str = "questions",
) -> DataFrame:
    """Export a collection as a delimited dump, re-import it, and return the imported rows."""
    raw_df = Forum(spark, source).raw(collection)
    output = output or new_scratch_path(spark, "dump")
    dump_path = write_once(
        spark,
        f"{output}/dump",
        lambda path: delimited.write_dump(raw_df, collection, path, file_type),
    )
    return save_once(
        delimited.read_dump(spark, collection, dump_path, file_type),
        f"{output}/imported",
    )


def load_document_collections(
    spark: SparkSession,
    source: str | Source,
    *,
    collections: Sequence[str] = COLLECTIONS,
) -> DataFrame:
    """Read the given collections of stored JSON documents using the declared post schema."""
    return documents.load_collections(
        Forum(spark, source).raw("post_documents"), collections
    )


def infer_collection_schema(spark: SparkSession, source: str | Source) -> DataFrame:
    """Infer the schema of each collection of stored JSON documents."""
    return documents.infer_fields(Forum(spark, source).raw("post_documents"))


def inferred_schema_scan(
    spark: SparkSession,
    source: str | Source,
    *,
    collection: str = "answers",
    max_columns: int = documents.MAX_INFERRED_COLUMNS,
) -> DataFrame:
    """Read one collection of stored JSON documents using its inferred schema."""
    return documents.load_inferred(
        Forum(spark, source).raw("post_documents"), collection, max_columns
    )


def sql_over_view(
    spark: SparkSession, source: str | Source, *, statement: str = POSTS_PER_WEEKDAY
) -> DataFrame:
    """Run an ad hoc SQL statement against the clean_questions, clean_answers and clean_posts views."""
    forum = Forum(spark, source)
    forum.questions().createOrReplaceTempView("clean_questions")
    forum.answers().createOrReplaceTempView("clean_answers")
    forum.posts().createOrReplaceTempView("clean_posts")
    return spark.sql(statement)
