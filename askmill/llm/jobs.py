"""Jobs that run the LLM data operators on a folder of tables.

Every job takes ``(spark, folder)`` and returns a DataFrame. The folder contains Parquet tables such as
``documents.parquet``, and each job reads only the tables it needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from askmill.llm.backoff import score_documents
from askmill.llm.boilerplate import MIN_SITES, remove_boilerplate
from askmill.llm.chat import format_conversations, text_parts
from askmill.llm.decontamination import LeakRules, find_leaks
from askmill.llm.main_text import extract_main_text
from askmill.llm.mixing import mix_sources
from askmill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from askmill.llm.neighbours import nearest_neighbours
from askmill.llm.quality import TrainingConfig, score_quality, train_quality_model
from askmill.llm.warc import read_archives, resolve_revisits, write_archives
from askmill.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_BUDGET = 1.5
TURNS_PER_SEGMENT = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a boolean column marking each ``doc_id`` in the 25% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def formatted_chats(
    spark: SparkSession, folder: str, *, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Format conversations as training texts with loss spans. Long conversations are split into segments."""
    turns = read_table(spark, folder, "conversations").withColumn(
        "parts", text_parts(col("text"))
    )
    return format_conversations(turns, turns_per_segment=turns_per_segment)


def language_model_scores(
    spark: SparkSession, folder: str, *, order: int = 3
) -> DataFrame:
    """Score each document's fluency using n-gram counts from all other documents."""
    return score_documents(read_table(spark, folder, "documents"), order=order)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    return extract_main_text(read_table(spark, folder, "pages"))


def benchmark_leaks(
    spark: SparkSession, folder: str, *, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or paraphrased."""
    return find_leaks(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        rules,
    )


def archived_pages(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Write the pages to compressed WARC files, then read them back and return each record's metadata."""
    output = output or new_scratch_path(spark, "archives")
    index = write_archives(read_table(spark, folder, "pages"), output)
    return resolve_revisits(read_archives(index, output, payloads=False)).drop(
        "payload"
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, *, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by shingle overlap and mark one per group to keep."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words, percent)
    )


def texts_without_boilerplate(
    spark: SparkSession, folder: str, *, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove boilerplate lines that appear in documents from many distinct sources."""
    return remove_boilerplate(
        read_table(spark, folder, "documents"), min_sites=min_sites
    )


def quality_scores(
    spark: SparkSession, folder: str, *, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train a quality model on the 75% training split and score every document."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_training_labels(spark, folder), training)
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(
    spark: SparkSession,
    folder: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
) -> DataFrame:
    """Mix sources according to target weights and return the number of words each document contributes."""
    return mix_sources(read_table(spark, folder, "documents"), weights, budget).shares()


def embedding_neighbours(
    spark: SparkSession, folder: str, *, every: int = 100, top: int = 10
) -> DataFrame:
    """Find the ``top`` nearest neighbours of each embedding whose ``vec_id`` is a multiple of ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % every == 0), top)
