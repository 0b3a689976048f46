"""Publish cleaned posts for downstream consumers, bucketed for joins or partitioned by year."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod

from askmill.operators.cleaning import drop_missing
from askmill.sources.files import exists, touch

_POST_TYPES = ("question", "answer")
_PUBLISHED_MARKER = "_PUBLISHED"
_PUBLISHED_POST_SCHEMA = (
    "question_id bigint, answer_id bigint, user_id int, created_on date, closed_on date, score int, "
    "title string, body string, post_type string, year int"
)


def save_bucketed(
    posts: DataFrame, database: str, table: str, buckets: int, folder: str
) -> DataFrame:
    """Save posts as a catalog table bucketed by question id, and read it back.

    Replaces any existing table with the same name. Its data files are retained for active readers.
    """
    spark = posts.sparkSession
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [database, folder]
    )
    # Rebalance by bucket so that tasks don't each write to every bucket. Skewed buckets are split across tasks.
    rebalanced = posts.withColumn(
        "bucket", pmod(F.hash("question_id"), lit(buckets))
    ).hint("rebalance", "bucket")
    writer = (
        rebalanced.drop("bucket")
        .write.bucketBy(buckets, "question_id")
        .sortBy("question_id")
    )
    location = f"{folder}/{table}-{uuid.uuid4().hex[:12]}"
    writer.saveAsTable(
        f"{database}.{table}", format="parquet", mode="overwrite", path=location
    )
    return spark.read.table(f"{database}.{table}")


def publish_by_year(posts: DataFrame, folder: str) -> None:
    """Write all posts to ``post_type=.../year=...`` partitions, then create the published marker file."""
    _overwrite_year_partitions(posts, folder)
    touch(posts.sparkSession, f"{folder}/{_PUBLISHED_MARKER}")


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`publish_by_year` has completed for ``folder``."""
    return exists(spark, f"{folder}/{_PUBLISHED_MARKER}")


def replace_year(posts: DataFrame, folder: str, year: int) -> None:
    """Overwrite one year's partitions, leaving other years untouched.

    Raises ``ValueError`` if ``posts`` has no rows for one of that year's existing partitions. This usually indicates
    the wrong source, and deleting published data is left to its owner.
    """
    year_posts = drop_missing(posts, "created_on").filter(F.year("created_on") == year)
    for post_type in _POST_TYPES:
        partition = f"{folder}/post_type={post_type}/year={year}"
        if (
            exists(posts.sparkSession, partition)
            and year_posts.filter(col("post_type") == post_type).isEmpty()
        ):
            raise ValueError(
                f"there is no {post_type} from {year}; if that is right, remove {partition} first"
            )
    _overwrite_year_partitions(year_posts, folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published posts. Filters on ``post_type`` or ``year`` use partition pruning."""
    return spark.read.schema(_PUBLISHED_POST_SCHEMA).parquet(folder)


def yearly_summary(published: DataFrame) -> DataFrame:
    """Compute summary statistics for each published partition."""
    return published.groupBy("post_type", "year").agg(
        count("*").alias("posts"),
        count_distinct("user_id").alias("users"),
        F.sum("score").alias("total_score"),
        F.min("created_on").alias("first_day"),
        F.max("created_on").alias("last_day"),
    )


def _overwrite_year_partitions(posts: DataFrame, folder: str) -> None:
    """Overwrite only the partitions present in ``posts``. Large partitions are split across tasks."""
    with_year = posts.drop("created_at", "closed_at").withColumn(
        "year", F.year("created_on")
    )
    writer = with_year.hint("rebalance", "post_type", "year").write.partitionBy(
        "post_type", "year"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder, mode="overwrite")
