"""Detect same-day answer bursts across two streams, where an answer may arrive long before its question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from askmill.operators.cleaning import union_posts, drop_missing
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.plans.engagement import RULES, ActivityRules
from askmill.sources.table import id_range_partition
from askmill.streaming.job import StreamJob

_GROUP_KEY_COLUMNS = ["question_id", "created_on", "post_type", "user_id"]


class SameDayBursts(StreamJob):
    """Finds users who answered the same question many times on the day it was asked.

    A stream-stream join would keep every row in state, with all answers to a popular question under one
    key. This job instead stores counts by question, day and user, and derives the join counts by
    multiplication for the questions affected by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: ActivityRules = RULES):
        super().__init__(spark, folder)
        self.rules = rules
        count_schema = "question_id bigint, created_on date, post_type string, user_id int, posts bigint"
        self._tallies = self.table(
            "tallies",
            count_schema,
            _GROUP_KEY_COLUMNS,
            id_range_partition("question_id"),
        )
        burst_schema = "user_id int, question_id bigint, answers bigint"
        self.bursts = self.table("bursts", burst_schema, ["user_id", "question_id"])

    def transform(self, questions: DataFrame, answers: DataFrame) -> DataFrame:
        posts = union_posts(questions.drop("user_id"), answers).filter(
            col("question_id").isNotNull()
        )
        return drop_missing(posts, "created_on").select(_GROUP_KEY_COLUMNS)

    def process(self, batch: DataFrame, label: str) -> None:
        with self.staged(
            batch.groupBy(batch.columns).agg(count("*").alias("posts"))
        ) as incoming:
            stored = self._tallies.lookup(incoming.select("question_id"), before=label)
            counts = stored.withColumn("is_new", lit(False)).unionByName(
                incoming.withColumn("is_new", lit(True))
            )
            totals = counts.groupBy(_GROUP_KEY_COLUMNS).agg(
                F.sum("posts").alias("posts"), F.max("is_new").alias("changed")
            )
            with self.staged(totals) as post_counts:
                self.bursts.upsert(self._bursts_in(post_counts), label)
                self._tallies.upsert(post_counts.filter("changed"), label)

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _bursts_in(self, post_counts: DataFrame) -> DataFrame:
        join_keys = ["question_id", "created_on"]
        question_counts = (
            post_counts.filter("post_type = 'question'")
            .groupBy(join_keys)
            .agg(F.sum("posts").alias("copies"))
        )
        answer_counts = post_counts.filter("post_type = 'answer'")
        return (
            salted_join(
                answer_counts, question_counts, find_hot_keys(answer_counts, *join_keys)
            )
            .groupBy("user_id", "question_id")
            .agg(F.sum(col("posts") * col("copies")).alias("answers"))
            .filter(col("answers") > self.rules.burst_over)
        )
