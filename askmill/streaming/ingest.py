"""Streaming ingestion of stored documents into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from askmill.operators.cleaning import clean_answers, clean_questions
from askmill.sources.documents import parse_posts
from askmill.sources.schemas import COLLECTIONS, SCHEMAS
from askmill.sources.scratch import cached
from askmill.streaming.job import StreamJob


class DocumentIngest(StreamJob):
    """Parses each document once and appends it to ``questions`` or ``answers``, or to ``quarantine`` with a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        post_schema = "doc_id string, question_id bigint, user_id int, created_on date, created_at timestamp, score int"
        question_schema = f"{post_schema}, closed_on date, closed_at timestamp, title string, body string"
        self.questions = self.table("questions", question_schema)
        self.answers = self.table("answers", f"{post_schema}, answer_id bigint")
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['post_documents']}, reason string"
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        is_known_collection = col("collection_name").isin(*COLLECTIONS).eqNullSafe(True)
        reason = when(~is_known_collection, "unknown_collection").when(
            ~col("readable"), "broken"
        )
        validated = parse_posts(documents).withColumn("reason", reason)
        return validated.withColumn(
            "doc_json", when(col("reason").isNotNull(), col("doc_json"))
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as documents:
            valid_df = documents.filter(col("reason").isNull())
            self.questions.append(
                clean_questions(
                    valid_df.filter("collection_name = 'questions'"), "doc_id"
                ),
                label,
            )
            self.answers.append(
                clean_answers(valid_df.filter("collection_name = 'answers'"), "doc_id"),
                label,
            )
            self.quarantine.append(documents.filter(col("reason").isNotNull()), label)

    def result(self) -> DataFrame:
        """Return the ingestion outcome of each document."""

        def to_outcomes(posts: DataFrame, outcome: str) -> DataFrame:
            post_id = col(f"{outcome}_id").alias("post_id")
            return posts.select(
                "doc_id",
                lit(outcome).alias("outcome"),
                post_id,
                "user_id",
                "created_on",
                "score",
            )

        quarantined = self.quarantine.read().select(
            "doc_id", col("reason").alias("outcome")
        )
        posts = to_outcomes(self.questions.read(), "question").unionByName(
            to_outcomes(self.answers.read(), "answer")
        )
        return posts.unionByName(quarantined, allowMissingColumns=True)
