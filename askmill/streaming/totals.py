"""Running totals kept in Spark's streaming state. Each batch writes only the totals that changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, window

from askmill.functions.links import extract_domains
from askmill.functions.terms import LANGUAGES, extract_terms
from askmill.operators.cleaning import union_posts, drop_missing
from askmill.plans.scores import dated_scores, sum_by_day
from askmill.sources.table import Table
from askmill.streaming.job import StreamJob


class RunningTotals(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``totals``."""

    output_mode = "update"
    totals: Table

    def process(self, batch: DataFrame, label: str) -> None:
        if self.totals.has(label):
            # This batch was already written, but Spark commits its state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.totals.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.totals.read()


class LanguageMentions(RunningTotals):
    """Counts mentions per language and tracks the time of the latest question mentioning each one."""

    def __init__(
        self, spark: SparkSession, folder: str, terms: Sequence[str] = LANGUAGES
    ):
        super().__init__(spark, folder)
        self.terms = terms
        self.totals = self.table(
            "mentions",
            "language string, mentions bigint, last_asked_at timestamp",
            ["language"],
        )

    def transform(self, questions: DataFrame) -> DataFrame:
        return (
            questions.select(
                explode(extract_terms(col("body"), self.terms)).alias("language"),
                "created_at",
            )
            .groupBy("language")
            .agg(
                count("*").alias("mentions"), F.max("created_at").alias("last_asked_at")
            )
        )


class DomainWindows(RunningTotals):
    """Counts links per domain in sliding windows over question creation time, aligned to 1970-01-01 00:00 UTC."""

    def __init__(self, spark: SparkSession, folder: str, length: str, slide: str):
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        schema = (
            "window_start timestamp, window_end timestamp, domain string, links bigint"
        )
        self.totals = self.table("windows", schema, ["window_start", "domain"])

    def transform(self, questions: DataFrame) -> DataFrame:
        return (
            drop_missing(questions, "created_at")
            .select("created_at", explode(extract_domains(col("body"))).alias("domain"))
            .groupBy(window("created_at", self.length, self.slide), "domain")
            .agg(count("*").alias("links"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .drop("window")
        )


class DailyUserScore(RunningTotals):
    """Aggregates each user's daily post count and total score from the question and answer streams."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id int, day date, posts bigint, total_score bigint"
        self.totals = self.table("daily_scores", schema, ["user_id", "day"])

    def transform(self, questions: DataFrame, answers: DataFrame) -> DataFrame:
        return sum_by_day(dated_scores(union_posts(questions, answers)))
