"""Run the six standard reports as a resumable job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from askmill.functions.fields import parse_date_parameter
from askmill.functions.links import extract_domains
from askmill.functions.terms import extract_terms
from askmill.operators.cleaning import union_posts
from askmill.operators.counting import count_items, total
from askmill.plans import engagement, links, scores
from askmill.sources.forum import Forum
from askmill.sources.table import Table


@dataclass(frozen=True)
class Report:
    """A report definition: its query over cleaned questions and answers, output schema and control total column."""

    compute: Callable[[DataFrame, DataFrame], DataFrame]
    schema: str
    control_column: str


def _language_mentions(questions: DataFrame, _: DataFrame) -> DataFrame:
    return count_items(questions, col("languages"), "language", "mentions")


def _top_domains(questions: DataFrame, _: DataFrame) -> DataFrame:
    return links.most_linked_first(
        count_items(questions, col("domains"), "domain", "links")
    ).limit(links.TOP_DOMAINS)


def _daily_user_score(questions: DataFrame, answers: DataFrame) -> DataFrame:
    return scores.daily_user_score(union_posts(questions, answers))


def _user_score_lookup(questions: DataFrame, _: DataFrame) -> DataFrame:
    start = parse_date_parameter(scores.RANGE_START)
    end = parse_date_parameter(scores.RANGE_END)
    return scores.user_score_in_range(
        scores.filter_by_users(questions, scores.WATCHED_USERS), start, end
    )


REPORTS = {
    "language_mentions": Report(
        _language_mentions, "language string, mentions bigint", "mentions"
    ),
    "top_domains": Report(_top_domains, "domain string, links bigint", "links"),
    "daily_user_score": Report(
        _daily_user_score, "user_id int, day date, total_score bigint", "total_score"
    ),
    "user_score_lookup": Report(
        _user_score_lookup, "user_id int, total_score bigint", "total_score"
    ),
    "well_answered_count": Report(
        engagement.well_answered_count, "questions bigint", "questions"
    ),
    "active_users": Report(engagement.active_users, "user_id int", "user_id"),
}


class ReportRun:
    """Manages a run directory containing a snapshot of the cleaned collections and one table per report.

    The raw collections are read and cleaned once, so all reports use the same snapshot even if the run is
    resumed days later. Post bodies make up most of the data, so only the languages and domains extracted from
    them are stored. A report is finished once its table write is committed.
    """

    def __init__(self, forum: Forum, folder: str):
        self._forum = forum
        spark = forum.spark
        post_ddl = "question_id bigint, user_id int, created_on date, score int"
        extracted_ddl = "languages array<string>, domains array<string>"
        self._questions = Table(
            spark, f"{folder}/cleaned/questions", f"{post_ddl}, {extracted_ddl}"
        )
        self._answers = Table(spark, f"{folder}/cleaned/answers", post_ddl)
        self._saved = {
            name: Table(spark, f"{folder}/{name}", report.schema)
            for name, report in REPORTS.items()
        }

    def finished(self) -> list[str]:
        """Return the names of the saved reports."""
        return [name for name, table in self._saved.items() if table.exists()]

    def run_next(self, report_names: Sequence[str] = tuple(REPORTS)) -> None:
        """Compute and save the first unfinished report in ``report_names``, if any."""
        if unknown := sorted(set(report_names) - set(REPORTS)):
            raise ValueError(f"unknown reports {unknown}; choose from {list(REPORTS)}")
        for name in report_names:
            if not self._saved[name].exists():
                self._saved[name].replace(REPORTS[name].compute(*self._cleaned()))
                return

    def read(self, name: str) -> DataFrame:
        """Read a saved report."""
        return self._saved[name].read()

    def summary(self) -> DataFrame:
        """Return the row count and control total of each finished report, computed from its saved table."""
        summaries = [
            self.read(name).agg(
                lit(name).alias("report"),
                count("*").alias("row_count"),
                total(report.control_column).alias("total"),
            )
            for name, report in REPORTS.items()
        ]
        return reduce(DataFrame.unionByName, summaries).filter(
            col("report").isin(self.finished())
        )

    def _cleaned(self) -> tuple[DataFrame, DataFrame]:
        if not self._questions.exists():
            extracted_cols = {
                "languages": extract_terms(col("body")),
                "domains": extract_domains(col("body")),
            }
            self._questions.replace(self._forum.questions().withColumns(extracted_cols))
        if not self._answers.exists():
            self._answers.replace(self._forum.answers())
        return self._questions.read(), self._answers.read()
