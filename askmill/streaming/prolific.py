"""Incrementally maintain the stored answers and their prolific authors from a change data capture (CDC) stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from askmill.operators.cleaning import clean_answers
from askmill.operators.counting import total
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.plans.changes import filter_unapplied_changes, get_latest_changes
from askmill.plans.engagement import RULES, ActivityRules
from askmill.sources.store import Store, drop_tombstones
from askmill.sources.table import id_range_partition
from askmill.streaming.job import StreamJob

# ``scored`` counts answers with a non-null score, to distinguish a total of 0 from a null total.
_METRIC_COLUMNS = ("answers", "scored", "points")


class ProlificAnswerers(StreamJob):
    """Applies inserts, updates and deletes to the answers in ``store`` and keeps the ``prolific`` table in sync.

    Totals are stored for every user. Each batch subtracts the rows it replaces and adds the incoming rows,
    so a user's answers never need to be re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: ActivityRules = RULES):
        super().__init__(spark, folder)
        self.rules = rules
        self.store = Store(spark, folder)
        totals_schema = "user_id int, answers bigint, scored bigint, points bigint"
        self._totals = self.table(
            "user_totals", totals_schema, ["user_id"], id_range_partition("user_id")
        )
        self.prolific = self.table(
            "prolific", "user_id int, answers bigint, total_score bigint", ["user_id"]
        )

    def seed(self, raw_answers: DataFrame) -> None:
        """Initialize the tables from ``raw_answers`` unless they are already seeded."""
        self.store.seed("answers", raw_answers)
        if not self.prolific.exists():
            self._totals.replace(
                _sum_by_user(_compute_signed_deltas(self.store.raw("answers"), 1))
            )
            self.prolific.replace(
                self._totals.read()
                .withColumn("total_score", _total_score_or_null())
                .filter(self._qualifies())
            )

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes.drop("changed_at", "received_at")

    def process(self, batch: DataFrame, label: str) -> None:
        answers = self.store.table("answers")
        with (
            self.staged(get_latest_changes(batch)) as latest_changes,
            self.staged(
                answers.lookup(latest_changes.select("id"), before=label)
            ) as stored,
        ):
            pending = filter_unapplied_changes(latest_changes, stored)
            replaced = salted_join(
                stored, pending.select("id"), find_hot_keys(stored, "id"), "left_semi"
            )
            self._adjust_totals(
                _compute_signed_deltas(drop_tombstones(pending), 1).union(
                    _compute_signed_deltas(drop_tombstones(replaced), -1)
                ),
                label,
            )
            answers.upsert(pending, label)

    def result(self) -> DataFrame:
        return self.prolific.read()

    def _adjust_totals(self, deltas: DataFrame, label: str) -> None:
        with self.staged(_sum_by_user(deltas)) as user_deltas:
            old_totals = self._totals.lookup(
                user_deltas.select("user_id"), before=label
            )
            combined = old_totals.withColumn(
                "was_listed", self._qualifies()
            ).unionByName(user_deltas, allowMissingColumns=True)
            with self.staged(
                _sum_by_user(combined, F.max("was_listed").alias("was_listed"))
            ) as new_totals:
                affected = new_totals.withColumn(
                    "total_score", _total_score_or_null()
                ).filter(self._qualifies() | col("was_listed"))
                self.prolific.upsert(affected, label, remove=~self._qualifies())
                self._totals.upsert(new_totals, label, remove=col("answers") == 0)

    def _qualifies(self) -> Column:
        return self.rules.is_prolific(col("answers"), _total_score_or_null())


def _compute_signed_deltas(raw_answers: DataFrame, sign: int) -> DataFrame:
    score = col("score").cast("long")
    return clean_answers(raw_answers).select(
        "user_id",
        lit(sign).alias("answers"),
        when(score.isNotNull(), sign).alias("scored"),
        (score * sign).alias("points"),
    )


def _sum_by_user(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy("user_id").agg(
        *(total(name).alias(name) for name in _METRIC_COLUMNS), *extra_aggs
    )


def _total_score_or_null() -> Column:
    return when(col("scored") > 0, col("points"))
