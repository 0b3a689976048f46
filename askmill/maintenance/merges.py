"""Incremental, idempotent merges into stored tables. Only changed rows are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from askmill.operators.cleaning import union_posts, clean_answers, drop_missing
from askmill.plans.changes import (
    get_latest_per_id,
    filter_unapplied_changes,
    get_latest_changes,
)
from askmill.sources.delimited import accepted, parse_dump_files
from askmill.sources.schemas import POST_COLUMNS
from askmill.sources.scratch import Checkpoint
from askmill.sources.store import Store, drop_tombstones
from askmill.sources.table import Table, id_range_partition


def merge_dump(store: Store, collection: str, dump_files: DataFrame) -> None:
    """Upsert a collection's dump files, keeping the last record from the latest file for each id.

    Sets ``origin`` to ``updated`` or ``inserted`` on each upserted row.
    """
    table = store.table(collection)
    records = accepted(
        parse_dump_files(dump_files.filter(col("collection_name") == collection))
    )
    value_cols = [name for name in POST_COLUMNS if name != "id"]
    with Checkpoint(
        get_latest_per_id(records, value_cols, struct("file_id", "record_number"))
    ) as latest:
        existing = drop_tombstones(table.lookup(latest.select("id"))).select(
            "id", lit("updated").alias("origin")
        )
        table.upsert(
            latest.join(existing.distinct(), "id", "left").fillna(
                {"origin": "inserted"}
            )
        )


def merge_changes(store: Store, changes: DataFrame) -> None:
    """Apply inserts, updates and deletes to the stored answers, ignoring changes older than those already applied."""
    _apply_changes(store.table("answers"), changes)


class DailyScores:
    """Incrementally maintained score totals by user and day, stored with their source answers.

    A refresh looks up the changed answers, subtracts their old rows from the totals and adds the new ones. It does
    not read questions or unchanged answers. Answers are committed first, so pending deltas can be recovered from
    them after a crash.
    """

    def __init__(self, spark: SparkSession, folder: str):
        # ``scored`` counts posts with a non-null score, to distinguish a total of 0 from a null total.
        schema = "user_id int, day date, posts bigint, scored bigint, points bigint"
        self.totals = Table(
            spark, folder, schema, ["user_id", "day"], id_range_partition("user_id")
        )
        self._answers = Store(spark, folder).table("answers")

    def build(self, questions: DataFrame, raw_answers: DataFrame) -> None:
        """Run a full rebuild from cleaned questions and raw answers."""
        self._answers.replace(raw_answers)
        self.totals.replace(
            self._summed(
                _to_score_deltas(union_posts(questions, clean_answers(raw_answers)), 1)
            )
        )

    def refresh(self, changes: DataFrame) -> None:
        """Apply raw answer changes and update the totals, ignoring stale or already applied changes."""
        if self._answers.has(self._next_label()):
            self._settle(self._next_label())
        label = self._next_label()
        _apply_changes(self._answers, changes, label)
        self._settle(label)

    def read(self) -> DataFrame:
        """Return the totals as ``user_id, day, total_score``."""
        total_score = when(col("scored") > 0, col("points"))
        return self.totals.read().select(
            "user_id", "day", total_score.alias("total_score")
        )

    def _next_label(self) -> str:
        return self.totals.next_label("refresh")

    def _settle(self, label: str) -> None:
        """Update the totals with the deltas from the answers commit identified by ``label``."""
        applied = self._answers.written(label)
        replaced = self._answers.lookup(applied.select("id"), before=label)
        new, old = (clean_answers(drop_tombstones(df)) for df in (applied, replaced))
        with Checkpoint(
            self._summed(_to_score_deltas(new, 1).union(_to_score_deltas(old, -1)))
        ) as deltas:
            current_totals = self.totals.lookup(deltas.select(self.totals.key))
            self.totals.upsert(
                self._summed(current_totals.union(deltas)),
                label,
                remove=col("posts") == 0,
            )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.totals.key).agg(
            *(F.sum(name).alias(name) for name in ("posts", "scored", "points"))
        )


def _apply_changes(answers: Table, changes: DataFrame, label: str = "") -> None:
    with Checkpoint(get_latest_changes(changes)) as latest:
        answers.upsert(
            filter_unapplied_changes(latest, answers.lookup(latest.select("id"))), label
        )


def _to_score_deltas(posts: DataFrame, sign: int) -> DataFrame:
    return drop_missing(posts, "created_on").select(
        "user_id",
        col("created_on").alias("day"),
        lit(sign).alias("posts"),
        when(col("score").isNotNull(), sign).alias("scored"),
        (col("score").cast("long") * sign).alias("points"),
    )
