"""Load dump files into a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, lit, when, xxhash64

from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.delimited import accepted, parse_dump_files
from askmill.sources.schemas import COLLECTIONS, POST_COLUMNS
from askmill.sources.scratch import cached
from askmill.sources.store import Store
from askmill.sources.table import Table

# An interruption loses at most one batch of work. For very large backlogs, batch size grows to limit the batch count.
FILES_PER_BATCH = 100_000
_MAX_BATCHES = 50


def append_records(records: DataFrame, store: Store, label: str = "") -> None:
    """Append valid records to their collections and quarantine malformed ones. Callers should cache ``records``."""
    for collection in COLLECTIONS:
        store.table(collection).append(
            accepted(records).filter(col("collection_name") == collection), label
        )
    store.rejected.append(records.filter(col("problem").isNotNull()), label)


def compute_input_label(files: DataFrame) -> str:
    """Build a label from an order-independent hash of all rows describing an import's files."""
    count, digest = files.agg(F.count("*"), bit_xor(xxhash64(*files.columns))).first()
    return f"files-{count}-{digest or 0:x}"


def read_stored_posts(store: Store) -> DataFrame:
    """Return the union of stored questions and answers, tagged with ``collection_name``."""
    questions, answers = (
        store.posts(collection).select(
            lit(collection).alias("collection_name"), *POST_COLUMNS
        )
        for collection in COLLECTIONS
    )
    return questions.unionByName(answers)


class ResumableImport:
    """Imports each delivered file name exactly once and can be safely interrupted at any point.

    Files are batched in delivery order. Each batch is claimed, loaded, and then recorded in the ledger.
    A restart retries any claimed but unfinished batch, and the tables skip writes that are already committed.
    """

    def __init__(self, store: Store):
        self.store = store
        spark = store.spark
        file_ddl = "file_id bigint, file_name string, status string"
        self._claims = Table(
            spark, f"{store.folder}/import_claims", f"{file_ddl}, batch string"
        )
        self.ledger = Table(
            spark,
            f"{store.folder}/import_ledger",
            f"{file_ddl}, accepted bigint, rejected bigint",
        )

    def run(
        self, dump_files: DataFrame, files_per_batch: int = FILES_PER_BATCH
    ) -> None:
        """Import all files not yet recorded in the ledger."""
        batch_size = files_per_batch
        while num_pending := self.run_batch(dump_files, batch_size):
            batch_size = max(batch_size, num_pending // _MAX_BATCHES)

    def run_batch(self, dump_files: DataFrame, batch_size: int) -> int:
        """Resume the unfinished batch, or import about ``batch_size`` new files. Return the number still pending."""
        label = self.ledger.next_label("import")
        if not self._claims.has(label):
            pending = self._pending(dump_files)
            num_pending = pending.count()
            if num_pending == 0:
                return 0
            if num_pending > batch_size:
                # Compare ids as doubles to match the precision of the approxQuantile result.
                (cutoff_id,) = pending.approxQuantile(
                    "file_id", [batch_size / num_pending], 1e-5
                )
                pending = pending.filter(col("file_id").cast("double") <= cutoff_id)
            self._claims.append(
                self._with_status(pending).withColumn("batch", lit(label)), label
            )
        self._load(dump_files, label)
        return self._pending(dump_files).count()

    def _load(self, dump_files: DataFrame, label: str) -> None:
        claimed_files = self._claims.read().filter(col("batch") == label)
        min_id, max_id = claimed_files.agg(F.min("file_id"), F.max("file_id")).first()
        files_to_load = dump_files.filter(col("file_id").between(min_id, max_id)).join(
            claimed_files.filter(col("status") == "loaded"), "file_id", "left_semi"
        )
        with cached(parse_dump_files(files_to_load)) as records:
            append_records(records, self.store, label)
            counts = records.groupBy("file_id").agg(
                count_if(col("problem").isNull()).alias("accepted"),
                F.count("problem").alias("rejected"),
            )
            self.ledger.append(
                claimed_files.join(counts, "file_id", "left").fillna(0), label
            )

    def _pending(self, dump_files: DataFrame) -> DataFrame:
        file_metadata = dump_files.select("file_id", "file_name", "collection_name")
        return file_metadata.join(self.ledger.read(), "file_id", "left_anti")

    def _with_status(self, files: DataFrame) -> DataFrame:
        is_known = col("collection_name").isin(*COLLECTIONS)
        first_deliveries = (
            files.filter(is_known)
            .groupBy("file_name")
            .agg(F.min("file_id").alias("first_id"))
            .join(
                self.ledger.read().filter(col("status") == "loaded"),
                "file_name",
                "left_anti",
            )
        )
        status = (
            when(~is_known, "skipped")
            .when(col("file_id") == col("first_id"), "loaded")
            .otherwise("repeat")
        )
        joined = salted_join(
            files, first_deliveries, find_hot_keys(files, "file_name"), "left"
        )
        return joined.withColumn("status", status)
