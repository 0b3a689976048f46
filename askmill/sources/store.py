"""Storage for the question and answer collections, populated by imports and updated by merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askmill.sources.schemas import (
    COLLECTION_FIELDS,
    POST_COLUMNS,
    column_types,
    to_ddl,
)
from askmill.sources.table import Table, id_range_partition

# Post columns plus metadata: the post's import origin and the last change applied to it. A deleted post is kept
# as a tombstone so that an older, late-arriving change cannot restore it.
_STORED_POST_SCHEMA = (
    f"{to_ddl(POST_COLUMNS)}, origin string, change_id bigint, deleted boolean"
)
_REJECTED_RECORD_SCHEMA = "collection_name string, file_id bigint, file_name string, record_number bigint, problem string, record string"


class Store:
    """A folder with one table of raw posts per collection, plus a table of records rejected during import."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rejected = Table(spark, f"{folder}/rejected", _REJECTED_RECORD_SCHEMA)

    def table(self, collection: str) -> Table:
        """Return the collection's underlying table, including metadata columns and tombstones."""
        return Table(
            self.spark,
            f"{self.folder}/{collection}",
            _STORED_POST_SCHEMA,
            ["id"],
            id_range_partition("id"),
        )

    def seed(self, collection: str, raw_df: DataFrame) -> None:
        """Initialize the collection from ``raw_df`` if it does not already exist."""
        table = self.table(collection)
        if not table.exists():
            table.replace(raw_df)

    def posts(self, collection: str) -> DataFrame:
        """Return the collection's non-deleted posts with all stored columns."""
        return drop_tombstones(self.table(collection).read())

    def raw(self, collection: str) -> DataFrame:
        """Return the collection's non-deleted posts, projected to its declared schema."""
        return self.posts(collection).select(
            *column_types(COLLECTION_FIELDS[collection])
        )


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Filter out stored posts or change records that are marked as deleted."""
    return df.filter(~col("deleted").eqNullSafe(True))
