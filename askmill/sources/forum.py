"""Source configuration and batch and streaming readers for the forum tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamReader

from askmill.operators.cleaning import (
    union_posts,
    clean_answers,
    clean_questions,
    drop_missing,
)
from askmill.sources.delimited import (
    SEPARATORS,
    FIELD_COUNT_ERROR,
    parse_dump_files,
    read_file_records,
)
from askmill.sources.documents import parse_valid_posts
from askmill.sources.files import is_file
from askmill.sources.schemas import (
    COLLECTION_FIELDS,
    COLLECTIONS,
    SCHEMAS,
    column_types,
    get_source_schema,
)
from askmill.sources.store import Store


@dataclass(frozen=True)
class Source:
    """Locations and read options for the source tables.

    A table is read from ``<folder>/<table>.<format>``, which may be a file or a folder of files, unless
    ``locations`` overrides its path.

    ``format`` and ``options`` apply to questions and answers; all other tables are Parquet. The format is
    ``json`` for JSON Lines, ``csv`` or ``tsv`` for dumps with header rows, ``store`` for a folder written by
    this library's imports, or the name of any Spark data source. For connectors that take a collection name
    instead of a path, ``location_option`` specifies the option that receives it. In a dump, unparseable
    numbers become null, and records with the wrong field count are dropped.

    With ``drop_anonymous``, cleaning drops posts without an owner, which excludes them from every analysis.
    """

    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    location_option: str = "path"
    drop_anonymous: bool = False

    def format_of(self, table: str) -> str:
        """Return the table's storage format."""
        return self.format if table in COLLECTIONS else "parquet"

    def location_of(self, table: str) -> str:
        """Return the table's path, or its collection name when using a connector."""
        if table in self.locations:
            return self.locations[table]
        if table in COLLECTIONS and self.location_option != "path":
            return table
        if self.folder is None:
            raise ValueError(f"no location is given for the table {table}")
        return f"{self.folder.rstrip('/')}/{table}.{self.format_of(table)}"


class Forum:
    """Reads the forum tables in a Spark session. Schemas are explicit, so opening a table does not scan data."""

    def __init__(self, spark: SparkSession, source: str | Source):
        self.spark = spark
        self.source = source if isinstance(source, Source) else Source(str(source))

    def questions(self, raw_filter: Column | None = None) -> DataFrame:
        """Return cleaned questions. ``raw_filter`` applies to the raw columns and can reduce I/O and parsing."""
        return self._clean("questions", self.raw("questions"), raw_filter)

    def answers(self, raw_filter: Column | None = None) -> DataFrame:
        """Return cleaned answers. See :meth:`questions` for ``raw_filter``."""
        return self._clean("answers", self.raw("answers"), raw_filter)

    def posts(self, raw_filter: Column | None = None) -> DataFrame:
        """Return the union of cleaned questions and answers."""
        return union_posts(self.questions(raw_filter), self.answers(raw_filter))

    def raw(self, table: str) -> DataFrame:
        """Read a table without cleaning it."""
        if self.source.format_of(table) == "store":
            store = Store(self.spark, self.source.folder)
            if not store.table(table).exists():
                raise ValueError(f"there are no stored {table} in {self.source.folder}")
            return store.raw(table)
        return self._load(self.spark.read, table, self.source.location_of(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and newly arriving files. Questions and answers are cleaned."""
        if self.source.format_of(table) == "store":
            raise ValueError(
                "a store is updated in place and cannot be read as a stream"
            )
        location = self.source.location_of(table)
        if is_file(self.spark, location):
            # The file stream source requires a folder or a glob, so express a single file as a glob.
            parent, separator, file_name = location.rpartition("/")
            location = f"{parent}{separator}{{{file_name}}}"
        # By default, Spark ignores a new file whose modification time is over a week older than the latest file's.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        df = self._load(reader, table, location)
        return self._clean(table, df) if table in COLLECTIONS else df

    def _clean(
        self, collection: str, raw_df: DataFrame, raw_filter: Column | None = None
    ) -> DataFrame:
        clean_fn = clean_questions if collection == "questions" else clean_answers
        posts = clean_fn(raw_df if raw_filter is None else raw_df.filter(raw_filter))
        return drop_missing(posts, "user_id") if self.source.drop_anonymous else posts

    def _load(self, reader, table: str, location: str) -> DataFrame:
        if table not in COLLECTIONS:
            return reader.schema(SCHEMAS[table]).parquet(location)
        source = self.source
        fields = COLLECTION_FIELDS[table]
        options = {**source.options, source.location_option: location}
        if source.format == "json":
            lines = reader.format("text").options(**options).load()
            return parse_valid_posts(
                lines.withColumnRenamed("value", "doc_json")
            ).select(*column_types(fields))
        if source.format in ("parquet", "orc"):
            return (
                reader.format(source.format)
                .schema(SCHEMAS[table])
                .options(**options)
                .load()
            )
        if source.format in SEPARATORS:
            records = self._records(reader, table, location)
            return records.filter(~col("problem").eqNullSafe(FIELD_COUNT_ERROR)).select(
                *column_types(fields)
            )
        df = (
            reader.format(source.format)
            .schema(get_source_schema(table))
            .options(**options)
            .load()
        )
        return df.select(*fields).toDF(*column_types(fields))

    def _records(self, reader, collection: str, location: str) -> DataFrame:
        """Parse and validate a dump's records. When streaming, each file is read whole as a separate dump."""
        if not isinstance(reader, DataStreamReader):
            return read_file_records(
                self.spark, location, self.source.format, collection
            )
        dump_files = reader.text(location, wholetext=True).select(
            xxhash64("_metadata.file_path").alias("file_id"),
            "_metadata.file_name",
            lit(collection).alias("collection_name"),
            lit(self.source.format).alias("file_type"),
            col("value").alias("file_text"),
        )
        return parse_dump_files(dump_files)
