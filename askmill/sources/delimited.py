"""Delimited dumps with headers, stored as files on disk or in a table with one file per row.

Both readers use the same parsing rules and return *validated records*: ``collection_name, file_id, file_name,
record_number``, the post columns, and, for a malformed record, its error in ``problem`` and raw text in ``record``.
Empty fields become null; ``NA`` stays a string.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    first,
    get,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from askmill.functions.delimited import split_fields, split_records, unquote
from askmill.functions.fields import parse_integer
from askmill.operators.cleaning import block_filter_pushdown
from askmill.sources.chunks import read_record_chunks
from askmill.sources.schemas import (
    COLLECTION_FIELDS,
    COLLECTIONS,
    POST_COLUMNS,
    POST_FIELDS,
    get_source_schema,
)

SEPARATORS = {"csv": ",", "tsv": "\t"}
FIELD_COUNT_ERROR = "wrong number of fields"


def csv_options(file_type: str) -> dict[str, str]:
    """Return CSV reader and writer options that preserve line breaks, backslashes and surrounding whitespace."""
    return {
        "sep": SEPARATORS[file_type],
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def write_dump(
    raw_df: DataFrame, collection: str, path: str, file_type: str = "csv"
) -> None:
    """Export a raw collection to a new directory, one file per partition, so it can be imported in parallel."""
    renamed_df = raw_df.select(
        *(col(field.lower()).alias(field) for field in COLLECTION_FIELDS[collection])
    )
    renamed_df.write.options(**csv_options(file_type)).csv(
        path, lineSep="\n", quoteAll=True
    )


def read_dump(
    spark: SparkSession, collection: str, path: str, file_type: str = "csv"
) -> DataFrame:
    """Read the output of :func:`write_dump` with the declared schema, failing on any malformed record."""
    reader = spark.read.options(**csv_options(file_type))
    df = reader.csv(path, get_source_schema(collection), lineSep="\n", mode="FAILFAST")
    return df.toDF(*(name.lower() for name in df.columns))


def read_file_records(
    spark: SparkSession, location: str, file_type: str, collection: str
) -> DataFrame:
    """Read files on disk into validated records, using each file's own header. Large files are split across tasks."""
    if collection not in COLLECTIONS or file_type not in SEPARATORS:
        raise ValueError(
            f"the collection must be one of {COLLECTIONS}, and the file type one of {tuple(SEPARATORS)}"
        )
    separator = SEPARATORS[file_type]
    # The reader already stripped the file's BOM. Prepend a newline so a later U+FEFF is not mistaken for it.
    chunks = read_record_chunks(spark, location, separator).withColumns(
        {
            "collection_name": lit(collection),
            "file_type": lit(file_type),
            "records": split_records(concat(lit("\n"), "text"), separator),
        }
    )
    window = (
        Window.partitionBy("file_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summaries = chunks.select(
        "file_id",
        "place",
        get("records", 0).alias("first"),
        size("records").alias("count"),
    )
    chunk_metadata = summaries.select(
        "file_id",
        "place",
        first("first", ignorenulls=True).over(window).alias("header"),
        (F.sum("count").over(window) - col("count")).alias("earlier_records"),
    )
    return _parse_records(
        _explode_records(chunks.drop("text").join(chunk_metadata, ["file_id", "place"]))
    )


def parse_dump_files(dump_files: DataFrame) -> DataFrame:
    """Parse a table with one file per row into validated records.

    Each file has its own header. Files from collections other than questions and answers are skipped.
    """
    files = (
        dump_files.filter(col("collection_name").isin(*COLLECTIONS))
        .withColumn("records", _split_by_file_type(split_records, col("file_text")))
        .withColumns(
            {"header": get("records", 0), "earlier_records": lit(0).cast("long")}
        )
    )
    # A single task finds a file's record boundaries; repartition to parallelize field parsing for large files.
    return _parse_records(
        _explode_records(files).repartition("file_id", "record_number")
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("problem").isNull())


def _split_by_file_type(
    split_fn: Callable[[Column, str], Column], text: Column
) -> Column:
    is_tsv = col("file_type") == "tsv"
    return when(is_tsv, split_fn(text, SEPARATORS["tsv"])).otherwise(
        split_fn(text, SEPARATORS["csv"])
    )


def _explode_records(df: DataFrame) -> DataFrame:
    """Explode and number the ``records`` after the ``header``, adding the expected field count and field positions."""
    return (
        df.withColumn(
            "header",
            transform(_split_by_file_type(split_fields, col("header")), unquote),
        )
        .withColumn("width", size("header"))
        .withColumn(
            "places",
            array(*(array_position("header", field) - 1 for field in POST_FIELDS)),
        )
        .select("*", posexplode_outer("records").alias("record_number", "record"))
        .withColumn("record_number", col("earlier_records") + col("record_number"))
        .filter(col("record_number") > 0)
        .select(
            "collection_name",
            "file_id",
            "file_name",
            "record_number",
            "record",
            "file_type",
            "width",
            "places",
        )
    )


def _parse_records(records: DataFrame) -> DataFrame:
    string_columns = {
        name: unquote(get("fields", col("places")[index].cast("int")))
        for index, name in enumerate(POST_COLUMNS)
    }
    split_df = records.withColumn(
        "fields", _split_by_file_type(split_fields, col("record"))
    )
    parsed_df = split_df.withColumns(
        {"complete": size("fields") == col("width"), **string_columns}
    )
    return _check(parsed_df.drop("file_type", "width", "places", "fields"))


def _check(records: DataFrame) -> DataFrame:
    """Cast each post column to its declared type and store each record's first validation error in ``problem``."""
    error = when(~col("complete"), FIELD_COUNT_ERROR)
    typed_columns = {}
    for name, data_type in POST_COLUMNS.items():
        is_non_empty = col(name) != ""
        if data_type == "string":
            typed_columns[name] = when(is_non_empty, col(name))
        else:
            typed_columns[name] = parse_integer(col(name), data_type)
            error = error.when(
                is_non_empty & typed_columns[name].isNull(), f"{name} is no {data_type}"
            )
    validated_df = block_filter_pushdown(
        records.withColumns({"problem": error, **typed_columns}), "problem", "id"
    )
    return validated_df.withColumn(
        "record", when(col("problem").isNotNull(), col("record"))
    ).drop("complete")
