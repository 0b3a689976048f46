"""Parse posts from a document store, where each row holds raw JSON text in ``doc_json``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    every,
    explode,
    lit,
    map_filter,
    nullif,
    when,
)

from askmill.functions.documents import (
    get_integer_field,
    infer_json_type,
    to_json_text,
    parse_document,
    extract_text_fields,
)
from askmill.operators.cleaning import block_filter_pushdown, drop_missing
from askmill.sources.schemas import COLLECTIONS, POST_FIELDS

MAX_INFERRED_COLUMNS = 1_000


def parse_posts(documents: DataFrame) -> DataFrame:
    """Add the parsed post columns and a ``readable`` flag, which is false for malformed JSON.

    A field of the wrong type becomes null without affecting the document's other fields.
    """
    json_text = col("doc_json")
    document = col("document")
    text_fields = extract_text_fields(
        json_text, (name for name, dtype in POST_FIELDS.items() if dtype == "string")
    )
    parsed = block_filter_pushdown(
        documents.withColumn("document", parse_document(json_text)), "document"
    ).withColumn("texts", text_fields)
    post_columns = {
        name.lower(): (
            col("texts")[name]
            if dtype == "string"
            else get_integer_field(document, name, dtype)
        )
        for name, dtype in POST_FIELDS.items()
    }
    return parsed.withColumns({**post_columns, "readable": document.isNotNull()}).drop(
        "document", "texts"
    )


def parse_valid_posts(documents: DataFrame) -> DataFrame:
    """Keep documents that are a single complete JSON object and replace their raw text with post columns."""
    return parse_posts(documents).filter("readable").drop("readable", "doc_json")


def load_collections(
    documents: DataFrame, collections: Sequence[str] = COLLECTIONS
) -> DataFrame:
    """Load the valid documents of the given collections using the declared post schema."""
    return parse_valid_posts(
        documents.filter(col("collection_name").isin(list(collections)))
    )


def infer_fields(documents: DataFrame) -> DataFrame:
    """Return each collection's top-level fields with their inferred types and non-null counts.

    All valid documents are scanned, without sampling, so rare fields are not missed. A mix of integers and
    fractional numbers is ``double``; any other mix of types, or an all-null field, is ``string``.
    """
    fields = parse_document(col("doc_json")).cast("map<string, variant>")
    type_counts = (
        documents.select(
            "collection_name", explode(fields).alias("field_name", "value")
        )
        .groupBy(
            "collection_name", "field_name", infer_json_type(col("value")).alias("kind")
        )
        .count()
    )
    min_type, max_type = F.min("kind"), F.max("kind")
    field_type = (
        when(min_type == max_type, min_type)
        .when(every(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    non_null_count = F.sum(when(col("kind").isNotNull(), col("count")).otherwise(0))
    return type_counts.groupBy("collection_name", "field_name").agg(
        field_type.alias("field_type"), non_null_count.alias("filled")
    )


def load_inferred(
    documents: DataFrame, collection: str, max_columns: int = MAX_INFERRED_COLUMNS
) -> DataFrame:
    """Load a collection's valid documents using the schema inferred by :func:`infer_fields`.

    The ``max_columns`` most populated fields become columns. Any remaining fields go into the JSON object
    ``other_fields``. Objects and arrays are returned as JSON text. Spark column names are case-insensitive, so
    underscores are appended to a name that differs from an earlier one only by case.
    """
    documents = documents.filter(col("collection_name") == collection)
    ranked_fields = infer_fields(documents).orderBy(desc("filled"), "field_name")
    field_types = dict(
        ranked_fields.select("field_name", "field_type").take(max_columns)
    )

    columns = []
    used_names = {"doc_id", "other_fields"}
    for field_name, field_type in sorted(field_types.items()):
        name = field_name
        value = col("values")[field_name]
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        is_nested = field_type in ("struct", "array")
        columns.append(
            (
                nullif(to_json_text(value), lit("null"))
                if is_nested
                else value.cast(field_type)
            ).alias(name)
        )
    other_fields = to_json_text(
        map_filter("values", lambda key, _: ~key.isin(list(field_types)))
    )
    parsed = documents.withColumn(
        "values", parse_document(col("doc_json")).cast("map<string, variant>")
    )
    valid_documents = drop_missing(parsed, "values")
    return valid_documents.select(
        "doc_id", *columns, nullif(other_fields, lit("{}")).alias("other_fields")
    )
