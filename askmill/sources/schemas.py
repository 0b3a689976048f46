"""Declared schemas of the raw tables. All columns are nullable, and no key constraints are enforced."""

from collections.abc import Iterable, Mapping

# Post fields as named in dump files and stored documents. Table columns use the same names in lowercase.
POST_FIELDS = {
    "Id": "bigint",
    "ParentId": "bigint",
    "OwnerUserId": "string",
    "CreationDate": "string",
    "ClosedDate": "string",
    "Score": "int",
    "Title": "string",
    "Body": "string",
}
COLLECTION_FIELDS = {
    "questions": (
        "Id",
        "OwnerUserId",
        "CreationDate",
        "ClosedDate",
        "Score",
        "Title",
        "Body",
    ),
    "answers": ("Id", "OwnerUserId", "CreationDate", "ParentId", "Score"),
}
COLLECTIONS = tuple(COLLECTION_FIELDS)


def column_types(fields: Iterable[str]) -> dict[str, str]:
    """Return a mapping of column name to data type for the given post fields."""
    return {field.lower(): POST_FIELDS[field] for field in fields}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_source_schema(collection: str) -> str:
    """Return a collection's DDL schema with the field names used in dump files and stored documents."""
    return to_ddl(
        {field: POST_FIELDS[field] for field in COLLECTION_FIELDS[collection]}
    )


POST_COLUMNS = column_types(POST_FIELDS)
QUESTION_COLUMNS = column_types(COLLECTION_FIELDS["questions"])
ANSWER_COLUMNS = column_types(COLLECTION_FIELDS["answers"])

SCHEMAS = {
    "questions": to_ddl(QUESTION_COLUMNS),
    "answers": to_ddl(ANSWER_COLUMNS),
    "answer_changes": (
        "change_id bigint, changed_at timestamp, received_at timestamp, change_kind string, "
        f"{to_ddl(ANSWER_COLUMNS)}"
    ),
    "dump_files": (
        "file_id bigint, file_name string, collection_name string, file_type string, file_text string"
    ),
    "post_documents": "doc_id string, collection_name string, doc_json string",
    "score_requests": "request_id bigint, owneruserid string, start_text string, end_text string",
    "watched_domains": "domain_name string",
    "mention_terms": "term_order bigint, term string",
}
