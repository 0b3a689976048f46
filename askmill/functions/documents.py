"""Column expressions for parsing JSON documents whose field types may vary."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    format_string,
    from_json,
    lit,
    lower,
    map_entries,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    schema_of_variant,
    substr,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

# Matches a JSON string (with its trailing colon if it is a key) or any other run of characters.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"\s*+:?|[^"]++|"'
# Prefix that makes each key unique: a JSON-escaped control character followed by the key's token index.
_MARK = '"\\u0001%010d'
_MARK_PATTERN = r'"\\u0001\d{10}'
_MARK_LENGTH = 11


def parse_document(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON object.

    Duplicate top-level keys resolve to the last value. The variant parser rejects duplicate keys at any depth, so
    rejected text is retried with a unique prefix on every key. Nested keys keep their prefixes, which
    :func:`to_json_text` strips.
    """

    def prefix_key(token: Column, index: Column) -> Column:
        is_key = token.startswith('"') & token.endswith(":")
        return when(
            is_key, concat(format_string(_MARK, index), substr(token, lit(2)))
        ).otherwise(token)

    def deduplicate_keys(entries: Column) -> Column:
        deduped = F.filter(
            entries,
            lambda entry, index: array_position(entries["key"], entry["key"])
            == index + 1,
        )
        return to_variant_object(map_from_entries(deduped))

    prefixed_doc = _parse_json_strict(
        array_join(
            transform(
                regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN), 0), prefix_key
            ),
            "",
        )
    )
    entries = transform(
        reverse(map_entries(prefixed_doc.cast("map<string, variant>"))),
        lambda entry: entry.withField(
            "key", substr(entry["key"], lit(_MARK_LENGTH + 1))
        ),
    )
    return coalesce(_parse_json_strict(text), _bind_once(entries, deduplicate_keys))


def to_json_text(value: Column) -> Column:
    """Serialize any part of a parsed document to JSON, stripping internal key prefixes."""
    return regexp_replace(to_json(value), _MARK_PATTERN, '"')


def get_integer_field(document: Column, field_name: str, data_type: str) -> Column:
    """Return a parsed document's top-level field if it is a JSON integer that fits ``data_type``, else null."""
    value = variant_get(document, f'$["{field_name}"]', "variant")
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def extract_text_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Extract the given top-level fields as a struct of strings. Integers of any length keep all their digits."""
    return from_json(text, ", ".join(f"`{name}` string" for name in field_names))


def infer_json_type(value: Column) -> Column:
    """Infer the type: ``bigint``, ``double``, ``boolean``, ``string``, ``struct``, ``array``, or null for JSON null."""
    dtype = lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0))
    return (
        when(dtype == "decimal", "double")
        .when(dtype == "object", "struct")
        .when(dtype != "void", dtype)
    )


def _parse_json_strict(text: Column) -> Column:
    """Parse a JSON object as a variant, returning null if it is malformed or has trailing content.

    Spark's JSON readers ignore anything after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel. The sentinel is parsed as the second element only if nothing follows the
    object.
    """

    def parse(text: Column) -> Column:
        sentinel = xxhash64(text).cast("string")
        wrapped = when(
            text.rlike(r"^\s*\{"),
            concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        )

        def unwrap(pair: Column) -> Column:
            return when(
                try_variant_get(pair, "$[1]", "string") == sentinel,
                variant_get(pair, "$[0]", "variant"),
            )

        return _bind_once(try_parse_json(wrapped), unwrap)

    return _bind_once(text, parse)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]
