"""Column expressions for parsing delimited text.

``from_csv`` parses a single record with a fixed field order. These expressions handle whole files, where the
header defines the field order, and preserve the field count for validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    when,
)

# Possessive quantifiers never backtrack, giving linear time and constant stack depth for fields of any length.
_QUOTED_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'


def split_records(text: Column, separator: str) -> Column:
    """Split file contents into records on LF or CRLF outside quotes, skipping empty lines."""
    field_pattern = rf"{_QUOTED_FIELD_PATTERN}(?:[^{separator}\r\n]++|\r(?!\n))*+"
    record_pattern = rf"(?:^\x{{FEFF}})?({field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(text, lit(record_pattern), 1), "")


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, preserving their quotes."""
    field_pattern = f"({_QUOTED_FIELD_PATTERN}[^{separator}]*+){separator}"
    return regexp_extract_all(concat(record, lit(separator)), lit(field_pattern), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def has_unclosed_quote(lines: Column, separator: str) -> Column:
    """Check for an unclosed quoted field. ``lines`` must hold complete lines starting at a record boundary."""
    return ~lines.rlike(
        rf"\A(?:{_complete_field_pattern(separator)}[{separator}\n])*+\z"
    )


def first_record_length(lines: Column, separator: str) -> Column:
    """Return the length of the first record including its line terminator, or null if it is incomplete."""
    field_pattern = _complete_field_pattern(separator)
    return length(
        regexp_substr(
            lines, lit(rf"\A{field_pattern}(?:{separator}{field_pattern})*+\n")
        )
    )


def _complete_field_pattern(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{separator}\n]*+'
