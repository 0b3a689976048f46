"""Parse raw strings into typed values, independent of session time zone. Invalid data yields null, even in ANSI mode."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

# Spark's casts accept many more formats than the dump uses, so validate the format with a regex first.
# The cast then catches what a regex cannot: invalid calendar dates and numeric overflow.
_POST_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_DAY_FIRST_DATE_PATTERN = r"^(\d\d?)-(\d\d?)-(?!0000)(\d{4})\z"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_PADDED_INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_user_id(text: Column) -> Column:
    """Parse a user ID as a 32-bit integer, ignoring surrounding whitespace. ``NA``, names and decimals yield null."""
    return when(text.rlike(_PADDED_INTEGER_PATTERN), text.try_cast("int"))


def parse_post_time(text: Column) -> Column:
    """Parse a UTC timestamp such as ``2008-01-31T08:00:00Z``."""
    return when(text.rlike(_POST_TIME_PATTERN), text.try_cast("timestamp"))


def parse_post_date(text: Column) -> Column:
    """Parse the date part of a timestamp such as ``2008-01-31T08:00:00Z``, without time zone conversion."""
    return when(text.rlike(_POST_TIME_PATTERN), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a day-month-year date such as ``31-01-2008`` or ``1-2-2008``."""
    return when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def parse_date_parameter(text: str) -> date:
    """Parse a job parameter such as ``31-01-2008``. Unlike the column parsers, this raises on invalid input."""
    try:
        return datetime.strptime(text, "%d-%m-%Y").date()
    except ValueError:
        raise ValueError(
            f"{text!r} is no day-month-year date such as 31-01-2008"
        ) from None
