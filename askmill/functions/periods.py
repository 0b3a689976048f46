"""Date and time arithmetic that does not depend on the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    month,
    struct,
    trunc,
    unix_seconds,
    year,
)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns."""
    return unix_seconds(end_col) - unix_seconds(start_col)


def month_index(date_col: str) -> Column:
    """Return a month index that increases by one per calendar month, across year boundaries."""
    return year(date_col) * 12 + month(date_col)


def utc_year(timestamp_col: str) -> Column:
    """Return the year of a timestamp in UTC."""
    return year(date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400)))


def explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one ``grain, period_start`` row per grain. ``period_start`` is null for ``all``."""
    period_starts = {
        "day": col(date_col),
        "month": trunc(date_col, "month"),
        "year": trunc(date_col, "year"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), period_starts[grain].alias("period_start"))
        for grain in grains
    )
    return inline(array(*periods))
