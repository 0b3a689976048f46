"""Text extractors, which map a string to an array of strings, and display formatting helpers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    substring,
    udf,
    when,
)

Extractor = Callable[[Column], Column]
PythonExtractor = Callable[[str], Iterable[str] | None]

_ERROR_NAME_PATTERN = r"(?<![A-Za-z])[A-Za-z]++(?<=Error|Exception)"
_ELLIPSIS = "..."


def extract_error_names(text: Column) -> Column:
    """Extract every maximal run of ASCII letters that ends in ``Error`` or ``Exception``."""
    has_error_keyword = text.contains("Error") | text.contains("Exception")
    return when(
        has_error_keyword, regexp_extract_all(text, lit(_ERROR_NAME_PATTERN), 0)
    ).otherwise(array())


def python_extractor(func: PythonExtractor) -> Extractor:
    """Wrap a Python function in an Arrow-optimized UDF. The function is never called on null input."""

    def extract(text):
        matches = None if text is None else func(text)
        return None if matches is None else list(matches)

    return udf(extract, "array<string>", useArrow=True)


def truncate_text(text: Column, max_length: int) -> Column:
    """Limit text to ``max_length`` characters, ending with an ellipsis if it was truncated."""
    truncated = concat(substring(text, 1, max_length - len(_ELLIPSIS)), lit(_ELLIPSIS))
    return when(length(text) > max_length, truncated).otherwise(text)
