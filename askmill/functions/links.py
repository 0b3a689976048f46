"""Column expressions for extracting links from question bodies."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    transform,
    translate,
)

# URL prefix that precedes the question ID in internal forum links.
QUESTION_URL = "https://forum.example/questions/"

# Both capture the text after the URL scheme: the domain up to the next slash, the authority up to the first
# delimiter that cannot appear in a hostname.
_DOMAIN_PATTERN = r"https?://([^/\n]*+)/"
_AUTHORITY_PATTERN = r"""(?i)https?://([^ \t\r\n/?#'"<>()]*+)"""


def extract_domains(text: Column) -> Column:
    """Extract the text between each ``http://`` or ``https://`` and the next slash on the same line.

    Matches are not normalized: case, ports and usernames are preserved, and a link without a path also captures
    the markup that follows it. Use :func:`extract_hosts` for normalized hostnames.
    """
    return regexp_extract_all(text, lit(_DOMAIN_PATTERN), 1)


def extract_hosts(text: Column) -> Column:
    """Extract each link's lowercase hostname, stripping the username, port, trailing dots and leading ``www.``."""
    hosts = transform(
        regexp_extract_all(text, lit(_AUTHORITY_PATTERN), 1), _normalize_host
    )
    return array_remove(hosts, "")


def linked_question(text: Column, question_url: str = QUESTION_URL) -> Column:
    """Return the ID of the first linked forum question, or null if there is none."""
    return get(extract_linked_question_ids(text, question_url), 0)


def extract_linked_question_ids(
    text: Column, question_url: str = QUESTION_URL
) -> Column:
    """Extract the ID from each link to a forum question."""
    pattern = rf"\Q{question_url}\E(\d{{1,18}})/"
    return regexp_extract_all(text, lit(pattern), 1).cast("array<bigint>")


def _normalize_host(authority: Column) -> Column:
    host = substring_index(substring_index(authority, "@", -1), ":", 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(rtrim(host, lit(".")), r"^www\.", "")
