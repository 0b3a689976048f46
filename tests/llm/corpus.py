"""Synthetic text and edge-case documents for the tests."""

import random
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "size",
    "score",
    "matches",
    "lines",
    "cut",
    "kept",
    "count",
    "_slice",
    "length",
    "a.b",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]
_WORDS = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + len(str(n))))
    for n in range(20_000)
]
_CUMULATIVE_WEIGHTS = list(accumulate(1 / (n + 3) for n in range(len(_WORDS))))


def generate_text(seed, num_words):
    """Generate synthetic text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        random.Random(f"prose {seed}").choices(
            _WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words
        )
    )


def replace_random_words(text, fraction, seed):
    """Replace approximately ``fraction`` of the words in ``text`` with random words."""
    rng = random.Random(f"edit {seed}")
    return " ".join(
        rng.choice(_WORDS) if rng.random() < fraction else word for word in text.split()
    )


def tokenize(text):
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_documents(first_id):
    """Return rows covering null, empty, blank, tiny and very long texts, null ids and sources, and a duplicate row."""
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "É \x00 😀",
        "x" * 50_000,
        generate_text("long", 30_000),
    ]
    duplicate_row = (first_id - 1, generate_text("repeated", 30), None)
    rows = [(first_id + n, text, "odd") for n, text in enumerate(texts)]
    return [
        *rows,
        (None, generate_text("no id", 30), "odd"),
        duplicate_row,
        duplicate_row,
    ]


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from ``rows``, with extra columns to expose name collisions and quoting bugs in operators."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
    return df.coalesce(3).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
