"""Match texts against a term dictionary of any size.

A regex of term prefixes finds the few candidate start positions in each row. Only the substrings at those
positions are joined to the terms. Larger dictionaries use shorter prefixes, which bounds the size of the
regex.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    when,
)

from askmill.functions.terms import build_term_pattern
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.scratch import Checkpoint

MAX_PATTERN_CHARACTERS = 300_000
_PREFIX_LENGTHS = (1, 2, 3, 4, 5, 6, 8, 12)


def match_dictionary(
    texts: DataFrame,
    text_col: str,
    terms: DataFrame,
    max_pattern_characters: int = MAX_PATTERN_CHARACTERS,
) -> DataFrame:
    """Return a ``matches`` array of the terms found in each text, with the same semantics as ``extract_terms``.

    ``terms`` has the columns ``term`` and ``term_order``; the lowest order takes precedence when several terms start
    at the same position. Null and empty terms are ignored. Texts without a match are dropped.
    """
    terms = (
        terms.filter(col("term") != "")
        .groupBy("term")
        .agg(F.min("term_order").alias("term_order"))
    )
    lengths_by_prefix = _get_term_lengths_by_prefix(terms, max_pattern_characters)
    candidates = Checkpoint(
        _extract_candidate_substrings(
            texts.select(col(text_col).alias("text")), lengths_by_prefix
        )
    ).frame
    hits = salted_join(candidates, terms, find_hot_keys(candidates, "term"))
    sorted_hits = sort_array(collect_list(struct("start", "term_order", "term")))

    def append_if_no_overlap(acc: Column, hit: Column) -> Column:
        updated = struct(
            (hit["start"] + F.length(hit["term"])).alias("end"),
            array_append(acc["terms"], hit["term"]).alias("terms"),
        )
        return when(hit["start"] >= acc["end"], updated).otherwise(acc)

    initial = struct(
        lit(0).cast("long").alias("end"), array().cast("array<string>").alias("terms")
    )
    matches = aggregate("hits", initial, append_if_no_overlap)["terms"]
    return (
        hits.groupBy("text_id")
        .agg(sorted_hits.alias("hits"))
        .select(matches.alias("matches"))
    )


def _get_term_lengths_by_prefix(
    terms: DataFrame, max_characters: int
) -> dict[str, list[int]]:
    """Map each prefix to the lengths of its terms, using the longest prefixes that fit the pattern size limit."""
    counts = terms.agg(
        *(approx_count_distinct(substring("term", 1, n)) for n in _PREFIX_LENGTHS)
    ).first()
    prefix_length = max(
        (n for n, count in zip(_PREFIX_LENGTHS, counts) if n * count <= max_characters),
        default=1,
    )
    return dict(
        terms.groupBy(substring("term", 1, prefix_length))
        .agg(collect_set(F.length("term")))
        .collect()
    )


def _extract_candidate_substrings(
    texts: DataFrame, lengths_by_prefix: dict[str, list[int]]
) -> DataFrame:
    """Return ``text_id, start, term`` for every substring with the same prefix and length as some term."""
    pattern = build_term_pattern(sorted(lengths_by_prefix, key=len, reverse=True))
    max_term_length = max(map(max, lengths_by_prefix.values()), default=1)
    # Capture a lookahead at each candidate start. The cumulative sum of the gaps between starts gives their positions.
    lookaheads = regexp_extract_all(
        "text", lit(f"(?s)(?={pattern})(?=(.{{1,{max_term_length}}}+))."), 1
    )
    # ``split`` would also give the gaps, but it recompiles its pattern for every row.
    gaps = regexp_extract_all("text", lit(rf"(?s)\G.*?(?={pattern})."), 0)
    prefixes = [
        substring("ahead", 1, length)
        for length in sorted(set(map(len, lengths_by_prefix)) or {1})
    ]
    running_window = (
        Window.partitionBy("text_id")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    starts = (
        texts.select("text", monotonically_increasing_id().alias("text_id"))
        .select(
            "text_id",
            posexplode(arrays_zip(lookaheads.alias("ahead"), gaps.alias("gap"))).alias(
                "number", "at"
            ),
        )
        .select("text_id", "number", "at.ahead", F.length("at.gap").alias("gap"))
        .withColumn("start", F.sum("gap").over(running_window))
        .withColumn("beginning", explode(array(prefixes)))
    )
    prefix_lookup = texts.sparkSession.createDataFrame(
        list(lengths_by_prefix.items()), "beginning string, lengths array<int>"
    )
    candidates = starts.join(broadcast(prefix_lookup), "beginning").withColumn(
        "length", explode("lengths")
    )
    return candidates.select(
        "text_id", "start", left(col("ahead"), col("length")).alias("term")
    )
