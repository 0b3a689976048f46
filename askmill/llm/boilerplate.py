"""Line deduplication: remove lines that appear on many different sites, such as notices and licence lines.

Raw line frequency is a poor signal, since a single site may repeat its own content, so distinct sites are counted.
Each line hash gets a HyperLogLog sketch of its sites. Sketches merge before the shuffle and stay small, so a line
found on every site costs no more than any other. Only lines estimated near the threshold get an exact site count.
The distinct texts containing each cross-site line are then counted exactly, so duplicate documents are not mistaken
for boilerplate. To handle lightly edited copies too, texts are first grouped by :mod:`askmill.llm.near_duplicates`.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from askmill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from askmill.llm.steps import (
    bitmap_left_join,
    checkpoint,
    evaluate_once,
    lookup_join,
    bitmap_semi_join,
    materialize,
    wrap_row_in_struct,
)
from askmill.operators.skew import HotKeys, find_hot_keys, salted_join

MIN_SITES = 3
SKETCH_BITS = 12

_MARGIN_IN_STANDARD_ERRORS = 6
_WHITESPACE = " \t\x0b\x0c\r"
_DOCUMENT_KEY = ["id_hash", "text_hash"]
_NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=2, percent=80)


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``doc_id, text, n_lines, removed_lines`` for each row of ``doc_id, text`` and the column named by ``site``.

    A line is removed everywhere if it appears on at least ``min_sites`` distinct sites and in as many distinct texts.
    Exact duplicates and near-duplicates (80% word-bigram overlap) count as one text, however many sites host them.
    Lines are split on line feeds and compared after trimming whitespace. Blank lines and all remaining content
    are preserved unchanged and in order.

    Null text stays null and has zero lines. All rows with a null site count as one site. Ids may be null or duplicated,
    and duplicate rows do not increase the site count. Texts are never truncated. Empty input produces empty output.
    """
    cleaned = _cleaned(
        docs.select(*dict.fromkeys(("doc_id", "text", site))),
        site,
        min_sites,
        sketch_bits,
    )
    return cleaned.select("row.doc_id", "text", "n_lines", "removed_lines")


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Clean ``docs`` as in :func:`remove_boilerplate`, preserving all input columns.

    ``n_chars`` is updated if present. Documents that contained only boilerplate are dropped.
    """
    is_changed = col("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    cleaned = _cleaned(docs, site, min_sites, sketch_bits)
    return (
        cleaned.filter(~is_changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def find_cross_site_lines(
    lines: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each ``line`` found on at least ``min_sites`` sites. Input columns ``line, site`` are both hashes.

    ``hot_keys`` identifies the lines too frequent for a single task. They are detected automatically if omitted.
    """
    hot_keys = find_hot_keys(lines, "line") if hot_keys is None else hot_keys
    margin = 1 + min_sites * _MARGIN_IN_STANDARD_ERRORS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") >= min_sites + margin
    borderline = salted_join(
        lines.select("line", "site"),
        candidates.filter(~is_above_margin),
        hot_keys,
        "left_semi",
    )
    confirmed = (
        borderline.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).union(confirmed).select("line")


def _cleaned(docs: DataFrame, site: str, min_sites: int, sketch_bits: int) -> DataFrame:
    """Strip boilerplate and return ``row, text, n_lines, removed_lines``. Lines are counted and joined by hash only."""
    key_columns = (
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
    )
    trimmed_line = btrim("content", lit(_WHITESPACE))
    hashed_lines = (
        docs.select(
            *key_columns,
            xxhash64(site).alias("site"),
            split("text", "\n").alias("lines")
        )
        .select(
            *_DOCUMENT_KEY, "site", posexplode_outer("lines").alias("place", "content")
        )
        .filter(trimmed_line != "")
        .select(*_DOCUMENT_KEY, "site", "place", xxhash64(trimmed_line).alias("line"))
    )
    with checkpoint(hashed_lines) as lines:
        hot_keys = find_hot_keys(lines, "line")
        cross_site_hashes = materialize(
            find_cross_site_lines(lines, min_sites, sketch_bits, hot_keys)
        )
        cross_site_lines = checkpoint(
            salted_join(lines, cross_site_hashes, hot_keys, "left_semi")
        )
    with cross_site_lines as lines:
        candidate_lines = checkpoint(
            _filter_by_distinct_count(lines, "text_hash", min_sites)
        )
    with candidate_lines as lines:
        candidate_keys = materialize(
            lines.groupBy("text_hash").agg(
                F.min("id_hash").alias("id_hash"), count("*").alias("count")
            )
        )
        lines_with_groups = lookup_join(
            lines,
            _find_duplicate_groups(docs.select(*key_columns, "text"), candidate_keys),
            "text_hash",
            counts=candidate_keys,
        )
        boilerplate_lines = _filter_by_distinct_count(
            materialize(lines_with_groups), "copy_group", min_sites
        )
        positions_to_remove = materialize(
            boilerplate_lines.groupBy(_DOCUMENT_KEY).agg(
                collect_set("place").alias("cut")
            )
        )

    annotated_docs = bitmap_left_join(
        wrap_row_in_struct(docs, *key_columns), positions_to_remove, _DOCUMENT_KEY
    )
    split_docs = annotated_docs.select(
        "row", "cut", evaluate_once(split("row.text", "\n")).alias("lines")
    )
    positions_to_keep = array_except(sequence(lit(0), size("lines") - 1), "cut")
    cleaned_text = array_join(
        transform(positions_to_keep, lambda index: col("lines")[index]), "\n"
    )
    return split_docs.select(
        "row",
        when(col("cut").isNull(), col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size("cut"), lit(0)).cast("long").alias("removed_lines"),
    )


def _filter_by_distinct_count(
    lines: DataFrame, column: str, min_values: int
) -> DataFrame:
    """Keep the rows whose line occurs with at least ``min_values`` distinct values of ``column``."""
    counts = materialize(
        lines.groupBy("line").agg(
            count_distinct(column).alias("spread"), count("*").alias("count")
        )
    )
    return lookup_join(
        lines,
        counts.filter(col("spread") >= min_values),
        "line",
        how="left_semi",
        counts=counts,
    )


def _find_duplicate_groups(docs: DataFrame, candidate_keys: DataFrame) -> DataFrame:
    """Return ``text_hash, copy_group`` for the documents in ``candidate_keys``. Near-duplicates share a group."""
    join_key = xxhash64(*_DOCUMENT_KEY).alias("document")
    candidate_docs = bitmap_semi_join(
        docs.select(join_key, "text_hash", "text"),
        candidate_keys.select(join_key),
        "document",
    )
    with checkpoint(candidate_docs.selectExpr("text_hash AS doc_id", "text")) as texts:
        groups = group_near_duplicates(texts, _NEAR_DUPLICATE_CONFIG)
        return materialize(
            groups.selectExpr(
                "doc_id AS text_hash", "component_id AS copy_group"
            ).distinct()
        )
