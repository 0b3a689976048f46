"""Split delimited files of any size into chunks of complete records, in parallel.

Spark splits text files on newlines, but whether a newline is inside a quoted field depends on the preceding text.
Each chunk of lines therefore computes its final quote state for both initial states: outside and inside quotes. One
pass over those transitions resolves each chunk's actual initial state. If a chunk starts inside quotes, its leading
record fragment is moved to the chunk where that record begins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    last,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from askmill.functions.delimited import has_unclosed_quote, first_record_length
from askmill.sources.scratch import Checkpoint

LINES_PER_CHUNK = 1024


def read_record_chunks(spark: SparkSession, location: str, separator: str) -> DataFrame:
    """Read delimited files as chunks aligned to record boundaries.

    Returns the columns ``file_id, file_name, place, text``. Concatenating a file's ``text`` values in ``place``
    order reconstructs the file.
    """
    lines_df = spark.read.text(location, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    chunk_key = struct(
        "file_block_start", expr(f"line div {LINES_PER_CHUNK}").alias("run")
    ).alias("place")
    with Checkpoint(
        _concat_chunk_texts(lines_df.withColumn("place", chunk_key), order="line")
    ) as chunks_df:
        split_offset = coalesce("handed_back", length("text"))
        head = struct(
            col("earlier_place").alias("place"),
            left(col("text"), split_offset).alias("text"),
        )
        tail = struct("place", substr(col("text"), split_offset + 1).alias("text"))
        fragments_df = chunks_df.join(
            _find_leading_fragments(chunks_df, separator), ["file_id", "place"]
        ).select(
            "file_id",
            "file_name",
            col("place").alias("origin"),
            inline(array(head, tail)),
        )
        return Checkpoint(
            _concat_chunk_texts(fragments_df.filter("text != ''"), order="origin")
        ).frame


def _find_leading_fragments(chunks_df: DataFrame, separator: str) -> DataFrame:
    """Find the prefix of each chunk that continues a record from an earlier chunk.

    ``handed_back`` is the prefix length in characters (null if it spans the whole chunk), and ``earlier_place``
    identifies the chunk to append it to.
    """
    quote_prefixed_text = concat(lit('"'), "text")
    transitions_df = chunks_df.select(
        "file_id",
        "place",
        has_unclosed_quote(col("text"), separator).cast("int").alias("from_outside"),
        has_unclosed_quote(quote_prefixed_text, separator)
        .cast("int")
        .alias("from_inside"),
        (first_record_length(quote_prefixed_text, separator) - 1).alias("open_length"),
    )
    prior_window = (
        Window.partitionBy("file_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A chunk preserves the quote state, flips it, or resets it to a fixed value. Only flips since the last reset count.
    flip_count = coalesce(
        count_if(col("from_outside") > col("from_inside")).over(prior_window), lit(0)
    )
    reset_state = when(
        col("from_outside") == col("from_inside"), col("from_outside") + col("flips")
    )
    in_quotes = (
        coalesce(last(reset_state, ignorenulls=True).over(prior_window), lit(0))
        + col("flips")
    ) % 2 == 1
    record_start_key = when(col("handed_back").isNotNull(), col("place"))
    return (
        transitions_df.withColumn("flips", flip_count)
        .withColumn("handed_back", when(in_quotes, col("open_length")).otherwise(0))
        .withColumn(
            "earlier_place", last(record_start_key, ignorenulls=True).over(prior_window)
        )
        .select("file_id", "place", "handed_back", "earlier_place")
    )


def _concat_chunk_texts(texts: DataFrame, order: str) -> DataFrame:
    sorted_texts = sort_array(collect_list(struct(order, "text")))["text"]
    return texts.groupBy("file_id", "file_name", "place").agg(
        array_join(sorted_texts, "").alias("text")
    )
