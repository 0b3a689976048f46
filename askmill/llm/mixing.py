"""Mix sources to target weights using a low-discrepancy schedule of fixed-size word blocks.

Each source's documents are shuffled once per epoch needed to reach its target, concatenated and split into blocks.
Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains the ``i``-th van der
Corput point, and a source's ``n``-th slot gets its ``n``-th block. As a result, the source proportions hold over any
contiguous range of slots as well as over the whole mix.

Only built-in Spark functions are used. Documents and slots are numbered per range, so a large source is distributed
across all tasks. Only the table with one row per source is sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from askmill.llm.steps import evaluate_once, lookup_join, materialize
from askmill.llm.words import WORD_PATTERN
from askmill.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources, as three DataFrames.

    ``sources`` has ``source, weight, source_size, target``, and ``documents`` has ``doc_id, source, size``.
    ``pieces`` is the schedule. Each piece is a span of ``words`` words starting at a document's ``first_word``, placed
    at ``offset`` in the block for ``slot``. Sort by slot and offset to get the training order; slot numbers have gaps.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def shares(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source`` per document; ``taken`` includes repeats."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        joined = lookup_join(
            self.documents, self.sources, "source", nulls_match=True
        ).join(words_taken, "row", "left")
        taken = coalesce("taken", lit(0)).alias("taken")
        return joined.select("doc_id", "size", "source_size", "target", taken, "source")

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with their ``text``, sliced from the original ``docs``. Words keep trailing whitespace."""
        pieces = collect_list(
            struct("slot", "offset", "epoch", "first_word", "words")
        ).alias("pieces")
        pieces_by_doc = materialize(
            self.pieces.groupBy("row", "identity", "doc_id", "source").agg(pieces)
        )
        texts = docs.select(_document_key(), "text").dropDuplicates(["identity"])
        words = regexp_extract_all("text", lit(WORD_PATTERN + r"\s*"), 0)
        tokenized = lookup_join(pieces_by_doc, texts, "identity").withColumn(
            "all_words", evaluate_once(words)
        )

        def with_text(piece: Column) -> Column:
            piece_words = F.slice(
                "all_words",
                (piece["first_word"] + 1).cast("int"),
                piece["words"].cast("int"),
            )
            return piece.withField("text", array_join(piece_words, ""))

        return tokenized.select(
            "doc_id", "source", inline(transform("pieces", with_text))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix rows of ``doc_id, text, source``. A document's size is its number of words.

    ``weights`` names each source's weight, where others weigh nothing, or is a list that the sources take in turn, in
    order of code point with null last. They share ``budget`` times all sizes. No target exceeds ``max_epochs`` times
    its source's size; the excess goes to the others by weight. Each source gives its target to the nearest word, so
    only its last block is short, and no document is taken more often than ``max_epochs`` rounded up.

    Null is a source like any other. Null and empty texts have size 0 and are never taken, and long ones span several
    blocks. Every row is a document of its own, whether or not its id is null or repeated. The same ``seed`` gives the
    same mix, however the rows are partitioned. No rows give an empty mix.
    """
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    documents = materialize(
        docs.select(
            "doc_id",
            "source",
            size,
            _document_key(),
            monotonically_increasing_id().alias("row"),
        )
    )
    sources = materialize(
        _with_blocks(
            _compute_targets(documents, weights, budget, max_epochs),
            max_epochs,
            block_words,
        )
    )
    blocks = _split_shuffled_blocks(documents, sources, block_words, seed)
    pieces = blocks.join(_build_schedule(sources), ["number", "block"]).drop(
        "number", "block"
    )
    return Mix(
        sources.select("source", "weight", "source_size", "target"), documents, pieces
    )


def _document_key() -> Column:
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text")).alias(
        "identity"
    )


def _compute_targets(
    documents: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling and return ``source, number, weight, source_size, target``.

    Sources hit their caps in ascending order of cap / weight. Assuming that all sources before a given one are capped
    yields a level (words per unit weight) for the rest. A wrong assumption can only lower it, so the maximum is correct.
    """
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(weight) for weight in weights])[
            col("number") % len(weights)
        ]
    sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "number", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", weight)
    )
    cap = float(max_epochs) * col("source_size")
    fill_window = Window.orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "number"
    )
    unbounded_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = budget * F.sum("source_size").over(
        unbounded_window
    ) - _exclusive_prefix_sum(cap, fill_window)
    remaining_weight = F.sum("weight").over(unbounded_window) - _exclusive_prefix_sum(
        col("weight"), fill_window
    )
    level = when(
        col("weight") > 0, try_divide(remaining_words, remaining_weight)
    ).otherwise(0)
    target = least(cap, col("weight") * F.max("level").over(unbounded_window))
    return sources.withColumn("level", level).withColumn("target", target)


def _with_blocks(sources: DataFrame, max_epochs: float, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative weight interval ``[low, high)``, measured in blocks."""
    quota = least(
        F.round("target").cast("long"), floor(max_epochs * col("source_size"))
    )
    return (
        sources.withColumn("quota", quota)
        .withColumn("blocks", ceil(col("quota") / block_words))
        .withColumn(
            "low", _exclusive_prefix_sum(col("blocks"), Window.orderBy("number"))
        )
        .withColumn("high", col("low") + col("blocks"))
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign source blocks to slots and return ``slot, number, block``.

    The first ``2 ** bits`` van der Corput points are exactly the multiples of ``2 ** -bits``. Scaled to integers, they
    give each source exactly one slot per block. Slots whose points fall past the last source's interval are unused.
    """
    bits = max((sources.agg(F.max("high")).first()[0] or 0) - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    # Equal-width bins turn the range join into an equi-join and allow slots to be numbered in parallel.
    shift = max(bits - _range_bits(sources), 0)
    points = (
        sources.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point)
    )
    points = points.withColumns(
        {"cell": shiftright("point", shift), "range": shiftright("slot", shift)}
    )
    cells = sequence(shiftright("low", shift), shiftright(col("high") - 1, shift))
    intervals = sources.filter("blocks > 0").select(
        "number", "low", "high", explode(cells).alias("cell")
    )
    slots = (
        points.join(intervals, "cell")
        .filter("low <= point AND point < high")
        .select("slot", "range", "number")
    )
    return _with_cumulative_offset(slots, ["slot"], lit(1), "block").select(
        "slot", "number", "block"
    )


def _split_shuffled_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents, truncate at its quota and split them into pieces at block boundaries."""
    quotas = sources.filter("quota > 0").select(
        "source", "number", "quota", "source_size"
    )
    epochs = sequence(lit(0), (ceil(col("quota") / col("source_size")) - 1).cast("int"))
    bits = _range_bits(documents)
    shuffled = (
        lookup_join(documents.filter("size > 0"), quotas, "source", nulls_match=True)
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64("identity", "epoch", lit(seed)))
        .withColumn(
            "range",
            shiftleft(col("epoch").cast("long"), bits) + shiftright("draw", 64 - bits),
        )
    )
    with_offsets = _with_cumulative_offset(
        shuffled, ["draw", "row"], col("size"), "start"
    ).filter("start < quota")
    doc_end = least(col("start") + col("size"), "quota")
    spanned_blocks = sequence(
        floor(col("start") / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    return with_offsets.withColumn("block", explode(spanned_blocks)).select(
        *("number", "block", "row", "identity", "doc_id", "source", "epoch"),
        (piece_start - block_start).alias("offset"),
        (piece_start - col("start")).alias("first_word"),
        (least(doc_end, block_start + block_words) - piece_start).alias("words"),
    )


def _range_bits(df: DataFrame) -> int:
    return (2 * get_shuffle_partitions(df.sparkSession)).bit_length()


def _with_cumulative_offset(
    df: DataFrame, order_by: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each source, ordered by ``range`` and then ``order_by``."""
    partition_cols = ["number", "range"]
    range_offset = _exclusive_prefix_sum(
        col("total"), Window.partitionBy("number").orderBy("range")
    )
    ranges = (
        df.groupBy(partition_cols)
        .agg(F.sum(value).alias("total"))
        .select(*partition_cols, range_offset.alias("carried"))
    )
    local_offset = _exclusive_prefix_sum(
        value, Window.partitionBy(partition_cols).orderBy(order_by)
    )
    return df.join(ranges, partition_cols).withColumn(
        output_col, col("carried") + local_offset
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
