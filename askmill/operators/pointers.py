"""Pointer chain resolution using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.scratch import Checkpoint


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Find the terminal node of each chain, given ``source, target`` rows with one target per source.

    Adds ``end``, the first reachable node with no outgoing pointer, and ``hops``. Both are null if the chain
    leads into a cycle.

    Each iteration joins every unresolved chain to the chain starting at its current end. This doubles the
    distance covered, so the iteration count is logarithmic in the longest chain. Any resolvable chain has a
    suffix that resolves in the current iteration, so if an iteration resolves nothing, only cyclic chains remain.
    """
    chains = Checkpoint(
        pointers.withColumns(
            {"end": col("target"), "hops": lit(1).cast("long"), "done": lit(False)}
        )
    )
    unresolved_count = chains.frame.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        unresolved = chains.frame.filter(~col("done"))
        successors = chains.frame.select(
            struct("end", "hops", "done").alias("on"), col("source").alias("end")
        )
        extended = salted_join(
            unresolved, successors, find_hot_keys(unresolved, "end"), "left"
        ).select(
            "source",
            "target",
            coalesce("on.end", "end").alias("end"),
            (col("hops") + coalesce("on.hops", lit(0))).alias("hops"),
            coalesce("on.done", lit(True)).alias("done"),
        )
        chains.advance(chains.frame.filter("done").unionByName(extended))
        unresolved_count, previous_count = (
            chains.frame.filter(~col("done")).count(),
            unresolved_count,
        )
    resolved_cols = {name: when(col("done"), col(name)) for name in ("end", "hops")}
    return chains.frame.withColumns(resolved_cols).drop("done")
