"""Mine frequent pairs and triples with the level-wise Apriori algorithm (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit itemset size: three baskets that share forty items would make it enumerate 2^40 itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, sort_array

from askmill.operators.counting import explode_ordered_pairs
from askmill.operators.skew import find_hot_keys, salted_join
from askmill.sources.scratch import Checkpoint


def find_frequent_itemsets(
    basket_items: DataFrame, min_support_count: int
) -> DataFrame:
    """Return the itemsets of size two or three that occur in at least ``min_support_count`` baskets.

    ``basket_items`` holds distinct ``basket, item`` rows and is scanned several times. The result has the items
    ``a < b < c``, where ``c`` is null for a pair, and the support count ``baskets``.

    Only frequent items are collected per basket. There are at most ``rows / min_support_count`` of them, a bound that
    stays constant as long as the threshold is proportional to the data size. Identical baskets are deduplicated and
    weighted by their count.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_support_count)
        .select("item")
    )
    baskets = Checkpoint(
        salted_join(
            basket_items,
            frequent_items,
            find_hot_keys(basket_items, "item"),
            "left_semi",
        )
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(size("items") > 1)
        .groupBy("items")
        .agg(F.min("basket").alias("basket"), count("*").alias("weight"))
    ).frame

    def filter_by_support(candidates: DataFrame, *item_cols: str) -> DataFrame:
        support_counts = candidates.groupBy(*item_cols).agg(
            F.sum("weight").alias("baskets")
        )
        return support_counts.filter(col("baskets") >= min_support_count)

    candidate_pairs = explode_ordered_pairs(baskets, "items", "a", "b")
    pairs = Checkpoint(filter_by_support(candidate_pairs, "a", "b")).frame

    # A triple can be frequent only if its first item forms a frequent pair with each of the other two.
    prefix_extensions = (
        salted_join(
            candidate_pairs,
            pairs,
            find_hot_keys(candidate_pairs, "a", "b"),
            "left_semi",
        )
        .groupBy("basket", "weight", "a")
        .agg(sort_array(collect_list("b")).alias("partners"))
    )
    triples = filter_by_support(
        explode_ordered_pairs(prefix_extensions, "partners", "b", "c"), "a", "b", "c"
    )
    return triples.unionByName(pairs, allowMissingColumns=True)
