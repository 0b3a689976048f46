"""Check that skew-safe operators split hot keys and match the results of plain joins and windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, lit, row_number

from askmill import Forum
from askmill.functions.terms import extract_terms
from askmill.operators.dictionary import match_dictionary
from askmill.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    top_per_group,
    add_prefix_sums,
    add_strict_prefix_sums,
    add_lag_or_lead,
)
from askmill.operators.skew import (
    SALT_COLUMN,
    find_hot_keys,
    grid_join,
    null_safe_join,
    salted_join,
)
from tests.support import assert_rows, get_physical_plan, collect_rows, session_settings


@pytest.fixture
def rows(spark):
    """Return skewed rows with tied times and some null amounts. Keys 0 and null each hold a third of the rows."""
    return spark.range(0, 300, numPartitions=5).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 20 + 1 END AS key",
        "id * 7 % 31 AS time",
        "nullif(id % 11, 4) AS amount",
    )


def test_sampling_detects_hot_key_and_salting_spreads_duplicates(spark):
    df = spark.range(0, 600_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    assert not find_hot_keys(df.limit(1000), "key")
    hot_keys = find_hot_keys(df, "key")
    assert_rows(df.filter(hot_keys.is_hot).distinct(), [(-1,)])
    max_group_size = (
        hot_keys.spread(df)
        .groupBy("key", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_group_size < 200_000 / 3


def test_duplicate_rows_are_split_across_range_blocks(spark):
    duplicates = spark.range(4000).selectExpr("1 AS key", "2 AS time")
    sizes = collect_rows(
        assign_range_blocks(duplicates, ["key"], ["time"]).groupBy(BLOCK_COLUMN).count()
    )
    assert max(size for _, size in sizes) < 1500


def test_salted_join_skips_salting_for_uniform_keys(spark):
    df = spark.range(600_000).toDF("key")
    assert SALT_COLUMN not in get_physical_plan(
        salted_join(df, df, find_hot_keys(df, "key"))
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="repeat"):
        salted_join(rows, rows, find_hot_keys(rows, "key"), "full")


@pytest.mark.usefixtures("as_if_large")
class TestWithHotKeys:
    @pytest.fixture
    def hot(self, rows):
        hot_keys = find_hot_keys(rows, "key")
        assert len(hot_keys.slices_by_hash) == 2
        return hot_keys

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_with_narrower_key_type(self, spark, rows, hot, how):
        lookup = spark.range(20).selectExpr(
            "CAST(nullif(id % 10, 9) AS int) AS key", "id AS value"
        )
        assert_rows(
            salted_join(rows, lookup, hot, how),
            collect_rows(rows.join(lookup, "key", how)),
        )

    def test_null_safe_salted_join(self, spark, rows, hot):
        lookup = spark.range(10).selectExpr("nullif(id, 9) AS key", "id AS value")
        expected = collect_rows(null_safe_join(rows, lookup, ["key"], "inner"))
        assert_rows(salted_join(rows, lookup, hot, nulls_match=True), expected)

    def test_salting_is_deterministic_when_task_retry_reorders_rows(self, rows, hot):
        assert_rows(
            hot.spread(rows.sortWithinPartitions(desc("id"))),
            collect_rows(hot.spread(rows)),
        )

    def test_grid_join(self, spark, rows, hot):
        right = spark.range(60).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 3 ELSE id END AS key", "id AS other"
        )
        assert_rows(
            grid_join(rows, right, hot, find_hot_keys(right, "key")),
            collect_rows(rows.join(right, "key")),
        )

    def test_prefix_sums_give_tied_rows_distinct_row_numbers(self, rows, hot):
        rows = rows.select("key", "time")
        expected = rows.withColumn(
            "n", row_number().over(Window.partitionBy("key").orderBy(desc("time"))) - 1
        )
        assert_rows(
            add_prefix_sums(rows, hot, [desc("time")], {"n": lit(1)}),
            collect_rows(expected),
        )

    def test_strict_prefix_sums_exclude_ties(self, rows, hot):
        records = collect_rows(rows)
        expected = [
            (*row, sum(r[3] or 0 for r in records if r[1] == row[1] and r[2] < row[2]))
            for row in records
        ]
        assert_rows(
            add_strict_prefix_sums(rows, hot, "time", {"sum": col("amount")}), expected
        )

    @pytest.mark.parametrize("following", [False, True])
    def test_lag_and_lead_across_blocks(self, rows, hot, following):
        shifted = (lead if following else lag)("amount").over(
            Window.partitionBy("key").orderBy("id")
        )
        actual = add_lag_or_lead(rows, hot, "id", "amount", "next_to", following)
        assert_rows(actual, collect_rows(rows.withColumn("next_to", shifted)))

    @pytest.mark.parametrize("pattern_characters", [1000, 10])
    def test_match_dictionary_agrees_with_extract_terms_at_any_pattern_size(
        self, spark, awkward, pattern_characters
    ):
        questions = Forum(spark, awkward).questions()
        terms = Forum(spark, awkward).raw("mention_terms")
        extracted = questions.select(
            extract_terms(
                col("body"), [term for _, term in sorted(collect_rows(terms))]
            )
        )
        expected = [row for row in collect_rows(extracted) if row[0]]
        assert_rows(
            match_dictionary(questions, "body", terms, pattern_characters), expected
        )


def test_top_per_group_limits_before_shuffle_or_falls_back_to_sharding(spark, rows):
    top_rows = top_per_group(rows, ["key"], [desc("time"), "id"], 3)
    assert "3, Partial" in get_physical_plan(top_rows)
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_rows(
            top_per_group(rows, ["key"], [desc("time"), "id"], 3),
            collect_rows(top_rows),
        )
