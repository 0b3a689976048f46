"""Tests for the per-step overhead that long jobs put on the Spark session."""

from collections import Counter
from unittest.mock import patch

from askmill.llm.boilerplate import remove_boilerplate
from askmill.operators import skew
from askmill.sources.scratch import Checkpoint
from tests.llm.corpus import generate_text, table
from tests.support import assert_rows


def test_discarded_checkpoint_leaves_no_file_status_cache_entries(spark):
    spark_package = spark._jvm.org.apache.spark
    cache = getattr(
        getattr(spark_package.sql.execution.datasources, "FileStatusCache$"), "MODULE$"
    )
    cache.resetForTesting()
    empty_cache_size = spark_package.util.SizeEstimator.estimate(cache)
    with Checkpoint(spark.range(20, numPartitions=20)) as df:
        assert (df.count(), len(df.inputFiles())) == (20, 20)
    assert spark_package.util.SizeEstimator.estimate(cache) == empty_cache_size
    assert (
        spark.conf.get("spark.sql.hive.filesourcePartitionFileCacheSize", None) is None
    )


def test_hot_keys_from_checkpointed_counts_match_full_sample(spark, as_if_large):
    df = spark.range(1000).selectExpr(
        "CASE WHEN id < 400 THEN 7 WHEN id >= 700 THEN id END AS key"
    )
    with Checkpoint(df.groupBy("key").count()) as counts_df:
        hot_keys = skew.find_hot_keys_from_counts(df, counts_df, "key")
    assert hot_keys == skew.find_hot_keys(df, "key")
    assert_rows(df.filter(hot_keys.is_hot).distinct(), [(7,), (None,)])


def test_does_not_resample_counted_or_sampled_keys(spark, as_if_large):
    docs_df = table(
        spark,
        [
            (n, f"{generate_text(n % 6, 40)}\nAll rights reserved", f"site {n % 5}")
            for n in range(30)
        ],
    )
    with patch.object(
        type(docs_df), "sample", autospec=True, side_effect=type(docs_df).sample
    ) as sample_spy:
        assert_rows(
            remove_boilerplate(docs_df),
            [(n, generate_text(n % 6, 40), 2, 1) for n in range(30)],
        )
    calls_by_key = Counter(
        call.args[0].columns[0] for call in sample_spy.call_args_list
    )
    assert [
        calls_by_key[key] for key in ("line", "id", "text_hash", "value", "fingerprint")
    ] == [1, 1, 0, 0, 0]
