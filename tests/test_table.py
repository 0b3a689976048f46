"""Tests for updatable tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from askmill.sources import table as table_module
from askmill.sources.scratch import Checkpoint, get_scratch_root, tidy_scratch
from askmill.sources.table import Table
from tests.support import assert_rows, get_physical_plan, count_scanned_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        "key int, value string",
        ["key"],
        col("key") % 10,
    )


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS rows (key, value)"
    )


def test_table_without_writes_is_empty(table, rows):
    assert not table.exists()
    assert_rows(table.read(), [])
    assert_rows(table.lookup(rows("(1, 'a')").select("key")), [])


def test_upsert_replaces_only_older_rows(table, rows):
    table.append(
        rows(
            "(1, 'old'), (1, 'copy'), (2, 'kept'), (2, 'kept'), (3, 'doomed'), (NULL, 'old')"
        )
    )
    table.upsert(
        rows("(1, 'first'), (3, NULL), (NULL, 'new')"), remove=col("value").isNull()
    )
    table.upsert(rows("(1, 'second')"))
    table.append(rows("(1, 'added')"))
    assert_rows(
        table.read(),
        [(1, "second"), (1, "added"), (2, "kept"), (2, "kept"), (None, "new")],
    )


def test_labelled_write_is_idempotent_and_supports_time_travel(table, rows):
    table.append(rows("(1, 'a')"))
    for value in ("b", "repeat"):
        table.upsert(rows(f"(1, '{value}')"), "batch-0")
    assert_rows(table.read(), [(1, "b")])
    assert_rows(table.read(before="batch-0"), [(1, "a")])


def test_uncommitted_write_is_ignored_and_can_be_retried(table, rows):
    table.append(rows("(1, 'half written')"), "batch-0")
    next(Path(table.path).glob("*/*/_SUCCESS")).unlink()
    table.append(rows("(1, 'whole')"), "batch-0")
    assert_rows(table.read(), [(1, "whole")])


def test_lookup_prunes_partitions_by_key(table, rows):
    table.replace(rows("(1, 'a'), (11, 'b'), (2, 'c')"))
    result_df = table.lookup(rows("(11, ''), (11, '')").select("key"))
    assert_rows(result_df, [(11, "b")])
    assert "PartitionFilters: [isnotnull(section" in get_physical_plan(result_df)


def test_point_lookup_scanned_rows_do_not_grow_with_table_size(spark, table, rows):
    def measure_scanned_rows(table_size):
        table.replace(
            spark.range(table_size).selectExpr("id * 10 AS key", "'old' AS value")
        )
        result_df = table.lookup(
            rows(f"(10, ''), ({10 * table_size - 10}, '')").select("key")
        )
        assert len(result_df.collect()) == 2
        return count_scanned_rows(result_df)

    assert 0 < measure_scanned_rows(1_000_000) <= measure_scanned_rows(100_000) < 50_000


def test_compaction_preserves_rows_labels_and_superseded_files(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    for batch_id in range(3):
        table.upsert(
            rows(f"({batch_id}, 'own'), (9, 'v{batch_id}')"), f"batch-{batch_id}"
        )
    assert_rows(table.read(), [(0, "own"), (1, "own"), (2, "own"), (9, "v2")])
    assert_rows(table.read(before="batch-2"), [(0, "own"), (1, "own"), (9, "v1")])
    assert table.labels() == ["batch-0", "batch-1", "batch-2"]
    assert [Path(write_dir).is_dir() for write_dir in table.superseded()] == [
        True,
        True,
    ]


def test_old_volumes_are_not_listed_and_labels_survive_cleanup(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_PER_VOLUME", 2)
    for load_id in range(1, 8):
        table.replace(rows(f"(1, 'v{load_id}'), (2, 'old')"), f"load-{load_id}")
    with patch.object(
        table_module, "finished_folders", wraps=table_module.finished_folders
    ) as listing_spy:
        table.upsert(rows("(2, 'new')"), table.next_label("load"))
        table.append(rows("(3, 'repeat')"), "load-1")
        assert_rows(table.read(), [(1, "v7"), (2, "new")])
        assert_rows(
            table.lookup(rows("(2, '')").select("key"), before="load-8"), [(2, "old")]
        )
    assert {Path(call.args[1]).name for call in listing_spy.call_args_list} == {
        "volume=0000003",
        "volume=0000004",
    }

    assert len(table.superseded()) == 6
    for write_dir in table.superseded():
        Path(write_dir, "_SUCCESS").unlink()
    assert table.has("load-1")
    assert table.next_label("load") == "load-9"


def test_legacy_layout_without_volumes_raises(table, rows):
    rows("(1, 'a')").write.parquet(f"{table.path}/write=000000001.append..0")
    with pytest.raises(ValueError, match="volume=0000000"):
        table.exists()


def test_small_upserts_do_not_trigger_compaction_of_large_table(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER", 2)
    table.replace(
        spark.range(2000).selectExpr("id * 10 AS key", "sha1(string(id)) AS value")
    )
    for key in range(2):
        table.upsert(rows(f"({key}, 'new')"))
    assert table.superseded() == []


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_new_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = Checkpoint(spark.range(3)).frame
    existing_paths = set(checkpoint_dir.iterdir())
    with tidy_scratch(spark):
        Checkpoint(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
