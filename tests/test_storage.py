"""Tests for commits, snapshots, catalog views and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error

from starload.model.schema import Table, integer, text
from starload.operators.frames import create_literal_df, union_all
from starload.plans import upserts
from starload.plans.parallel import run_concurrently
from starload.sources.catalog import register_views
from starload.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from starload.sources.warehouse import ConcurrentCommitError, Warehouse
from tests.support import assert_rows

FIELDS = (integer("id"), text("tag"))
LEFT = Table("test_layer", "left_side", FIELDS)
RIGHT = Table("test_layer", "right_side", FIELDS)


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, LEFT.schema)


def reopened(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_multi_table_commit_is_atomic(warehouse, rows):
    with warehouse.commit() as commit:
        commit.append(LEFT, rows((1, "a")))
        commit.append(RIGHT, commit.read(LEFT))
        assert reopened(warehouse).read(LEFT).isEmpty()
    assert_rows(reopened(warehouse).read(RIGHT), [(1, "a")])


def test_failed_commit_preserves_previous_snapshot(warehouse, rows):
    with warehouse.commit() as commit:
        commit.replace(LEFT, rows((1, "old")))
    with pytest.raises(Exception, match="lost"), warehouse.commit() as commit:
        commit.record_progress("step", 2)
        commit.replace(RIGHT, rows((2, "new")))
        commit.replace(
            LEFT, commit.read(LEFT).withColumn("tag", raise_error(lit("lost")))
        )
    for reader in (warehouse, reopened(warehouse)):
        assert_rows(reader.read(LEFT), [(1, "old")])
        assert not reader.has(RIGHT) and reader.progress("step") is None


def test_table_can_be_overwritten_from_itself_and_rolled_back(warehouse, rows):
    with warehouse.commit() as commit:
        original_df = commit.replace(LEFT, rows((1, "a")))
    original_locations = warehouse.locations(LEFT)
    with warehouse.commit() as commit:
        commit.replace(RIGHT, commit.read(LEFT).withColumn("id", col("id") + 1))
        commit.publish(RIGHT, LEFT)
    assert_rows(original_df, [(1, "a")])
    assert_rows(warehouse.read(LEFT), [(2, "a")])
    assert (
        warehouse.expired_folders(keep_from=2)
        == warehouse.expired_folders(keep_from=9)
        == original_locations
    )

    warehouse.roll_back(1)
    assert_rows(reopened(warehouse).read(LEFT), [(1, "a")])
    assert warehouse.expired_folders(keep_from=2) == []


def test_second_concurrent_commit_is_rejected(warehouse, rows):
    concurrent_writer = reopened(warehouse)
    with warehouse.commit() as commit:
        commit.replace(LEFT, rows((1, "first")))
    with pytest.raises(ConcurrentCommitError), concurrent_writer.commit() as commit:
        commit.replace(LEFT, rows((2, "second")))
    assert_rows(reopened(warehouse).read(LEFT), [(1, "first")])


def test_batch_and_partition_filters_limit_reads_and_overwrites(warehouse, rows):
    with warehouse.commit() as commit:
        commit.append(
            LEFT, rows((1, "a"), (2, "b:c")), batch="one", partition_by=col("tag")
        )
        commit.append(LEFT, rows((3, "a")), batch="two", partition_by=col("tag"))
        commit.replace(
            LEFT, rows((4, "a")), batch="one", partition_by=col("tag"), partitions=["a"]
        )
    assert_rows(warehouse.read(LEFT, partitions=["a"]), [(3, "a"), (4, "a")])
    assert_rows(warehouse.read(LEFT, batch="one", partitions=["b:c"]), [(2, "b:c")])
    assert warehouse.batches(LEFT) == ["two", "one"]


def test_upsert_does_not_rewrite_unaffected_partitions(warehouse, rows):
    with warehouse.commit() as commit:
        commit.replace(LEFT, rows((1, "a"), (2, "b")), partition_by=col("tag"))
        unaffected_files = commit.read(LEFT, partitions=["b"]).inputFiles()
        upserts.upsert_partitions(
            commit, LEFT, col("tag"), rows((3, "a")), lambda *dfs: union_all(dfs)
        )
    assert_rows(warehouse.read(LEFT), [(1, "a"), (2, "b"), (3, "a")])
    assert warehouse.read(LEFT, partitions=["b"]).inputFiles() == unaffected_files


def test_repeated_appends_trigger_partition_compaction(warehouse, rows, monkeypatch):
    monkeypatch.setattr("starload.sources.warehouse.MERGED_AT_ONCE", 3)
    with warehouse.commit() as commit:
        for row_id in range(4):
            upserts.append_partitions(commit, LEFT, col("tag"), rows((row_id, "a")))
    assert warehouse.partitions(LEFT) == {"a": 2}
    assert_rows(warehouse.read(LEFT), [(row_id, "a") for row_id in range(4)])


def test_compaction_merges_small_directories_and_skips_large_ones(
    spark, warehouse, rows, monkeypatch
):
    monkeypatch.setattr("starload.sources.warehouse.MERGED_AT_ONCE", 2)
    with warehouse.commit() as commit:
        commit.append(LEFT, spark.range(50_000))
        large_dirs = commit.locations(LEFT)
        for row_id in range(3):
            commit.append(LEFT, rows((row_id, "a")))
            commit.compact(LEFT)
    assert (
        warehouse.locations(LEFT)[:-1] == large_dirs
        and warehouse.read(LEFT).count() == 50_003
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_files = run_concurrently(spark, lambda: materialize(spark.range(1)))[
            0
        ].inputFiles()
    assert scoped_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )
    assert outer_df.count() == 1


def test_views_expose_external_managed_and_empty_tables(
    spark, warehouse, rows, tmp_path
):
    rows((1, "x")).drop("tag").write.parquet(str(tmp_path / "outside"))
    with warehouse.commit() as commit:
        commit.adopt(LEFT, str(tmp_path / "outside"))
        commit.append(LEFT, rows((2, "a"), (3, "b")), partition_by=col("tag"))
        commit.append(LEFT, rows((4, "c")))
        commit.create(RIGHT)
    register_views(reopened(warehouse))
    assert_rows(
        spark.table("test_layer.left_side"), [(1, None), (2, "a"), (3, "b"), (4, "c")]
    )
    assert spark.table("test_layer.right_side").dtypes == [
        ("id", "int"),
        ("tag", "string"),
    ]


def test_join_with_unwritten_table_is_optimized_away(warehouse, rows, capsys):
    materialize(rows((1, "a"))).join(warehouse.read(LEFT), "id", "left_anti").explain()
    assert "Join" not in capsys.readouterr().out


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri() in file


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_local_mode_creates_missing_checkpoint_dir_once():
    dirs = []
    context = SimpleNamespace(
        master="local[2]",
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: "".join(dirs),
    )
    paths = {
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
        for _ in range(2)
    }
    assert len(paths) == 2 and [str(Path(path).parent) for path in paths] == dirs * 2
