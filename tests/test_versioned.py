"""Tests for idempotent table writes and scratch folders."""

from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import functions as F

from tests.support import column, table, collect_tuples
from tidemark.sources.files import Location, ManagedFolder
from tidemark.sources.versioned import KeyedTable, VersionedTable
from tidemark.sources.workspace import scratch_folder, new_work_path


def totals(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_labelled_append_is_idempotent_across_runs(spark, tmp_path):
    VersionedTable(spark, tmp_path).append(spark.range(2), "batch-1")
    reopened_table = VersionedTable(spark, tmp_path)
    reopened_table.append(spark.range(2), "batch-1")
    reopened_table.append(spark.range(5, 6), "batch-11")
    assert column(reopened_table.read(), "id") == [0, 1, 5]
    assert column(reopened_table.read_labelled("batch-11"), "id") == [5]


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    versioned_table.append(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        versioned_table.replace(
            spark.range(9).filter(F.raise_error("disk full").isNull()), "retried"
        )
    assert column(versioned_table.read(), "id") == [0]
    versioned_table.replace(spark.range(7, 9), "retried")
    assert column(versioned_table.read(), "id") == [7, 8]


def test_files_without_success_marker_are_ignored(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    versioned_table.append(spark.range(1))
    spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/table_version=0000000001.append.cut-off")
    assert column(versioned_table.read(), "id") == [0]
    assert not versioned_table.has("cut-off")


def test_sweep_only_deletes_folders_from_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path).append(spark.range(1), "earlier-run")
    versioned_table = VersionedTable(spark, tmp_path)
    for n in range(1, 4):
        versioned_table.replace(spark.range(n, n + 1), f"try-{n}")
    versioned_table.sweep()
    assert sorted(path.suffix for path in tmp_path.glob("*/")) == [
        ".earlier-run",
        ".try-3",
    ]
    assert versioned_table.superseded() == [
        "table_version=0000000000.append.earlier-run"
    ]
    assert column(versioned_table.read(), "id") == [3]


def test_replace_preserves_concurrent_appends(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path)
    versioned_table.append(spark.range(3))
    snapshot = versioned_table.folders()
    VersionedTable(spark, tmp_path).append(spark.range(9, 10))
    versioned_table.replace(
        versioned_table.read(snapshot).filter("id > 1"), folders=snapshot
    )
    assert column(versioned_table.read(), "id") == [2, 9]


def test_older_versions_are_read_with_latest_schema(spark, tmp_path):
    versioned_table = VersionedTable(spark, tmp_path / "odd [name] {1,2}")
    versioned_table.append(spark.range(1))
    versioned_table.append(spark.range(1, 2).withColumn("battery", F.lit(80)))
    assert collect_tuples(versioned_table.read()) == [(0, None), (1, 80)]


def test_keyed_table_upserts_are_idempotent_and_compacted(spark, tmp_path):
    totals_table = KeyedTable(spark, tmp_path, totals)
    updates_df = table(
        spark, [("a", 1), ("b", 2), ("a", 1)], "key string, amount bigint"
    )
    for n in range(10):
        totals_table.upsert(updates_df, f"batch-{n}")
        totals_table.upsert(updates_df, f"batch-{n}")
    assert collect_tuples(totals_table.read()) == [("a", 20), ("b", 20)]
    assert len(totals_table.versions.folders()) == 2


def test_replayed_label_is_skipped_after_compaction(spark, tmp_path):
    totals_table = KeyedTable(spark, tmp_path, totals)
    updates_df = table(spark, [("a", 1)], "key string, amount bigint")
    for n in range(20):
        totals_table.upsert(updates_df, f"batch-{n}")
    assert not list(tmp_path.glob("*.batch-0"))
    KeyedTable(spark, tmp_path, totals).upsert(updates_df, "batch-0")
    # Truncate the head file to simulate a partial write.
    Location(spark, tmp_path / "_head.json").update_text('{"next_')
    KeyedTable(spark, tmp_path, totals).upsert(updates_df, "batch-1")
    assert collect_tuples(totals_table.read()) == [("a", 20)]
    assert not any(
        map(totals_table.versions.has, ["batch-20", "batch-01", "batch-", "other-1"])
    )


def test_append_does_not_list_folders(spark, tmp_path):
    VersionedTable(spark, tmp_path).append(spark.range(1), "batch-0")
    with patch.object(Location, "glob", side_effect=AssertionError("listed")):
        for label in ("batch-0", "batch-1", None):
            VersionedTable(spark, tmp_path).append(spark.range(1), label)
    assert VersionedTable(spark, tmp_path).read().count() == 3


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    totals_table = KeyedTable(spark, tmp_path, totals)
    df = spark.range(50_000).select(
        "id", F.xxhash64("id").alias("key"), F.lit(1).alias("amount")
    )
    totals_table.upsert(df, "large")
    for _ in range(9):
        totals_table.upsert(df.filter("id = 0"))
    assert (
        totals_table.versions.folders()[0].endswith(".large")
        and len(totals_table.versions.folders()) == 3
    )
    assert collect_tuples(totals_table.read().groupBy("amount").count()) == [
        (1, 49_999),
        (10, 1),
    ]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, tmp_path)


def test_scratch_folder_is_deleted_but_parent_is_kept(spark):
    with scratch_folder(spark, "test") as folder:
        spark.range(1).write.parquet(folder, mode="append")
    path = Path(folder.removeprefix("file:"))
    assert not path.exists() and path.parent.exists()


def test_work_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(mock_spark, "test")
    mock_spark.conf.get.return_value = "hdfs://shared/work/"
    assert new_work_path(mock_spark, "test").startswith("hdfs://shared/work/test-")
